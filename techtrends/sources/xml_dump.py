"""XML dumps written one element per line.

The dumps are read as text lines, which splits a large file across many tasks,
and each line is parsed on its own with ``from_xml``. Documents whose elements
don't keep to lines are cut at the elements' start tags instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from techtrends.functions.dates import utc_timestamp
from techtrends.functions.xml import element_attributes, integer_text
from techtrends.operators.shaping import evaluate_once

ATTRIBUTE = r"""\s+[^\s=<>"'/]+\s*=\s*(?:"[^"]*"|'[^']*')"""
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def xml_rows(lines: DataFrame, attributes: list[str], value_col: str = "value",
             require: str | None = "Id") -> DataFrame:
    """One row per line that is a complete element carrying ``require``.

    Columns are the listed attributes, XML-unescaped and otherwise unchanged;
    absent attributes are null. Unparsable lines are skipped, never fatal.
    """
    parsed = lines.select(element_attributes(F.col(value_col), attributes).alias("r"))
    rows = evaluate_once(parsed.select(*[F.col("r").getField(a).alias(a) for a in attributes]))
    if require:
        rows = rows.where(F.col(require).isNotNull())
    return rows


def discover_attributes(lines: DataFrame, value_col: str = "value") -> list[str]:
    """Attribute names used anywhere in the dump, found in one distributed pass.

    Each task extracts the names of its lines and Spark keeps the distinct
    ones; only that (small) set of names reaches the driver, sorted. Values are
    passed over whole, so text that looks like an attribute isn't one.
    """
    names = lines.select(F.explode(F.regexp_extract_all(
        F.col(value_col), F.lit(r"""\s([A-Za-z_][A-Za-z0-9_.-]*)\s*=\s*("[^"]*"|'[^']*')"""), F.lit(1))).alias("name"))
    return sorted(r["name"] for r in names.distinct().collect())


def xml_rows_to_json(lines: DataFrame, dst: str, attributes: list[str] | None = None,
                     value_col: str = "value") -> str:
    """Write the elements of a one-element-per-line dump as JSON lines of string attributes.

    Lines that are not one complete element, or have no ``Id``, are skipped.
    Without an attribute list, the names are discovered from the data first.
    """
    attributes = attributes or discover_attributes(lines, value_col)
    xml_rows(lines, attributes, value_col).write.json(dst)
    return dst


def document_rows(spark: SparkSession, path: str, row_tag: str = "row") -> DataFrame:
    """The complete ``row_tag`` elements of XML documents, one per row of ``value``.

    A ``<`` can't occur inside an attribute value, so the documents are cut at
    the elements' start tags, wherever lines end. A large file is read by many
    tasks, and an element that is cut off costs only itself. Such elements
    can't lie inside each other.
    """
    element = rf"(?s)^(?:{ATTRIBUTE})*+\s*(?:/>|>.*?</{row_tag}\s*>)"
    pieces = spark.read.option("lineSep", f"<{row_tag}").text(path)
    return (pieces.select(F.regexp_extract("value", element, 0).alias("rest")).where("rest != ''")
            .select(F.concat(F.lit(f"<{row_tag}"), "rest").alias("value")))


def _inferred_types(rows: DataFrame) -> dict[str, str]:
    """The narrowest type that holds every value of each string column, found in one pass; only the types leave Spark."""
    tests = {"bigint": lambda c: integer_text(c), "double": lambda c: F.when(c.rlike(NUMBER_TEXT), c.try_cast("double")),
             "boolean": lambda c: F.when(c.isin("true", "false"), True), "timestamp": utc_timestamp}
    checks = [F.bool_and(F.col(f"`{c}`").isNull() | test(F.col(f"`{c}`")).isNotNull()).alias(f"{kind} {c}")
              for c in rows.columns for kind, test in tests.items()]
    fits = rows.agg(*checks).first().asDict() if checks else {}
    return {c: next((kind for kind in tests if fits[f"{kind} {c}"]), "string") for c in rows.columns}


def read_xml_document(spark: SparkSession, path: str, row_tag: str = "row", schema=None) -> DataFrame:
    """The ``row_tag`` elements of XML documents as rows; incomplete ones are left out.

    With a ``schema``, its fields are taken from attributes and child elements.
    Without one, every attribute found in the documents becomes a column of
    the type that its values share (bigint, double, boolean, a UTC timestamp
    or string), child elements are left out, and the elements are read three
    times: for names, for types and for the result.
    """
    elements = document_rows(spark, path, row_tag)
    if schema is not None:
        fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return elements.select(F.from_xml("value", fields, {"attributePrefix": ""}).alias("r")).select("r.*")
    tags = elements.select(F.regexp_replace("value", rf"(?s)^(<{row_tag}(?:{ATTRIBUTE})*+).*$", "$1 />").alias("value"))
    rows = xml_rows(tags, discover_attributes(tags), require=None)
    as_type = {"timestamp": utc_timestamp, "string": lambda c: c}
    return rows.select(*(as_type.get(kind, lambda c, kind=kind: c.cast(kind))(F.col(f"`{c}`")).alias(c)
                         for c, kind in _inferred_types(rows).items()))
