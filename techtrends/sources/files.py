"""Readers for files the jobs write and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from techtrends.functions.breaks import restored_breaks
from techtrends.schemas import CSV_OPTIONS


def scan_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON lines; malformed lines land in ``_corrupt_record`` when no schema is given."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def drop_corrupt(df: DataFrame) -> DataFrame:
    """Remove rows that failed to parse, and the marker column; a no-op without it."""
    if "_corrupt_record" not in df.columns:
        return df
    return df.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")


def scan_csv_schema(spark: SparkSession, path: str | list[str], schema, **options: str) -> DataFrame:
    """Headerless CSV, as the sinks write it, with declared, nullable column types.

    Every line is a record, so a large file is read by many tasks.
    """
    return restored_breaks(spark.read.schema(schema).options(**{"header": "false", **CSV_OPTIONS, **options}).csv(path))


def scan_csv_header(spark: SparkSession, path: str, columns: list[str] | None = None,
                    schema=None) -> DataFrame:
    """CSV with a header line; declared types when given, else inferred."""
    reader = spark.read.options(header="true", **CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = restored_breaks(reader.csv(path))
    return df.select(*columns) if columns else df
