"""Find secrets in every version of every text, scanning each content once.

Texts are addressed by the SHA-256 of their content (a blob). A ledger in
Parquet records which rules have scanned which blobs and what they found; a
run scans only pairs of blob and rule version that the ledger lacks, appends
them, and joins the findings back to all rows that hold the blob.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.utils import AnalysisException

from techtrends.llm.stored import stored
from techtrends.session import work_path
from techtrends.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match counts when its ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("service_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"),
)
FOUND = "array<struct<kind:string,place:int,gap:int,size:int,counts:boolean>>"


def _matches(rule: Rule, number: int) -> Column:
    """For every match of a rule: its number, the characters since the last one, and its own."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    gaps, found = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    valued = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    rows = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("match"), valued.alias("value")), lambda m, i: F.struct(
        F.lit(rule.kind).alias("kind"), i.alias("place"), F.length(m["gap"]).alias("gap"),
        F.length(m["match"]).alias("size"), (F.length(m["value"]) >= rule.least).alias("counts")))
    due = F.array_contains("due", rule.name) & text.rlike(rule.pattern)
    return F.when(due, rows.cast(FOUND)).otherwise(F.array().cast(FOUND))


def scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, kind, start, end) of every counting match in code points; ``blobs`` has blob, text and due (rule names).

    The matches of a rule are leftmost and do not overlap. A match's start is
    the sum of all gaps and matches before it, taken over rows, so a text may
    hold any number of matches.
    """
    found = F.concat(*(_matches(rule, i) for i, rule in enumerate(rules)))
    before = Window.partitionBy("blob", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    return (blobs.select("blob", F.explode(found).alias("m")).select("blob", "m.*").where(F.col("size").isNotNull())
            .distinct().select("blob", "kind", (end - F.col("size")).alias("start"), end.alias("end"), "counts")
            .where("counts").drop("counts"))


def _ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, blob, findings) for every row of ``docs``; findings are structs of start, order, end and kind.

    ``ledger`` is a folder that grows run by run. Findings are written before
    the blobs are marked as scanned, so an interrupted run is scanned again
    and its double findings count once. A null text is an empty one.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    scanned_at, found_at = f"{ledger.rstrip('/')}/scanned", f"{ledger.rstrip('/')}/findings"
    known = (_ledger(spark, scanned_at, "blob string, rules array<string>").select("blob", F.explode("rules").alias("rule"))
             .groupBy("blob").agg(F.collect_set("rule").alias("known")))
    names = F.array(*(F.lit(r.name) for r in rules))
    due = (docs.groupBy("blob").agg(F.min("doc_id").alias("path")).join(known, "blob", "left")
           .select(F.col("blob").alias("b"), "path", F.array_except(names, F.coalesce("known", F.array().cast("array<string>"))).alias("due"))
           .where(F.size("due") > 0))
    due = stored(due, "pending-blobs")
    texts = docs.join(due, (F.col("blob") == F.col("b")) & F.col("doc_id").eqNullSafe(F.col("path")))
    versions = F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.version)))
    scan(texts, rules).withColumn("version", versions[F.col("kind")]).write.mode("append").parquet(found_at)
    due.select(F.col("b").alias("blob"), F.col("due").alias("rules")).write.mode("append").parquet(scanned_at)

    order = reduce(lambda c, r: c.when(F.col("kind") == r[1].kind, r[0]), enumerate(rules), F.when(F.lit(False), 0))
    current = reduce(lambda c, r: c | ((F.col("kind") == r.kind) & (F.col("version") == r.version)), rules, F.lit(False))
    findings = (_ledger(spark, found_at, "blob string, kind string, start long, end long, version int").where(current).distinct()
                .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("findings")))
    nothing = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
    return docs.select("doc_id", "blob").join(findings, "blob", "left").select(
        "doc_id", "blob", F.coalesce("findings", nothing).alias("findings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table, scanned with a new ledger in the shared folder."""
    found = find_secrets(read_table(spark, data_dir, "documents"), work_path(spark, "secret-ledger"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("findings", lambda s: s["order"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(r.kind) for r in BASE_RULES), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("findings")).alias("spans"))
