"""Tweet feed: where technologies are talked about, and in which human language.

The mention matrices flag ten technology keywords per tweet. Both are a
single projection and filter over the feed (no shuffle): the geo matrix
keeps located tweets and reports their country code, the all-mention matrix
keeps every non-retweet. Per-country and per-language reports aggregate them.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from techtrends.functions.mentions import any_flag, geolocated, keyword_flags, not_retweet
from techtrends.operators.ranking import top_n_with_others
from techtrends.schemas import ALL_MENTION_SCHEMA, GEO_MENTION_SCHEMA, MENTION_FLAGS, MENTION_KEYWORDS
from techtrends.session import work_path
from techtrends.sinks import append_log, csv_writer, write_csv_batch
from techtrends.sources.files import scan_csv_schema
from techtrends.sources.tables import tweet_feed


# ---------------------------------------------------------------- operators

def placed_tweets(tweets: DataFrame) -> DataFrame:
    """lang, country_code and text of tweets that carry a place; retweets stay."""
    return tweets.where(F.col("place").isNotNull()).select(
        "lang", F.col("place.country_code").alias("country_code"), "text")


def flag_tweets(tweets: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every tweet with its ten keyword flags and the two keep tests.

    ``in_all`` marks rows of the all-mention matrix (not a retweet, one
    qualifying flag set); ``in_geo`` additionally needs a place country.
    Columns named in ``keep`` are carried through unchanged.
    """
    keep = keep or []
    text = F.col("text")
    flagged = tweets.select(*keep, F.col("place.country").alias("_place_country"),
                            F.col("place.country_code").alias("country"), "lang", text,
                            *keyword_flags(text))
    in_all = not_retweet(F.col("text")) & any_flag()
    return flagged.select(*keep, "country", "lang", *MENTION_FLAGS, in_all.alias("in_all"),
                          (in_all & geolocated(F.col("_place_country"))).alias("in_geo"))


def geo_mentions(tweets: DataFrame) -> DataFrame:
    """Keyword-mention matrix of located non-retweets: country code, lang, ten flags."""
    return flag_tweets(tweets).where("in_geo").select("country", "lang", *MENTION_FLAGS)


def all_mentions(tweets: DataFrame) -> DataFrame:
    """Keyword-mention matrix of all non-retweets, located or not: lang, ten flags."""
    return flag_tweets(tweets).where("in_all").select("lang", *MENTION_FLAGS)


def batch_counters(tweets: DataFrame) -> DataFrame:
    """One row: input tweets, geo-matrix rows and all-matrix rows, in one pass."""
    flagged = flag_tweets(tweets)
    return flagged.agg(F.count(F.lit(1)).cast("bigint").alias("n_tweets"),
                       F.count_if("in_geo").cast("bigint").alias("n_geo"),
                       F.count_if("in_all").cast("bigint").alias("n_all"))


def mentions_by_country(geo: DataFrame) -> DataFrame:
    """Sum of each flag per country code; a null code is its own group."""
    return geo.groupBy("country").agg(*[F.sum(f).cast("bigint").alias(f) for f in MENTION_FLAGS])


def tweets_by_language(mentions: DataFrame) -> DataFrame:
    """Number of mention rows per tweet language; a null language is its own group."""
    return mentions.groupBy("lang").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def tweets_by_country_and_language(geo: DataFrame) -> DataFrame:
    """Number of located mention rows per country code and tweet language; nulls are values of their own."""
    return geo.groupBy("country", "lang").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def top_tweet_languages(by_language: DataFrame, n: int = 7) -> DataFrame:
    """The n languages with most mentioning tweets, plus an ``others`` row for the rest."""
    return top_n_with_others(by_language, "lang", "count", n)


# ---------------------------------------------------------------- the batch job

def run_mention_batch(spark: SparkSession, tweets: DataFrame, geo_root: str, all_root: str,
                      log_path: str, run_ts: dt.datetime | None = None) -> dict:
    """Write one run's geo and all-mention matrices as headerless CSV batches.

    The feed is scanned once: the kept rows are persisted while the input,
    geo and all counts are observed on the same pass. Each matrix is then
    written (overwriting) to ``tweets-<rows>-<yyyy-MM-dd__HH-mm-ss>.csv`` under
    its root, and the counts are appended to the run log.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    obs = Observation("mention_batch")
    flagged = flag_tweets(tweets).observe(
        obs, F.count(F.lit(1)).alias("n_tweets"), F.count_if("in_geo").alias("n_geo"),
        F.count_if("in_all").alias("n_all"))
    kept = flagged.where("in_all").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept.write.format("noop").mode("overwrite").save()
        counts = {k: int(v) for k, v in obs.get.items()}
        geo_path = write_csv_batch(kept.where("in_geo").select("country", "lang", *MENTION_FLAGS),
                                   geo_root, counts["n_geo"], run_ts)
        all_path = write_csv_batch(kept.select("lang", *MENTION_FLAGS), all_root, counts["n_all"], run_ts)
    finally:
        kept.unpersist()
    record = dict(counts, run_ts=run_ts.isoformat(sep=" "), geo_path=geo_path, all_path=all_path)
    append_log(spark, log_path, record)
    return record


def read_geo_batch(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv_schema(spark, path, GEO_MENTION_SCHEMA)


def read_all_batch(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv_schema(spark, path, ALL_MENTION_SCHEMA)


def _run_batch(spark: SparkSession, data_dir: str) -> tuple[dict, str]:
    root = work_path(spark, "mention-batch")
    record = run_mention_batch(spark, tweet_feed(spark, data_dir), f"{root}/geo", f"{root}/all",
                               f"{root}/run_log")
    return record, root


# ---------------------------------------------------------------- jobs

def geo_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mention batch job and return the geo batch as read back."""
    record, _ = _run_batch(spark, data_dir)
    return read_geo_batch(spark, record["geo_path"])


def all_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mention batch job and return the all-mention batch as read back."""
    record, _ = _run_batch(spark, data_dir)
    return read_all_batch(spark, record["all_path"])


def tweet_batch_counters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mention batch job and return its counters as recorded in the run log."""
    _, root = _run_batch(spark, data_dir)
    log = spark.read.schema("n_tweets bigint, n_geo bigint, n_all bigint, run_ts string").json(
        f"{root}/run_log")
    return log.select("n_tweets", "n_geo", "n_all")


def placed_tweets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets that carry a place: language, country code, text."""
    return placed_tweets(tweet_feed(spark, data_dir))


def mentions_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword mentions per country code, for the world map."""
    return mentions_by_country(geo_mentions(tweet_feed(spark, data_dir)))


def tweets_by_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentioning tweets per human language."""
    return tweets_by_language(all_mentions(tweet_feed(spark, data_dir)))


def tweets_by_country_and_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located tweets that mention a tracked technology per country and language."""
    return tweets_by_country_and_language(geo_mentions(tweet_feed(spark, data_dir)))


def top_tweet_languages_job(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Top seven human languages of mentioning tweets plus 'others'."""
    return top_tweet_languages(tweets_by_language(all_mentions(tweet_feed(spark, data_dir))), n)


# ---------------------------------------------------------------- consolidation

def read_day_batches(spark: SparkSession, root: str, labels: list[str]) -> DataFrame:
    """Rows of the headerless geo batches ``<root>/batch=<label>`` with their ``batch`` date."""
    schema = T.StructType([*GEO_MENTION_SCHEMA.fields, T.StructField("batch", T.DateType())])
    paths = [f"{root.rstrip('/')}/batch={label}" for label in labels]
    return scan_csv_schema(spark, paths, schema, basePath=root)


def consolidate_mention_batches(spark: SparkSession, batch_root: str, target: str) -> dict:
    """Merge per-day geo batches under ``batch_root`` into the cumulative CSV dataset ``target``.

    The batches are the folders ``batch=<yyyy-MM-dd>`` below ``batch_root``.
    A ledger at ``<target>/_ledger`` records each merged (retired) batch with
    its record count; later runs skip retired batches. The dataset is
    partitioned by batch and written with dynamic partition overwrite, so a
    merge that is retried after a failure replaces its own partition instead of
    adding rows again. Merged batch folders are then moved to
    ``<batch_root>/_retired``; one that a stopped run left in place moves in the
    next run. Returns the record counts of the merged batches and of the
    whole dataset.
    """
    ledger_path = f"{target.rstrip('/')}/_ledger"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root_path = hadoop(batch_root)
    fs = root_path.getFileSystem(conf)
    labels = sorted(st.getPath().getName().split("=", 1)[1] for st in fs.listStatus(root_path)
                    if st.isDirectory() and st.getPath().getName().startswith("batch="))
    ledger_file = hadoop(ledger_path)
    merged: set[str] = set()
    if fs.exists(ledger_file):
        merged = {r["batch"] for r in
                  spark.read.schema("batch string, n_rows bigint").json(ledger_path).select("batch").collect()}
    pending = [b for b in labels if b not in merged]
    batch_counts: dict[str, int] = {}
    if pending:
        rows = read_day_batches(spark, batch_root, pending).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (csv_writer(rows.select("batch", "country", "lang", *MENTION_FLAGS), header=True)
             .mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").csv(f"{target.rstrip('/')}/data"))
            per_batch = {str(r["batch"]): int(r["n"]) for r in
                         rows.groupBy("batch").agg(F.count(F.lit(1)).alias("n")).collect()}
        finally:
            rows.unpersist()
        batch_counts = {b: per_batch.get(b, 0) for b in pending}
        ledger_rows = [(b, batch_counts[b]) for b in pending]
        spark.createDataFrame(ledger_rows, "batch string, n_rows bigint").coalesce(1) \
            .write.mode("append").json(ledger_path)
    retired = hadoop(root_path, "_retired")
    fs.mkdirs(retired)
    for label in labels:
        fs.rename(hadoop(root_path, f"batch={label}"), retired)
    dataset = read_consolidated(spark, target)
    return {"merged_batches": batch_counts,
            "dataset_rows": int(dataset.select(F.count(F.lit(1))).first()[0])}


def read_consolidated(spark: SparkSession, target: str) -> DataFrame:
    """The cumulative dataset: batch date, then the geo-mention columns."""
    schema = T.StructType([*GEO_MENTION_SCHEMA.fields, T.StructField("batch", T.DateType())])
    data = f"{target.rstrip('/')}/data"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = hadoop(data)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema).select("batch", "country", "lang", *MENTION_FLAGS)
    df = scan_csv_schema(spark, data, schema, header="true")
    return df.select("batch", "country", "lang", *MENTION_FLAGS)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)


_FLAGS = ", ".join(f"CAST(CASE WHEN contains(text, ' {kw} ') THEN 1 ELSE 0 END AS INTEGER) AS {name}"
                   for name, kw in MENTION_KEYWORDS)
_QUALIFIES = " OR ".join(f"contains(text, ' {kw} ')" for name, kw in MENTION_KEYWORDS if name != "ios")
_KEPT = f"text IS NOT NULL AND NOT starts_with(text, 'RT @') AND ({_QUALIFIES})"
_GEO = "place.country IS NOT NULL AND place.country <> 'None'"
_SUMS = ", ".join(f"CAST(sum({n}) AS BIGINT) AS {n}" for n, _ in MENTION_KEYWORDS)

GEO_MENTIONS_SQL = f"SELECT place.country_code AS country, lang, {_FLAGS} FROM tweet_feed WHERE {_KEPT} AND {_GEO}"
ALL_MENTIONS_SQL = f"SELECT lang, {_FLAGS} FROM tweet_feed WHERE {_KEPT}"
TWEET_BATCH_COUNTERS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_tweets,
       CAST(count(*) FILTER (WHERE {_KEPT} AND {_GEO}) AS BIGINT) AS n_geo,
       CAST(count(*) FILTER (WHERE {_KEPT}) AS BIGINT) AS n_all
FROM tweet_feed"""
MENTIONS_BY_COUNTRY_SQL = f"SELECT country, {_SUMS} FROM ({GEO_MENTIONS_SQL}) GROUP BY country"
TWEETS_BY_LANGUAGE_SQL = f"SELECT lang, CAST(count(*) AS BIGINT) AS count FROM tweet_feed WHERE {_KEPT} GROUP BY lang"
TOP_TWEET_LANGUAGES_SQL = f"""
WITH ranked AS (
  SELECT lang, count, row_number() OVER (ORDER BY count DESC, lang ASC NULLS LAST) AS r
  FROM ({TWEETS_BY_LANGUAGE_SQL})
)
SELECT CAST(r AS INTEGER) AS rank, lang, count FROM ranked WHERE r <= 7
UNION ALL
SELECT 8 AS rank, 'others' AS lang, CAST(sum(count) AS BIGINT) AS count FROM ranked WHERE r > 7 HAVING count(*) > 0"""
PLACED_TWEETS_SQL = "SELECT lang, place.country_code AS country_code, text FROM tweet_feed WHERE place IS NOT NULL"
