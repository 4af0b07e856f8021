"""Streaming jobs over the tweet feed: keyword tracking, landing, mentions, country totals."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from techtrends.functions.dates import utc_date
from techtrends.functions.mentions import mentions_tracked_term
from techtrends.plans.mentions import (ALL_MENTIONS_SQL, GEO_MENTIONS_SQL, MENTIONS_BY_COUNTRY_SQL,
                                       flag_tweets, mentions_by_country)
from techtrends.schemas import MENTION_FLAGS, TRACKED_TERMS, TWEET_SCHEMA
from techtrends.session import work_path
from techtrends.streaming.common import file_stream, read_batches, read_latest, run_to_end, write_batch
from techtrends.streaming.landing import (MAX_BYTES_PER_FILE, MAX_RECORDS_PER_FILE, landing_batch_writer,
                                          list_landed_files)


def tweet_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None, archive_dir: str | None = None) -> DataFrame:
    """Tweets as they land in ``folder`` (Parquet files of the feed schema)."""
    return file_stream(spark, folder, TWEET_SCHEMA, pattern, max_files_per_trigger=max_files_per_trigger,
                       archive_dir=archive_dir)


# ---------------------------------------------------------------- keyword tracking

def track_keywords(stream: DataFrame, terms=TRACKED_TERMS) -> DataFrame:
    """Tweets whose lower-cased tokens include a tracked term: id, lang, text, ingest_ts."""
    return stream.where(mentions_tracked_term(F.col("text"), terms)).select("id", "lang", "text", "ingest_ts")


def run_track_keywords(spark: SparkSession, folder: str, out: str, checkpoint: str,
                       pattern: str = "*.parquet") -> None:
    """Filter newly landed tweets to tracked terms into Parquet at ``out`` (exactly once)."""
    kept = track_keywords(tweet_stream(spark, folder, pattern))
    run_to_end(kept.writeStream.format("parquet").option("path", out), checkpoint)


def track_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the keyword filter and return what it kept."""
    root = work_path(spark, "track-keywords")
    run_track_keywords(spark, data_dir, f"{root}/out", f"{root}/checkpoint", "tweet_feed.parquet")
    return read_tracked(spark, f"{root}/out")


def read_tracked(spark: SparkSession, out: str) -> DataFrame:
    """Tweets kept by the keyword filter, as committed by its file sink."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("lang", T.StringType()),
                           T.StructField("text", T.StringType()), T.StructField("ingest_ts", T.TimestampType())])
    return spark.read.schema(schema).parquet(out)


# ---------------------------------------------------------------- landing

LANDED_COLUMNS = ["id", "created_at", "timestamp_ms", "lang", "text"]


def run_land_by_day(spark: SparkSession, folder: str, out: str, checkpoint: str, pattern: str = "*.parquet",
                    max_records_per_file: int = MAX_RECORDS_PER_FILE, max_bytes_per_file: int = MAX_BYTES_PER_FILE,
                    max_files_per_trigger: int | None = None) -> None:
    """Land tweets unchanged as JSON lines, in one folder per UTC day of arrival and files within both limits."""
    write = landing_batch_writer(out, f"{checkpoint}/landing", utc_date(F.col("ingest_ts")), max_bytes_per_file, max_records_per_file)
    run_to_end(tweet_stream(spark, folder, pattern, max_files_per_trigger).writeStream.foreachBatch(write), checkpoint)


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """The landed tweets with the day of their folder."""
    schema = T.StructType([*TWEET_SCHEMA.fields, T.StructField("day", T.DateType()), T.StructField("file", T.IntegerType())])
    return spark.read.schema(schema).json(out).select("day", *LANDED_COLUMNS)


def land_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed by arrival day and return the landed rows as read back."""
    root = work_path(spark, "land-by-day")
    run_land_by_day(spark, data_dir, f"{root}/landed", f"{root}/checkpoint", "tweet_feed.parquet")
    return read_landed(spark, f"{root}/landed")


def landed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed by arrival day and list the landed files with their records and bytes."""
    root = work_path(spark, "landed-files")
    run_land_by_day(spark, data_dir, f"{root}/landed", f"{root}/checkpoint", "tweet_feed.parquet")
    return list_landed_files(spark, f"{root}/landed")


# ---------------------------------------------------------------- incremental mentions

SINK_COLUMNS = ["sink", "country", "lang", *MENTION_FLAGS]


def mention_batch_writer(root: str):
    """``foreachBatch`` function writing a batch's geo and all rows and its counters.

    Each batch goes to folders keyed by its id and overwrites them, so a
    retried batch replaces its own rows instead of adding them again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_tweets(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            geo = flagged.where("in_geo").select(F.lit("geo").alias("sink"), "country", "lang", *MENTION_FLAGS)
            every = flagged.where("in_all").select(F.lit("all").alias("sink"),
                                                   F.lit(None).cast("string").alias("country"),
                                                   "lang", *MENTION_FLAGS)
            write_batch(geo, f"{root}/geo", batch_id)
            write_batch(every, f"{root}/all", batch_id)
            counts = flagged.agg(F.count(F.lit(1)).alias("n_tweets"), F.count_if("in_geo").alias("n_geo"),
                                 F.count_if("in_all").alias("n_all"))
            write_batch(counts.withColumn("batch", F.lit(batch_id)), f"{root}/log", batch_id, "json")
        finally:
            flagged.unpersist()
    return write


def run_stream_mentions(spark: SparkSession, folder: str, root: str, checkpoint: str,
                        pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                        archive_dir: str | None = None) -> None:
    """Turn newly landed tweets into geo and all-mention rows (sinks ``geo`` and ``all``
    under ``root``) with per-batch counters in ``root/log``.

    Input is left in place; passing ``archive_dir`` asks for processed files
    to be moved there after their batch commits.
    """
    stream = tweet_stream(spark, folder, pattern, max_files_per_trigger, archive_dir)
    run_to_end(stream.writeStream.foreachBatch(mention_batch_writer(root)), checkpoint)


def read_mention_sinks(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([T.StructField("sink", T.StringType()), T.StructField("country", T.StringType()),
                           T.StructField("lang", T.StringType())]
                          + [T.StructField(f, T.IntegerType()) for f in MENTION_FLAGS])
    geo = read_batches(spark, f"{root}/geo", schema)
    every = read_batches(spark, f"{root}/all", schema)
    return geo.unionByName(every).select(*SINK_COLUMNS)


def stream_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental mention job over the feed and return both sinks together."""
    root = work_path(spark, "stream-mentions")
    run_stream_mentions(spark, data_dir, f"{root}/sinks", f"{root}/checkpoint", "tweet_feed.parquet")
    return read_mention_sinks(spark, f"{root}/sinks")


# ---------------------------------------------------------------- running country totals

def run_country_mentions(spark: SparkSession, folder: str, out: str, checkpoint: str,
                         pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Keep per-country keyword totals current as tweets arrive.

    A streaming aggregation holds one state row per country code (a bounded
    set); after every batch the complete totals table is written to a folder
    keyed by the batch id, the newest of which is the current table.
    """
    geo = flag_tweets(tweet_stream(spark, folder, pattern, max_files_per_trigger)).where("in_geo") \
        .select("country", *MENTION_FLAGS)
    totals = mentions_by_country(geo)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.coalesce(1), out, batch_id)

    run_to_end(totals.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def read_country_totals(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField("country", T.StringType())]
                          + [T.StructField(f, T.LongType()) for f in MENTION_FLAGS])
    return read_latest(spark, out, schema)


def country_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into running per-country totals and return the final table."""
    root = work_path(spark, "country-mentions")
    run_country_mentions(spark, data_dir, f"{root}/totals", f"{root}/checkpoint", "tweet_feed.parquet")
    return read_country_totals(spark, f"{root}/totals")


# ---------------------------------------------------------------- expected results as SQL (DuckDB)
# Once every row is processed, each stream's result equals a batch statement.


_TERMS = ", ".join(f"'{t}'" for t in TRACKED_TERMS)
TRACK_KEYWORDS_SQL = f"""
SELECT id, lang, text, timezone('UTC', ingest_ts) AS ingest_ts FROM tweet_feed
WHERE text IS NOT NULL
  AND list_has_any(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^a-z0-9+#]+'),
      [{_TERMS}])"""
LAND_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS day, id, created_at, timestamp_ms, lang, text FROM tweet_feed"""
STREAM_MENTIONS_SQL = f"""
SELECT 'geo' AS sink, * FROM ({GEO_MENTIONS_SQL})
UNION ALL
SELECT 'all' AS sink, CAST(NULL AS VARCHAR) AS country, * FROM ({ALL_MENTIONS_SQL})"""
COUNTRY_MENTIONS_SQL = MENTIONS_BY_COUNTRY_SQL
