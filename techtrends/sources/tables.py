"""The raw tables as landed: one Parquet dataset per source below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from techtrends.schemas import EVENT_LINE_SCHEMA, TWEET_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one landed table; a declared schema narrows the scan to its columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deal a parse-heavy scan over as many partitions as ``spark.techtrends.scanPartitions`` says.

    Large tables have more splits than a cluster has cores and need no such
    setting: without it the scan stays as it is. Set it where a landed file is
    one row group, which a single task would read and parse. Rows are dealt by
    ``keys``, so a retried task sees the same rows.
    """
    partitions = df.sparkSession.conf.get("spark.techtrends.scanPartitions", None)
    return df.repartition(int(partitions), *keys) if partitions else df


def tweet_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed tweet feed, read with the declared tweet schema."""
    return read_table(spark, data_dir, "tweet_feed", TWEET_SCHEMA)


def repo_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw repository-event lines: archive file name, line position, raw JSON."""
    return spread(read_table(spark, data_dir, "repo_event_lines", EVENT_LINE_SCHEMA), ["archive", "line_no"])


def dump_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lines of an XML dump (``qa_posts``, ``qa_tags``, ``qa_post_tags``)."""
    return spread(read_table(spark, data_dir, name).select("line_no", "value"), ["line_no"])
