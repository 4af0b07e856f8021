"""Hourly archive files of repository events, ``yyyy-MM-dd-H.json.gz``.

Each file holds the events of one hour as gzip-compressed JSON lines. Gzip is
not splittable, so parallelism comes from the number of files; Spark packs
small files into shared tasks on read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

# yyyy-MM-dd-H with the hour written with or without a leading zero.
ARCHIVE_NAME = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$"


def archive_hour(file_name) -> F.Column:
    """Start of the hour an archive covers, as a UTC instant; null for other names."""
    day = F.regexp_extract(file_name, ARCHIVE_NAME, 1)
    hour = F.regexp_extract(file_name, ARCHIVE_NAME, 2)
    return F.when(F.length(day) > 0,
                  F.try_to_timestamp(F.concat(day, F.lit("T"), F.lpad(hour, 2, "0"), F.lit(":00:00Z"))))


def scan_hourly_archive(spark: SparkSession, root: str, start: str = "2015-01-01",
                        end: str = "2017-12-31") -> DataFrame:
    """Lines of the hourly archive files of the days ``start`` to ``end``, inclusive.

    Returns ``hour`` (taken from the file name) and ``value`` (the line,
    unchanged) for every non-empty line. The day test is a filter on the
    file-name metadata column, which Spark applies while listing files, so
    archive files outside the range are never opened; absent hours are
    simply not found, never an error.
    """
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if last < first:
        return spark.createDataFrame([], "hour timestamp, value string")
    lines = (spark.read.option("pathGlobFilter", "*.json.gz").option("lineSep", "\n")
             .text(f"{root.rstrip('/')}/")
             .select(F.col("_metadata.file_name").alias("file_name"), "value"))
    day = F.regexp_extract("file_name", ARCHIVE_NAME, 1)
    return (lines
            .where((day >= F.lit(first.isoformat())) & (day <= F.lit(last.isoformat())))
            .where(F.length("value") > 0)
            .select(archive_hour(F.col("file_name")).alias("hour"), "value"))
