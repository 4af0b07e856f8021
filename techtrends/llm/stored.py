"""Intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from techtrends.session import work_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows below the shared folder and read them back.

    Later steps then start from files that every executor can read. The
    shuffle files that led to them are freed at once, so a job of many steps
    needs disk for its largest step, not for all of them.
    """
    spark = rows.sparkSession
    path, before = work_path(spark, purpose), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)
