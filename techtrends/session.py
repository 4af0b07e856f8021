"""Session construction and the shared working folder.

Jobs that must materialise an intermediate result (a CSV batch that is read
back, a routed output, a streaming checkpoint) write it below the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by every
executor, so a lost executor never takes a written intermediate with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "techtrends",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Session time zone is UTC (the raw data is UTC throughout), adaptive query
    execution is on so joins and shuffles are re-planned from runtime sizes
    and skewed partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh private
    folder is created and registered as the checkpoint folder. On a cluster an
    absent setting is an error: a machine-local folder would not be visible
    to the executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="techtrends-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the shared folder for one job's outputs."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
