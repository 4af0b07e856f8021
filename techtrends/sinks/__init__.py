"""Writers for batches, single-part exports and routed outputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from techtrends.functions.breaks import coded_breaks
from techtrends.schemas import CSV_OPTIONS
from techtrends.session import work_path


def batch_folder_name(rows: int, run_ts: dt.datetime) -> str:
    """``tweets-<rows>-<yyyy-MM-dd__HH-mm-ss>.csv``, the name of one mention batch."""
    return f"tweets-{rows}-{run_ts.strftime('%Y-%m-%d__%H-%M-%S')}.csv"


def csv_writer(df: DataFrame, header: bool = False) -> DataFrameWriter:
    """A writer of CSV that keeps all text unchanged and every record on one line."""
    return coded_breaks(df).write.options(header=str(header).lower(), **CSV_OPTIONS)


def write_csv_batch(df: DataFrame, root: str, rows: int, run_ts: dt.datetime) -> str:
    """Overwrite a headerless CSV batch folder named by its row count and run time."""
    path = f"{root.rstrip('/')}/{batch_folder_name(rows, run_ts)}"
    csv_writer(df).mode("overwrite").csv(path)
    return path


def write_csv_single(df: DataFrame, path: str) -> str:
    """Export a small aggregate as one CSV part with a header."""
    csv_writer(df.coalesce(1), header=True).mode("overwrite").csv(path)
    return path


def write_json(df: DataFrame, path: str, single: bool = False, mode: str = "errorifexists",
               keep_nulls: bool = False) -> str:
    """JSON lines; ``single`` writes one part (for small results only)."""
    out = df.coalesce(1) if single else df
    out.write.mode(mode).option("ignoreNullFields", str(not keep_nulls).lower()).json(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Snappy-compressed Parquet."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)
    return path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Rows written once to the shared folder and read back, for jobs that read them several times."""
    path = write_parquet(df, work_path(df.sparkSession, purpose))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_log(spark: SparkSession, path: str, record: dict) -> None:
    """Append one run record (counters and run time) to a JSON-lines run log."""
    spark.createDataFrame([record]).coalesce(1).write.mode("append").json(path)
