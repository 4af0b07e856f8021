"""Shared pieces of the streaming jobs: file sources, batch-keyed writes, latest versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, types as T


def file_stream(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet",
                fmt: str = "parquet", max_files_per_trigger: int | None = None,
                archive_dir: str | None = None) -> DataFrame:
    """Stream the files of ``folder`` matching ``pattern`` as they arrive.

    Where ``pattern`` is the name of a subfolder, as of a table in several
    files, all files in it are streamed. Input files stay where they are unless ``archive_dir`` is given: then
    Spark moves each file there once a batch that read it has committed.
    """
    table = f"{folder.rstrip('/')}/{pattern}"
    if is_folder(spark, table):
        folder, pattern = table, "*"
    reader = spark.readStream.schema(schema).format(fmt).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(folder)


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream with ``trigger(availableNow=True)`` and wait until all input present
    at start is processed; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``<path>/batch_id=<n>``, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")


def exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()


def list_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the subfolders of ``path`` that start with ``prefix`` (empty when absent)."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jvm_path)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def read_batches(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """All batch folders of ``path`` (each row tagged with its ``batch_id``)."""
    full = T.StructType([f for f in schema.fields if f.name != "batch_id"]
                        + [T.StructField("batch_id", T.LongType())])
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).format(fmt).option("basePath", path).load(path)


def read_latest(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """The newest batch folder of a table rewritten whole after every batch.

    Only that folder is read; older versions are found by listing, not scanned.
    """
    versions = [int(name.split("=", 1)[1]) for name in list_folders(spark, path, "batch_id=")]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(f"{path.rstrip('/')}/batch_id={max(versions)}")


# ---------------------------------------------------------------- state that grows batch by batch

def covering_folders(path: str, start: int, stop: int, fan: int = 10) -> list[str]:
    """The fewest folders of a state table that hold the batches from ``start`` to ``stop - 1``.

    The folder ``level=k/batch_id=n`` holds ``fan`` to the power k batches, n being the last.
    """
    folders = []
    while start < stop:
        level, span = 0, 1
        while start % (span * fan) == 0 and start + span * fan <= stop:
            level, span = level + 1, span * fan
        folders.append(f"{path}/level={level}/batch_id={start + span - 1}")
        start += span
    return folders


def read_state(spark: SparkSession, path: str, schema, start: int, stop: int, fan: int = 10) -> DataFrame:
    """Rows that the batches from ``start`` to ``stop - 1`` added to a state table."""
    # One by one, as partitioned folders can't be read together unless they share a table's root
    folders = [spark.read.schema(schema).parquet(f) for f in covering_folders(path, start, stop, fan)]
    return reduce(DataFrame.unionByName, folders) if folders else spark.createDataFrame([], schema)


def write_state(rows: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = (), fan: int = 10) -> None:
    """Add a batch's rows to a state table, a set of rows kept in levels.

    Whenever ``fan`` folders of a level are full, their rows are merged into one
    folder of the next, so a batch reads a number of folders that grows with
    the logarithm of its id. Merged folders stay, as a retried batch may read
    them. The batch's own folder is written last: once it is there, so are the
    merged ones. A retried batch replaces its folders.
    """
    span, level = fan, 1
    while (batch_id + 1) % span == 0:
        earlier = read_state(rows.sparkSession, path, rows.schema, batch_id + 1 - span, batch_id, fan)
        (earlier.unionByName(rows).distinct().write.mode("overwrite").partitionBy(*partition_by)
         .parquet(f"{path}/level={level}/batch_id={batch_id}"))
        span, level = span * fan, level + 1
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/level=0/batch_id={batch_id}")


def last_state(spark: SparkSession, path: str) -> int:
    """The id of the last batch that a state table has, -1 without any."""
    batches = [int(name.split("=")[1]) for name in list_folders(spark, f"{path}/level=0", "batch_id=")]
    return max((n for n in sorted(batches)[-2:] if exists(spark, f"{path}/level=0/batch_id={n}/_SUCCESS")), default=-1)
