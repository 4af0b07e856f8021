"""Land a feed in text files that are bounded by bytes and by records, one folder per day of arrival.

Which rows share a file follows from running sums of their sizes. Those are
taken within the parts of a batch, where they cut the rows into pieces that
keep to both limits; whole pieces then fill the day's files in order. The
last file of a day goes on filling up in later batches.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from techtrends.streaming.common import exists, list_folders

MAX_BYTES_PER_FILE = 100_000
MAX_RECORDS_PER_FILE = 10_000
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def cut_into_pieces(lines: DataFrame, max_bytes: int, max_records: int) -> DataFrame:
    """``lines`` (day, part, place, line) with their ``bytes`` and the ``piece`` of their day that they belong to.

    A piece keeps to both limits, or is a single line that is larger by itself.
    """
    size = F.octet_length("line") + 1
    order = Window.partitionBy("day", "part").orderBy("place")
    rows = lines.withColumn("bytes", size.cast("long")).select(
        "*", F.sum("bytes").over(order).alias("upto"), F.row_number().over(order).alias("number"))
    bounds = ((F.col("upto") - F.col("bytes")) / max_bytes, (F.col("upto") - 1) / max_bytes, (F.col("number") - 1) / max_records)
    return rows.select("day", "line", "bytes", F.array(F.col("part"), *map(F.floor, bounds)).alias("piece"))


def _fill_files(max_bytes: int, max_records: int):
    def fill(pieces: pa.Table) -> pa.Table:
        """Pieces go into the day's open file while they fit, then into the next."""
        files, number, records, size = [], pieces.column("first_file")[0].as_py(), 0, 0
        order = sorted(range(pieces.num_rows), key=pieces.column("piece").to_pylist().__getitem__)
        pieces = pieces.take(order)
        for n, more in zip(pieces.column("records").to_pylist(), pieces.column("bytes").to_pylist()):
            if records and (records + n > max_records or size + more > max_bytes):
                number, records, size = number + 1, 0, 0
            records, size = records + n, size + more
            files.append(number)
        return pieces.select(["day", "piece"]).append_column("file", pa.array(files, pa.int32()))
    return fill


def _last_files(spark: SparkSession, out: str, days: list[dt.date | None]) -> dict[dt.date | None, int]:
    """The number of each day's last landed file; days without any are left out."""
    numbers = {day: [int(f.split("=")[1]) for f in list_folders(spark, f"{out}/day={day or NO_DAY}", "file=")] for day in days}
    return {day: max(found) for day, found in numbers.items() if found}


def landing_batch_writer(out: str, work: str, day: Column, max_bytes: int = MAX_BYTES_PER_FILE,
                         max_records: int = MAX_RECORDS_PER_FILE):
    """``foreachBatch`` function that lands every row, as one JSON line, at ``out/day=<yyyy-MM-dd>/file=<n>``.

    A batch is first written to ``work``: its lines, together with those of
    the days' last files, and then the file of every piece. Only after that are the files
    themselves written, each replacing the last file it continues. A batch
    that is retried after that point repeats just this last step, so nothing is lost or landed
    twice. What this run put into ``work`` is removed once the next batch begins.
    """
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines_at, files_at = (f"{work}/{name}/batch_id={batch_id}" for name in ("lines", "files"))
        while made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.pop())
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        if not exists(spark, f"{files_at}/_SUCCESS"):
            place = F.monotonically_increasing_id()
            lines = batch.select(day.alias("day"), F.shiftright(place, 33).alias("part"), place.alias("place"),
                                 F.to_json(F.struct(*batch.columns), {"ignoreNullFields": "false"}).alias("line"))
            lines.write.mode("overwrite").parquet(f"{lines_at}/new")
            lines = spark.read.schema(lines.schema).parquet(f"{lines_at}/new")
            last = _last_files(spark, out, [r.day for r in lines.select("day").distinct().collect()])
            begun = lines.limit(0)
            if last:
                begun = _read_lines(spark, out, *(f"{out}/day={d or NO_DAY}/file={n}" for d, n in last.items())).select(
                    "day", F.lit(-1).cast("long").alias("part"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
            begun.write.mode("overwrite").parquet(f"{lines_at}/begun")
            pieces = cut_into_pieces(spark.read.schema(lines.schema).parquet(f"{lines_at}/new", f"{lines_at}/begun"), max_bytes, max_records)
            first = spark.createDataFrame([(d, n) for d, n in last.items()], "first_day date, first_file int")
            sums = (pieces.groupBy("day", "piece").agg(F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("bytes"))
                    .join(first, F.col("day").eqNullSafe(F.col("first_day")), "left")
                    .withColumn("first_file", F.coalesce("first_file", F.lit(1))).drop("first_day"))
            (sums.groupBy("day").applyInArrow(_fill_files(max_bytes, max_records), "day date, piece array<long>, file int")
             .write.mode("overwrite").parquet(files_at))
            made.extend((lines_at, files_at))
        lines = spark.read.schema("day date, part long, place long, line string").parquet(f"{lines_at}/new", f"{lines_at}/begun")
        files = spark.read.schema("day date, piece array<long>, file int").parquet(files_at).toDF("of_day", "of_piece", "file")
        landed = cut_into_pieces(lines, max_bytes, max_records).join(
            files, F.col("day").eqNullSafe(F.col("of_day")) & (F.col("piece") == F.col("of_piece")))
        (landed.select("line", "day", "file").repartition("day", "file").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "file").text(out))
    return write


def _read_lines(spark: SparkSession, out: str, *paths: str) -> DataFrame:
    return spark.read.schema("value string, day date, file int").options(basePath=out, lineSep="\n").text(list(paths) or out)


def list_landed_files(spark: SparkSession, out: str) -> DataFrame:
    """(day, file_no, n_records, n_bytes) of every landed file."""
    return _read_lines(spark, out).groupBy("day", F.col("file").alias("file_no")).agg(
        F.count(F.lit(1)).alias("n_records"), F.max("_metadata.file_size").alias("n_bytes"))
