"""Streaming jobs over the repository-event archive: routing and the activity table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from techtrends.plans.repositories import (LANGUAGE_ACTIVITY_SQL, ROUTE_REPO_EVENTS_SQL, classify_events,
                                           commit_rows, lang_rows, language_activity, language_pairs,
                                           recovered_rows, repair_langs, routed_text)
from techtrends.schemas import ACTIVITY_SCHEMA, EVENT_LINE_SCHEMA, LANGS_SCHEMA
from techtrends.session import work_path
from techtrends.streaming.common import (file_stream, last_state, list_folders, read_batches, read_state, run_to_end,
                                         write_batch, write_state)

ID_MONTH_SCHEMA = "id bigint, month string"
PUSH_STATE_SCHEMA = "id bigint, size bigint, time date, month string"
VERSION_SCHEMA = "month string, replaces boolean, filled boolean, v bigint"
ROUTE_SCHEMA = T.StructType([T.StructField("archive", T.StringType()),
                             T.StructField("line_no", T.LongType()),
                             T.StructField("route", T.StringType())])


def event_line_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Event lines (archive, line_no, value) as their files land in ``folder``."""
    return file_stream(spark, folder, EVENT_LINE_SCHEMA, pattern, max_files_per_trigger=max_files_per_trigger)


# ---------------------------------------------------------------- routing

def route_batch_writer(root: str):
    """``foreachBatch`` function: route a batch once, then append languages, commits and
    quarantined lines (``root/routed/batch_id=<n>/route=...``) and the per-line routes
    (``root/routes/batch_id=<n>``). A retried batch overwrites its own folders."""
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_events(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (routed_text(classified).write.mode("overwrite").partitionBy("route")
             .text(f"{root}/routed/batch_id={batch_id}"))
            write_batch(classified.select("archive", "line_no", "route"), f"{root}/routes", batch_id)
        finally:
            classified.unpersist()
    return write


def run_route_events(spark: SparkSession, folder: str, root: str, checkpoint: str,
                     pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    stream = event_line_stream(spark, folder, pattern, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(route_batch_writer(root)), checkpoint)


def read_routes(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/routes", ROUTE_SCHEMA).drop("batch_id")


def route_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive lines through routing and return every line's route."""
    root = work_path(spark, "stream-route")
    run_route_events(spark, data_dir, f"{root}/out", f"{root}/checkpoint", "repo_event_lines.parquet")
    return read_routes(spark, f"{root}/out")


# ---------------------------------------------------------------- activity table

def _month(time) -> F.Column:
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none"))


def activity_batch_writer(root: str, most_parts: int = 100, fan: int = 10):
    """``foreachBatch`` function keeping the activity table equal to a full rebuild.

    State, kept in levels so that a batch reads few folders however many came before:

    * ``state/pushes``: distinct push keys (id, time, size), partitioned by month;
    * ``state/id_months``: which months each repository has pushes in;
    * ``state/langs`` and ``state/recovered``: routable and recovered language rows;
    * ``state/versions``: which months each batch wrote.

    A batch adds only the rows that the table lacks: its own pushes with their
    languages, and earlier pushes of repositories that gained a language. A
    month is written anew only when a language is withdrawn from a repository
    with pushes in it, or when it consists of ``most_parts`` parts. Rows go to
    ``activity/v=<batch id>``; the batch's versions, committed last, list its
    months and whether it adds to them or replaces them.
    """
    state = f"{root}/state"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        save = lambda rows, name, *by: write_state(rows, f"{state}/{name}", batch_id, by, fan)
        own = lambda name, schema: read_state(spark, f"{state}/{name}", schema, batch_id, batch_id + 1, fan)
        before = lambda name, schema: read_state(spark, f"{state}/{name}", schema, 0, batch_id, fan)
        upto = lambda name, schema: read_state(spark, f"{state}/{name}", schema, 0, batch_id + 1, fan)

        classified = classify_events(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            pushes = commit_rows(classified).distinct().withColumn("month", _month(F.col("time")))
            save(pushes, "pushes", "month")
            save(pushes.select("id", "month").distinct(), "id_months")
            save(lang_rows(classified).distinct(), "langs")
            save(recovered_rows(classified).distinct(), "recovered")
            new_months = {r["month"] for r in pushes.select("month").distinct().collect()}
        finally:
            classified.unpersist()

        named = own("langs", LANGS_SCHEMA).select("id").union(own("recovered", LANGS_SCHEMA).select("id")).distinct()

        def pairs(rows) -> DataFrame:
            """Languages of the repositories that this batch names, from the chosen state rows."""
            return language_pairs(repair_langs(*(rows(name, LANGS_SCHEMA).distinct().join(named, "id", "left_semi")
                                                 for name in ("langs", "recovered"))))

        known_pairs, all_pairs = pairs(before), pairs(upto)
        gained = all_pairs.exceptAll(known_pairs)
        id_months = upto("id_months", ID_MONTH_SCHEMA)

        def months_of(repositories: DataFrame) -> set[str]:
            found = id_months.join(repositories.select("id").distinct(), "id").select("month").distinct()
            return {r["month"] for r in found.collect()}

        parts = activity_parts(spark, root, batch_id, fan)
        late = months_of(gained)
        full = {m for m in new_months | late if len(parts.get(m, ())) >= most_parts}
        replaced = months_of(known_pairs.exceptAll(all_pairs)) | full
        added = (new_months | late) - replaced
        filled: set[str] = set()
        if replaced or added:
            repaired = repair_langs(*(upto(name, LANGS_SCHEMA).distinct() for name in ("langs", "recovered")))
            gained = gained.select("id", F.col("language").alias("repo_base_lang"),
                                   F.lit(None).cast("string").alias("repo_head_lang"))
            in_months = lambda rows, months: rows("pushes", PUSH_STATE_SCHEMA).where(F.col("month").isin(*months))
            fresh = language_activity(in_months(own, added), repaired)
            earlier = language_activity(in_months(upto, late - replaced), gained)
            known = read_parts(spark, root, {m: parts[m] for m in added if m in parts})
            anew = language_activity(in_months(upto, replaced), repaired)
            table = fresh.union(earlier).subtract(known).union(anew)
            (table.withColumn("month", _month(F.col("time"))).write.mode("overwrite").partitionBy("month")
             .parquet(f"{root}/activity/v={batch_id}"))
            filled = {name[6:] for name in list_folders(spark, f"{root}/activity/v={batch_id}", "month=")}
        versions = spark.createDataFrame([(m, m in replaced, m in filled, batch_id) for m in sorted(replaced | added)],
                                         VERSION_SCHEMA)
        save(versions.coalesce(1), "versions")
    return write


def run_language_activity(spark: SparkSession, folder: str, root: str, checkpoint: str,
                          pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    stream = event_line_stream(spark, folder, pattern, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(activity_batch_writer(root)), checkpoint)


def activity_parts(spark: SparkSession, root: str, before: int | None = None, fan: int = 10) -> dict[str, list[int]]:
    """The versions that make up each month: the last that replaced it and those that added to it since.

    With ``before``, only versions of earlier batches count. There is one small
    row per version and month.
    """
    stop = last_state(spark, f"{root}/state/versions") + 1 if before is None else before
    parts: dict[str, list[int]] = {}
    for r in read_state(spark, f"{root}/state/versions", VERSION_SCHEMA, 0, stop, fan).orderBy("v").collect():
        versions = parts.setdefault(r["month"], [])
        if r["replaces"]:
            versions.clear()
        if r["filled"]:
            versions.append(r["v"])
    return parts


def read_parts(spark: SparkSession, root: str, parts: dict[str, list[int]]) -> DataFrame:
    """Activity rows of the given versions of each month."""
    paths = [f"{root}/activity/v={v}/month={m}" for m, versions in sorted(parts.items()) for v in versions]
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], ACTIVITY_SCHEMA)


def read_activity(spark: SparkSession, root: str) -> DataFrame:
    """The current activity table."""
    return read_parts(spark, root, activity_parts(spark, root))


def language_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive lines into the activity table and return its current state."""
    root = work_path(spark, "stream-activity")
    run_language_activity(spark, data_dir, f"{root}/out", f"{root}/checkpoint", "repo_event_lines.parquet")
    return read_activity(spark, f"{root}/out")


# ---------------------------------------------------------------- expected results as SQL (DuckDB)
# Once every line is processed, the streams equal the batch statements.


STREAM_ROUTE_SQL = ROUTE_REPO_EVENTS_SQL
STREAM_ACTIVITY_SQL = LANGUAGE_ACTIVITY_SQL
