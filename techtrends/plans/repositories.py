"""Repository events: which languages people push code in.

Raw event lines are parsed once into a VARIANT and routed: pull-request events
give (repository, base language, head language) rows, pushes give
(repository, commits, day) rows, lines missing what their route needs are
quarantined with a reason, and other types are discarded. Languages lost to
quarantine are recovered, the language table is repaired, and pushes are
joined to languages to form the daily activity table.

Repository activity is skewed (one repository may own a tenth of the
events). Joins on the repository id therefore either pre-aggregate the push
side first -- which collapses a hot repository to a few rows per day -- or use
:func:`techtrends.operators.joins.skew_join` where the fan-out is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from techtrends.functions.dates import iso_day, utc_date
from techtrends.functions.events import (BASE_LANG_PATH, FORK_LANG_PATH, HEAD_LANG_PATH,
                                         error_reason, event_type, has_path, integer_at,
                                         is_text_at, long_at, parse_object, route_of, text_at)
from techtrends.operators.joins import not_in, skew_join
from techtrends.operators.shaping import evaluate_once
from techtrends.schemas import ACTIVITY_SCHEMA, COMMITS_SCHEMA, LANGS_SCHEMA, LOOKUP_SCHEMA
from techtrends.session import work_path
from techtrends.sinks import write_csv_single, write_parquet
from techtrends.sources.files import scan_json
from techtrends.sources.tables import repo_event_lines

ROUTES = ("lang", "commit", "error")


# ---------------------------------------------------------------- routing

def classify_events(lines: DataFrame) -> DataFrame:
    """Parse every non-empty line once and keep the fields all event jobs need.

    One narrow row per line: ``archive, line_no, route, reason, type, id,
    size, created_at, repo_base_lang, repo_head_lang, fork_lang``,
    ``is_object`` (the line is one JSON object), ``base_is_text`` (the base
    language path holds a string) and ``value`` -- the raw line, kept only for
    quarantined lines so that the raw text is not carried further than needed.
    Each line is parsed once; its route and reason follow from the fields
    read, not from further lookups in the line. Filters on the extract (by route, type,
    ...) run on the extracted values (see :func:`evaluate_once`).
    """
    v = F.col("v")
    parsed = lines.where(F.length("value") > 0).select(
        "archive", "line_no", "value", parse_object(F.col("value")).alias("v"))
    fields = parsed.select(
        "archive", "line_no", "value",
        event_type(v).alias("type"),
        long_at(v, "$.repo.id").alias("id"),
        integer_at(v, "$.payload.size").alias("size"),
        text_at(v, "$.created_at").alias("created_at"),
        text_at(v, BASE_LANG_PATH).alias("repo_base_lang"),
        text_at(v, HEAD_LANG_PATH).alias("repo_head_lang"),
        text_at(v, FORK_LANG_PATH).alias("fork_lang"),
        v.isNotNull().alias("is_object"),
        is_text_at(v, BASE_LANG_PATH).alias("base_is_text"),
        (has_path(v, BASE_LANG_PATH) & has_path(v, HEAD_LANG_PATH)).alias("has_langs"))
    reason = error_reason(*[F.col(c) for c in ("is_object", "type", "id", "has_langs", "size", "created_at")])
    return evaluate_once(fields.select("*", reason.alias("reason")).select(
        "archive", "line_no",
        route_of(F.col("type"), F.col("reason")).alias("route"), "reason",
        "type", "id", "size", "created_at", "repo_base_lang", "repo_head_lang", "fork_lang",
        "is_object", "base_is_text",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")))


def stage_events(spark: SparkSession, events: DataFrame, path: str | None = None) -> DataFrame:
    """Write the narrow event extract as Parquet in the shared folder and read it back.

    Jobs that use the extract more than once read this table instead of
    parsing the raw lines again; the written table also cuts the lineage, so
    a lost executor costs a re-read, not a re-parse of the archive. It is
    partitioned by route, and every job selects routes, so a read of the
    language or quarantine rows opens only those folders.
    """
    path = path or work_path(spark, "event-fields")
    columns = events.columns
    events.write.partitionBy("route").parquet(path)
    return spark.read.option("basePath", path).parquet(path).select(*columns)


def lang_rows(events: DataFrame) -> DataFrame:
    """(id, repo_base_lang, repo_head_lang) of every routable pull-request line."""
    return events.where(F.col("route") == "lang").select("id", "repo_base_lang", "repo_head_lang")


def commit_rows(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, size, time) of every routable push line, and columns to ``keep``; time is the written day."""
    return events.where(F.col("route") == "commit").select(
        "id", "size", iso_day(F.col("created_at")).alias("time"), *keep)


def quarantine_rows(events: DataFrame) -> DataFrame:
    """Quarantined lines, unchanged, with the first reason that applies."""
    return events.where(F.col("route") == "error").select("archive", "line_no", "value", "reason")


def recovered_rows(events: DataFrame) -> DataFrame:
    """Base languages salvaged from quarantined lines of the extract (see :func:`recover_langs`)."""
    return (events.where((F.col("route") == "error") & F.col("is_object") & F.col("base_is_text"))
            .select("id", "repo_base_lang", F.lit(None).cast("string").alias("repo_head_lang")))


def routed_text(events: DataFrame) -> DataFrame:
    """One output line per kept event: ``route`` and its ``line``.

    Language and commit rows become JSON objects (null languages written as
    explicit nulls); quarantined lines are kept byte for byte.
    """
    lang_json = F.to_json(F.struct("id", "repo_base_lang", "repo_head_lang"), {"ignoreNullFields": "false"})
    commit_json = F.to_json(F.struct("id", "size", iso_day(F.col("created_at")).alias("time")))
    line = (F.when(F.col("route") == "lang", lang_json)
            .when(F.col("route") == "commit", commit_json)
            .otherwise(F.col("value")))
    return events.where(F.col("route").isin(*ROUTES)).select("route", line.alias("line"))


def write_routed(events: DataFrame, root: str) -> dict[str, str]:
    """Append languages, commits and quarantined lines under ``root`` in one pass.

    The three outputs are the folders ``route=lang``, ``route=commit`` and
    ``route=error`` of a single partitioned write, so the input is read once.
    """
    routed_text(events).write.mode("append").partitionBy("route").text(root)
    return {r: f"{root.rstrip('/')}/route={r}" for r in ROUTES}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def read_routed_langs(spark: SparkSession, path: str) -> DataFrame:
    """Stored language rows; empty when the run routed no pull requests."""
    if not _exists(spark, path):
        return spark.createDataFrame([], LANGS_SCHEMA)
    return scan_json(spark, path, LANGS_SCHEMA)


def read_routed_commits(spark: SparkSession, path: str) -> DataFrame:
    """Stored commit rows; empty when the run routed no pushes."""
    if not _exists(spark, path):
        return spark.createDataFrame([], COMMITS_SCHEMA)
    return scan_json(spark, path, COMMITS_SCHEMA)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Stored quarantined lines as ``value``; empty when nothing was quarantined."""
    if not _exists(spark, path):
        return spark.createDataFrame([], "value string")
    return spark.read.option("lineSep", "\n").text(path)


# ---------------------------------------------------------------- repair

def recover_langs(error_lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Salvage base languages from quarantined lines.

    Lines that are not one JSON object are ignored. A line is recovered when
    its base-language path holds a string, whatever its head repository holds;
    the head language of a recovered row is always null.
    """
    v = parse_object(F.col(value_col))
    parsed = error_lines.select(v.alias("v"))
    return (parsed.where(F.col("v").isNotNull() & is_text_at(F.col("v"), BASE_LANG_PATH))
            .select(long_at(F.col("v"), "$.repo.id").alias("id"),
                    text_at(F.col("v"), BASE_LANG_PATH).alias("repo_base_lang"),
                    F.lit(None).cast("string").alias("repo_head_lang")))


def unseen_repos(recovered: DataFrame, langs: DataFrame) -> DataFrame:
    """Recovered rows whose id is NOT IN the known language ids (three-valued logic)."""
    return not_in(recovered, langs, "id")


def repair_langs(langs: DataFrame, recovered: DataFrame) -> DataFrame:
    """Language rows plus recovered rows of repositories the language rows never name.

    Duplicates are kept on both sides; recovered rows with a null id add nothing.
    """
    known = langs.select(F.col("id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    added = (recovered.where(F.col("id").isNotNull())
             .join(known, F.col("id") == F.col("_known"), "left_anti"))
    cols = ["id", "repo_base_lang", "repo_head_lang"]
    return langs.select(*cols).unionByName(added.select(*cols))


# ---------------------------------------------------------------- activity

def language_pairs(langs: DataFrame) -> DataFrame:
    """Distinct (id, language): the base language, else the head language; rows with neither drop."""
    language = F.coalesce(F.col("repo_base_lang"), F.col("repo_head_lang"))
    return langs.select("id", language.alias("language")).where(F.col("language").isNotNull()).distinct()


def language_activity(commits: DataFrame, langs: DataFrame, mode: str = "distinct") -> DataFrame:
    """Daily activity per repository language: ``time, repo_base_lang, size``.

    Every push is joined to every (id, language) pair of its repository.
    ``distinct`` keeps one row per distinct (time, language, size), as the
    activity table has always been built; ``sum`` totals the commits per
    (time, language). Both modes reduce the push side before the join
    (distinct rows, or per-day sums), so a hot repository reaches the join
    as a few rows per day instead of all its pushes.
    """
    pairs = language_pairs(langs)
    if mode == "distinct":
        pushes = commits.select("id", "time", "size").distinct()
        joined = pushes.join(pairs, "id")
        return joined.select("time", F.col("language").alias("repo_base_lang"), "size").distinct()
    if mode == "sum":
        pushes = commits.groupBy("id", "time").agg(F.sum("size").alias("size"))
        joined = pushes.join(pairs, "id")
        return (joined.groupBy("time", F.col("language").alias("repo_base_lang"))
                .agg(F.sum("size").cast("bigint").alias("size")))
    raise ValueError(f"unknown mode {mode!r}; use 'distinct' or 'sum'")


def join_commit_langs(commits: DataFrame, langs: DataFrame) -> DataFrame:
    """Every push joined to every language row of its repository (many-to-many).

    The fan-out is the result, so nothing can be reduced first; hot
    repositories are salted across tasks instead. Where ``commits`` still
    names its lines (archive, line_no), equal pushes spread too.
    """
    line = [c for c in ("archive", "line_no") if c in commits.columns]
    joined = skew_join(commits.select("id", "time", "size", *line),
                       langs.select("id", "repo_base_lang", "repo_head_lang"), "id")
    return joined.select("time", "size", "repo_base_lang", "repo_head_lang")


# ---------------------------------------------------------------- lookup and push sizes

def repo_language_lookup(events: DataFrame) -> DataFrame:
    """Distinct (id, base, head, fork language) over JSON-object events of any type
    with at least one language."""
    any_lang = (F.col("repo_base_lang").isNotNull() | F.col("repo_head_lang").isNotNull()
                | F.col("fork_lang").isNotNull())
    return (events.where(F.col("is_object") & any_lang)
            .select("id", "repo_base_lang", "repo_head_lang", "fork_lang").distinct())


def push_events(events: DataFrame) -> DataFrame:
    """Pushes by exact, case-sensitive type: created_at text, id, size (integer or null)."""
    return events.where(F.col("is_object") & (F.col("type") == F.lit("PushEvent"))).select(
        "created_at", "id", "size")


def push_size_by_repo(events: DataFrame, lookup: DataFrame, grain: str = "timestamp") -> DataFrame:
    """Commits pushed per push time (or day), repository and language combination.

    Pushes are summed per (time, id) before the join. Lookup rows are
    distinct, so each joined row is already one output group and no second
    aggregation is needed.
    """
    pushes = push_events(events).where(F.col("id").isNotNull())
    day = utc_date(F.try_to_timestamp(F.col("created_at")))
    if grain == "timestamp":
        per_push = pushes.groupBy("created_at", "id").agg(F.sum("size").alias("size"))
        per_push = per_push.select(day.alias("date"), "id", "size")
    elif grain == "day":
        per_push = pushes.groupBy(day.alias("date"), "id").agg(F.sum("size").alias("size"))
    else:
        raise ValueError(f"unknown grain {grain!r}; use 'timestamp' or 'day'")
    joined = skew_join(per_push, lookup, "id")
    return joined.select("date", "id", "repo_base_lang", "repo_head_lang", "fork_lang",
                         F.col("size").cast("bigint").alias("size"))


def _percent(numerator, denominator):
    """100 a / b rounded half away from zero to two places, exactly; null when b is 0."""
    scaled = F.floor((F.lit(20000) * numerator + denominator) / (F.lit(2) * denominator))
    return F.when(denominator > 0, scaled / F.lit(100.0)).cast("double")


def language_coverage(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row: events, pushes, lookup rows and push-lookup pairs, with percentages.

    The number of pairs is computed from per-repository counts on both sides,
    so the fan-out is counted without being produced.
    """
    counts = events.where("is_object").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("type") == F.lit("PushEvent")).alias("n_pushes"))
    pushes_per_id = push_events(events).where(F.col("id").isNotNull()).groupBy("id") \
        .agg(F.count(F.lit(1)).alias("_p"))
    lookup_per_id = lookup.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_l"))
    n_joined = pushes_per_id.join(lookup_per_id, "id").select(
        F.coalesce(F.sum(F.col("_p") * F.col("_l")), F.lit(0)).cast("bigint")).scalar()
    n_lookup = lookup.select(F.count(F.lit(1))).scalar()
    row = counts.select("n_events", "n_pushes", n_lookup.alias("n_lookup"), n_joined.alias("n_joined"))
    return row.select(
        F.col("n_events").cast("bigint"), F.col("n_pushes").cast("bigint"),
        F.col("n_lookup").cast("bigint"), F.col("n_joined").cast("bigint"),
        _percent(F.col("n_pushes"), F.col("n_events")).alias("pct_pushes"),
        _percent(F.col("n_joined"), F.col("n_pushes")).alias("pct_joined_pushes"),
        _percent(F.col("n_joined"), F.col("n_events")).alias("pct_joined_events"))


def event_type_counts(classified: DataFrame) -> DataFrame:
    """Lines per event type (as written, null when absent) and route, to watch how much
    of the archive is discarded or quarantined."""
    return (classified.groupBy("type", "route")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_lines")))


# ---------------------------------------------------------------- jobs

def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrow event extract of the raw lines, computed on the fly (single use)."""
    return classify_events(repo_event_lines(spark, data_dir))


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrow event extract written once to the shared folder (for jobs that reuse it)."""
    return stage_events(spark, classified_lines(spark, data_dir))


def route_repo_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Route every non-empty line, appending languages, commits and quarantined lines
    under ``out``; returns (archive, line_no, route) per line."""
    events = staged_lines(spark, data_dir)
    write_routed(events, out or work_path(spark, "routed-events"))
    return events.select("archive", "line_no", "route")


def event_type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty lines per event type and route."""
    return event_type_counts(classified_lines(spark, data_dir))


def repo_langs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, base language, head language) of every routable pull-request line."""
    return lang_rows(classified_lines(spark, data_dir))


def push_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, size, time) of every routable push line."""
    return commit_rows(classified_lines(spark, data_dir))


def quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines set aside as malformed or incomplete, with the reason."""
    return quarantine_rows(classified_lines(spark, data_dir))


def recovered_langs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base languages salvaged from quarantined lines."""
    return recovered_rows(classified_lines(spark, data_dir))


def unseen_repos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovered rows whose repository is NOT IN the routable language ids."""
    events = staged_lines(spark, data_dir)
    return unseen_repos(recovered_rows(events), lang_rows(events))


def repair_langs_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Route and store the events, repair the stored language table from the stored
    quarantine file (its malformed lines ignored) and write it as JSON lines."""
    root = out or work_path(spark, "repair-langs")
    paths = write_routed(classified_lines(spark, data_dir), f"{root}/routed")
    langs = read_routed_langs(spark, paths["lang"])
    errors = read_quarantine(spark, paths["error"])
    repaired = repair_langs(langs, recover_langs(errors))
    repaired.write.option("ignoreNullFields", "false").json(f"{root}/langs_repaired")
    return scan_json(spark, f"{root}/langs_repaired", LANGS_SCHEMA)


def activity(spark: SparkSession, data_dir: str, mode: str = "distinct") -> DataFrame:
    """The daily activity table from the raw lines, parsing each line once."""
    events = staged_lines(spark, data_dir)
    langs = repair_langs(lang_rows(events), recovered_rows(events))
    return language_activity(commit_rows(events), langs, mode)


def language_activity_job(spark: SparkSession, data_dir: str, out: str | None = None,
                          mode: str = "distinct") -> DataFrame:
    """End-to-end: route, quarantine and repair, build the activity table, store it as
    Snappy Parquet and (distinct mode) export it as one JSON part and one CSV part."""
    root = out or work_path(spark, f"activity-{mode}")
    paths = write_routed(classified_lines(spark, data_dir), f"{root}/routed")
    langs = repair_langs(read_routed_langs(spark, paths["lang"]),
                         recover_langs(read_quarantine(spark, paths["error"])))
    table = language_activity(read_routed_commits(spark, paths["commit"]), langs, mode)
    write_parquet(table, f"{root}/activity_parquet")
    stored = spark.read.schema(ACTIVITY_SCHEMA).parquet(f"{root}/activity_parquet")
    if mode == "distinct":
        stored.coalesce(1).write.json(f"{root}/activity_json")
        write_csv_single(stored, f"{root}/activity_csv")
    return stored


def language_activity_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end: real commit totals per day and language, stored as Snappy Parquet."""
    return language_activity_job(spark, data_dir, mode="sum")


def join_commit_langs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every push joined to every language row of its repository."""
    events = staged_lines(spark, data_dir)
    return join_commit_langs(commit_rows(events, keep=("archive", "line_no")), lang_rows(events))


def lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return repo_language_lookup(classified_lines(spark, data_dir))


def repo_language_lookup_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Distinct (id, base, head, fork language), written as JSON lines and read back."""
    out = out or work_path(spark, "repo-lookup")
    lookup(spark, data_dir).write.option("ignoreNullFields", "false").json(out)
    return scan_json(spark, out, LOOKUP_SCHEMA)


def push_size_by_repo_job(spark: SparkSession, data_dir: str, grain: str = "timestamp") -> DataFrame:
    """Commits pushed per push time, repository and language combination."""
    events = staged_lines(spark, data_dir)
    return push_size_by_repo(events, repo_language_lookup(events), grain)


def push_size_by_repo_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits pushed per day, repository and language combination."""
    return push_size_by_repo_job(spark, data_dir, grain="day")


def language_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pushes find a language in the lookup."""
    events = staged_lines(spark, data_dir)
    return language_coverage(events, repo_language_lookup(events))


def language_migrations(events: DataFrame) -> DataFrame:
    """Repositories per pair of first and latest known language, by the time written in their events."""
    at = F.col("created_at")
    timed = at.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z") & F.try_to_timestamp(at).isNotNull()
    seen = F.struct("created_at", "repo_base_lang")
    repos = (events.where(F.col("is_object") & F.col("base_is_text") & F.col("id").isNotNull() & timed)
             .groupBy("id").agg(F.min(seen).alias("first"), F.max(seen).alias("last")))
    return (repos.groupBy(F.col("first.repo_base_lang").alias("first_lang"), F.col("last.repo_base_lang").alias("last_lang"))
            .agg(F.count(F.lit(1)).alias("repos")))


def language_migrations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which languages repositories move between."""
    return language_migrations(classified_lines(spark, data_dir))


# ---------------------------------------------------------------- push sizes kept run by run

PUSH_SIZE_RUN_SCHEMA = ("date date, id bigint, repo_base_lang string, repo_head_lang string, fork_lang string, "
                        "size bigint, run date")


def append_push_size_runs(events: DataFrame, store: str) -> None:
    """Add the push sizes of each archive month in ``events`` to the JSON dataset ``store``.

    A month is a run: its pushes only meet languages seen in its own archive
    files. A run's rows lie in a folder of their own, which a repeated run
    replaces as a whole, so its rows are there once; other runs stay as they are.
    """
    run = F.try_to_date(F.concat(F.substring("archive", 1, 7), F.lit("-01")), "yyyy-MM-dd")
    known = F.when(F.col("id").isNotNull() & run.isNotNull(), F.struct(run.alias("run"), F.col("id").alias("id")))
    by_run = events.withColumn("id", known).where(F.col("id").isNotNull())
    sizes = push_size_by_repo(by_run, repo_language_lookup(by_run))
    rows = sizes.select("date", "id.id", "repo_base_lang", "repo_head_lang", "fork_lang", "size", "id.run")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").json(store)


def append_push_size_runs_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The growing push-size dataset after one run for every archive month."""
    store = store or work_path(spark, "push-size-runs")
    append_push_size_runs(staged_lines(spark, data_dir), store)
    return (spark.read.schema(PUSH_SIZE_RUN_SCHEMA).json(store)
            .select("run", "date", "id", "repo_base_lang", "repo_head_lang", "fork_lang", "size"))


# ---------------------------------------------------------------- lookup merged run by run

def _committed_parts(spark: SparkSession, store: str) -> list[int]:
    """Numbers of the committed parts ``<store>/part=<n>`` (those with a success marker)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(store)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(int(st.getPath().getName()[5:]) for st in fs.listStatus(root)
                  if st.getPath().getName().startswith("part=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))


def merge_lookup_runs(spark: SparkSession, lines: DataFrame, store: str, run_column: str = "run") -> dict:
    """Merge the lookup rows of one or more runs into the stored lookup at ``store``.

    ``lines`` holds raw event lines and a ``run_column`` naming the run each
    belongs to (for example the UTC day of its archive file). The stored
    lookup is JSON lines in committed parts ``<store>/part=<n>``; a merge
    appends one part holding only the distinct rows the store does not have
    yet (a null-safe anti join on all four columns), so rows are stored once
    and runs may come in any order, overlap or repeat. A ledger
    ``<store>/_runs`` records which runs were merged into which part. A part
    left half-written by a failed merge has no success marker; the next merge replaces it.
    """
    parts = _committed_parts(spark, store)
    fresh = repo_language_lookup(classify_events(lines))
    if parts:
        stored = read_merged_lookup(spark, store)
        cols = ["id", "repo_base_lang", "repo_head_lang", "fork_lang"]
        cond = [fresh[c].eqNullSafe(stored[c]) for c in cols]
        fresh = fresh.join(stored, cond, "left_anti")
    nxt = parts[-1] + 1 if parts else 0
    fresh.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{store}/part={nxt}")
    runs = lines.select(F.col(run_column).cast("string").alias("run")).distinct()
    runs.withColumn("part", F.lit(nxt)).write.mode("append").json(f"{store}/_runs")
    return {"part": nxt}


def read_merged_lookup(spark: SparkSession, store: str) -> DataFrame:
    """The stored lookup maintained by :func:`merge_lookup_runs`: all committed parts."""
    paths = [f"{store}/part={n}" for n in _committed_parts(spark, store)]
    if not paths:
        return spark.createDataFrame([], LOOKUP_SCHEMA)
    return spark.read.schema(LOOKUP_SCHEMA).json(paths)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)
# Independent statements of the routing and activity rules over the raw lines.

_J = "CASE WHEN regexp_matches(value, '^\\s*\\{') AND json_valid(value) THEN CAST(value AS JSON) END"
_BASE = "'$.payload.pull_request.base.repo.language'"
_HEAD = "'$.payload.pull_request.head.repo.language'"

EVENTS_CTE = f"""
parsed AS (
  SELECT archive, line_no, value, {_J} AS j FROM repo_event_lines WHERE value <> ''
),
fields AS (
  SELECT *, j->>'$.type' AS type, lower(j->>'$.type') AS kind,
         TRY_CAST(j->>'$.repo.id' AS BIGINT) AS rid,
         CASE WHEN regexp_matches(j->>'$.payload.size', '^-?[0-9]+$')
              THEN TRY_CAST(j->>'$.payload.size' AS BIGINT) END AS rsize,
         j->>'$.created_at' AS created,
         json_extract(j, {_BASE}) IS NOT NULL AND json_extract(j, {_HEAD}) IS NOT NULL AS has_langs
  FROM parsed
),
classified AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'bad_json'
         WHEN type IS NULL THEN 'no_type'
         WHEN kind IN ('pullrequestevent', 'pullrequestreviewcommentevent')
              AND NOT (rid IS NOT NULL AND has_langs) THEN 'missing_field'
         WHEN kind = 'pushevent' AND NOT (rid IS NOT NULL AND rsize IS NOT NULL AND created IS NOT NULL)
              THEN 'missing_field' END AS reason
  FROM fields
),
routed AS (
  SELECT *, CASE WHEN reason IS NOT NULL THEN 'error'
                 WHEN kind IN ('pullrequestevent', 'pullrequestreviewcommentevent') THEN 'lang'
                 WHEN kind = 'pushevent' THEN 'commit' ELSE 'discard' END AS route
  FROM classified
),
langs AS (
  SELECT rid AS id, j->>{_BASE} AS repo_base_lang, j->>{_HEAD} AS repo_head_lang FROM routed WHERE route = 'lang'
),
commits AS (
  SELECT rid AS id, rsize AS size,
         CASE WHEN regexp_matches(substr(created, 1, 10), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
              THEN TRY_CAST(substr(created, 1, 10) AS DATE) END AS time
  FROM routed WHERE route = 'commit'
),
recovered AS (
  SELECT TRY_CAST(j->>'$.repo.id' AS BIGINT) AS id, j->>{_BASE} AS repo_base_lang,
         CAST(NULL AS VARCHAR) AS repo_head_lang
  FROM routed WHERE route = 'error' AND j IS NOT NULL AND json_type(j, {_BASE}) = 'VARCHAR'
),
repaired AS (
  SELECT id, repo_base_lang, repo_head_lang FROM langs
  UNION ALL
  SELECT id, repo_base_lang, repo_head_lang FROM recovered
  WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM langs WHERE id IS NOT NULL)
),
pairs AS (
  SELECT DISTINCT id, coalesce(repo_base_lang, repo_head_lang) AS language FROM repaired
  WHERE coalesce(repo_base_lang, repo_head_lang) IS NOT NULL
),
activity AS (
  SELECT DISTINCT c.time, p.language AS repo_base_lang, c.size FROM commits c JOIN pairs p ON c.id = p.id
),
activity_sum AS (
  SELECT c.time, p.language AS repo_base_lang, CAST(sum(c.size) AS BIGINT) AS size
  FROM commits c JOIN pairs p ON c.id = p.id GROUP BY 1, 2
),
objects AS (
  SELECT j FROM parsed WHERE j IS NOT NULL
),
lookup AS (
  SELECT DISTINCT TRY_CAST(j->>'$.repo.id' AS BIGINT) AS id, j->>{_BASE} AS repo_base_lang,
         j->>{_HEAD} AS repo_head_lang, j->>'$.payload.forkee.language' AS fork_lang
  FROM objects
  WHERE j->>{_BASE} IS NOT NULL OR j->>{_HEAD} IS NOT NULL OR j->>'$.payload.forkee.language' IS NOT NULL
),
pushes AS (
  SELECT j->>'$.created_at' AS created_at, TRY_CAST(j->>'$.repo.id' AS BIGINT) AS id,
         CASE WHEN regexp_matches(j->>'$.payload.size', '^-?[0-9]+$')
              THEN TRY_CAST(j->>'$.payload.size' AS BIGINT) END AS size
  FROM objects WHERE j->>'$.type' = 'PushEvent'
)"""

ROUTE_REPO_EVENTS_SQL = f"WITH {EVENTS_CTE} SELECT archive, line_no, route FROM routed"
REPO_LANGS_SQL = f"WITH {EVENTS_CTE} SELECT id, repo_base_lang, repo_head_lang FROM langs"
PUSH_COMMITS_SQL = f"WITH {EVENTS_CTE} SELECT id, size, time FROM commits"
QUARANTINED_EVENTS_SQL = f"WITH {EVENTS_CTE} SELECT archive, line_no, value, reason FROM routed WHERE route = 'error'"
RECOVERED_LANGS_SQL = f"WITH {EVENTS_CTE} SELECT id, repo_base_lang, repo_head_lang FROM recovered"
UNSEEN_REPOS_SQL = f"""WITH {EVENTS_CTE}
SELECT id, repo_base_lang, repo_head_lang FROM recovered WHERE id NOT IN (SELECT id FROM langs)"""
REPAIR_LANGS_SQL = f"WITH {EVENTS_CTE} SELECT id, repo_base_lang, repo_head_lang FROM repaired"
LANGUAGE_ACTIVITY_SQL = f"WITH {EVENTS_CTE} SELECT time, repo_base_lang, size FROM activity"
LANGUAGE_ACTIVITY_SUM_SQL = f"WITH {EVENTS_CTE} SELECT time, repo_base_lang, size FROM activity_sum"
JOIN_COMMIT_LANGS_SQL = f"""WITH {EVENTS_CTE}
SELECT c.time, c.size, l.repo_base_lang, l.repo_head_lang FROM commits c JOIN langs l ON c.id = l.id"""
REPO_LANGUAGE_LOOKUP_SQL = f"WITH {EVENTS_CTE} SELECT id, repo_base_lang, repo_head_lang, fork_lang FROM lookup"
PUSH_SIZE_BY_REPO_SQL = f"""WITH {EVENTS_CTE}
SELECT CAST(TRY_CAST(p.created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS date, p.id,
       k.repo_base_lang, k.repo_head_lang, k.fork_lang, CAST(sum(p.size) AS BIGINT) AS size
FROM pushes p JOIN lookup k ON p.id = k.id
GROUP BY p.created_at, p.id, k.repo_base_lang, k.repo_head_lang, k.fork_lang"""
PUSH_SIZE_BY_REPO_DAY_SQL = f"""WITH {EVENTS_CTE}
SELECT CAST(TRY_CAST(p.created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS date, p.id,
       k.repo_base_lang, k.repo_head_lang, k.fork_lang, CAST(sum(p.size) AS BIGINT) AS size
FROM pushes p JOIN lookup k ON p.id = k.id
GROUP BY 1, p.id, k.repo_base_lang, k.repo_head_lang, k.fork_lang"""
LANGUAGE_COVERAGE_SQL = f"""WITH {EVENTS_CTE},
c AS (
  SELECT (SELECT count(*) FROM objects) AS n_events,
         (SELECT count(*) FROM pushes) AS n_pushes,
         (SELECT count(*) FROM lookup) AS n_lookup,
         (SELECT count(*) FROM pushes p JOIN lookup k ON p.id = k.id) AS n_joined
)
SELECT CAST(n_events AS BIGINT) AS n_events, CAST(n_pushes AS BIGINT) AS n_pushes,
       CAST(n_lookup AS BIGINT) AS n_lookup, CAST(n_joined AS BIGINT) AS n_joined,
       CASE WHEN n_events > 0 THEN round(100.0 * n_pushes / n_events, 2) END AS pct_pushes,
       CASE WHEN n_pushes > 0 THEN round(100.0 * n_joined / n_pushes, 2) END AS pct_joined_pushes,
       CASE WHEN n_events > 0 THEN round(100.0 * n_joined / n_events, 2) END AS pct_joined_events
FROM c"""


EVENT_TYPE_COUNTS_SQL = f"""WITH {EVENTS_CTE}
SELECT type, route, CAST(count(*) AS BIGINT) AS n_lines FROM routed GROUP BY 1, 2"""
