"""Reports over the daily activity table (time, repo_base_lang, size).

All of them aggregate an already-small table; rankings cut to k rows with a
distributed top-k before numbering, period comparisons are one grouped
aggregation with a conditional sum per period instead of a chain of joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from techtrends.operators.filters import filter_period, filter_threshold
from techtrends.operators.ranking import edge_rows, top_k_ranked
from techtrends.operators.reshape import pivot_sum
from techtrends.operators.stats import describe_numeric
from techtrends.plans.repositories import EVENTS_CTE as _EV, activity
from techtrends.schemas import LANGUAGE_WATCH_LIST
from techtrends.session import work_path
from techtrends.sinks import staged, write_csv_single
from techtrends.sources.files import scan_csv_header


YEARS = (2015, 2016, 2017)


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# ---------------------------------------------------------------- operators

def monthly_language_totals(act: DataFrame, label: str = "end") -> DataFrame:
    """Sum of size per calendar month and language; months labelled by their last
    (``end``) or first (``start``) day."""
    month = F.last_day("time") if label == "end" else F.trunc("time", "month")
    return (act.groupBy(month.alias("month"), "repo_base_lang")
            .agg(F.sum("size").cast("bigint").alias("size")))


def language_history(act: DataFrame, watch=LANGUAGE_WATCH_LIST) -> DataFrame:
    """Month by language matrix for a watch list; empty cells are 0."""
    monthly = monthly_language_totals(act, label="start")
    wide = pivot_sum(monthly, "month", "repo_base_lang", "size", watch)
    return wide.select("month", *[name for _, name in watch])


def language_share_by_month(act: DataFrame, watch=LANGUAGE_WATCH_LIST) -> DataFrame:
    """Each watched language's share of all push activity of the month; ten rows per month with activity."""
    sums = [F.sum(F.when(F.col("repo_base_lang") == language, F.col("size")).otherwise(0)) for language, _ in watch]
    rows = F.array(*(F.struct(F.lit(w[0]).alias("repo_base_lang"), s.cast("bigint").alias("size")) for w, s in zip(watch, sums)))
    months = act.groupBy(F.trunc("time", "month").alias("month")).agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total"), rows.alias("rows"))
    return (months.select("month", "total", F.explode("rows").alias("r"))
            .select("month", "r.repo_base_lang", "r.size", "total", F.try_divide(100 * F.col("r.size"), "total").alias("share_pct")))


def language_totals(act: DataFrame, start="2016-01-01", end="2017-01-01") -> DataFrame:
    """Total size per language over [start, end], both inclusive; no end means unbounded."""
    period = filter_period(act, "time", _day(start), _day(end) if end is not None else None)
    return period.groupBy("repo_base_lang").agg(F.sum("size").cast("bigint").alias("size"))


def top_languages(act: DataFrame, start="2017-01-01", end=None, k: int = 20) -> DataFrame:
    """The k languages with most activity in a period, ranked."""
    totals = language_totals(act, start, end)
    return top_k_ranked(totals, [F.col("size").desc(), F.col("repo_base_lang").asc_nulls_last()], k)


def activity_edge_rows(act: DataFrame, n: int = 5) -> DataFrame:
    """First and last n rows of the activity table ordered by time, language, size."""
    asc = [F.col("time").asc_nulls_first(), F.col("repo_base_lang").asc_nulls_first(),
           F.col("size").asc_nulls_first()]
    desc = [F.col("time").desc_nulls_last(), F.col("repo_base_lang").desc_nulls_last(),
            F.col("size").desc_nulls_last()]
    return edge_rows(act.select("time", "repo_base_lang", "size"), asc, desc, n)


def compare_periods(act: DataFrame, years=YEARS, cumulative: bool = True) -> DataFrame:
    """Per-language totals side by side, one column ``y<year>`` per year.

    ``cumulative`` (the default) sums everything on or after 1 January of the
    year; otherwise only that calendar year. A column is null when the
    language has no row in its range.
    """
    first = dt.date(min(years), 1, 1)
    cols = []
    for y in years:
        lo = dt.date(y, 1, 1)
        in_range = F.col("time") >= F.lit(lo)
        if not cumulative:
            in_range = in_range & (F.col("time") <= F.lit(dt.date(y, 12, 31)))
        cols.append(F.sum(F.when(in_range, F.col("size"))).cast("bigint").alias(f"y{y}"))
    base = act.where(F.col("time") >= F.lit(first))
    if not cumulative:
        base = base.where(F.col("time") <= F.lit(dt.date(max(years), 12, 31)))
    return base.groupBy("repo_base_lang").agg(*cols)


def period_delta(act: DataFrame, a: int = 2015, b: int = 2017, language: str | None = None) -> DataFrame:
    """Cumulative totals since years a and b per language, and their differences;
    ``language`` limits the result to one language."""
    if language is not None:
        act = act.where(F.col("repo_base_lang") == F.lit(language))
    total_a = F.sum(F.when(F.col("time") >= F.lit(dt.date(a, 1, 1)), F.col("size"))).cast("bigint")
    total_b = F.sum(F.when(F.col("time") >= F.lit(dt.date(b, 1, 1)), F.col("size"))).cast("bigint")
    base = act.where(F.col("time") >= F.lit(dt.date(min(a, b), 1, 1)))
    totals = base.groupBy("repo_base_lang").agg(total_a.alias("total_a"), total_b.alias("total_b"))
    return totals.select("repo_base_lang", "total_a", "total_b",
                         (F.col("total_a") - F.col("total_b")).alias("a_minus_b"),
                         (F.col("total_b") - F.col("total_a")).alias("b_minus_a"))


def rank_comparison(comparison: DataFrame, by: str = "y2017", k: int | None = 20) -> DataFrame:
    """The comparison sorted by one period, descending with nulls last; top k or all."""
    return top_k_ranked(comparison, [F.col(by).desc_nulls_last(), F.col("repo_base_lang").asc_nulls_last()], k)


def languages_above_threshold(comparison: DataFrame, column: str = "y2017",
                              minimum: int = 90000) -> DataFrame:
    """Rows whose ``column`` is strictly above ``minimum``."""
    return filter_threshold(comparison, column, minimum)


# ---------------------------------------------------------------- jobs

def monthly_language_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly push activity per language, months labelled by their last day."""
    return monthly_language_totals(activity(spark, data_dir), "end")


def language_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-language matrix for the ten watched technologies."""
    return language_history(activity(spark, data_dir))


def language_share_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ten watched languages in each month's push activity."""
    return language_share_by_month(activity(spark, data_dir))


def language_totals_job(spark: SparkSession, data_dir: str, start="2016-01-01",
                        end="2017-01-01") -> DataFrame:
    """Total activity per language from 2016-01-01 to 2017-01-01, both inclusive."""
    return language_totals(activity(spark, data_dir), start, end)


def top_languages_job(spark: SparkSession, data_dir: str, start="2017-01-01", end=None,
                      k: int = 20) -> DataFrame:
    """The twenty most active languages since 2017-01-01."""
    return top_languages(activity(spark, data_dir), start, end, k)


def activity_edge_rows_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First and last five rows of the activity table."""
    return activity_edge_rows(activity(spark, data_dir), n)


def describe_push_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics of the activity sizes."""
    return describe_numeric(staged(activity(spark, data_dir), "activity"), "size", exact=True)


def describe_push_sizes_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the activity sizes with sketch-based quartiles."""
    return describe_numeric(activity(spark, data_dir), "size", exact=False)


def compare_periods_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cumulative per-language totals since 2015, 2016 and 2017, exported as one CSV
    file with a header and read back."""
    out = out or work_path(spark, "compare-periods")
    write_csv_single(compare_periods(activity(spark, data_dir)), out)
    schema = T.StructType([T.StructField("repo_base_lang", T.StringType())]
                          + [T.StructField(f"y{y}", T.LongType()) for y in YEARS])
    return scan_csv_header(spark, out, schema=schema)


def compare_calendar_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-language totals of each calendar year 2015, 2016 and 2017."""
    return compare_periods(activity(spark, data_dir), cumulative=False)


def period_delta_job(spark: SparkSession, data_dir: str, a: int = 2015, b: int = 2017) -> DataFrame:
    """Differences of cumulative per-language totals since 2015 and since 2017."""
    return period_delta(activity(spark, data_dir), a, b)


def rank_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cumulative comparison ranked by activity since 2017, top twenty."""
    return rank_comparison(compare_periods(activity(spark, data_dir)))


def languages_above_threshold_job(spark: SparkSession, data_dir: str, minimum: int = 90000) -> DataFrame:
    """Languages whose activity since 2017 is above the threshold."""
    return languages_above_threshold(compare_periods(activity(spark, data_dir)), minimum=minimum)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)


_WATCH = ", ".join(f"CAST(coalesce(sum(size) FILTER (WHERE repo_base_lang = '{lang}'), 0) AS BIGINT) AS {name}"
                   for lang, name in LANGUAGE_WATCH_LIST)
_WATCH_NAMES = ", ".join(f"'{lang}'" for lang, _ in LANGUAGE_WATCH_LIST)

MONTHLY_LANGUAGE_TOTALS_SQL = f"""WITH {_EV}
SELECT last_day(time) AS month, repo_base_lang, CAST(sum(size) AS BIGINT) AS size FROM activity GROUP BY 1, 2"""
LANGUAGE_HISTORY_SQL = f"""WITH {_EV}
SELECT CAST(date_trunc('month', time) AS DATE) AS month, {_WATCH}
FROM activity WHERE repo_base_lang IN ({_WATCH_NAMES}) GROUP BY 1"""
LANGUAGE_TOTALS_SQL = f"""WITH {_EV}
SELECT repo_base_lang, CAST(sum(size) AS BIGINT) AS size FROM activity
WHERE time BETWEEN DATE '2016-01-01' AND DATE '2017-01-01' GROUP BY 1"""
TOP_LANGUAGES_SQL = f"""WITH {_EV}
SELECT CAST(row_number() OVER (ORDER BY size DESC, repo_base_lang ASC NULLS LAST) AS INTEGER) AS rank,
       repo_base_lang, size
FROM (SELECT repo_base_lang, CAST(sum(size) AS BIGINT) AS size FROM activity
      WHERE time >= DATE '2017-01-01' GROUP BY 1)
ORDER BY rank LIMIT 20"""
ACTIVITY_EDGE_ROWS_SQL = f"""WITH {_EV},
o AS (SELECT time, repo_base_lang, size,
             row_number() OVER (ORDER BY time, repo_base_lang, size) AS a,
             row_number() OVER (ORDER BY time DESC, repo_base_lang DESC, size DESC) AS d
      FROM activity)
SELECT 'first' AS position, CAST(a AS INTEGER) AS rank, time, repo_base_lang, size FROM o WHERE a <= 5
UNION ALL
SELECT 'last' AS position, CAST(d AS INTEGER) AS rank, time, repo_base_lang, size FROM o WHERE d <= 5"""
DESCRIBE_PUSH_SIZES_SQL = f"""WITH {_EV}
SELECT CAST(count(size) AS BIGINT) AS n, avg(size) AS mean, stddev_samp(size) AS std,
       CAST(min(size) AS DOUBLE) AS min, quantile_cont(size, 0.25) AS q25, quantile_cont(size, 0.5) AS q50,
       quantile_cont(size, 0.75) AS q75, CAST(max(size) AS DOUBLE) AS max
FROM activity"""
COMPARE_PERIODS_SQL = f"""WITH {_EV}
SELECT repo_base_lang,
       CAST(sum(size) FILTER (WHERE time >= DATE '2015-01-01') AS BIGINT) AS y2015,
       CAST(sum(size) FILTER (WHERE time >= DATE '2016-01-01') AS BIGINT) AS y2016,
       CAST(sum(size) FILTER (WHERE time >= DATE '2017-01-01') AS BIGINT) AS y2017
FROM activity WHERE time >= DATE '2015-01-01' GROUP BY 1"""
COMPARE_CALENDAR_YEARS_SQL = f"""WITH {_EV}
SELECT repo_base_lang,
       CAST(sum(size) FILTER (WHERE year(time) = 2015) AS BIGINT) AS y2015,
       CAST(sum(size) FILTER (WHERE year(time) = 2016) AS BIGINT) AS y2016,
       CAST(sum(size) FILTER (WHERE year(time) = 2017) AS BIGINT) AS y2017
FROM activity WHERE year(time) BETWEEN 2015 AND 2017 GROUP BY 1"""
PERIOD_DELTA_SQL = f"""SELECT repo_base_lang, y2015 AS total_a, y2017 AS total_b,
       y2015 - y2017 AS a_minus_b, y2017 - y2015 AS b_minus_a
FROM ({COMPARE_PERIODS_SQL})"""
RANK_COMPARISON_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY y2017 DESC NULLS LAST, repo_base_lang ASC NULLS LAST) AS INTEGER) AS rank,
       repo_base_lang, y2015, y2016, y2017
FROM ({COMPARE_PERIODS_SQL}) ORDER BY rank LIMIT 20"""
LANGUAGES_ABOVE_THRESHOLD_SQL = f"SELECT * FROM ({COMPARE_PERIODS_SQL}) WHERE y2017 > 90000"
