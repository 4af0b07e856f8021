"""Q&A dump: which technologies are asked about, month by month.

Flow: the posts, tags and post-tag link dumps (one XML element per line) are
parsed line by line, joined into one row per post and tag, aggregated per tag
and month for posts with a positive score, saved as the headerless tag-month
CSV, and ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from techtrends.functions.dates import utc_date, utc_timestamp
from techtrends.functions.xml import COMPLETE_ELEMENT, integer_text
from techtrends.operators.ranking import drop_first_period, top_k_ranked
from techtrends.operators.reshape import column_totals, pivot_unique, yearly_totals
from techtrends.schemas import (POST_ATTRIBUTES, POST_TAG_ATTRIBUTES, TAG_ATTRIBUTES,
                                TAG_MONTH_SCHEMA, TAG_WATCH_LIST)
from techtrends.session import work_path
from techtrends.sinks import csv_writer, write_json
from techtrends.sources.files import scan_csv_schema, scan_json
from techtrends.sources.tables import dump_lines
from techtrends.sources.xml_dump import xml_rows


TAG_SERIES = [name for _, name in TAG_WATCH_LIST]


# ---------------------------------------------------------------- operators

def parse_posts(lines: DataFrame, attributes: list[str] = POST_ATTRIBUTES) -> DataFrame:
    """Posts dump lines to one row per complete element with an ``Id``; all strings."""
    return xml_rows(lines, attributes)


def parse_tags(lines: DataFrame) -> DataFrame:
    """Tags dump lines to rows of unescaped string attributes."""
    return xml_rows(lines, TAG_ATTRIBUTES)


def parse_post_tag_links(lines: DataFrame) -> DataFrame:
    """Link dump lines to (post_id, tag_id) pairs; lines without two integers are skipped."""
    rows = xml_rows(lines, POST_TAG_ATTRIBUTES, require=None)
    pairs = rows.select(integer_text(F.col("PostId")).alias("post_id"),
                        integer_text(F.col("TagsId")).alias("tag_id"))
    return pairs.where(F.col("post_id").isNotNull() & F.col("tag_id").isNotNull())


def join_post_tags(posts: DataFrame, links: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per (post, link, tag) match: post_id, creation_date, score, answer_count, tag.

    Repeated posts or links multiply; posts without links and links to
    unknown tags drop. The tag table is small and is broadcast by the
    planner when its runtime size allows.
    """
    p = posts.select(integer_text(F.col("Id")).alias("post_id"),
                     F.col("CreationDate").alias("_created"),
                     integer_text(F.col("Score"), "int").alias("score"),
                     integer_text(F.col("AnswerCount"), "int").alias("answer_count")) \
        .where(F.col("post_id").isNotNull())
    t = tags.select(integer_text(F.col("Id")).alias("tag_id"), F.col("TagName").alias("tag")) \
        .where(F.col("tag_id").isNotNull())
    joined = p.join(links, "post_id").join(t, "tag_id")
    return joined.select("post_id", utc_timestamp(F.col("_created")).alias("creation_date"),
                         "score", "answer_count", "tag")


def utc_month(ts) -> F.Column:
    """``yyyy-MM`` of an instant in UTC, whatever the session time zone."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def monthly_tag_stats(tagged: DataFrame) -> DataFrame:
    """Per tag and month (``fecha``, yyyy-MM in UTC): count, score sum and answer sum of
    rows with a positive score."""
    kept = tagged.where(F.col("score") > 0)
    return (kept.groupBy(F.col("tag"), utc_month(F.col("creation_date")).alias("fecha"))
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("score").cast("bigint").alias("score"),
                 F.sum("answer_count").cast("bigint").alias("answers")))


def monthly_tag_stats_from_tags(posts: DataFrame) -> DataFrame:
    """Monthly tag statistics from each post's own ``Tags`` attribute (``<a><b>``).

    A name listed twice in one post counts once; repeated dump lines count again.
    """
    p = posts.select(integer_text(F.col("Id")).alias("post_id"),
                     integer_text(F.col("Score")).alias("score"),
                     integer_text(F.col("AnswerCount")).alias("answer_count"),
                     F.col("CreationDate"), F.col("Tags"))
    p = p.where(F.col("post_id").isNotNull() & F.col("Tags").isNotNull() & (F.col("score") > 0))
    names = F.array_distinct(F.regexp_extract_all(F.col("Tags"), F.lit(r"<([^<>]*)>"), F.lit(1)))
    fecha = utc_month(utc_timestamp(F.col("CreationDate")))
    exploded = p.select(F.explode(names).alias("tag"), fecha.alias("fecha"), "score", "answer_count")
    return (exploded.groupBy("tag", "fecha")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("score").cast("bigint").alias("score"),
                 F.sum("answer_count").cast("bigint").alias("answers")))


def top_tags(tag_month: DataFrame, since: str = "2016-02", k: int = 10) -> DataFrame:
    """The k tags with most posts from month ``since`` on (text comparison), ranked."""
    totals = (tag_month.where(F.col("fecha") >= F.lit(since))
              .groupBy("tag")
              .agg(F.sum("count").cast("bigint").alias("count"),
                   F.sum("score").cast("bigint").alias("score")))
    return top_k_ranked(totals, [F.col("count").desc(), F.col("tag").asc_nulls_last()], k)


def tag_history(tag_month: DataFrame, watch=TAG_WATCH_LIST) -> DataFrame:
    """Month by tag matrix of post counts for a watch list, without the first month.

    A cell is null when the tag has no row that month; the earliest month with
    any watched tag is dropped as incomplete.
    """
    monthly = tag_month.select(F.to_date(F.col("fecha"), "yyyy-MM").alias("month"), "tag", "count")
    wide = pivot_unique(monthly, "month", "tag", "count", watch)
    return drop_first_period(wide, "month").select("month", *[name for _, name in watch])


def tag_growth(history: DataFrame, watch=TAG_WATCH_LIST) -> DataFrame:
    """Growth of each tag over the calendar month before, from the month by tag matrix.

    One row per month and tag with a count. Without a count in the month just
    before, the growth is null: gaps are neither bridged nor read as zero.
    """
    pairs = F.array(*(F.struct(F.lit(tag).alias("tag"), F.col(name).alias("count")) for tag, name in watch))
    counts = history.select("month", F.explode(pairs).alias("c")).select("c.tag", "month", "c.count").where("count is not null")
    own = Window.partitionBy("tag").orderBy("month")
    adjacent = F.lag("month").over(own) == F.add_months("month", -1)
    growth = F.col("count") - F.col("previous_count")
    return (counts.withColumn("previous_count", F.when(adjacent, F.lag("count").over(own)))
            .select("tag", "month", "count", "previous_count", growth.alias("growth"),
                    F.try_divide(100 * growth, "previous_count").alias("growth_pct")))


def yearly_tag_totals(history: DataFrame) -> DataFrame:
    """Yearly sums of each series of the tag matrix; empty years are 0."""
    return yearly_totals(history, "month", TAG_SERIES)


def tag_totals(history: DataFrame) -> DataFrame:
    """Grand total of each series of the tag matrix, ten rows."""
    return column_totals(history, TAG_SERIES)


# ---------------------------------------------------------------- jobs

def _string_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def posts(spark: SparkSession, data_dir: str, attributes: list[str] = POST_ATTRIBUTES) -> DataFrame:
    return parse_posts(dump_lines(spark, data_dir, "qa_posts"), attributes)


def tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_tags(dump_lines(spark, data_dir, "qa_tags"))


def post_tag_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link dump as integer (post_id, tag_id) pairs."""
    return parse_post_tag_links(dump_lines(spark, data_dir, "qa_post_tags"))


def posts_xml_to_json(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Convert the posts dump to JSON lines of unescaped string attributes; returns them read back."""
    out = out or work_path(spark, "posts-json")
    write_json(posts(spark, data_dir), out)
    return scan_json(spark, out, _string_schema(POST_ATTRIBUTES))


def tags_xml_to_json(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Convert the tags dump to JSON lines of unescaped string attributes; returns them read back."""
    out = out or work_path(spark, "tags-json")
    write_json(tags(spark, data_dir), out)
    return scan_json(spark, out, _string_schema(TAG_ATTRIBUTES))


def tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post and tag through the link dump."""
    narrow = posts(spark, data_dir, ["Id", "CreationDate", "Score", "AnswerCount"])
    return join_post_tags(narrow, post_tag_links(spark, data_dir), tags(spark, data_dir))


def tag_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tag statistics computed from the three dumps (not yet saved)."""
    narrow = posts(spark, data_dir, ["Id", "CreationDate", "Score", "AnswerCount"])
    return monthly_tag_stats(join_post_tags(narrow, post_tag_links(spark, data_dir),
                                            tags(spark, data_dir)))


def save_tag_month_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> str:
    """Write the monthly tag statistics as the headerless tag-month CSV; returns its path."""
    out = out or work_path(spark, "tag-month-csv")
    csv_writer(tag_month_stats(spark, data_dir)).mode("overwrite").csv(out)
    return out


def read_tag_month_csv(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv_schema(spark, path, TAG_MONTH_SCHEMA)


def monthly_tag_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly questions, score and answers per tag, saved as headerless CSV and read back."""
    return read_tag_month_csv(spark, save_tag_month_csv(spark, data_dir))


def monthly_tag_stats_from_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tag statistics from each post's own Tags attribute."""
    narrow = posts(spark, data_dir, ["Id", "CreationDate", "Score", "AnswerCount", "Tags"])
    return monthly_tag_stats_from_tags(narrow)


def top_tags_job(spark: SparkSession, data_dir: str, since: str = "2016-02", k: int = 10) -> DataFrame:
    """The ten most asked-about technologies since a month, via the saved tag-month CSV."""
    return top_tags(read_tag_month_csv(spark, save_tag_month_csv(spark, data_dir)), since, k)


def saved_tag_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag-month table as saved by the statistics job and read back.

    The matrix reports read the saved (small) table rather than the lazy
    plan: they scan it more than once (to find the first month, the year
    range), and a saved table is read again instead of re-parsing the dumps.
    """
    return read_tag_month_csv(spark, save_tag_month_csv(spark, data_dir))


def tag_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-tag matrix of monthly question counts for ten technologies."""
    return tag_history(saved_tag_month(spark, data_dir))


def tag_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth of ten watched tags."""
    return tag_growth(tag_history(saved_tag_month(spark, data_dir)))


def yearly_tag_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals of each tag series of the monthly tag matrix."""
    return yearly_tag_totals(tag_history(saved_tag_month(spark, data_dir)))


def tag_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total of each tag series of the monthly tag matrix."""
    return tag_totals(tag_history(saved_tag_month(spark, data_dir)))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)
# Independent statements of what the jobs return, over the raw dump tables.

_COMPLETE = "regexp_matches(value, '" + COMPLETE_ELEMENT.replace("'", "''") + "')"
_INTEGER = "'^[+-]?[0-9]+$'"


def _attr(name: str) -> str:
    raw = f"""regexp_extract(value, '\\s{name}="([^"]*)"', 1)"""
    unescaped = (f"replace(replace(replace(replace(replace({raw}, '&lt;', '<'), '&gt;', '>'), "
                 f"'&quot;', '\"'), '&#xA;', chr(10)), '&amp;', '&')")
    return f"""CASE WHEN regexp_matches(value, '\\s{name}="') THEN {unescaped} END"""


def _int(expr: str, to: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_matches({expr}, {_INTEGER}) THEN TRY_CAST({expr} AS {to}) END"


TAG_MONTH_CTE = f"""
posts AS (
  SELECT {_int('id_s')} AS post_id, created_s, {_int('score_s', 'INTEGER')} AS score,
         {_int('answers_s', 'INTEGER')} AS answer_count
  FROM (SELECT {_attr('Id')} AS id_s, {_attr('CreationDate')} AS created_s,
               {_attr('Score')} AS score_s, {_attr('AnswerCount')} AS answers_s
        FROM qa_posts WHERE {_COMPLETE})
  WHERE id_s IS NOT NULL AND regexp_matches(id_s, {_INTEGER})
),
links AS (
  SELECT {_int('p')} AS post_id, {_int('t')} AS tag_id
  FROM (SELECT {_attr('PostId')} AS p, {_attr('TagsId')} AS t FROM qa_post_tags WHERE {_COMPLETE})
  WHERE regexp_matches(p, {_INTEGER}) AND regexp_matches(t, {_INTEGER})
),
tag_names AS (
  SELECT {_int('i')} AS tag_id, name AS tag
  FROM (SELECT {_attr('Id')} AS i, {_attr('TagName')} AS name FROM qa_tags WHERE {_COMPLETE})
  WHERE i IS NOT NULL AND regexp_matches(i, {_INTEGER})
),
tagged AS (
  SELECT p.post_id, p.created_s, p.score, p.answer_count, t.tag
  FROM posts p JOIN links l ON p.post_id = l.post_id JOIN tag_names t ON l.tag_id = t.tag_id
),
tag_month AS (
  SELECT tag,
         CASE WHEN regexp_matches(created_s, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?$')
              THEN substr(created_s, 1, 7) END AS fecha,
         CAST(count(*) AS BIGINT) AS count, CAST(sum(score) AS BIGINT) AS score,
         CAST(sum(answer_count) AS BIGINT) AS answers
  FROM tagged WHERE score > 0 GROUP BY 1, 2
)"""

POST_TAG_LINKS_SQL = f"WITH {TAG_MONTH_CTE} SELECT post_id, tag_id FROM links"

TAGGED_POSTS_SQL = f"""WITH {TAG_MONTH_CTE}
SELECT post_id,
       CASE WHEN regexp_matches(created_s, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?$')
            THEN TRY_CAST(created_s AS TIMESTAMP) END AS creation_date,
       score, answer_count, tag
FROM tagged"""

MONTHLY_TAG_STATS_SQL = f"WITH {TAG_MONTH_CTE} SELECT tag, fecha, count, score, answers FROM tag_month"

TOP_TAGS_SQL = f"""WITH {TAG_MONTH_CTE}
SELECT CAST(row_number() OVER (ORDER BY count DESC, tag ASC NULLS LAST) AS INTEGER) AS rank, tag, count, score
FROM (SELECT tag, CAST(sum(count) AS BIGINT) AS count, CAST(sum(score) AS BIGINT) AS score
      FROM tag_month WHERE fecha >= '2016-02' GROUP BY tag)
ORDER BY rank LIMIT 10"""

TAGS_XML_TO_JSON_SQL = (
    "SELECT " + ", ".join(f"{_attr(a)} AS {a}" for a in TAG_ATTRIBUTES)
    + f" FROM qa_tags WHERE {_COMPLETE} AND regexp_matches(value, '\\sId=\"')")

POSTS_XML_TO_JSON_SQL = (
    "SELECT " + ", ".join(f"{_attr(a)} AS {a}" for a in POST_ATTRIBUTES)
    + f" FROM qa_posts WHERE {_COMPLETE} AND regexp_matches(value, '\\sId=\"')")

MONTHLY_TAG_STATS_FROM_TAGS_SQL = f"""
WITH p AS (
  SELECT {_int('id_s')} AS post_id, {_int('score_s')} AS score, {_int('answers_s')} AS answer_count,
         created_s, tags_s
  FROM (SELECT {_attr('Id')} AS id_s, {_attr('CreationDate')} AS created_s, {_attr('Score')} AS score_s,
               {_attr('AnswerCount')} AS answers_s, {_attr('Tags')} AS tags_s
        FROM qa_posts WHERE {_COMPLETE})
  WHERE id_s IS NOT NULL AND regexp_matches(id_s, {_INTEGER}) AND tags_s IS NOT NULL
), kept AS (
  SELECT *, CASE WHEN regexp_matches(created_s, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?$')
                 THEN substr(created_s, 1, 7) END AS fecha,
         list_distinct(regexp_extract_all(tags_s, '<([^<>]*)>', 1)) AS names
  FROM p WHERE score > 0
), exploded AS (
  SELECT unnest(names) AS tag, fecha, score, answer_count FROM kept
)
SELECT tag, fecha, CAST(count(*) AS BIGINT) AS count, CAST(sum(score) AS BIGINT) AS score,
       CAST(sum(answer_count) AS BIGINT) AS answers
FROM exploded GROUP BY 1, 2"""

_TAG_COLUMNS = ", ".join(f"max(count) FILTER (WHERE tag = '{tag}') AS {name}" for tag, name in TAG_WATCH_LIST)
_TAG_NAMES = ", ".join(f"'{tag}'" for tag, _ in TAG_WATCH_LIST)

TAG_HISTORY_CTE = f"""{TAG_MONTH_CTE},
tag_wide AS (
  SELECT CAST(strptime(fecha, '%Y-%m') AS DATE) AS month, {_TAG_COLUMNS}
  FROM tag_month WHERE tag IN ({_TAG_NAMES}) GROUP BY 1
),
tag_history AS (
  SELECT month, {", ".join(name for _, name in TAG_WATCH_LIST)} FROM tag_wide
  WHERE month > (SELECT min(month) FROM tag_wide)
)"""

TAG_HISTORY_SQL = f"WITH {TAG_HISTORY_CTE} SELECT * FROM tag_history"

YEARLY_TAG_TOTALS_SQL = f"""WITH {TAG_HISTORY_CTE},
years AS (SELECT unnest(range(min(year(month)), max(year(month)) + 1)) AS year FROM tag_history)
SELECT CAST(y.year AS INTEGER) AS year,
       {", ".join(f"CAST(coalesce(sum(h.{n}), 0) AS BIGINT) AS {n}" for _, n in TAG_WATCH_LIST)}
FROM years y LEFT JOIN tag_history h ON year(h.month) = y.year GROUP BY y.year"""

TAG_TOTALS_SQL = f"WITH {TAG_HISTORY_CTE} " + " UNION ALL ".join(
    f"SELECT '{n}' AS series, CAST(coalesce(sum({n}), 0) AS BIGINT) AS total FROM tag_history"
    for _, n in TAG_WATCH_LIST)
