"""Reports that bring the Q&A dump, the event archive and the tweet feed together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from techtrends.functions.mentions import not_retweet
from techtrends.functions.xml import integer_text
from techtrends.operators.quantiles import exact_quantiles
from techtrends.operators.ranking import top_k_ranked
from techtrends.plans import mentions, questions, repositories, trends
from techtrends.session import work_path
from techtrends.sinks import staged, write_csv_single
from techtrends.sources.files import scan_csv_header
from techtrends.sources.tables import tweet_feed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
REPORT_SCHEMA = "section string, rank int, name string, value bigint"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, UPPER, LOWER)


def tweet_technologies(tweets: DataFrame, tags: DataFrame) -> DataFrame:
    """Tweets that mention each tag of the Q&A site, retweets left out.

    A tweet mentions a tag when one of its words equals it. Words are counted
    before they meet the tags, so the join sees one row per distinct word.
    """
    words = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(r"[a-z0-9+#.-]+"), F.lit(0))
    words = F.array_distinct(F.transform(words, lambda w: F.regexp_replace(w, r"^#+|[.-]+$", "")))
    counts = (tweets.where(F.col("text").isNotNull() & not_retweet(F.col("text")))
              .select(F.explode(words).alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("tweets")))
    names = tags.select(lower_ascii(F.col("TagName")).alias("tag")).where("tag != ''").distinct()
    return counts.join(names, "tag")


def technology_popularity(tag_month: DataFrame, activity: DataFrame, tweeted: DataFrame,
                          since: str = "2017-01-01") -> DataFrame:
    """Questions, pushes and tweets of every technology, names matched ignoring the case of A-Z.

    Questions and pushes count from the month that begins on ``since``; all tweets count.
    """
    measures = ("questions", "activity", "tweets")

    def part(rows: DataFrame, name: str, value: str, measure: str) -> DataFrame:
        return rows.select(lower_ascii(F.col(name)).alias("technology"),
                           *(F.col(value).alias(m) if m == measure else F.lit(0).cast("bigint").alias(m) for m in measures))

    rows = (part(tag_month.where(F.col("fecha") >= since[:7]), "tag", "count", "questions")
            .union(part(activity.where(F.col("time") >= F.lit(since).cast("date")), "repo_base_lang", "size", "activity"))
            .union(part(tweeted, "tag", "tweets", "tweets")))
    return (rows.where(F.col("technology").isNotNull()).groupBy("technology")
            .agg(*(F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures)))


def answer_times(posts: DataFrame) -> DataFrame:
    """Per tag: questions, answered questions and the median hours until the first answer.

    A question that the dump repeats counts again; a repeated answer changes nothing.
    """
    written = F.col("CreationDate")
    created = F.when(written.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\z"),
                     F.unix_micros(F.try_to_timestamp(F.concat(written, F.lit("Z")))))
    dated = posts.select(integer_text(F.col("Id")).alias("id"), integer_text(F.col("ParentId")).alias("parent"),
                         "PostTypeId", "Tags", created.alias("created")).where("id IS NOT NULL AND created IS NOT NULL")
    answers = (dated.where("PostTypeId = '2' AND parent IS NOT NULL").groupBy(F.col("parent").alias("id"))
               .agg(F.min("created").alias("answered")))
    tags = F.array_distinct(F.regexp_extract_all(F.col("Tags"), F.lit(r"<([^<>]*)>"), F.lit(1)))
    asked = dated.where("PostTypeId = '1'").select("id", "created", tags.alias("tags")).join(answers, "id", "left")
    waits = staged(asked.select(F.explode("tags").alias("tag"), (F.col("answered") - F.col("created")).alias("wait")), "waits")
    medians = exact_quantiles(waits, ["tag"], "wait", [0.5])
    return (waits.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"), F.count("wait").alias("answered"))
            .join(medians, "tag", "left").select("tag", "questions", "answered", (F.col("quantiles")[0] / F.lit(3.6e9)).alias("median_hours")))


def insight_report(tags: DataFrame, languages: DataFrame, countries: DataFrame, human: DataFrame) -> DataFrame:
    """Four ranked lists as one table of (section, rank, name, value)."""
    def section(label: str, rows: DataFrame, name: str, value: str) -> DataFrame:
        return rows.select(F.lit(label).alias("section"), "rank", F.col(name).alias("name"),
                           F.col(value).cast("bigint").alias("value"))

    return (section("questions", tags, "tag", "count").union(section("activity", languages, "repo_base_lang", "size"))
            .union(section("countries", countries, "country", "count")).union(section("human_languages", human, "lang", "count")))


# ---------------------------------------------------------------- jobs

def tweet_technologies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every technology on the Q&A site's tag list that tweets mention."""
    return tweet_technologies(tweet_feed(spark, data_dir), questions.tags(spark, data_dir))


def technology_popularity_job(spark: SparkSession, data_dir: str, since: str = "2017-01-01") -> DataFrame:
    """Questions asked, commits pushed and tweets per technology, side by side."""
    return technology_popularity(questions.tag_month_stats(spark, data_dir), repositories.activity(spark, data_dir),
                                 tweet_technologies_job(spark, data_dir), since)


def answer_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long questions on each technology wait for an answer."""
    return answer_times(questions.posts(spark, data_dir, ["Id", "PostTypeId", "ParentId", "CreationDate", "Tags"]))


def insight_report_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Most popular technologies, countries to focus on and languages spoken, as one CSV file with a header."""
    by_country = (mentions.geo_mentions(tweet_feed(spark, data_dir)).groupBy("country")
                  .agg(F.count(F.lit(1)).alias("count")))
    countries = top_k_ranked(by_country, [F.col("count").desc(), F.col("country").asc_nulls_last()], None)
    report = insight_report(questions.top_tags_job(spark, data_dir), trends.top_languages_job(spark, data_dir), countries,
                            mentions.top_tweet_languages_job(spark, data_dir))
    path = write_csv_single(report, out or work_path(spark, "insight-report"))
    return scan_csv_header(spark, path, schema=REPORT_SCHEMA)
