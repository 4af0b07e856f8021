"""Record counts of the raw and derived datasets: the jobs' progress report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from techtrends.plans.mentions import ALL_MENTIONS_SQL, GEO_MENTIONS_SQL, flag_tweets
from techtrends.plans.questions import POSTS_XML_TO_JSON_SQL, posts
from techtrends.sources.tables import repo_event_lines, tweet_feed


def dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows (dataset, n_rows): tweets with an id, geo and all-mention rows,
    non-empty event lines, and parsed posts. Records are counted, never file lines.

    Each count is a scalar aggregate; Spark evaluates them as subqueries of
    one final projection.
    """
    feed = tweet_feed(spark, data_dir)
    flagged = flag_tweets(feed).select("in_geo", "in_all")
    has_id = feed.select(F.count_if(F.col("id").isNotNull()).alias("n")).scalar()
    mention_counts = flagged.agg(F.count_if("in_geo").alias("geo"), F.count_if("in_all").alias("all"))
    lines = repo_event_lines(spark, data_dir).where(F.length("value") > 0).select(F.count(F.lit(1))).scalar()
    parsed_posts = posts(spark, data_dir, ["Id"]).select(F.count(F.lit(1))).scalar()
    row = mention_counts.select(has_id.alias("tweets"), F.col("geo").alias("geo_mentions"),
                                F.col("all").alias("all_mentions"), lines.alias("event_lines"),
                                parsed_posts.alias("posts"))
    names = ["tweets", "geo_mentions", "all_mentions", "event_lines", "posts"]
    return row.unpivot([], names, "dataset", "n_rows").select(
        "dataset", F.col("n_rows").cast("bigint").alias("n_rows"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)


DATASET_ROW_COUNTS_SQL = f"""
SELECT 'tweets' AS dataset, CAST(count(*) AS BIGINT) AS n_rows FROM tweet_feed WHERE id IS NOT NULL
UNION ALL SELECT 'geo_mentions', CAST(count(*) AS BIGINT) FROM ({GEO_MENTIONS_SQL})
UNION ALL SELECT 'all_mentions', CAST(count(*) AS BIGINT) FROM ({ALL_MENTIONS_SQL})
UNION ALL SELECT 'event_lines', CAST(count(*) AS BIGINT) FROM repo_event_lines WHERE value <> ''
UNION ALL SELECT 'posts', CAST(count(*) AS BIGINT) FROM ({POSTS_XML_TO_JSON_SQL})"""
