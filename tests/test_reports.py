"""Reports over hand-built inputs, with their rows worked out by hand.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Row

from techtrends.plans import inventory, mentions, questions, repositories
from techtrends.schemas import EVENT_LINE_SCHEMA, TAG_MONTH_SCHEMA, TWEET_SCHEMA
from tests.conftest import canonical


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def events(spark, *objects):
    rows = [("2016-03-05-7.json.gz", i, o if isinstance(o, str) else json.dumps(o)) for i, o in enumerate(objects)]
    return spark.createDataFrame(rows, EVENT_LINE_SCHEMA)


def push(repo, size=1):
    return {"type": "PushEvent", "repo": {"id": repo}, "payload": {"size": size}, "created_at": "2016-03-05T01:00:00Z"}


def fork(repo, language):
    return {"type": "ForkEvent", "repo": {"id": repo}, "payload": {"forkee": {"language": language}}}


def tweets(spark, *rows):
    """Tweets from (text, language, country code); without a code, a tweet has no place."""
    place = lambda code: Row(country=code, country_code=code, full_name=None, id=None, name=None, place_type=None, url=None)
    return spark.createDataFrame([(i, "Thu Jun 01 12:00:00 +0000 2017", "1496318400000", lang, text, place(code) if code else None,
                                   None, dt.datetime(2017, 6, 1, 12)) for i, (text, lang, code) in enumerate(rows)], TWEET_SCHEMA)


def test_links_need_two_integers(spark):
    links = questions.parse_post_tag_links(lines(
        spark, '<row PostId="1" TagsId="7" />', '<row PostId="1" TagsId="7" />', '<row PostId="12&#xA;" TagsId="7" />',
        '<row PostId="x" TagsId="7" />', '<row TagsId="7" />', '<row PostId="+3" TagsId="-4" />', '<row PostId="5" TagsId="6"'))
    assert canonical(links.collect()) == [(1, 7), (1, 7), (3, -4)]


def test_tagged_posts_multiply_by_links_and_drop_unknown_tags(spark):
    posts = questions.parse_posts(lines(
        spark, '<row Id="1" CreationDate="2016-03-05T07:08:09.5" Score="3" AnswerCount="2" />',
        '<row Id="2" CreationDate="soon" Score="many" />', '<row Id="3" CreationDate="2016-03-05T07:08:09" Score="1" />'))
    tags = questions.parse_tags(lines(spark, '<row Id="7" TagName="c#" />', '<row Id="8" TagName="java" />'))
    links = spark.createDataFrame([(1, 7), (1, 8), (1, 8), (2, 7), (1, 99)], "post_id long, tag_id long")
    rows = questions.join_post_tags(posts, links, tags).select("post_id", "score", "answer_count", "tag", "creation_date")
    assert [r[:4] for r in canonical(rows.collect())] == [(1, 3, 2, "c#"), (1, 3, 2, "java"), (1, 3, 2, "java"), (2, None, None, "c#")]
    assert {r.post_id: r.creation_date is None for r in rows.collect()} == {1: False, 2: True}


def test_monthly_stats_from_a_posts_own_tags(spark):
    posts = questions.parse_posts(lines(
        spark, '<row Id="1" CreationDate="2016-03-31T23:59:59" Score="2" AnswerCount="1" Tags="&lt;c#&gt;&lt;java&gt;&lt;c#&gt;" />',
        '<row Id="2" CreationDate="2016-03-01T00:00:00" Score="5" Tags="&lt;c#&gt;" />',
        '<row Id="3" CreationDate="2016-03-01T00:00:00" Score="0" Tags="&lt;c#&gt;" />',
        '<row Id="4" CreationDate="2016-03-01T00:00:00" Score="4" />'))
    rows = questions.monthly_tag_stats_from_tags(posts).select("tag", "fecha", "count", "score", "answers")
    assert canonical(rows.collect()) == [("c#", "2016-03", 2, 7, 1), ("java", "2016-03", 1, 2, 1)]


def tag_months(spark, *rows):
    data = [{"tag": tag, "fecha": month, "count": n, "score": 10 * n, "answers": 0} for tag, month, n in rows]
    return spark.createDataFrame([tuple(d[f.name] for f in TAG_MONTH_SCHEMA) for d in data], TAG_MONTH_SCHEMA)


def test_top_tags_count_from_the_given_month_and_break_ties_by_name(spark):
    table = tag_months(spark, ("java", "2016-01", 100), ("java", "2016-02", 3), ("c", "2016-03", 2), ("c", "2016-04", 1), ("go", "2017-01", 9))
    rows = questions.top_tags(table, since="2016-02", k=2).select("rank", "tag", "count", "score").collect()
    assert canonical(rows) == [(1, "go", 9, 90), (2, "c", 3, 30)]


def test_tag_history_drops_the_first_month_with_a_watched_tag(spark):
    table = tag_months(spark, ("unwatched", "2015-12", 1), ("java", "2016-01", 5), ("java", "2016-02", 6), ("a b", "2016-02", 1), ("x", "2016-03", 2))
    rows = questions.tag_history(table, [("java", "java"), ("x", "other")]).collect()
    assert canonical(rows) == [("2016-02-01", 6, None), ("2016-03-01", None, 2)]


def test_event_type_counts_keep_types_as_written(spark):
    classified = repositories.classify_events(events(
        spark, push(1), {**push(1), "type": "pushevent"}, push(2, size=None), fork(3, "Go"), {"repo": {"id": 1}}, "{cut", ""))
    assert canonical(repositories.event_type_counts(classified).select("type", "route", "n_lines").collect()) == [
        (None, "error", 2), ("ForkEvent", "discard", 1), ("PushEvent", "commit", 1), ("PushEvent", "error", 1), ("pushevent", "commit", 1)]


def test_language_coverage_counts_pairs_and_rounds_half_up(spark):
    found = repositories.classify_events(events(spark, push(1), push(1), push(2), fork(1, "Go"), fork(1, "C"), fork(9, "C"), fork(1, "Go"), "{cut"))
    row = repositories.language_coverage(found, repositories.repo_language_lookup(found)).first()
    assert (row.n_events, row.n_pushes, row.n_lookup, row.n_joined) == (7, 3, 3, 4)
    assert (row.pct_pushes, row.pct_joined_pushes, row.pct_joined_events) == (42.86, 133.33, 57.14)


def test_a_repeated_key_makes_a_line_malformed_and_whole_decimals_are_sizes(spark):
    found = repositories.classify_events(events(spark, '{"type": "PushEvent", "type": "PushEvent"}', push(1, size=3.0)))
    assert canonical(found.select("line_no", "route", "reason", "size").collect()) == [(0, "error", "bad_json", None), (1, "commit", None, 3)]


def test_mention_totals_keep_null_groups(spark):
    feed = tweets(spark, ("use java and php now", "en", "ES"), ("use java now", None, "ES"), ("use java now", "en", None),
                  ("RT @x use java now", "en", "ES"), ("nothing", "en", "ES"), ("some php here", None, "JP"))
    by_country = mentions.mentions_by_country(mentions.geo_mentions(feed)).select("country", "java", "php", "html")
    assert canonical(by_country.collect()) == [("ES", 2, 1, 0), ("JP", 0, 1, 0)]
    by_language = mentions.tweets_by_language(mentions.all_mentions(feed)).select("lang", "count")
    assert canonical(by_language.collect()) == [(None, 2), ("en", 2)]


def test_dataset_row_counts_count_records(spark, scratch):
    tweets(spark, ("use java\nnow and java here", "en", "ES"), ("nothing", "en", None)).write.parquet(f"{scratch}/tweet_feed.parquet")
    events(spark, push(1), "", "{cut").write.parquet(f"{scratch}/repo_event_lines.parquet")
    lines(spark, "<posts>", '<row Id="1" />', '<row Id="2"', '<row Score="1" />').selectExpr("monotonically_increasing_id() AS line_no", "value").write.parquet(f"{scratch}/qa_posts.parquet")
    counts = {r.dataset: r.n_rows for r in inventory.dataset_row_counts(spark, scratch).collect()}
    assert counts == {"tweets": 2, "geo_mentions": 1, "all_mentions": 1, "event_lines": 2, "posts": 1}
