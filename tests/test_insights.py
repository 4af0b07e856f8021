"""Reports over several sources, with their rows worked out by hand.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from techtrends.plans import insights, questions, repositories
from techtrends.schemas import EVENT_LINE_SCHEMA
from tests.conftest import canonical
from tests.test_reports import lines, tweets


def archive(spark, *rows):
    """Classified events from (archive, object)."""
    return repositories.classify_events(spark.createDataFrame(
        [(name, i, json.dumps(o)) for i, (name, o) in enumerate(rows)], EVENT_LINE_SCHEMA))


def pull(repo, language, at):
    return {"type": "PullRequestEvent", "repo": {"id": repo}, "created_at": at,
            "payload": {"pull_request": {"base": {"repo": {"language": language}}, "head": {"repo": None}}}}


def push(repo, size, at):
    return {"type": "PushEvent", "repo": {"id": repo}, "payload": {"size": size}, "created_at": at}


def test_tweets_mention_whole_words(spark):
    tags = questions.parse_tags(lines(spark, *(f'<row Id="{i}" TagName="{t}" />' for i, t in enumerate(
        ["Python", "python", "node.js", "node", "c", "c++", "c#", ""]))))
    feed = tweets(spark, ("Python, #python", "en", None), ("node.js. and c++", "en", None), ("RT @x python", "en", None),
                  ("PYTHON-", "en", None), (None, "en", None), ("C# -- ##", "en", None))
    assert canonical(insights.tweet_technologies(feed, tags).collect()) == [("c#", 1), ("c++", 1), ("node.js", 1), ("python", 2)]


def test_popularity_adds_names_that_differ_in_case(spark):
    months = spark.createDataFrame([("C#", "2017-01", 2), ("c#", "2017-02", 3), ("java", "2016-12", 9), (None, "2017-01", 1)],
                                   "tag string, fecha string, count bigint")
    activity = spark.createDataFrame([(dt.date(2017, 1, 1), "C#", 5), (dt.date(2016, 12, 31), "C#", 7)],
                                     "time date, repo_base_lang string, size bigint")
    tweeted = spark.createDataFrame([("go", 4)], "tag string, tweets bigint")
    assert canonical(insights.technology_popularity(months, activity, tweeted).collect()) == [("c#", 5, 5, 0), ("go", 0, 0, 4)]


def test_answer_times_take_the_first_answer(spark):
    post = lambda i, kind, at, more: f'<row Id="{i}" PostTypeId="{kind}" CreationDate="2016-01-01T{at}:00.000" {more} />'
    posts = questions.parse_posts(lines(
        spark, post(1, 1, "10:00", 'Tags="&lt;a&gt;&lt;b&gt;&lt;a&gt;"'), post(2, 1, "10:00", 'Tags="&lt;a&gt;"'),
        post(3, 1, "10:00", 'Tags="&lt;c&gt;"'), post(4, 1, "10:00", ""), post(5, 2, "12:00", 'ParentId="1"'),
        post(6, 2, "11:00", 'ParentId="1"'), post(6, 2, "11:00", 'ParentId="1"'), post(7, 2, "09:30", 'ParentId="2"')))
    assert canonical(insights.answer_times(posts).collect()) == [("a", 2, 2, 0.25), ("b", 1, 1, 1.0), ("c", 1, 0, None)]


def test_migrations_compare_first_and_latest_language(spark):
    day = "2016-03-05T01:00:0{}Z".format
    events = archive(spark, *(("2016-03-05-1.json.gz", e) for e in (
        pull(1, "Java", day(1)), pull(1, "Go", day(3)), pull(1, "C", day(2)), pull(2, "Go", day(1)), pull(2, "Go", day(1)),
        pull(3, None, day(1)), pull(4, 5, day(1)), pull(5, "C", "2016-13-05T01:00:00Z"), pull(6, "Java", day(1)), pull(6, "Go", day(2)))))
    assert canonical(repositories.language_migrations(events).collect()) == [("Go", "Go", 1), ("Java", "Go", 2)]


def test_a_repeated_run_keeps_its_rows_once(spark, scratch):
    events = archive(spark, ("2016-01-31-1.json.gz", pull(1, "Java", "2016-01-31T01:00:00Z")),
                     ("2016-01-31-1.json.gz", push(1, 2, "2016-01-31T01:00:00Z")),
                     ("2016-02-01-0.json.gz", push(1, 3, "2016-01-31T23:59:59Z")),
                     ("2016-02-01-0.json.gz", pull(2, "Go", "2016-02-01T00:00:00Z")),
                     ("2016-02-01-0.json.gz", push(2, 4, "2016-02-01T00:00:00Z")))
    for part in (events, events.where("archive < '2016-02'"), events):
        repositories.append_push_size_runs(part, f"{scratch}/runs")
        rows = spark.read.schema(repositories.PUSH_SIZE_RUN_SCHEMA).json(f"{scratch}/runs")
        assert canonical(rows.select("run", "id", "repo_base_lang", "size").collect()) == canonical(
            [(dt.date(2016, 1, 1), 1, "Java", 2), (dt.date(2016, 2, 1), 2, "Go", 4)])
