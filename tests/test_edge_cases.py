"""Hand-built inputs for the rules the jobs promise, odd rows included.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Row, functions as F
from techtrends.operators.ranking import top_n_with_others
from techtrends.operators.reshape import column_totals, pivot_sum, pivot_unique, yearly_totals
from techtrends.operators.stats import describe_numeric
from techtrends.plans import mentions, questions, repositories, trends
from techtrends.schemas import ACTIVITY_SCHEMA, EVENT_LINE_SCHEMA, TWEET_SCHEMA
from techtrends.sources.xml_dump import xml_rows

TS = dt.datetime(2017, 6, 1, 12, 0, 0)


def tweet(text, country=None, code=None, placed=True, lang="en"):
    place = Row(country=country, country_code=code, full_name=None, id=None, name=None,
                place_type=None, url=None) if placed else None
    return (1, "Thu Jun 01 12:00:00 +0000 2017", "1496318400000", lang, text, place, None, TS)


@pytest.fixture
def tweets(spark):
    rows = [
        tweet("we use java and c++ daily", "Spain", "ES"),
        tweet("we use python daily", placed=False),
        tweet("we use php daily", "None", "XX"),
        tweet("we use c# daily", "Spain", None),
        tweet("we use ios daily", "Japan", "JP"),
        tweet("on ios and android now", "Japan", "JP"),
        tweet("java or Java or java, or java", "Spain", "ES"),
        tweet("RT @a we use java daily", "Spain", "ES"),
        tweet("rt @a we use java daily", "Spain", "ES"),
        tweet(None, "Spain", "ES"),
        tweet("an empty country still passes: use html here", "", "EE"),
        tweet("no java here and no　python　either", "Spain", "ES"),
    ]
    return spark.createDataFrame(rows, TWEET_SCHEMA)


def test_mention_matrices_follow_the_keyword_rules(tweets):
    geo = [(r.country, r.java, r.cplus, r.cSharp, r.c, r.android, r.ios, r.html)
           for r in mentions.geo_mentions(tweets).collect()]
    assert sorted(geo, key=str) == sorted([
        ("ES", 1, 1, 0, 0, 0, 0, 0),
        (None, 0, 0, 1, 0, 0, 0, 0),
        ("JP", 0, 0, 0, 0, 1, 1, 0),
        ("ES", 1, 0, 0, 0, 0, 0, 0),
        ("EE", 0, 0, 0, 0, 0, 0, 1),
    ], key=str)
    every = mentions.all_mentions(tweets)
    assert every.count() == 7  # geo rows plus the unplaced python and the 'None' country php
    counters = mentions.batch_counters(tweets).first()
    assert (counters.n_tweets, counters.n_geo, counters.n_all) == (12, 5, 7)


def test_mention_matrices_need_no_shuffle(tweets):
    plan = mentions.geo_mentions(tweets)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_placed_tweets_keep_retweets_and_any_country(tweets):
    rows = mentions.placed_tweets(tweets).collect()
    assert len(rows) == 11
    assert any(r.text.startswith("RT @") for r in rows if r.text)


def test_top_languages_with_others(spark):
    counts = spark.createDataFrame([(f"l{i}", 10 - i) for i in range(1, 10)] + [(None, 1)],
                                   "lang string, count bigint")
    rows = top_n_with_others(counts, "lang", "count", 7).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 9))
    assert rows[-1].lang == "others" and rows[-1]["count"] == 2 + 1 + 1
    assert sum(r["count"] for r in rows) == sum(10 - i for i in range(1, 10)) + 1
    few = top_n_with_others(counts.limit(3), "lang", "count", 7).collect()
    assert all(r.lang != "others" for r in few)


def test_tracked_terms_are_whole_tokens(spark):
    from techtrends.functions.mentions import mentions_tracked_term
    df = spark.createDataFrame([("I like Python,",), ("#python rocks",), ("java only",), ("C++ and C#",),
                                (None,)], "text string")
    got = [r.m for r in df.select(mentions_tracked_term(F.col("text")).alias("m")).collect()]
    assert got == [True, False, False, True, None] or got == [True, False, False, True, False]


# ---------------------------------------------------------------- events

def event(kind, repo_id=1, **payload):
    obj = {"type": kind, "repo": {"id": repo_id} if repo_id is not None else {},
           "payload": payload, "created_at": "2016-03-05T07:00:00Z"}
    return json.dumps(obj)


def pr(repo_id, base, head, head_repo=True):
    head_obj = {"repo": {"language": head}} if head_repo is True else {"repo": head_repo}
    return event("PullRequestEvent", repo_id, pull_request={"base": {"repo": {"language": base}}, "head": head_obj})


def lines_df(spark, values):
    return spark.createDataFrame([("2016-03-05-7.json.gz", i, v) for i, v in enumerate(values)],
                                 EVENT_LINE_SCHEMA)


def test_routing_and_quarantine_reasons(spark):
    values = [
        event("pushevent", 1, size=2),                    # commit, case ignored
        pr(2, None, "Go"),                                # lang with null base
        pr(3, None, None),                                # lang, both null
        pr(4, "C", None, head_repo=None),                 # quarantined: null head.repo
        pr(5, "C", None, head_repo="a string"),           # quarantined: string head.repo
        event("ForkEvent", 6, forkee={"language": "Rust"}),  # discarded
        '{"type": "PushEvent", "repo": {"id": 7}, "payl',  # truncated
        "   ",                                            # blank
        "",                                               # empty: not an input line
        event("PushEvent", 8, size="3"),                  # quoted size is fine
        event("PushEvent", 9, size=None),                 # null size
        event("PushEvent", 10),                           # missing size
        event("PushEvent", 11, size="3.5"),               # not an integer
        json.dumps({"repo": {"id": 12}}),                 # no type
        event("PushEvent", None, size=1),                 # no repo id
    ]
    classified = repositories.classify_events(lines_df(spark, values))
    got = {r.line_no: (r.route, r.reason) for r in classified.select("line_no", "route", "reason").collect()}
    assert got == {
        0: ("commit", None), 1: ("lang", None), 2: ("lang", None),
        3: ("error", "missing_field"), 4: ("error", "missing_field"), 5: ("discard", None),
        6: ("error", "bad_json"), 7: ("error", "bad_json"),
        9: ("commit", None), 10: ("error", "missing_field"), 11: ("error", "missing_field"),
        12: ("error", "missing_field"), 13: ("error", "no_type"), 14: ("error", "missing_field"),
    }
    langs = repositories.lang_rows(classified).collect()
    assert sorted((r.id, r.repo_base_lang, r.repo_head_lang) for r in langs) == [(2, None, "Go"), (3, None, None)]
    recovered = repositories.recover_langs(repositories.quarantine_rows(classified)).collect()
    assert sorted((r.id, r.repo_base_lang, r.repo_head_lang) for r in recovered) == [(4, "C", None), (5, "C", None)]
    commits = repositories.commit_rows(classified).collect()
    assert sorted((r.id, r.size, r.time) for r in commits) == [(1, 2, dt.date(2016, 3, 5)), (8, 3, dt.date(2016, 3, 5))]


def test_fields_of_odd_and_repeated_lines(spark):
    null_type = json.dumps({"type": None, "repo": {"id": 1}})
    values = [
        pr(1, {"name": "Go"}, 5), pr(1, {"name": "Go"}, 5),  # a copy; languages that are no strings
        pr(None, "C", "C"),                                  # no repository id
        event("PushEvent", "7", size=2),                     # quoted repository id
        event("PushEvent", 8, size=1) + " {}",               # a second value on the line
        "[" + event("PushEvent", 8, size=1) + "]",           # an array
        null_type, None,
    ]
    classified = repositories.classify_events(lines_df(spark, values))
    got = sorted(tuple(r) for r in classified.select(
        "line_no", "route", "reason", "id", "size", "repo_base_lang", "repo_head_lang", "is_object", "base_is_text",
        F.col("value").isNotNull()).collect())
    assert got == [
        (0, "lang", None, 1, None, '{"name":"Go"}', "5", True, False, False),
        (1, "lang", None, 1, None, '{"name":"Go"}', "5", True, False, False),
        (2, "error", "missing_field", None, None, "C", "C", True, True, True),
        (3, "commit", None, 7, 2, None, None, True, False, False),
        (4, "error", "bad_json", None, None, None, None, False, False, True),
        (5, "error", "bad_json", None, None, None, None, False, False, True),
        (6, "error", "no_type", 1, None, None, None, True, False, True),
    ]


def test_distinct_and_sum_activity_modes(spark):
    commits = spark.createDataFrame([(1, 1, dt.date(2016, 1, 1)), (1, 1, dt.date(2016, 1, 1)),
                                     (1, 2, dt.date(2016, 1, 1))], "id long, size long, time date")
    langs = spark.createDataFrame([(1, "Java", None), (1, "Java", None), (2, None, "Go")],
                                  "id long, repo_base_lang string, repo_head_lang string")
    assert repositories.join_commit_langs(commits, langs).count() == 6
    distinct = repositories.language_activity(commits, langs, "distinct")
    assert sum(r.size for r in distinct.collect()) == 3
    summed = repositories.language_activity(commits, langs, "sum").collect()
    assert [(r.repo_base_lang, r.size) for r in summed] == [("Java", 4)]


def test_push_size_grains(spark):
    day = "2016-03-05"
    values = [json.dumps({"type": "PushEvent", "repo": {"id": 1}, "payload": {"size": 1}, "created_at": f"{day}T01:00:00Z"}),
              json.dumps({"type": "PushEvent", "repo": {"id": 1}, "payload": {"size": 2}, "created_at": f"{day}T05:00:00Z"}),
              json.dumps({"type": "ForkEvent", "repo": {"id": 1}, "payload": {"forkee": {"language": "Go"}}})]
    objects = repositories.classify_events(lines_df(spark, values))
    lookup = repositories.repo_language_lookup(objects)
    assert repositories.push_size_by_repo(objects, lookup, "timestamp").count() == 2
    per_day = repositories.push_size_by_repo(objects, lookup, "day").collect()
    assert [(r.date, r.size, r.fork_lang) for r in per_day] == [(dt.date(2016, 3, 5), 3, "Go")]


# ---------------------------------------------------------------- XML lines

def test_xml_lines(spark):
    lines = spark.createDataFrame([(v,) for v in [
        '<?xml version="1.0" encoding="utf-8"?>', "<posts>", "</posts>", '  <row Id="9" Body="cut',
        '<row Id="1" Tags="&lt;c#&gt;&lt;.net&gt;" Z="007" E="" />', '<row Score="1" />', '<other Id="4" />',
        '<row Id="5" Z=\'a>b\' />', '<row Id="6" /> trailing text',
    ]], "value string")
    rows = xml_rows(lines, ["Id", "Tags", "Z", "E"]).collect()
    assert sorted(tuple(r) for r in rows) == [("1", "<c#><.net>", "007", ""), ("4", None, None, None),
                                              ("5", None, "a>b", None)]


def test_monthly_tag_stats_keeps_positive_scores(spark):
    tagged = spark.createDataFrame(
        [(1, dt.datetime(2016, 3, 1, 12), s, 1, "java") for s in (-1, 0, 3)],
        "post_id long, creation_date timestamp, score int, answer_count int, tag string")
    rows = questions.monthly_tag_stats(tagged).collect()
    assert [(r.tag, r.fecha, r["count"], r.score, r.answers) for r in rows] == [("java", "2016-03", 1, 3, 1)]


# ---------------------------------------------------------------- trends

@pytest.fixture
def one_language(spark):
    return spark.createDataFrame([(dt.date(2015, 6, 1), "Go", 10), (dt.date(2016, 6, 1), "Go", 20),
                                  (dt.date(2017, 1, 1), "Go", 5), (dt.date(2015, 2, 1), "Old", 7)],
                                 ACTIVITY_SCHEMA)


def test_period_comparisons(one_language):
    comp = {r.repo_base_lang: (r.y2015, r.y2016, r.y2017)
            for r in trends.compare_periods(one_language).collect()}
    assert comp == {"Go": (35, 25, 5), "Old": (7, None, None)}
    delta = {r.repo_base_lang: r.b_minus_a for r in trends.period_delta(one_language).collect()}
    assert delta == {"Go": -30, "Old": None}
    only_go = trends.period_delta(one_language, language="Go").collect()
    assert [(r.repo_base_lang, r.total_a, r.total_b) for r in only_go] == [("Go", 35, 5)]
    totals = {r.repo_base_lang: r.size for r in trends.language_totals(one_language, "2016-01-01", "2017-01-01").collect()}
    assert totals == {"Go": 25}
    cal = {r.repo_base_lang: (r.y2015, r.y2016, r.y2017)
           for r in trends.compare_periods(one_language, cumulative=False).collect()}
    assert cal == {"Go": (10, 20, 5), "Old": (7, None, None)}


def test_pivots_and_totals(spark):
    long = spark.createDataFrame([(dt.date(2016, 1, 1), "a", 1), (dt.date(2016, 1, 1), "a", 2),
                                  (dt.date(2018, 1, 1), "b", 4)], "d date, k string, v long")
    wide = pivot_sum(long, "d", "k", "v", [("a", "a"), ("b", "b")])
    assert sorted(tuple(r) for r in wide.collect()) == [(dt.date(2016, 1, 1), 3, 0), (dt.date(2018, 1, 1), 0, 4)]
    with pytest.raises(Exception):
        pivot_unique(long, "d", "k", "v", [("a", "a"), ("b", "b")]).collect()
    unique = pivot_unique(long.where("v > 1"), "d", "k", "v", [("a", "a"), ("b", "b")])
    assert sorted(tuple(r) for r in unique.collect()) == [(dt.date(2016, 1, 1), 2, None), (dt.date(2018, 1, 1), None, 4)]
    years = yearly_totals(unique, "d", ["a", "b"]).orderBy("year").collect()
    assert [tuple(r) for r in years] == [(2016, 2, 0), (2017, 0, 0), (2018, 0, 4)]
    totals = {r.series: r.total for r in column_totals(unique, ["a", "b"]).collect()}
    assert totals == {"a": 2, "b": 4}


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 3, 4)], "size long")
    row = describe_numeric(df, "size").first()
    assert (row.q25, row.q50, row.q75, row.n, row.min, row.max) == (1.75, 2.5, 3.25, 4, 1.0, 4.0)
    one = describe_numeric(df.limit(1), "size").first()
    assert one.std is None
    approx = describe_numeric(df, "size", exact=False).first()
    assert approx.min <= approx.q25 <= approx.q50 <= approx.q75 <= approx.max


def test_language_matrix_and_month_labels(spark):
    act = spark.createDataFrame([(dt.date(2016, 2, 3), "Java", 2), (dt.date(2016, 2, 20), "Java", 5),
                                 (dt.date(2016, 2, 20), "Rust", 9), (dt.date(2016, 3, 1), "Rust", 1),
                                 (dt.date(2016, 4, 1), "C", 4)], ACTIVITY_SCHEMA)
    wide = {r.month: r for r in trends.language_history(act).collect()}
    assert sorted(wide) == [dt.date(2016, 2, 1), dt.date(2016, 4, 1)]  # March has no watched language
    feb = wide[dt.date(2016, 2, 1)]
    assert (feb.java, feb.c, feb.ios, feb.android) == (7, 0, 0, 0)
    ends = {(r.month, r.repo_base_lang): r.size for r in trends.monthly_language_totals(act, "end").collect()}
    assert ends[(dt.date(2016, 2, 29), "Java")] == 7 and ends[(dt.date(2016, 3, 31), "Rust")] == 1
    starts = {r.month for r in trends.monthly_language_totals(act, "start").collect()}
    assert starts == {dt.date(2016, 2, 1), dt.date(2016, 3, 1), dt.date(2016, 4, 1)}


def test_rankings_break_ties_by_name_and_keep_short_inputs_whole(spark):
    act = spark.createDataFrame([(dt.date(2017, 1, 1), name, 5) for name in ("Go", "C", "Rust")]
                                + [(dt.date(2016, 12, 31), "Java", 50)], ACTIVITY_SCHEMA)
    ranked = [(r.rank, r.repo_base_lang) for r in trends.top_languages(act).orderBy("rank").collect()]
    assert ranked == [(1, "C"), (2, "Go"), (3, "Rust")]
    edges = trends.activity_edge_rows(act, n=5).collect()
    first = [(r.rank, r.repo_base_lang) for r in sorted(edges, key=lambda r: r.rank) if r.position == "first"]
    last = [(r.rank, r.repo_base_lang) for r in sorted(edges, key=lambda r: r.rank) if r.position == "last"]
    assert first == [(1, "Java"), (2, "C"), (3, "Go"), (4, "Rust")]
    assert last == [(1, "Rust"), (2, "Go"), (3, "C"), (4, "Java")]


def test_rank_comparison_puts_missing_years_last_and_threshold_is_strict(spark):
    comp = spark.createDataFrame([("Go", 9, 9, 5), ("Old", 7, None, None), ("C", 8, 6, 5), ("Rust", 20, 20, 20)],
                                 "repo_base_lang string, y2015 bigint, y2016 bigint, y2017 bigint")
    full = [(r.rank, r.repo_base_lang) for r in trends.rank_comparison(comp, k=None).orderBy("rank").collect()]
    assert full == [(1, "Rust"), (2, "C"), (3, "Go"), (4, "Old")]
    above = sorted(r.repo_base_lang for r in trends.languages_above_threshold(comp, minimum=5).collect())
    assert above == ["Rust"]
