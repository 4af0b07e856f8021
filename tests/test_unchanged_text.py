"""Text and odd lines pass through parsing and storage unchanged. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from techtrends.functions.events import integer_at, parse_object
from techtrends.functions.xml import element_attributes, integer_text
from techtrends.plans import mentions, questions, repositories, trends
from techtrends.sinks import csv_writer, write_csv_batch
from techtrends.sources.files import scan_csv_header, scan_csv_schema


def test_only_one_whole_object_is_accepted(spark):
    lines = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} xyz', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1}]', '[{"a": 1}]',
             '{"a": 1},"end of the event line"',
             '{"a": 1', "", "7", None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, value string")
    whole = df.select("i", parse_object(F.col("value")).alias("v")).where("v is not null")
    assert sorted(r.i for r in whole.select("i").collect()) == [0, 1]


def test_integers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([('{"n": "3\\n"}', "12\n"), ('{"n": "3"}', "12")], "value string, text string")
    got = df.select(integer_at(parse_object(F.col("value")), "$.n").alias("a"), integer_text(F.col("text")).alias("b")).collect()
    assert [tuple(r) for r in got] == [(None, None), (3, 12)]


def test_child_elements_are_not_attributes(spark):
    df = spark.createDataFrame([('<row TagsId="3"><PostId>9</PostId></row>',), ('<row PostId="4" TagsId=" 3 " />',)], "value string")
    got = [r.r for r in df.select(element_attributes(F.col("value"), ["PostId", "TagsId"]).alias("r")).collect()]
    assert [(r.PostId, r.TagsId) for r in got] == [(None, "3"), ("4", " 3 ")]


def test_csv_keeps_text(spark, scratch):
    texts = [" java", "java ", "", None, 'say "hi"', "two\nlines", "a,b", "back\\slash", "\\"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    path = write_csv_batch(rows, scratch, len(texts), dt.datetime(2020, 1, 1))
    assert [r.t for r in scan_csv_schema(spark, path, "i int, t string").orderBy("i").collect()] == texts


def test_csv_files_are_split_between_tasks(spark, scratch):
    texts = ["two\nlines\r\n", "\\n", "\\", "\\\n\\b", "\\N", None, "", 'a "quoted, text"\n', "plain"]
    rows = spark.createDataFrame([(i, texts[i % len(texts)]) for i in range(2000)], "i int, t string")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for header in (False, True):
        path = f"{scratch}/{header}"
        csv_writer(rows.coalesce(1), header).csv(path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        try:
            back = (scan_csv_header if header else scan_csv_schema)(spark, path, schema="i int, t string")
            assert back.rdd.getNumPartitions() > 3
            assert sorted(map(tuple, back.collect())) == [(i, texts[i % len(texts)]) for i in range(2000)]
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_an_interrupted_lookup_merge_is_replaced(spark, scratch):
    event = '{"type": "ForkEvent", "repo": {"id": 5}, "payload": {"forkee": {"language": "C"}}}'
    lines = spark.createDataFrame([("2016-01-01-0.json.gz", 1, event, "r1")], "archive string, line_no long, value string, run string")
    spark.createDataFrame([(1,)], "x int").write.json(f"{scratch}/part=0")
    spark.sparkContext._jvm.java.io.File(f"{scratch}/part=0/_SUCCESS").delete()
    repositories.merge_lookup_runs(spark, lines, scratch)
    assert [r.id for r in repositories.read_merged_lookup(spark, scratch).collect()] == [5]


def test_tag_growth_does_not_bridge_gaps(spark):
    history = spark.createDataFrame([(dt.date(2016, m, 1), n) for m, n in ((4, 4), (5, 6), (6, None), (7, 3))], "month date, java long")
    got = questions.tag_growth(history, [("java", "java")]).orderBy("month").collect()
    assert [(r.month.month, r.previous_count, r.growth, r.growth_pct) for r in got] == [
        (4, None, None, None), (5, 4, 2, 50.0), (7, None, None, None)]


def test_language_share_counts_all_languages(spark):
    act = spark.createDataFrame([(dt.date(2016, 2, 3), "Java", 3), (dt.date(2016, 2, 9), "Ada", 1)],
                                "time date, repo_base_lang string, size long")
    got = {r.repo_base_lang: (r.size, r.total, r.share_pct) for r in trends.language_share_by_month(act).collect()}
    assert len(got) == 10 and got["Java"] == (3, 4, 75.0) and got["C"] == (0, 4, 0.0)


def test_null_countries_and_languages_are_groups(spark):
    rows = [("ES", "es"), ("ES", "es"), (None, "es"), ("ES", None), (None, None)]
    got = mentions.tweets_by_country_and_language(spark.createDataFrame(rows, "country string, lang string")).collect()
    assert {(r.country, r.lang): r["count"] for r in got} == {("ES", "es"): 2, (None, "es"): 1, ("ES", None): 1, (None, None): 1}
