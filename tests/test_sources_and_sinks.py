"""Readers and writers: archives, XML to JSON, CSV batches, consolidation, lookup runs.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import json
import os

import pytest
from pyspark.sql import Row, functions as F

from techtrends.plans import mentions, repositories
from techtrends.schemas import EVENT_LINE_SCHEMA, TWEET_SCHEMA
from techtrends.sources.archive import scan_hourly_archive
from techtrends.sinks import batch_folder_name


def test_hourly_archive_reads_only_the_requested_days(spark, scratch):
    with gzip.open(f"{scratch}/2016-03-05-7.json.gz", "wt") as fh:
        fh.write('{"a":1}\n\n   \n{"b":2}\n')
    with gzip.open(f"{scratch}/2016-03-05-08.json.gz", "wt") as fh:
        fh.write('{"c":3}\n')
    with open(f"{scratch}/2016-03-07-1.json.gz", "wb") as fh:
        fh.write(b"not gzip: opening this file would fail the job")
    rows = scan_hourly_archive(spark, scratch, "2016-03-05", "2016-03-06").collect()
    got = sorted((r.hour, r.value) for r in rows)
    assert got == [(dt.datetime(2016, 3, 5, 7), "   "), (dt.datetime(2016, 3, 5, 7), '{"a":1}'),
                   (dt.datetime(2016, 3, 5, 7), '{"b":2}'), (dt.datetime(2016, 3, 5, 8), '{"c":3}')]
    assert scan_hourly_archive(spark, scratch, "2016-04-01", "2016-04-30").count() == 0


def test_batch_folder_name():
    assert batch_folder_name(42, dt.datetime(2017, 6, 1, 9, 5, 3)) == "tweets-42-2017-06-01__09-05-03.csv"


def test_mention_batch_job_writes_named_batches_and_log(spark, scratch):
    place = Row(country="Spain", country_code="ES", full_name=None, id=None, name=None, place_type=None, url=None)
    rows = [(1, "x", "1", "en", "we use java daily", place, None, dt.datetime(2017, 6, 1)),
            (2, "x", "1", "es", "we use php daily", None, None, dt.datetime(2017, 6, 1)),
            (None, None, "1", None, None, None, None, dt.datetime(2017, 6, 1))]
    feed = spark.createDataFrame(rows, TWEET_SCHEMA)
    run_ts = dt.datetime(2017, 6, 2, 3, 4, 5)
    record = mentions.run_mention_batch(spark, feed, f"{scratch}/geo", f"{scratch}/all", f"{scratch}/log", run_ts)
    assert (record["n_tweets"], record["n_geo"], record["n_all"]) == (3, 1, 2)
    assert os.path.basename(record["geo_path"]) == "tweets-1-2017-06-02__03-04-05.csv"
    assert os.path.basename(record["all_path"]) == "tweets-2-2017-06-02__03-04-05.csv"
    geo = mentions.read_geo_batch(spark, record["geo_path"]).collect()
    assert [(r.country, r.lang, r.java) for r in geo] == [("ES", "en", 1)]
    for part in glob.glob(f"{record['geo_path']}/part-*"):
        with open(part) as fh:
            assert not fh.readline().startswith("country")  # headerless
    assert spark.read.json(f"{scratch}/log").count() == 1


def test_consolidation_is_idempotent_per_batch(spark, scratch):
    batches, target = f"{scratch}/batches", f"{scratch}/dataset"
    rows = spark.createDataFrame(
        [(dt.date(2017, 6, 1), "ES", "en", *([1] + [0] * 9)), (dt.date(2017, 6, 1), None, "es", *([0, 1] + [0] * 8)),
         (dt.date(2017, 6, 2), "JP", "ja", *([0] * 9 + [1]))],
        "batch date, country string, lang string, " + ", ".join(f"{f} int" for f in mentions.MENTION_FLAGS))
    rows.where("batch = '2017-06-01'").write.partitionBy("batch").csv(batches)
    first = mentions.consolidate_mention_batches(spark, batches, target)
    assert first["merged_batches"] == {"2017-06-01": 2} and first["dataset_rows"] == 2
    rows.where("batch = '2017-06-02'").write.mode("append").partitionBy("batch").csv(batches)
    second = mentions.consolidate_mention_batches(spark, batches, target)
    assert second["merged_batches"] == {"2017-06-02": 1} and second["dataset_rows"] == 3
    third = mentions.consolidate_mention_batches(spark, batches, target)
    assert third["merged_batches"] == {} and third["dataset_rows"] == 3
    got = sorted(((str(r.batch), r.country, r.lang) for r in mentions.read_consolidated(spark, target).collect()), key=str)
    assert got == sorted([("2017-06-01", "ES", "en"), ("2017-06-01", None, "es"), ("2017-06-02", "JP", "ja")], key=str)
    header = open(glob.glob(f"{target}/data/batch=*/part-*")[0]).readline().strip()
    assert header == "country,lang," + ",".join(mentions.MENTION_FLAGS)


def test_lookup_runs_merge_in_any_order(spark, scratch):
    def line(repo, fork):
        return json.dumps({"type": "ForkEvent", "repo": {"id": repo}, "payload": {"forkee": {"language": fork}}})
    lines = spark.createDataFrame([("2016-03-05-1.json.gz", 0, line(1, "Go")), ("2016-03-06-1.json.gz", 0, line(2, "C")),
                                   ("2016-03-06-1.json.gz", 1, line(1, "Go"))], EVENT_LINE_SCHEMA) \
        .withColumn("run", F.substring("archive", 1, 10))
    store = f"{scratch}/store"
    repositories.merge_lookup_runs(spark, lines.where("run = '2016-03-06'"), store)
    repositories.merge_lookup_runs(spark, lines, store)
    repositories.merge_lookup_runs(spark, lines.where("run = '2016-03-05'"), store)
    got = sorted((r.id, r.fork_lang) for r in repositories.read_merged_lookup(spark, store).collect())
    assert got == [(1, "Go"), (2, "C")]
    null_lang = spark.createDataFrame([("2016-03-07-1.json.gz", 0, json.dumps(
        {"type": "PullRequestEvent", "repo": {"id": 3},
         "payload": {"pull_request": {"base": {"repo": {"language": "C"}}, "head": {"repo": {"language": None}}}}}))],
        EVENT_LINE_SCHEMA).withColumn("run", F.substring("archive", 1, 10))
    repositories.merge_lookup_runs(spark, null_lang, store)
    repositories.merge_lookup_runs(spark, null_lang, store)
    got = sorted((r.id, r.repo_base_lang, r.fork_lang) for r in repositories.read_merged_lookup(spark, store).collect())
    assert got == [(1, None, "Go"), (2, None, "C"), (3, "C", None)]


@pytest.mark.parametrize("name", ["qa_tags"])
def test_xml_to_json_round_trip(spark, data_root, name):
    from techtrends.plans import questions
    data_dir = f"{data_root}/sf0.001"
    back = questions.tags_xml_to_json(spark, data_dir)
    direct = questions.tags(spark, data_dir)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def test_xml_to_json_discovers_attributes(spark, scratch):
    from techtrends.sources.xml_dump import discover_attributes, xml_rows_to_json
    lines = spark.createDataFrame([('<row Id="1" A="x" />',), ('<row Id="2" B="&amp;y" />',), ("<rows>",)],
                                  "value string")
    assert discover_attributes(lines) == ["A", "B", "Id"]
    out = xml_rows_to_json(lines, f"{scratch}/json")
    got = sorted((r.Id, r.A, r.B) for r in spark.read.schema("Id string, A string, B string").json(out).collect())
    assert got == [("1", "x", None), ("2", None, "&y")]


def test_jobs_on_an_archive_without_quarantined_lines(spark, scratch):
    lines = [("2016-03-05-1.json.gz", 0, json.dumps({"type": "PushEvent", "repo": {"id": 1}, "payload": {"size": 2},
                                                     "created_at": "2016-03-05T01:00:00Z"})),
             ("2016-03-05-1.json.gz", 1, json.dumps({"type": "PullRequestEvent", "repo": {"id": 1}, "payload": {
                 "pull_request": {"base": {"repo": {"language": "Go"}}, "head": {"repo": {"language": "Go"}}}}}))]
    spark.createDataFrame(lines, EVENT_LINE_SCHEMA).write.parquet(f"{scratch}/landed/repo_event_lines.parquet")
    data_dir = f"{scratch}/landed"
    assert [tuple(r) for r in repositories.repair_langs_job(spark, data_dir).collect()] == [(1, "Go", "Go")]
    act = repositories.language_activity_job(spark, data_dir).collect()
    assert [(r.time, r.repo_base_lang, r.size) for r in act] == [(dt.date(2016, 3, 5), "Go", 2)]


def test_json_reader_drops_malformed_lines(spark, scratch):
    from techtrends.sources.files import drop_corrupt, scan_json
    path = f"{scratch}/lines.json"
    with open(path, "w") as fh:
        fh.write('{"id": 1, "repo_base_lang": "C"}\n{"id": 2, "repo_base\n{"id": 3, "repo_base_lang": null}\n')
    raw = scan_json(spark, path).cache()
    assert "_corrupt_record" in raw.columns
    kept = drop_corrupt(raw)
    assert "_corrupt_record" not in kept.columns
    assert sorted(r.id for r in kept.collect()) == [1, 3]
    assert drop_corrupt(kept).columns == kept.columns


def test_single_csv_export_round_trip(spark, scratch):
    from techtrends.sinks import write_csv_single
    from techtrends.sources.files import scan_csv_header
    df = spark.createDataFrame([("C#", 3), (".net", None)], "repo_base_lang string, y2017 long")
    out = write_csv_single(df.repartition(4), f"{scratch}/export")
    assert len(glob.glob(f"{out}/part-*")) == 1
    back = scan_csv_header(spark, out, schema="repo_base_lang string, y2017 long")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_routed_outputs_hold_languages_commits_and_raw_quarantine(spark, scratch):
    raw_bad = '{"type": "PushEvent", "repo": {"id": 9}, "payl'  # made up: a line cut off mid-object
    lines = spark.createDataFrame([
        ("2016-03-05-1.json.gz", 0, json.dumps({"type": "PushEvent", "repo": {"id": 1}, "payload": {"size": "4"},
                                                "created_at": "2016-03-05T01:00:00Z"})),
        ("2016-03-05-1.json.gz", 1, json.dumps({"type": "PullRequestEvent", "repo": {"id": 2}, "payload": {
            "pull_request": {"base": {"repo": {"language": None}}, "head": {"repo": {"language": "Go"}}}}})),
        ("2016-03-05-1.json.gz", 2, raw_bad),
        ("2016-03-05-1.json.gz", 3, json.dumps({"type": "WatchEvent", "repo": {"id": 3}})),
    ], EVENT_LINE_SCHEMA)
    paths = repositories.write_routed(repositories.classify_events(lines), f"{scratch}/routed")
    lang_text = [r.value for r in spark.read.text(paths["lang"]).collect()]
    assert [json.loads(t) for t in lang_text] == [{"id": 2, "repo_base_lang": None, "repo_head_lang": "Go"}]
    assert '"repo_base_lang":null' in lang_text[0]
    commits = [tuple(r) for r in repositories.read_routed_commits(spark, paths["commit"]).collect()]
    assert commits == [(1, 4, dt.date(2016, 3, 5))]
    assert [r.value for r in spark.read.text(paths["error"]).collect()] == [raw_bad]
    assert not os.path.exists(f"{scratch}/routed/route=discard")


def test_header_csv_with_inferred_types_and_column_subset(spark, scratch):
    from techtrends.sources.files import scan_csv_header
    with open(f"{scratch}/github.csv", "w") as fh:
        fh.write("time,repo_base_lang,size\n2016-01-01,Go,3\n2016-01-02,C,4\n")
    df = scan_csv_header(spark, f"{scratch}/github.csv", columns=["repo_base_lang", "size"])
    assert df.columns == ["repo_base_lang", "size"] and dict(df.dtypes)["size"] == "int"
    assert sorted(tuple(r) for r in df.collect()) == [("C", 4), ("Go", 3)]
