"""Streams fed file by file: restarts, retries and late data.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random
import shutil

from pyspark.sql import Row, functions as F

from techtrends.functions.dates import utc_date
from techtrends.plans import mentions
from techtrends.schemas import EVENT_LINE_SCHEMA, TWEET_SCHEMA
from techtrends.streaming import events, tweets
from techtrends.streaming.common import covering_folders, last_state, read_state, write_state
from techtrends.streaming.landing import landing_batch_writer, list_landed_files
from tests.conftest import canonical


def land_file(df, folder: str, name: str) -> None:
    """Write a DataFrame as one Parquet file ``name`` inside ``folder``."""
    staging = f"{folder}_staging_{name}"
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = glob.glob(f"{staging}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/{name}.parquet")


def tweet_rows(spark, texts, day):
    place = Row(country="Spain", country_code="ES", full_name=None, id=None, name=None, place_type=None, url=None)
    rows = [(i, "Thu Jun 01 12:00:00 +0000 2017", "1", "en", t, place if i % 2 else None, None,
             dt.datetime(2017, 6, day, 12, 0, i)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TWEET_SCHEMA)


def test_landing_survives_restart_and_bounds_files(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/landed", f"{scratch}/ckpt"
    land_file(tweet_rows(spark, [f"t{i}" for i in range(7)], 1), src, "a")
    tweets.run_land_by_day(spark, src, out, ckpt, max_records_per_file=3)
    land_file(tweet_rows(spark, [f"u{i}" for i in range(5)], 2), src, "b")
    tweets.run_land_by_day(spark, src, out, ckpt, max_records_per_file=3)
    tweets.run_land_by_day(spark, src, out, ckpt, max_records_per_file=3)
    landed = tweets.read_landed(spark, out)
    per_day = {r.day: r["count"] for r in landed.groupBy("day").count().collect()}
    assert per_day == {dt.date(2017, 6, 1): 7, dt.date(2017, 6, 2): 5}
    parts = glob.glob(f"{out}/day=*/file=*/part-*")
    assert len(parts) == 5
    for part in parts:
        with open(part) as fh:
            assert sum(1 for _ in fh) <= 3


def test_landed_files_keep_to_both_limits_across_batches(spark, scratch):
    rng, src, out, ckpt = random.Random(5), f"{scratch}/src", f"{scratch}/landed", f"{scratch}/ckpt"
    sent = []
    for batch in range(4):
        texts = ["é" * rng.choice([1, 30, 200, 900]) + "\n" for _ in range(40)] + ["x" * 5000]
        for day in {1, 1 + batch}:
            land_file(tweet_rows(spark, texts, day), src, f"{batch}-{day}")
            sent += [(dt.date(2017, 6, day), t) for t in texts]
        tweets.run_land_by_day(spark, src, out, ckpt, max_records_per_file=9, max_bytes_per_file=4000, max_files_per_trigger=1)
    landed = tweets.read_landed(spark, out)
    assert sorted((r.day, r.text) for r in landed.select("day", "text").collect()) == sorted(sent)
    files = list_landed_files(spark, out).orderBy("day", "file_no").collect()
    for r in files:
        part, = glob.glob(f"{out}/day={r.day}/file={r.file_no}/part-*")
        assert r.n_bytes == os.path.getsize(part) and r.n_records <= 9 and (r.n_bytes <= 4000 or r.n_records == 1)
    for a, b in zip(files, files[1:]):
        assert b.file_no == (a.file_no + 1 if a.day == b.day else 1)
        assert a.day != b.day or a.n_records + b.n_records > 9 or a.n_bytes + b.n_bytes > 4000


def test_a_feed_stored_in_several_files_is_landed(spark, scratch):
    texts = [f"t{i}" for i in range(9)]
    tweet_rows(spark, texts, 1).repartition(3).write.parquet(f"{scratch}/tweet_feed.parquet")
    landed = tweets.land_by_day_job(spark, scratch)
    assert sorted((r.day, r.text) for r in landed.select("day", "text").collect()) == [(dt.date(2017, 6, 1), t) for t in texts]


def test_files_landed_from_a_feed_in_several_files_are_listed(spark, scratch):
    tweet_rows(spark, ["x" * 60_000] * 3, 1).repartition(3).write.parquet(f"{scratch}/tweet_feed.parquet")
    files = tweets.landed_files_job(spark, scratch).orderBy("file_no").collect()
    assert [(r.day, r.file_no, r.n_records) for r in files] == [(dt.date(2017, 6, 1), n, 1) for n in (1, 2, 3)]


def test_a_landing_that_stopped_half_way_is_repeated(spark, scratch):
    day = utc_date(F.col("ingest_ts"))
    first, second = (tweet_rows(spark, [f"{name}{i}" for i in range(5)], 1) for name in "ab")
    landing_batch_writer(f"{scratch}/out", f"{scratch}/work", day, max_records=3)(first, 0)
    for _ in range(3):  # a new run each time, as after a crash before the batch was committed
        landing_batch_writer(f"{scratch}/out", f"{scratch}/work", day, max_records=3)(second, 1)
    assert sorted(r.text for r in tweets.read_landed(spark, f"{scratch}/out").collect()) == [f"{n}{i}" for n in "ab" for i in range(5)]
    assert [r.n_records for r in list_landed_files(spark, f"{scratch}/out").orderBy("file_no").collect()] == [3, 3, 3, 1]


def test_stream_mentions_equal_batch_whatever_the_batches(spark, scratch):
    src, root = f"{scratch}/src", f"{scratch}/sinks"
    texts = ["use java daily", "RT @x use java daily", "c++ and php today", "we love python and c# here"]
    land_file(tweet_rows(spark, texts, 1), src, "a")
    land_file(tweet_rows(spark, texts[::-1] + ["more html now"], 2), src, "b")
    tweets.run_stream_mentions(spark, src, root, f"{scratch}/ckpt", max_files_per_trigger=1)
    got = tweets.read_mention_sinks(spark, root)
    feed = spark.read.schema(TWEET_SCHEMA).parquet(src)
    want = (mentions.geo_mentions(feed).selectExpr("'geo' AS sink", "*")
            .unionByName(mentions.all_mentions(feed).selectExpr("'all' AS sink", "CAST(NULL AS STRING) AS country", "*")))
    assert canonical(got.collect()) == canonical(want.select(*got.columns).collect())
    # a retried batch replaces its own rows
    writer = tweets.mention_batch_writer(root)
    writer(feed, 0)
    writer(feed, 0)
    assert spark.read.parquet(f"{root}/all/batch_id=0").count() == mentions.all_mentions(feed).count()


def test_country_totals_match_batch_after_restart(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/totals", f"{scratch}/ckpt"
    land_file(tweet_rows(spark, ["a java b", "x c++ y", "x c++ y"], 1), src, "a")
    tweets.run_country_mentions(spark, src, out, ckpt)
    land_file(tweet_rows(spark, ["a java b", "no match", "q php r"], 2), src, "b")
    tweets.run_country_mentions(spark, src, out, ckpt)
    feed = spark.read.schema(TWEET_SCHEMA).parquet(src)
    want = mentions.mentions_by_country(mentions.geo_mentions(feed))
    assert canonical(tweets.read_country_totals(spark, out).collect()) == canonical(want.collect())


def event_file(spark, folder, name, archive, values):
    rows = [(archive, i, v) for i, v in enumerate(values)]
    land_file(spark.createDataFrame(rows, EVENT_LINE_SCHEMA), folder, name)


def push(repo, size, day="2016-03-05"):
    return json.dumps({"type": "PushEvent", "repo": {"id": repo}, "payload": {"size": size},
                       "created_at": f"{day}T01:00:00Z"})


def pull(repo, base, head_repo=True):
    head = {"repo": {"language": None}} if head_repo else {"repo": None}
    return json.dumps({"type": "PullRequestEvent", "repo": {"id": repo},
                       "payload": {"pull_request": {"base": {"repo": {"language": base}}, "head": head}}})


def test_activity_table_follows_late_and_recovered_languages(spark, scratch):
    src, root, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    event_file(spark, src, "h1", "2016-03-05-1.json.gz", [push(1, 2), push(2, 3), pull(2, "C", head_repo=False)])
    events.run_language_activity(spark, src, root, ckpt)
    first = {(r.repo_base_lang, r.size) for r in events.read_activity(spark, root).collect()}
    assert first == {("C", 3)}  # repository 2 known only from a quarantined event
    event_file(spark, src, "h2", "2016-03-05-2.json.gz", [pull(1, "Go"), pull(2, "Rust")])
    events.run_language_activity(spark, src, root, ckpt)
    second = {(r.repo_base_lang, r.size) for r in events.read_activity(spark, root).collect()}
    assert second == {("Go", 2), ("Rust", 3)}  # late language joins; the recovered one is withdrawn


def test_stream_routing_restart_routes_each_line_once(spark, scratch):
    src, root, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    event_file(spark, src, "h1", "2016-03-05-1.json.gz", [push(1, 2), "{bad", ""])
    events.run_route_events(spark, src, root, ckpt)
    event_file(spark, src, "h0", "2016-03-05-0.json.gz", [pull(1, "Go"), json.dumps({"type": "WatchEvent"})])
    events.run_route_events(spark, src, root, ckpt)
    events.run_route_events(spark, src, root, ckpt)
    routes = sorted((r.archive, r.line_no, r.route) for r in events.read_routes(spark, root).collect())
    assert routes == [("2016-03-05-0.json.gz", 0, "lang"), ("2016-03-05-0.json.gz", 1, "discard"),
                      ("2016-03-05-1.json.gz", 0, "commit"), ("2016-03-05-1.json.gz", 1, "error")]


def test_track_keywords_resumes_without_repeats(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    land_file(tweet_rows(spark, ["I like Python,", "#python", "java"], 1), src, "a")
    tweets.run_track_keywords(spark, src, out, ckpt)
    land_file(tweet_rows(spark, ["C# rocks", "nothing"], 2), src, "b")
    tweets.run_track_keywords(spark, src, out, ckpt)
    assert sorted(r.text for r in tweets.read_tracked(spark, out).collect()) == ["C# rocks", "I like Python,"]


def test_streams_over_an_empty_landing_folder(spark, scratch):
    src = f"{scratch}/src"
    land_file(tweet_rows(spark, [], 1), src, "empty")
    tweets.run_track_keywords(spark, src, f"{scratch}/t", f"{scratch}/c1")
    assert tweets.read_tracked(spark, f"{scratch}/t").count() == 0
    tweets.run_country_mentions(spark, src, f"{scratch}/totals", f"{scratch}/c2")
    assert tweets.read_country_totals(spark, f"{scratch}/totals").count() == 0


def test_activity_month_emptied_by_a_withdrawal(spark, scratch):
    src, root, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    event_file(spark, src, "h1", "2016-03-05-1.json.gz",
               [push(2, 3), push(5, 1, day="2016-04-02"), pull(5, "Go"), pull(2, "C", head_repo=False)])
    events.run_language_activity(spark, src, root, ckpt)
    assert {(r.time.month, r.repo_base_lang) for r in events.read_activity(spark, root).collect()} == {(3, "C"), (4, "Go")}
    event_file(spark, src, "h2", "2016-03-05-2.json.gz", [pull(2, None)])  # known now, with no language
    events.run_language_activity(spark, src, root, ckpt)
    assert [(r.time.month, r.repo_base_lang, r.size) for r in events.read_activity(spark, root).collect()] == [(4, "Go", 1)]


def test_activity_batches_add_only_missing_rows(spark, scratch):
    src, root, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    event_file(spark, src, "h1", "2016-03-05-1.json.gz", [push(1, 2), push(3, 9), pull(1, "Go")])
    events.run_language_activity(spark, src, root, ckpt)
    before = sorted(glob.glob(f"{root}/activity/**/*.parquet", recursive=True))
    event_file(spark, src, "h2", "2016-03-05-2.json.gz", [push(1, 2), push(1, 4), pull(1, "Go")])
    events.run_language_activity(spark, src, root, ckpt)
    added = spark.read.parquet(f"{root}/activity/v=1").collect()
    assert [(r.repo_base_lang, r.size) for r in added] == [("Go", 4)]
    assert all(os.path.exists(f) for f in before)
    event_file(spark, src, "h3", "2016-03-05-3.json.gz", [pull(3, "C")])  # a language for an earlier push
    events.run_language_activity(spark, src, root, ckpt)
    assert sorted((r.repo_base_lang, r.size) for r in events.read_activity(spark, root).collect()) == [("C", 9), ("Go", 2), ("Go", 4)]
    assert spark.read.parquet(f"{root}/activity/v=2").count() == 1


def test_activity_parts_and_language_state_are_merged(spark, scratch):
    batches = [[push(1, 1), pull(1, "Go")], [push(1, 2), pull(2, "C", head_repo=False)], [push(2, 3)],
               [push(1, 4), pull(2, "Rust")], [push(1, 5)]]
    write = events.activity_batch_writer(scratch, most_parts=2, fan=2)
    for i, values in enumerate(batches):
        lines = spark.createDataFrame([(f"2016-03-05-{i}.json.gz", n, v) for n, v in enumerate(values)], EVENT_LINE_SCHEMA)
        write(lines, i)
        write(lines, i)  # a retried batch changes nothing
    parts = events.activity_parts(spark, scratch, fan=2)
    rows = sorted((r.repo_base_lang, r.size) for r in events.read_parts(spark, scratch, parts).collect())
    assert rows == [("Go", 1), ("Go", 2), ("Go", 4), ("Go", 5), ("Rust", 3)]
    assert len(parts["2016-03"]) <= 2
    assert os.path.exists(f"{scratch}/state/langs/level=2/batch_id=3")


def test_batches_read_few_folders_after_thousands(spark, scratch):
    assert max(len(covering_folders("s", 0, n)) for n in range(1, 3000)) <= 9 * 3 + 2
    for n in range(12):
        write_state(spark.createDataFrame([(n,), (n % 2,)], "x int"), scratch, n, fan=3)
        for start, stop in ((0, n + 1), (n, n + 1), (0, n)):
            got = {r.x for r in read_state(spark, scratch, "x int", start, stop, fan=3).collect()}
            assert got == {x for i in range(start, stop) for x in (i, i % 2)}
    assert last_state(spark, scratch) == 11 and last_state(spark, f"{scratch}/none") == -1
    assert covering_folders(scratch, 0, 12, fan=3) == [f"{scratch}/level=2/batch_id=8", f"{scratch}/level=1/batch_id=11"]
