"""Physical-plan checks: built-in expressions only, no nested-loop joins, pruned scans."""

from __future__ import annotations

import pytest

from techtrends.plans import inventory, mentions, questions, repositories, trends

PURE_JOBS = [
    questions.post_tag_links, questions.tagged_posts, questions.monthly_tag_stats_from_tags_job,
    questions.tag_history_job, questions.yearly_tag_totals_job, questions.tag_totals_job,
    mentions.placed_tweets_job, mentions.mentions_by_country_job, mentions.tweets_by_language_job,
    mentions.top_tweet_languages_job,
    repositories.repo_langs, repositories.push_commits, repositories.quarantined_events,
    repositories.recovered_langs, repositories.unseen_repos_job, repositories.join_commit_langs_job,
    repositories.push_size_by_repo_job, repositories.language_coverage_job, repositories.event_type_counts_job,
    trends.monthly_language_totals_job, trends.language_history_job, trends.top_languages_job,
    trends.activity_edge_rows_job, trends.describe_push_sizes_job, trends.compare_calendar_years_job,
    trends.period_delta_job, trends.rank_comparison_job, trends.languages_above_threshold_job,
    inventory.dataset_row_counts,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PURE_JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_and_no_nested_loops(spark, data_root, job):
    plan = physical_plan(job(spark, f"{data_root}/sf0.001"))
    for node in ("EvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas",
                 "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan


def test_tweet_scan_reads_only_needed_columns(spark, data_root):
    df = mentions.geo_mentions(mentions.tweet_feed(spark, f"{data_root}/sf0.001"))
    scan = [line for line in physical_plan(df).splitlines() if "FileScan" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    assert "text" in read_schema and "lang" in read_schema
    for unused in ("created_at", "timestamp_ms", "geo", "ingest_ts", "full_name"):
        assert unused not in read_schema


def test_each_event_field_is_read_once(spark, data_root):
    plan = physical_plan(repositories.classified_lines(spark, f"{data_root}/sf0.001"))
    for path in ("type", "repo.id", "created_at", "payload.pull_request.base.repo.language",
                 "payload.pull_request.head.repo.language", "payload.forkee.language"):
        kind = "LongType" if path == "repo.id" else "StringType"
        assert plan.count(f".{path}, {kind}") == 1, path
    assert "$[0], VariantType" not in plan  # the parsed object is not copied
