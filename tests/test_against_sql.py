"""Each job against the SQL statement of its expected result, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from techtrends.plans import inventory, mentions, questions, repositories, trends
from techtrends.streaming import events as stream_events, tweets as stream_tweets
from techtrends.plans.oracles import ORACLES
from tests.conftest import canonical, duck_rows

JOBS = {
    "post_tag_links": questions.post_tag_links,
    "posts_xml_to_json": questions.posts_xml_to_json,
    "tags_xml_to_json": questions.tags_xml_to_json,
    "tagged_posts": questions.tagged_posts,
    "monthly_tag_stats": questions.monthly_tag_stats_job,
    "monthly_tag_stats_from_tags": questions.monthly_tag_stats_from_tags_job,
    "top_tags": questions.top_tags_job,
    "tag_history": questions.tag_history_job,
    "yearly_tag_totals": questions.yearly_tag_totals_job,
    "tag_totals": questions.tag_totals_job,
    "dataset_row_counts": inventory.dataset_row_counts,
    "stream_track_keywords": stream_tweets.track_keywords_job,
    "stream_land_by_day": stream_tweets.land_by_day_job,
    "stream_mentions": stream_tweets.stream_mentions_job,
    "stream_country_mentions": stream_tweets.country_mentions_job,
    "stream_route_repo_events": stream_events.route_events_job,
    "stream_language_activity": stream_events.language_activity_job,
    "geo_mentions": mentions.geo_mentions_job,
    "all_mentions": mentions.all_mentions_job,
    "tweet_batch_counters": mentions.tweet_batch_counters_job,
    "mentions_by_country": mentions.mentions_by_country_job,
    "tweets_by_language": mentions.tweets_by_language_job,
    "top_tweet_languages": mentions.top_tweet_languages_job,
    "placed_tweets": mentions.placed_tweets_job,
    "route_repo_events": repositories.route_repo_events,
    "event_type_counts": repositories.event_type_counts_job,
    "repo_langs": repositories.repo_langs,
    "push_commits": repositories.push_commits,
    "quarantined_events": repositories.quarantined_events,
    "recovered_langs": repositories.recovered_langs,
    "unseen_repos": repositories.unseen_repos_job,
    "repair_langs": repositories.repair_langs_job,
    "language_activity": repositories.language_activity_job,
    "language_activity_sum": repositories.language_activity_sum_job,
    "join_commit_langs": repositories.join_commit_langs_job,
    "repo_language_lookup": repositories.repo_language_lookup_job,
    "push_size_by_repo": repositories.push_size_by_repo_job,
    "push_size_by_repo_day": repositories.push_size_by_repo_day_job,
    "language_coverage": repositories.language_coverage_job,
    "monthly_language_totals": trends.monthly_language_totals_job,
    "language_history": trends.language_history_job,
    "language_totals": trends.language_totals_job,
    "top_languages": trends.top_languages_job,
    "activity_edge_rows": trends.activity_edge_rows_job,
    "describe_push_sizes": trends.describe_push_sizes_job,
    "compare_periods": trends.compare_periods_job,
    "compare_calendar_years": trends.compare_calendar_years_job,
    "period_delta": trends.period_delta_job,
    "rank_comparison": trends.rank_comparison_job,
    "languages_above_threshold": trends.languages_above_threshold_job,
}
TABLES = ["tweet_feed", "repo_event_lines", "qa_posts", "qa_tags", "qa_post_tags"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = canonical(JOBS[name](spark, data_dir).collect())
    want = canonical(duck_rows(data_dir, ORACLES[name], TABLES))
    assert len(got) == len(want)
    assert got == want


def test_every_oracle_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quartiles_within_rank_bound(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    row = trends.describe_push_sizes_approx_job(spark, data_dir).first()
    sizes = sorted(r[0] for r in duck_rows(data_dir, "SELECT size FROM (" + ORACLES["language_activity"] + ")", TABLES))
    n = len(sizes)
    assert row.n == n and row.min == sizes[0] and row.max == sizes[-1]
    for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        ranks = [i + 1 for i, v in enumerate(sizes) if v == q]
        assert ranks and any(abs(rank - p * n) <= 0.01 * n + 1e-9 for rank in ranks)
    assert row.min <= row.q25 <= row.q50 <= row.q75 <= row.max


@pytest.mark.parametrize("name", ["monthly_tag_stats", "push_size_by_repo_day", "stream_land_by_day",
                                  "monthly_language_totals"])
def test_dates_do_not_depend_on_the_session_time_zone(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = canonical(JOBS[name](spark, data_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == canonical(duck_rows(data_dir, ORACLES[name], TABLES))
