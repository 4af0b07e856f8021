"""SQL statements of the expected results, by query name, gathered from the plan modules."""

from __future__ import annotations

from techtrends.plans import inventory, mentions, questions, repositories, trends
from techtrends.streaming import events as stream_events, tweets as stream_tweets

ORACLES: dict[str, str] = {
    "post_tag_links": questions.POST_TAG_LINKS_SQL,
    "posts_xml_to_json": questions.POSTS_XML_TO_JSON_SQL,
    "tags_xml_to_json": questions.TAGS_XML_TO_JSON_SQL,
    "tagged_posts": questions.TAGGED_POSTS_SQL,
    "monthly_tag_stats": questions.MONTHLY_TAG_STATS_SQL,
    "monthly_tag_stats_from_tags": questions.MONTHLY_TAG_STATS_FROM_TAGS_SQL,
    "top_tags": questions.TOP_TAGS_SQL,
    "tag_history": questions.TAG_HISTORY_SQL,
    "yearly_tag_totals": questions.YEARLY_TAG_TOTALS_SQL,
    "tag_totals": questions.TAG_TOTALS_SQL,
    "dataset_row_counts": inventory.DATASET_ROW_COUNTS_SQL,
    "stream_track_keywords": stream_tweets.TRACK_KEYWORDS_SQL,
    "stream_land_by_day": stream_tweets.LAND_BY_DAY_SQL,
    "stream_mentions": stream_tweets.STREAM_MENTIONS_SQL,
    "stream_country_mentions": stream_tweets.COUNTRY_MENTIONS_SQL,
    "stream_route_repo_events": stream_events.STREAM_ROUTE_SQL,
    "stream_language_activity": stream_events.STREAM_ACTIVITY_SQL,
    "geo_mentions": mentions.GEO_MENTIONS_SQL,
    "all_mentions": mentions.ALL_MENTIONS_SQL,
    "tweet_batch_counters": mentions.TWEET_BATCH_COUNTERS_SQL,
    "mentions_by_country": mentions.MENTIONS_BY_COUNTRY_SQL,
    "tweets_by_language": mentions.TWEETS_BY_LANGUAGE_SQL,
    "top_tweet_languages": mentions.TOP_TWEET_LANGUAGES_SQL,
    "placed_tweets": mentions.PLACED_TWEETS_SQL,
    "route_repo_events": repositories.ROUTE_REPO_EVENTS_SQL,
    "event_type_counts": repositories.EVENT_TYPE_COUNTS_SQL,
    "repo_langs": repositories.REPO_LANGS_SQL,
    "push_commits": repositories.PUSH_COMMITS_SQL,
    "quarantined_events": repositories.QUARANTINED_EVENTS_SQL,
    "recovered_langs": repositories.RECOVERED_LANGS_SQL,
    "unseen_repos": repositories.UNSEEN_REPOS_SQL,
    "repair_langs": repositories.REPAIR_LANGS_SQL,
    "language_activity": repositories.LANGUAGE_ACTIVITY_SQL,
    "language_activity_sum": repositories.LANGUAGE_ACTIVITY_SUM_SQL,
    "join_commit_langs": repositories.JOIN_COMMIT_LANGS_SQL,
    "repo_language_lookup": repositories.REPO_LANGUAGE_LOOKUP_SQL,
    "push_size_by_repo": repositories.PUSH_SIZE_BY_REPO_SQL,
    "push_size_by_repo_day": repositories.PUSH_SIZE_BY_REPO_DAY_SQL,
    "language_coverage": repositories.LANGUAGE_COVERAGE_SQL,
    "monthly_language_totals": trends.MONTHLY_LANGUAGE_TOTALS_SQL,
    "language_history": trends.LANGUAGE_HISTORY_SQL,
    "language_totals": trends.LANGUAGE_TOTALS_SQL,
    "top_languages": trends.TOP_LANGUAGES_SQL,
    "activity_edge_rows": trends.ACTIVITY_EDGE_ROWS_SQL,
    "describe_push_sizes": trends.DESCRIBE_PUSH_SIZES_SQL,
    "compare_periods": trends.COMPARE_PERIODS_SQL,
    "compare_calendar_years": trends.COMPARE_CALENDAR_YEARS_SQL,
    "period_delta": trends.PERIOD_DELTA_SQL,
    "rank_comparison": trends.RANK_COMPARISON_SQL,
    "languages_above_threshold": trends.LANGUAGES_ABOVE_THRESHOLD_SQL,
}
