"""Every named query against its DuckDB statement, on small and dirty tables."""

import os

import pytest

from postlytics.plans import history, ingest, jobs, requests, store, windows
from tests.compare import diff, duckdb_connection

PAIRS = {
    "hashtag_totals": (history.hashtag_totals, history.HASHTAG_TOTALS_SQL),
    "hashtag_totals_by_language": (history.hashtag_totals_by_language, history.HASHTAG_TOTALS_BY_LANGUAGE_SQL),
    "hashtags_per_hour": (history.hashtags_per_hour, history.HASHTAGS_PER_HOUR_SQL),
    "posts_per_hour": (history.posts_per_hour, history.POSTS_PER_HOUR_SQL),
    "normalized_hashtag_totals": (history.normalized_hashtag_totals, history.NORMALIZED_HASHTAG_TOTALS_SQL),
    "top_normalized_hashtags": (history.top_normalized_hashtags, history.TOP_NORMALIZED_HASHTAGS_SQL),
    "top_authors": (history.top_authors, history.TOP_AUTHORS_SQL),
    "distinct_top_authors": (history.distinct_top_authors, history.DISTINCT_TOP_AUTHORS_SQL),
    "top_display_names": (history.top_display_names, history.TOP_DISPLAY_NAMES_SQL),
    "hourly_activity": (history.hourly_activity, history.HOURLY_ACTIVITY_SQL),
    "raw_hashtag_tokens": (history.raw_hashtag_tokens, history.RAW_HASHTAG_TOKENS_SQL),
    "post_hashtag_counts": (history.post_hashtag_counts, history.POST_HASHTAG_COUNTS_SQL),
    "normalized_hashtag_tokens": (history.normalized_hashtag_tokens, history.NORMALIZED_HASHTAG_TOKENS_SQL),
    "post_hours": (history.post_hours, history.POST_HOURS_SQL),
    "portuguese_posts": (history.portuguese_posts, history.PORTUGUESE_POSTS_SQL),
    "sample_posts": (history.sample_posts, history.SAMPLE_POSTS_SQL),
    "sliding_hashtag_counts": (windows.sliding_hashtag_counts, windows.SLIDING_HASHTAG_COUNTS_SQL),
    "ranked_window_hashtags": (windows.ranked_window_hashtags, windows.RANKED_WINDOW_HASHTAGS_SQL),
    "sliding_hashtags_per_hour": (windows.sliding_hashtags_per_hour, windows.SLIDING_HASHTAGS_PER_HOUR_SQL),
    "ranked_window_hours": (windows.ranked_window_hours, windows.RANKED_WINDOW_HOURS_SQL),
    "sliding_top_authors": (windows.sliding_top_authors, windows.SLIDING_TOP_AUTHORS_SQL),
    "sliding_top_distinct_authors": (windows.sliding_top_distinct_authors, windows.SLIDING_TOP_DISTINCT_AUTHORS_SQL),
    "arrival_counts": (windows.arrival_counts, windows.ARRIVAL_COUNTS_SQL),
    "window_assignments": (windows.window_assignments, windows.WINDOW_ASSIGNMENTS_SQL),
    "window_totals": (windows.window_totals, windows.WINDOW_TOTALS_SQL),
    "hashtag_counts_60s_windows": (windows.hashtag_counts_60s_windows, windows.HASHTAG_COUNTS_60S_WINDOWS_SQL),
    "stored_hashtag_counts_as_of": (windows.stored_hashtag_counts_as_of, windows.STORED_HASHTAG_COUNTS_AS_OF_SQL),
    "stored_hourly_counts_as_of": (windows.stored_hourly_counts_as_of, windows.STORED_HOURLY_COUNTS_AS_OF_SQL),
    "hashtag_store_drift": (windows.hashtag_store_drift, windows.HASHTAG_STORE_DRIFT_SQL),
    "leaderboard_as_of": (windows.leaderboard_as_of, windows.LEADERBOARD_AS_OF_SQL),
    "read_hashtag_counts": (store.read_hashtag_counts, store.READ_HASHTAG_COUNTS_SQL),
    "read_hourly_counts": (store.read_hourly_counts, store.READ_HOURLY_COUNTS_SQL),
    "read_top_users": (store.read_top_users, store.READ_TOP_USERS_SQL),
    "leaderboard_entries": (store.leaderboard_entries, store.LEADERBOARD_ENTRIES_SQL),
    "chat_report_job": (store.chat_report_job, store.CHAT_REPORT_JOB_SQL),
    "validate_requests": (requests.validate_requests, requests.VALIDATE_REQUESTS_SQL),
    "keyword_posts": (requests.keyword_posts, requests.KEYWORD_POSTS_SQL),
    "topic_summary_job": (requests.topic_summary_job, requests.TOPIC_SUMMARY_JOB_SQL),
    "popular_hashtags_job": (jobs.popular_hashtags_job, jobs.POPULAR_HASHTAGS_JOB_SQL),
    "hashtags_by_hour_job": (jobs.hashtags_by_hour_job, jobs.HASHTAGS_BY_HOUR_JOB_SQL),
    "top_followers_job": (jobs.top_followers_job, jobs.TOP_FOLLOWERS_JOB_SQL),
    "topic_ingest_job": (jobs.topic_ingest_job, jobs.TOPIC_INGEST_JOB_SQL),
    "running_posts_per_hour": (jobs.running_posts_per_hour, jobs.RUNNING_POSTS_PER_HOUR_SQL),
    "running_hashtag_counts": (jobs.running_hashtag_counts, jobs.RUNNING_HASHTAG_COUNTS_SQL),
    "running_top_hashtags": (jobs.running_top_hashtags, jobs.RUNNING_TOP_HASHTAGS_SQL),
    "running_top_display_names": (jobs.running_top_display_names, jobs.RUNNING_TOP_DISPLAY_NAMES_SQL),
    "rejected_feed_records": (ingest.rejected_feed_records, ingest.REJECTED_FEED_RECORDS_SQL),
    "top_hashtags_per_hour": (history.top_hashtags_per_hour, history.TOP_HASHTAGS_PER_HOUR_SQL),
    "closing_hashtag_counts": (jobs.sliding_hashtag_counts, windows.SLIDING_HASHTAG_COUNTS_SQL),
    "closing_hashtag_minutes": (jobs.hashtag_counts_60s_windows, windows.HASHTAG_COUNTS_60S_WINDOWS_SQL),
    "closing_hashtags_per_hour": (jobs.sliding_hashtags_per_hour, windows.SLIDING_HASHTAGS_PER_HOUR_SQL),
    "closing_top_authors": (jobs.sliding_top_authors, windows.SLIDING_TOP_AUTHORS_SQL),
    "closing_top_distinct_authors": (jobs.sliding_top_distinct_authors, windows.SLIDING_TOP_DISTINCT_AUTHORS_SQL),
    "trending_hashtags_job": (jobs.trending_hashtags_job, jobs.TRENDING_HASHTAGS_JOB_SQL),
    "post_history_job": (jobs.post_history_job, jobs.POST_HISTORY_JOB_SQL),
    "timed_analysis_job": (jobs.timed_analysis_job, jobs.TIMED_ANALYSIS_JOB_SQL),
    "leaderboard_changes": (windows.leaderboard_changes, windows.LEADERBOARD_CHANGES_SQL),
    "hashtag_reach": (history.hashtag_reach, history.HASHTAG_REACH_SQL),
    "related_hashtags": (history.related_hashtags, history.RELATED_HASHTAGS_SQL),
    "hashtag_spellings": (history.hashtag_spellings, history.HASHTAG_SPELLINGS_SQL),
    "compact_stores_job": (store.compact_stores_job, store.COMPACT_STORES_JOB_SQL),
    "author_history_job": (jobs.author_history_job, jobs.AUTHOR_HISTORY_JOB_SQL),
    "purge_deleted_posts_job": (jobs.purge_deleted_posts_job, jobs.PURGE_DELETED_POSTS_JOB_SQL),
    "stored_hashtag_counts_series": (
        windows.stored_hashtag_counts_series,
        windows.STORED_HASHTAG_COUNTS_SERIES_SQL,
    ),
}

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    return {folder: duckdb_connection(os.path.join(data_root, folder)) for folder in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, data_root, connections, name, folder):
    query, sql = PAIRS[name]
    tables = os.path.join(data_root, folder)
    problem = diff(query(spark, tables), connections[folder], sql)
    assert problem is None, problem
