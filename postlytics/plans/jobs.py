"""The streaming jobs, run over landed tables until their input is exhausted.

Each call runs a job in a fresh folder under the session's checkpoint folder
(checkpoint and store), processes all available input with ``availableNow``
and returns what the job's store holds at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import windows as operators
from postlytics.operators.filters import anchors_fit_broadcast, filter_language
from postlytics.operators.requests import requests_for_mode
from postlytics.operators.runs import timed_runs
from postlytics.plans.common import posts, table
from postlytics.plans.ingest import DECODED_POSTS_SQL
from postlytics.plans.requests import MATCHED_POSTS_SQL, VALIDATE_REQUESTS_SQL
from postlytics.schema import MODE_HASHTAGS_BY_HOUR, MODE_POPULAR_HASHTAGS, MODE_TOP_FOLLOWERS
from postlytics.session import new_run_folder
from postlytics.sources.tables import read_posts, spread_over_cores, spread_stream_like, table_path
from postlytics.sources.topic import read_topic
from postlytics.streaming import topic as topic_jobs
from postlytics.streaming import windowed
from postlytics.streaming.authors import run_author_history
from postlytics.streaming.closing import ClosingWindows
from postlytics.streaming.deletions import run_deletions
from postlytics.streaming.history import run_post_history


PER_BATCH = {"maxBytesPerTrigger": str(64 << 30)}
"""How much a micro-batch reads: whole files of about so many bytes."""


def _posts_reader(spark: SparkSession, tables_dir: str):
    path = table_path(tables_dir, "posts")

    def read(streaming: bool) -> DataFrame:
        if not streaming:
            return spread_over_cores(read_posts(spark, path))
        stream = read_posts(spark, path, streaming=True, options=PER_BATCH)
        return spread_stream_like(stream, read_posts(spark, path))

    return read


def _records_reader(spark: SparkSession, tables_dir: str):
    path = table_path(tables_dir, "feed_records")

    def read() -> DataFrame:
        stream = read_topic(spark, fmt="parquet", path=path, options=PER_BATCH)
        return spread_stream_like(stream, read_topic(spark, fmt="parquet", path=path, streaming=False))

    return read


def _windowed_job(spark: SparkSession, tables_dir: str, mode: str, kind: str, name: str) -> DataFrame:
    run = new_run_folder(spark, name)
    requests = requests_for_mode(table(spark, tables_dir, "tracked_terms"), mode)
    return windowed.run_windowed_store_job(
        spark,
        _posts_reader(spark, tables_dir),
        requests,
        kind,
        store=f"{run}/store",
        checkpoint=f"{run}/checkpoint",
        broadcast_anchors=anchors_fit_broadcast(requests),
    )


def popular_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per popular-hashtags request: the stored count of every hashtag after the stream."""
    return _windowed_job(spark, tables_dir, MODE_POPULAR_HASHTAGS, "hashtags", "popular-hashtags")


def hashtags_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtags-by-hour request: the stored hashtag sum of every hour after the stream."""
    return _windowed_job(spark, tables_dir, MODE_HASHTAGS_BY_HOUR, "hours", "hashtags-by-hour")


def top_followers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-followers request: the leaderboard snapshot written for each window."""
    run = new_run_folder(spark, "top-followers")
    requests = requests_for_mode(table(spark, tables_dir, "tracked_terms"), MODE_TOP_FOLLOWERS)
    return windowed.run_top_followers_job(
        spark,
        _posts_reader(spark, tables_dir),
        requests,
        store=f"{run}/store",
        checkpoint=f"{run}/checkpoint",
        broadcast_anchors=anchors_fit_broadcast(requests),
    )


def _closing_windows(
    spark: SparkSession, tables_dir: str, name: str, to_panes: Callable[[DataFrame], DataFrame], to_windows: Callable[[DataFrame], DataFrame], length: int = 30, slide: int = 1, past: int = 0
) -> DataFrame:
    """Streams the Portuguese posts and returns every window, each written once it has closed."""
    run = new_run_folder(spark, name)
    posts = filter_language(_posts_reader(spark, tables_dir)(True), "pt")
    return ClosingWindows(spark, f"{run}/store", to_panes, to_windows, length, slide, past).run(posts, f"{run}/checkpoint")


def sliding_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hashtag counts of Portuguese posts per 30 s window sliding by 1 s, as the windows close."""
    return _closing_windows(spark, tables_dir, "hashtag-windows", operators.hashtag_panes, lambda panes: operators.windowed_sums(panes, "hashtag", 30, 1))


def hashtag_counts_60s_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hashtag counts of Portuguese posts in 60 s windows sliding by 15 s, as the windows close."""
    return _closing_windows(
        spark, tables_dir, "hashtag-minutes", lambda posts: operators.hashtag_panes(posts, 15), lambda panes: operators.windowed_sums(panes, "hashtag", 60, 15), 60, 15
    )


def sliding_hashtags_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30 s window, raw hashtag sums of Portuguese posts per creation hour, as the windows close."""
    return _closing_windows(spark, tables_dir, "hour-windows", operators.hour_panes, lambda panes: operators.windowed_sums(panes, "hour", 30, 1))


def sliding_top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30 s window, the five Portuguese posts with most followers, as the windows close."""
    return _closing_windows(spark, tables_dir, "author-windows", operators.author_pane_candidates, lambda panes: operators.top_authors_of_panes(panes, 30, 1))


def sliding_top_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30 s window, the five distinct Portuguese-posting authors with most followers, as the windows close."""
    return _closing_windows(spark, tables_dir, "distinct-author-windows", operators.distinct_author_panes, lambda panes: operators.distinct_authors_of_panes(panes, 30, 1))


def trending_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute window, the ten hashtags whose use rose most over the minute before, as the windows close."""
    return _closing_windows(spark, tables_dir, "trending", operators.normalized_hashtag_panes, operators.rising_hashtags, 60, 15, 60)


def post_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post once, from its earliest delivery as a landed row or a topic record, with its number of deliveries."""
    run = new_run_folder(spark, "post-history")
    return run_post_history(spark, _posts_reader(spark, tables_dir), _records_reader(spark, tables_dir), f"{run}/store", f"{run}/checkpoint")


def author_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each author kept the same display name and follower count."""
    run = new_run_folder(spark, "author-history")
    return run_author_history(spark, _posts_reader(spark, tables_dir)(True), f"{run}/store", f"{run}/checkpoint")


def purge_deleted_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes the posts that deletion notices in the topic name from the stored history; one row per post named."""
    run = new_run_folder(spark, "deletions")
    return run_deletions(spark, _posts_reader(spark, tables_dir)(True), _records_reader(spark, tables_dir)(), f"{run}/store", f"{run}/checkpoint")


def timed_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the keyed store holds after each one-minute run of every valid request's analysis."""
    return timed_runs(posts(spark, tables_dir), table(spark, tables_dir, "tracked_terms"))


def topic_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded posts of the topic's records, keyed by topic position."""
    run = new_run_folder(spark, "topic-ingest")
    topic_jobs.run_topic_ingest(spark, _records_reader(spark, tables_dir), f"{run}/decoded", f"{run}/checkpoint")
    return topic_jobs.read_ingested_posts(spark, f"{run}/decoded")


def running_posts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded topic posts per creation hour, kept current as records stream in."""
    run = new_run_folder(spark, "running-posts-per-hour")
    return topic_jobs.run_running_counts(
        spark, _records_reader(spark, tables_dir), "hours", f"{run}/store", f"{run}/checkpoint"
    )


def running_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized hashtag counts of decoded topic posts, kept current."""
    run = new_run_folder(spark, "running-hashtag-counts")
    return topic_jobs.run_running_counts(
        spark, _records_reader(spark, tables_dir), "hashtags", f"{run}/store", f"{run}/checkpoint"
    )


def running_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent normalized hashtags of decoded topic posts, kept current."""
    run = new_run_folder(spark, "running-top-hashtags")
    return topic_jobs.run_running_top_hashtags(
        spark, _records_reader(spark, tables_dir), f"{run}/store", f"{run}/checkpoint", k=10
    )


def running_top_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five decoded topic posts with most followers, by display name, kept current."""
    run = new_run_folder(spark, "running-top-display-names")
    return topic_jobs.run_running_top_display_names(
        spark, _records_reader(spark, tables_dir), f"{run}/store", f"{run}/checkpoint", k=5
    )


def approx_running_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An approximate top ten of normalized hashtags with state of 1000 counters."""
    run = new_run_folder(spark, "approx-top-hashtags")
    return topic_jobs.run_approx_top_hashtags(
        spark, _records_reader(spark, tables_dir), f"{run}/store", f"{run}/checkpoint", k=10, counters=1000
    )


# DuckDB statements of the jobs' final results. Matching Portuguese posts of
# each mode's requests are placed in every 30 s window sliding by 1 s.
def _pt_windows_sql(mode: str) -> str:
    return f"""
SELECT *, make_timestamptz((epoch_us(received_at) // 1000000 + i) * 1000000) AS window_end
FROM ({MATCHED_POSTS_SQL}), range(1, 31) r(i)
WHERE lang = 'pt' AND upper(mode) = '{mode}'
"""


_RAW = "list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))"
_HOUR = "strftime(timezone('UTC', created_at), '%Y-%m-%d %H')"

POPULAR_HASHTAGS_JOB_SQL = f"""
SELECT request_id, hashtag, arg_max(mentions, window_end) AS mentions, max(window_end) AS window_end
FROM (SELECT request_id, window_end, hashtag, count(*) AS mentions
      FROM (SELECT request_id, window_end, unnest({_RAW}) AS hashtag FROM ({_pt_windows_sql(MODE_POPULAR_HASHTAGS)}))
      GROUP BY request_id, window_end, hashtag)
GROUP BY request_id, hashtag
"""

HASHTAGS_BY_HOUR_JOB_SQL = f"""
SELECT request_id, hour, arg_max(mentions, window_end) AS mentions, max(window_end) AS window_end
FROM (SELECT request_id, window_end, {_HOUR} AS hour, CAST(sum(coalesce(len({_RAW}), 0)) AS BIGINT) AS mentions
      FROM ({_pt_windows_sql(MODE_HASHTAGS_BY_HOUR)}) WHERE created_at IS NOT NULL
      GROUP BY request_id, window_end, hour)
GROUP BY request_id, hour
"""

TOP_FOLLOWERS_JOB_SQL = f"""
WITH w AS ({_pt_windows_sql(MODE_TOP_FOLLOWERS)}),
ranked AS (
  SELECT request_id, window_end, followers_count, screen_name,
         row_number() OVER (PARTITION BY request_id, window_end
                            ORDER BY followers_count DESC, screen_name, post_id) AS rank
  FROM w WHERE followers_count IS NOT NULL AND screen_name IS NOT NULL),
entries AS (
  SELECT request_id, window_end, followers_count, arg_max(screen_name, rank) AS screen_name
  FROM ranked WHERE rank <= 5 GROUP BY request_id, window_end, followers_count),
maps AS (
  SELECT request_id, window_end, map_from_entries(list((followers_count, screen_name))) AS users
  FROM entries GROUP BY request_id, window_end)
SELECT k.request_id, k.window_end - INTERVAL 30 SECOND AS window_start, k.window_end,
       coalesce(m.users, MAP([]::BIGINT[], []::VARCHAR[])) AS users
FROM (SELECT DISTINCT request_id, window_end FROM w) k
LEFT JOIN maps m USING (request_id, window_end)
"""

_NORMALIZED = (
    "list_filter(regexp_split_to_array(upper(replace(text, 'ß', 'SS')), '[^#A-Z0-9]+'), "
    "lambda x: regexp_full_match(x, '#[A-Z0-9]+'))"
)

TRENDING_HASHTAGS_JOB_SQL = f"""
WITH tokens AS (
  SELECT epoch_us(received_at) // 15000000 AS pane, unnest({_NORMALIZED}) AS hashtag FROM posts WHERE lang = 'pt'),
counts AS (
  SELECT pane - i AS start, hashtag, count(*) FILTER (WHERE i >= 0) AS mentions, count(*) FILTER (WHERE i < 0) AS previous
  FROM tokens, range(-4, 4) r(i) GROUP BY ALL)
SELECT make_timestamptz(start * 15000000) AS window_start, make_timestamptz((start + 4) * 15000000) AS window_end,
       row_number() OVER (PARTITION BY start ORDER BY mentions - previous DESC, mentions DESC, hashtag) AS rank,
       hashtag, mentions, previous, mentions - previous AS rise
FROM counts WHERE mentions > previous QUALIFY rank <= 10
"""

POST_HISTORY_JOB_SQL = f"""
WITH deliveries AS (
  SELECT post_id, created_at, received_at, lang, text, screen_name, user_name, followers_count,
         0 AS feed, NULL AS topic, NULL AS topic_partition, NULL AS record_offset FROM posts
  UNION ALL BY NAME SELECT *, 1 AS feed FROM ({DECODED_POSTS_SQL}))
SELECT post_id, created_at, received_at, lang, text, screen_name, user_name, followers_count,
       count(*) OVER (PARTITION BY post_id) AS deliveries
FROM deliveries
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, feed, topic, topic_partition, record_offset) = 1
"""

# Every post in a run counts for the run's windows that hold it, which end at one of the run's seconds.
_RUN_WINDOWS = f"""
SELECT *, run + e AS window_end
FROM (SELECT *, epoch_us(received_at) // 60000000 * 60 AS run, epoch_us(received_at) // 1000000 AS second FROM ({MATCHED_POSTS_SQL})),
     range(1, 61) r(e)
WHERE lang = 'pt' AND second < run + e AND second >= run + e - 30
"""
TIMED_ANALYSIS_JOB_SQL = f"""
WITH w AS ({_RUN_WINDOWS}),
runs AS (SELECT DISTINCT epoch_us(received_at) // 60000000 * 60 AS run FROM posts),
counted AS (
  SELECT request_id, run, window_end, unnest({_RAW}) AS key, 1 AS weight FROM w WHERE upper(mode) = '{MODE_POPULAR_HASHTAGS}'
  UNION ALL
  SELECT request_id, run, window_end, {_HOUR}, coalesce(len({_RAW}), 0) FROM w
  WHERE upper(mode) = '{MODE_HASHTAGS_BY_HOUR}' AND created_at IS NOT NULL),
stored AS (
  SELECT request_id, run, key, CAST(arg_max(mentions, window_end) AS BIGINT) AS mentions, max(window_end) AS window_end
  FROM (SELECT request_id, run, key, window_end, sum(weight) AS mentions FROM counted GROUP BY ALL) GROUP BY ALL),
ranked AS (
  SELECT request_id, run, followers_count, screen_name,
         row_number() OVER (PARTITION BY request_id, run ORDER BY followers_count DESC, screen_name, post_id) AS rank
  FROM w WHERE upper(mode) = '{MODE_TOP_FOLLOWERS}' AND window_end = run + 60 AND followers_count IS NOT NULL AND screen_name IS NOT NULL),
maps AS (
  SELECT request_id, run, map_from_entries(list((followers_count, screen_name))) AS users
  FROM (SELECT request_id, run, followers_count, arg_max(screen_name, rank) AS screen_name FROM ranked WHERE rank <= 5 GROUP BY ALL)
  GROUP BY ALL),
boards AS (
  SELECT request_id, run FROM ({VALIDATE_REQUESTS_SQL}), runs WHERE status = 'ok' AND mode_key = '{MODE_TOP_FOLLOWERS}')
SELECT request_id, make_timestamptz(run * 1000000) AS run_start, key, mentions, NULL AS users, make_timestamptz(window_end * 1000000) AS window_end
FROM stored
UNION ALL
SELECT request_id, make_timestamptz(run * 1000000), 'top5', NULL, coalesce(users, MAP([]::BIGINT[], []::VARCHAR[])), make_timestamptz((run + 60) * 1000000)
FROM boards LEFT JOIN maps USING (request_id, run)
"""

AUTHOR_HISTORY_JOB_SQL = """
WITH first AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
marked AS (
  SELECT *, coalesce(user_name = lag(user_name) OVER own AND followers_count = lag(followers_count) OVER own, false) AS same
  FROM first WHERE created_at IS NOT NULL AND screen_name IS NOT NULL AND user_name IS NOT NULL AND followers_count IS NOT NULL
  WINDOW own AS (PARTITION BY screen_name ORDER BY created_at, post_id)),
numbered AS (SELECT *, count(*) FILTER (WHERE NOT same) OVER (PARTITION BY screen_name ORDER BY created_at, post_id) AS period FROM marked),
periods AS (
  SELECT screen_name, period, arg_min(post_id, (created_at, post_id)) AS first_post_id, min(created_at) AS valid_from,
         user_name, followers_count, count(*) AS posts
  FROM numbered GROUP BY ALL)
SELECT screen_name, first_post_id, valid_from, lead(valid_from) OVER (PARTITION BY screen_name ORDER BY period) AS valid_to,
       user_name, followers_count, posts
FROM periods
"""

_DELETED = "json_extract(value, '$.delete.status.id')"
PURGE_DELETED_POSTS_JOB_SQL = f"""
WITH notices AS (
  SELECT try_cast(CAST({_DELETED} AS VARCHAR) AS BIGINT) AS post_id, record_ts
  FROM (SELECT * FROM feed_records WHERE json_valid(value)) WHERE json_type({_DELETED}) IN ('BIGINT', 'UBIGINT')),
named AS (SELECT post_id, count(*) AS notices, min(record_ts) AS first_notice_at FROM notices WHERE post_id IS NOT NULL GROUP BY post_id)
SELECT *, (SELECT count(*) FROM posts p WHERE p.post_id = named.post_id) AS posts_removed,
       (SELECT count(*) FROM ({DECODED_POSTS_SQL}) d WHERE d.post_id = named.post_id) AS records_removed
FROM named
"""

TOPIC_INGEST_JOB_SQL = DECODED_POSTS_SQL

RUNNING_POSTS_PER_HOUR_SQL = f"""
SELECT {_HOUR} AS hour, count(*) AS posts FROM ({DECODED_POSTS_SQL}) WHERE created_at IS NOT NULL GROUP BY 1
"""

RUNNING_HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*) AS mentions
FROM (SELECT unnest({_NORMALIZED}) AS hashtag FROM ({DECODED_POSTS_SQL}))
GROUP BY hashtag
"""

RUNNING_TOP_HASHTAGS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY mentions DESC, hashtag) AS rank, hashtag, mentions
  FROM ({RUNNING_HASHTAG_COUNTS_SQL})
) WHERE rank <= 10
"""

RUNNING_TOP_DISPLAY_NAMES_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY followers_count DESC, user_name NULLS LAST, post_id,
                                     topic_partition, record_offset) AS rank,
         user_name, followers_count, post_id
  FROM ({DECODED_POSTS_SQL}) WHERE followers_count IS NOT NULL
) WHERE rank <= 5
"""
