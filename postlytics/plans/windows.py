"""Queries over sliding windows of Portuguese posts, and the stores they fill."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import filters, windows
from postlytics.plans.common import posts


def _epoch(text: str) -> int:
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())


# Time at which the stored-count queries read the windowed stores.
STORE_AS_OF = "2026-05-17 23:00:00"
# Minute grid on which the leaderboard is read, first and last point inclusive.
LEADERBOARD_GRID = ("2026-05-17 20:00:00", "2026-05-18 02:00:00", 60)


def _portuguese(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_language(posts(spark, tables_dir), "pt")


# DuckDB: every Portuguese post once per 30 s window sliding by 1 s, as the
# window's end (its start is 30 s earlier).
_PT_WINDOWS_30_1 = """
SELECT *, make_timestamptz((epoch_us(received_at) // 1000000 + i) * 1000000) AS window_end
FROM posts, range(1, 31) r(i) WHERE lang = 'pt'
"""
_RAW = "list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))"
_HOUR = "strftime(timezone('UTC', created_at), '%Y-%m-%d %H')"


def sliding_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hashtag counts of Portuguese posts per 30 s window sliding by 1 s."""
    return windows.sliding_hashtag_counts(_portuguese(spark, tables_dir), 30, 1)


SLIDING_HASHTAG_COUNTS_SQL = f"""
SELECT window_end - INTERVAL 30 SECOND AS window_start, window_end, hashtag, count(*) AS mentions
FROM (SELECT window_end, unnest({_RAW}) AS hashtag FROM ({_PT_WINDOWS_30_1}))
GROUP BY window_end, hashtag
"""


def ranked_window_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag of each window ranked by count, then hashtag."""
    return windows.rank_hashtags(sliding_hashtag_counts(spark, tables_dir))


RANKED_WINDOW_HASHTAGS_SQL = f"""
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY mentions DESC, hashtag) AS rank,
       hashtag, mentions
FROM ({SLIDING_HASHTAG_COUNTS_SQL})
"""


def sliding_hashtags_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30 s window, raw hashtag sums of Portuguese posts per creation hour."""
    return windows.sliding_hashtags_per_hour(_portuguese(spark, tables_dir), 30, 1)


SLIDING_HASHTAGS_PER_HOUR_SQL = f"""
SELECT window_end - INTERVAL 30 SECOND AS window_start, window_end, {_HOUR} AS hour,
       CAST(sum(coalesce(len({_RAW}), 0)) AS BIGINT) AS mentions
FROM ({_PT_WINDOWS_30_1}) WHERE created_at IS NOT NULL
GROUP BY window_end, hour
"""


def ranked_window_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hours of each window ranked by hashtag sum, then hour."""
    return windows.rank_hours(sliding_hashtags_per_hour(spark, tables_dir))


RANKED_WINDOW_HOURS_SQL = f"""
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY mentions DESC, hour) AS rank,
       hour, mentions
FROM ({SLIDING_HASHTAGS_PER_HOUR_SQL})
"""


def sliding_top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30 s window, the five Portuguese posts with most followers."""
    return windows.sliding_top_authors(_portuguese(spark, tables_dir), 30, 1, 5)


SLIDING_TOP_AUTHORS_SQL = f"""
SELECT * FROM (
  SELECT window_end - INTERVAL 30 SECOND AS window_start, window_end,
         row_number() OVER (PARTITION BY window_end ORDER BY followers_count DESC, screen_name, post_id) AS rank,
         post_id, screen_name, followers_count
  FROM ({_PT_WINDOWS_30_1}) WHERE followers_count IS NOT NULL AND screen_name IS NOT NULL
) WHERE rank <= 5
"""


def sliding_top_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30 s window, the five distinct Portuguese-posting authors with most followers."""
    return windows.sliding_top_distinct_authors(_portuguese(spark, tables_dir), 30, 1, 5)


SLIDING_TOP_DISTINCT_AUTHORS_SQL = f"""
SELECT * FROM (
  SELECT window_end - INTERVAL 30 SECOND AS window_start, window_end,
         row_number() OVER (PARTITION BY window_end ORDER BY followers_count DESC, screen_name) AS rank,
         screen_name, followers_count
  FROM (SELECT window_end, screen_name, max(followers_count) AS followers_count
        FROM ({_PT_WINDOWS_30_1}) WHERE followers_count IS NOT NULL AND screen_name IS NOT NULL
        GROUP BY window_end, screen_name)
) WHERE rank <= 5
"""


def leaderboard_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 s windows at which the leaderboard of Portuguese posts changes, with the new map."""
    return windows.leaderboard_changes(_portuguese(spark, tables_dir), 30, 1, 5)


LEADERBOARD_CHANGES_SQL = f"""
WITH maps AS (
  SELECT window_end, map_from_entries(list((followers_count, screen_name) ORDER BY followers_count)) AS users
  FROM (SELECT window_end, followers_count, arg_max(screen_name, rank) AS screen_name
        FROM ({SLIDING_TOP_AUTHORS_SQL}) GROUP BY window_end, followers_count)
  GROUP BY window_end),
ends AS (SELECT window_end FROM maps UNION SELECT window_end + INTERVAL 1 SECOND FROM maps)
SELECT e.window_end - INTERVAL 30 SECOND AS window_start, e.window_end, coalesce(m.users, MAP([]::BIGINT[], []::VARCHAR[])) AS users
FROM ends e LEFT JOIN maps m USING (window_end) LEFT JOIN maps b ON b.window_end = e.window_end - INTERVAL 1 SECOND
WHERE m.users IS DISTINCT FROM b.users
"""


def arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portuguese posts arriving in each one-second interval."""
    return windows.arrival_counts(_portuguese(spark, tables_dir), 1)


ARRIVAL_COUNTS_SQL = """
SELECT make_timestamptz(s * 1000000) AS window_start, make_timestamptz((s + 1) * 1000000) AS window_end,
       count(*) AS posts
FROM (SELECT epoch_us(received_at) // 1000000 AS s FROM posts WHERE lang = 'pt')
GROUP BY s
"""


def window_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post, any language, once per 30 s window covering its arrival."""
    return windows.assign_windows(posts(spark, tables_dir), 30, 1)


WINDOW_ASSIGNMENTS_SQL = """
SELECT window_end - INTERVAL 30 SECOND AS window_start, window_end,
       post_id, created_at, received_at, lang, text, screen_name, user_name, followers_count
FROM (SELECT *, make_timestamptz((epoch_us(received_at) // 1000000 + i) * 1000000) AS window_end
      FROM posts, range(1, 31) r(i))
"""


def window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30 s window: Portuguese posts, distinct raw hashtags, distinct hours."""
    return windows.window_totals(_portuguese(spark, tables_dir), 30, 1)


WINDOW_TOTALS_SQL = f"""
SELECT p.window_start, p.window_end, p.posts, coalesce(h.hashtags, 0) AS hashtags, coalesce(o.hours, 0) AS hours
FROM (SELECT window_end - INTERVAL 30 SECOND AS window_start, window_end, count(*) AS posts
      FROM ({_PT_WINDOWS_30_1}) GROUP BY window_end) p
LEFT JOIN (SELECT window_end, count(DISTINCT hashtag) AS hashtags
           FROM (SELECT window_end, unnest({_RAW}) AS hashtag FROM ({_PT_WINDOWS_30_1}))
           GROUP BY window_end) h USING (window_end)
LEFT JOIN (SELECT window_end, count(DISTINCT {_HOUR}) AS hours
           FROM ({_PT_WINDOWS_30_1}) WHERE created_at IS NOT NULL GROUP BY window_end) o USING (window_end)
"""


def approx_window_distinct_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raw hashtags per 30 s window of Portuguese posts."""
    return windows.approx_window_distinct_hashtags(_portuguese(spark, tables_dir), 30, 1)


def hashtag_counts_60s_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hashtag counts of Portuguese posts in 60 s windows sliding by 15 s."""
    return windows.sliding_hashtag_counts(_portuguese(spark, tables_dir), 60, 15)


HASHTAG_COUNTS_60S_WINDOWS_SQL = f"""
SELECT window_end - INTERVAL 60 SECOND AS window_start, window_end, hashtag, count(*) AS mentions
FROM (SELECT make_timestamptz(((epoch_us(received_at) // 1000000) // 15 * 15 + i * 15) * 1000000) AS window_end,
             unnest({_RAW}) AS hashtag
      FROM posts, range(1, 5) r(i) WHERE lang = 'pt')
GROUP BY window_end, hashtag
"""


def stored_hashtag_counts_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the windowed hashtag store holds at 23:00 UTC: each hashtag's latest window count."""
    panes = windows.hashtag_panes(_portuguese(spark, tables_dir), 1)
    return windows.latest_window_values(panes, "hashtag", 30, 1, _epoch(STORE_AS_OF))


STORED_HASHTAG_COUNTS_AS_OF_SQL = f"""
SELECT hashtag, arg_max(mentions, window_end) AS mentions, max(window_end) AS window_end
FROM ({SLIDING_HASHTAG_COUNTS_SQL})
WHERE window_end <= TIMESTAMPTZ '{STORE_AS_OF}+00'
GROUP BY hashtag
"""


def stored_hourly_counts_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the windowed hourly store holds at 23:00 UTC: each hour's latest window sum."""
    panes = windows.hour_panes(_portuguese(spark, tables_dir), 1)
    return windows.latest_window_values(panes, "hour", 30, 1, _epoch(STORE_AS_OF))


STORED_HOURLY_COUNTS_AS_OF_SQL = f"""
SELECT hour, arg_max(mentions, window_end) AS mentions, max(window_end) AS window_end
FROM ({SLIDING_HASHTAGS_PER_HOUR_SQL})
WHERE window_end <= TIMESTAMPTZ '{STORE_AS_OF}+00'
GROUP BY hour
"""


def hashtag_store_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag of Portuguese posts: all-history total beside its stored last-window count.

    After the last arrival the store holds, for each hashtag, its count in
    the window starting at its last one-second pane, which is that pane's
    count; so the total and the stored value come from one aggregation of
    the panes, with no join.
    """
    panes = windows.hashtag_panes(_portuguese(spark, tables_dir), 1)
    per_tag = panes.groupBy("hashtag").agg(
        F.sum("mentions").alias("total"),
        F.max_by("mentions", "pane").alias("stored"),
        F.max("pane").alias("last_pane"),
    )
    return per_tag.select(
        "hashtag", "total", "stored", F.timestamp_seconds(F.col("last_pane") + F.lit(30)).alias("window_end")
    )


HASHTAG_STORE_DRIFT_SQL = f"""
SELECT t.hashtag, t.total, s.mentions AS stored, s.window_end
FROM (SELECT hashtag, count(*) AS total
      FROM (SELECT unnest({_RAW}) AS hashtag FROM posts WHERE lang = 'pt') GROUP BY hashtag) t
JOIN (SELECT hashtag, arg_max(mentions, window_end) AS mentions, max(window_end) AS window_end
      FROM ({SLIDING_HASHTAG_COUNTS_SQL}) GROUP BY hashtag) s USING (hashtag)
"""


def leaderboard_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard row the live job holds at each minute of the span."""
    start, end, step = LEADERBOARD_GRID
    snaps = windows.leaderboard_snapshots_at(_portuguese(spark, tables_dir), _epoch(start), _epoch(end), step, 30, 5)
    return snaps.select("as_of", F.lit("top5").alias("id"), "users")


LEADERBOARD_AS_OF_SQL = f"""
WITH grid AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '{LEADERBOARD_GRID[0]}+00', TIMESTAMPTZ '{LEADERBOARD_GRID[1]}+00',
                                INTERVAL {LEADERBOARD_GRID[2]} SECOND)) AS as_of),
ranked AS (
  SELECT g.as_of, p.followers_count, p.screen_name,
         row_number() OVER (PARTITION BY g.as_of ORDER BY p.followers_count DESC, p.screen_name, p.post_id) AS rank
  FROM grid g JOIN posts p
    ON p.received_at >= g.as_of - INTERVAL 30 SECOND AND p.received_at < g.as_of
  WHERE p.lang = 'pt' AND p.followers_count IS NOT NULL AND p.screen_name IS NOT NULL),
entries AS (
  SELECT as_of, followers_count, arg_max(screen_name, rank) AS screen_name
  FROM ranked WHERE rank <= 5 GROUP BY as_of, followers_count),
maps AS (
  SELECT as_of, map_from_entries(list((followers_count, screen_name))) AS users FROM entries GROUP BY as_of)
SELECT g.as_of, 'top5' AS id, coalesce(m.users, MAP([]::BIGINT[], []::VARCHAR[])) AS users
FROM grid g LEFT JOIN maps m USING (as_of)
"""



def stored_hashtag_counts_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the windowed hashtag store of Portuguese posts holds at each minute of the span."""
    start, end, step = LEADERBOARD_GRID
    panes = windows.hashtag_panes(_portuguese(spark, tables_dir), 1)
    return windows.stored_values_series(panes, "hashtag", _epoch(start), _epoch(end), step, 30)


STORED_HASHTAG_COUNTS_SERIES_SQL = f"""
WITH counts AS ({SLIDING_HASHTAG_COUNTS_SQL}),
grid AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '{LEADERBOARD_GRID[0]}+00', TIMESTAMPTZ '{LEADERBOARD_GRID[1]}+00',
                                INTERVAL {LEADERBOARD_GRID[2]} SECOND)) AS as_of),
keyed AS (SELECT g.as_of, h.hashtag FROM grid g, (SELECT DISTINCT hashtag FROM counts) h)
SELECT k.as_of, k.hashtag, c.mentions, c.window_end
FROM keyed k ASOF JOIN counts c ON k.hashtag = c.hashtag AND c.window_end <= k.as_of
"""
