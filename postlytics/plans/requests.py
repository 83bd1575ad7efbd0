"""Queries over the tracked analysis requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import filters, requests, summary
from postlytics.plans.common import posts, table
from postlytics.session import new_run_folder
from postlytics.sources.store import upsert_results

# DuckDB: the words of a text by the keyword rule (lower-cased, split on
# anything but letters, digits and '_', empty pieces dropped).
_WORDS_OF_TEXT = "list_filter(regexp_split_to_array(lower(text), '[^\\p{L}\\p{N}_]+'), lambda w: w <> '')"
_WORDS_OF_ALT = "list_filter(regexp_split_to_array(lower(a), '[^\\p{L}\\p{N}_]+'), lambda w: w <> '')"

# DuckDB: every request joined with the posts rows (any language) it matches.
MATCHED_POSTS_SQL = f"""
SELECT r.request_id, r.mode, p.post_id, p.created_at, p.received_at, p.lang, p.text,
       p.screen_name, p.user_name, p.followers_count
FROM (SELECT *, {_WORDS_OF_TEXT} AS words FROM posts) p
JOIN (SELECT request_id, mode,
             list_filter(list_transform(string_split(terms, ','), lambda a: {_WORDS_OF_ALT}),
                         lambda ws: len(ws) > 0) AS alts
      FROM tracked_terms) r
  ON len(list_filter(r.alts, lambda alt: list_has_all(p.words, alt))) > 0
"""


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every request: bad_mode, no_terms or ok."""
    return requests.validate_requests(table(spark, tables_dir, "tracked_terms"))


def keyword_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the posts (any language) whose text matches its terms."""
    tracked = table(spark, tables_dir, "tracked_terms")
    matched = filters.match_requests(
        posts(spark, tables_dir), tracked, broadcast_anchors=filters.anchors_fit_broadcast(tracked)
    )
    return matched.select("request_id", "post_id", "received_at")


KEYWORD_POSTS_SQL = f"""
SELECT request_id, post_id, received_at FROM ({MATCHED_POSTS_SQL})
"""

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, upper(mode) AS mode_key,
       CASE WHEN mode IS NULL OR upper(mode) NOT IN
                 ('HASHTAGS_MAIS_POPULARES', 'HASHTAGS_POR_HORA', 'USUARIOS_COM_MAIS_SEGUIDORES') THEN 'bad_mode'
            WHEN coalesce(len(list_filter(list_transform(string_split(terms, ','), lambda a: {_WORDS_OF_ALT}),
                                          lambda ws: len(ws) > 0)), 0) = 0 THEN 'no_terms'
            ELSE 'ok' END AS status
FROM tracked_terms
"""


def topic_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores one summary per request, with top hashtags, hourly sums and top users; returns the store's rows."""
    tracked = table(spark, tables_dir, "tracked_terms")
    summaries = summary.topic_summary(
        posts(spark, tables_dir), tracked, broadcast_anchors=filters.anchors_fit_broadcast(tracked)
    )
    store = new_run_folder(spark, "topic-summaries")
    upsert_results(summaries, store, ["request_id"], ["topic"], SUMMARY_VALUES, version=0)
    return spark.read.parquet(store).select("request_id", *SUMMARY_VALUES)


SUMMARY_VALUES = ["topic", "hashtags", "hours", "top_users"]


TOPIC_SUMMARY_JOB_SQL = f"""
WITH m AS ({MATCHED_POSTS_SQL}),
tag_counts AS (
  SELECT request_id, hashtag, count(*) AS mentions
  FROM (SELECT request_id, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS hashtag FROM m)
  GROUP BY request_id, hashtag),
tags AS (
  SELECT request_id, map_from_entries(list((hashtag, mentions))) AS hashtags
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY mentions DESC, hashtag) AS rn FROM tag_counts)
  WHERE rn <= 10 GROUP BY request_id),
hours AS (
  SELECT request_id, map_from_entries(list((hour, mentions))) AS hours
  FROM (SELECT request_id, strftime(timezone('UTC', created_at), '%Y-%m-%d %H') AS hour,
               CAST(sum(coalesce(len(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))), 0)) AS BIGINT)
                 AS mentions
        FROM m WHERE created_at IS NOT NULL GROUP BY ALL)
  GROUP BY request_id),
users AS (
  SELECT request_id, map_from_entries(list((screen_name, followers_count))) AS top_users
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY followers_count DESC, screen_name) AS rn
        FROM (SELECT request_id, screen_name, max(followers_count) AS followers_count FROM m
              WHERE screen_name IS NOT NULL AND followers_count IS NOT NULL GROUP BY ALL))
  WHERE rn <= 5 GROUP BY request_id)
SELECT t.request_id, t.terms AS topic,
       coalesce(tags.hashtags, MAP([]::VARCHAR[], []::BIGINT[])) AS hashtags,
       coalesce(hours.hours, MAP([]::VARCHAR[], []::BIGINT[])) AS hours,
       coalesce(users.top_users, MAP([]::VARCHAR[], []::BIGINT[])) AS top_users
FROM tracked_terms t
LEFT JOIN tags USING (request_id) LEFT JOIN hours USING (request_id) LEFT JOIN users USING (request_id)
"""
