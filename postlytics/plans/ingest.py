"""Queries over the message topic and the post encoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators.ingest import encode_posts, rejected_records
from postlytics.operators.sql import query_posts
from postlytics.plans.common import feed_records, posts
from postlytics.session import new_run_folder
from postlytics.sources.topic import write_topic

# Default statement of posts_sql_view: posts per creation hour, as the
# analysts' SQL draft asks (the session time zone must be UTC).
POSTS_PER_HOUR_STATEMENT = """
SELECT date_format(created_at, 'yyyy-MM-dd HH') AS hour, count(*) AS posts
FROM posts WHERE created_at IS NOT NULL
GROUP BY date_format(created_at, 'yyyy-MM-dd HH')
"""


def rejected_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that fail decoding, with the first reason that applies."""
    return rejected_records(feed_records(spark, tables_dir))


def publish_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every post as a JSON value, appends them to a text topic and reads them back."""
    folder = new_run_folder(spark, "published-posts")
    write_topic(encode_posts(posts(spark, tables_dir)), fmt="text", path=folder)
    return spark.read.text(folder)


def posts_sql_view(spark: SparkSession, tables_dir: str, sql: str = POSTS_PER_HOUR_STATEMENT) -> DataFrame:
    """Runs ``sql`` over the posts table exposed as the view ``posts``."""
    return query_posts(posts(spark, tables_dir), sql)


def _wrong_type_sql(path: str, kind: str) -> str:
    """DuckDB test that a present JSON field at ``path`` has the wrong type."""
    t = f"json_type(value, '{path}')"
    if kind == "integer":
        too_big = f"({t} = 'UBIGINT' AND CAST(json_extract_string(value, '{path}') AS HUGEINT) > 9223372036854775807)"
        return f"({t} NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR {too_big})"
    allowed = "VARCHAR" if kind == "string" else "OBJECT"
    return f"{t} NOT IN ('NULL', '{allowed}')"


# DuckDB: every topic record with the reason it is dropped, null when kept.
CLASSIFIED_RECORDS_SQL = f"""
SELECT *, CASE
  WHEN value IS NULL THEN 'null'
  WHEN value = '' THEN 'empty'
  WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed'
  WHEN {_wrong_type_sql('$.id', 'integer')} OR {_wrong_type_sql('$.createdAt', 'string')}
    OR {_wrong_type_sql('$.receivedAt', 'string')} OR {_wrong_type_sql('$.lang', 'string')}
    OR {_wrong_type_sql('$.text', 'string')} OR {_wrong_type_sql('$.user', 'object')}
    OR {_wrong_type_sql('$.user.name', 'string')} OR {_wrong_type_sql('$.user.screenName', 'string')}
    OR {_wrong_type_sql('$.user.followersCount', 'integer')} THEN 'wrong_type'
  WHEN json_type(value, '$.id') IS NULL OR json_type(value, '$.id') = 'NULL' THEN 'no_id'
END AS reason
FROM feed_records
"""

REJECTED_FEED_RECORDS_SQL = f"""
SELECT topic, topic_partition, record_offset, reason FROM ({CLASSIFIED_RECORDS_SQL}) WHERE reason IS NOT NULL
"""

# DuckDB: typed posts of the kept records (createdAt read as English
# 12-hour text in UTC, a narrow no-break space counting as a space).
DECODED_POSTS_SQL = f"""
SELECT topic, topic_partition, record_offset,
  CAST(json_extract_string(value, '$.id') AS BIGINT) AS post_id,
  timezone('UTC', try_strptime(replace(json_extract_string(value, '$.createdAt'), chr(8239), ' '),
                               '%b %d, %Y %I:%M:%S %p')) AS created_at,
  coalesce(try_cast(json_extract_string(value, '$.receivedAt') AS TIMESTAMPTZ), record_ts) AS received_at,
  json_extract_string(value, '$.lang') AS lang,
  json_extract_string(value, '$.text') AS text,
  json_extract_string(value, '$.user.screenName') AS screen_name,
  json_extract_string(value, '$.user.name') AS user_name,
  CAST(json_extract_string(value, '$.user.followersCount') AS BIGINT) AS followers_count
FROM ({CLASSIFIED_RECORDS_SQL}) WHERE reason IS NULL
"""
