"""Queries over the keyed result stores, as the query service and chat bot read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import results
from postlytics.plans.common import table
from postlytics.session import new_run_folder
from postlytics.sources.store import compact_store, write_store_version


def _current(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        results.current_hashtag_counts(table(spark, tables_dir, "hashtag_count_writes")),
        results.current_hourly_counts(table(spark, tables_dir, "hourly_count_writes")),
        results.current_leaderboard(table(spark, tables_dir, "leaderboard_writes")),
    )


def read_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag count the store currently holds."""
    return results.current_hashtag_counts(table(spark, tables_dir, "hashtag_count_writes"))


READ_HASHTAG_COUNTS_SQL = """
SELECT hashtag, arg_max(mentions, (written_at, batch_id, mentions)) AS mentions
FROM hashtag_count_writes GROUP BY hashtag
"""


def read_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hourly count the store currently holds, 0 included."""
    return results.current_hourly_counts(table(spark, tables_dir, "hourly_count_writes"))


READ_HOURLY_COUNTS_SQL = """
SELECT hour, arg_max(mentions, (written_at, batch_id, mentions)) AS mentions
FROM hourly_count_writes GROUP BY hour
"""


def read_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard row the store currently holds."""
    return results.current_leaderboard(table(spark, tables_dir, "leaderboard_writes"))


READ_TOP_USERS_SQL = """
SELECT id, arg_max(users, (written_at, batch_id)) AS users FROM leaderboard_writes GROUP BY id
"""


def leaderboard_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry of the current leaderboard."""
    return results.leaderboard_entries(read_top_users(spark, tables_dir))


LEADERBOARD_ENTRIES_SQL = """
SELECT id, unnest(map_values(users)) AS screen_name, unnest(map_keys(users)) AS followers_count
FROM (SELECT id, arg_max(users, (written_at, batch_id)) AS users FROM leaderboard_writes GROUP BY id)
"""


def chat_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chat bot's report lines over the current store state."""
    hashtags, hours, leaderboard = _current(spark, tables_dir)
    return results.report_lines(leaderboard, hashtags, hours)


CHAT_REPORT_JOB_SQL = f"""
SELECT section, label, count, label || ', ' || CAST(count AS VARCHAR) AS line FROM (
  SELECT 'users' AS section, screen_name AS label, followers_count AS count FROM ({LEADERBOARD_ENTRIES_SQL})
  UNION ALL
  SELECT 'hashtags', hashtag, mentions FROM ({READ_HASHTAG_COUNTS_SQL})
  UNION ALL
  SELECT 'hours', hour, mentions FROM ({READ_HOURLY_COUNTS_SQL})
)
"""


def export_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the current store state as JSON lines with the served field names, one folder per kind."""
    hashtags, hours, leaderboard = _current(spark, tables_dir)
    return results.write_export(results.export_results(hashtags, hours, leaderboard), new_run_folder(spark, "export"))


STORES = {
    "hashtags": ("hashtag_count_writes", "hashtag", ["written_at", "batch_id", "mentions"], "mentions"),
    "hours": ("hourly_count_writes", "hour", ["written_at", "batch_id", "mentions"], "mentions"),
    "top5": ("leaderboard_writes", "id", ["written_at", "batch_id"], "users"),
}
"""Each keyed store's change log, key, order of writes and stored value."""


def compact_stores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compacts the three keyed stores to one current row per key; ``replaced`` counts the writes dropped.

    The change logs are landed as stores of this run, since the given ones stay
    as they are. A second compaction finds nothing to merge and removes the
    versions that the first one replaced.
    """
    run, parts = new_run_folder(spark, "compaction"), []
    for store, (log, key, order, value) in STORES.items():
        path = f"{run}/{store}"
        write_store_version(table(spark, tables_dir, log), path, 0)
        for _ in range(2):
            rows = compact_store(spark, path, [key], order, [value])
        held = {"mentions": F.lit(None).cast("long"), "users": F.lit(None).cast("map<bigint,string>"), value: F.col(value)}
        parts.append(rows.select(F.lit(store).alias("store"), F.col(key).alias("key"), *[c.alias(n) for n, c in held.items()], "batch_id", "written_at", "replaced"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _compacted_sql(store: str) -> str:
    log, key, order, value = STORES[store]
    held = {"mentions": "NULL::BIGINT", "users": "NULL::MAP(BIGINT, VARCHAR)", value: value}
    return f"""
SELECT '{store}' AS store, {key} AS key, {held["mentions"]} AS mentions, {held["users"]} AS users, batch_id, written_at,
       count(*) OVER (PARTITION BY {key}) - 1 AS replaced
FROM {log} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {", ".join(f"{c} DESC" for c in order)}) = 1
"""


COMPACT_STORES_JOB_SQL = " UNION ALL ".join(f"({_compacted_sql(store)})" for store in STORES)
