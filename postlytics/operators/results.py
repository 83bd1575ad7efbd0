"""Reading the keyed result stores and presenting them.

The stores are change logs; their current state is the latest write per key
(``sources.store.latest_per_key``). Reports and exports are built from that
state as DataFrames, so nothing passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.sources.store import latest_per_key


def current_hashtag_counts(log: DataFrame) -> DataFrame:
    """Current count per hashtag: latest ``written_at``, then batch, then count."""
    return latest_per_key(log, ["hashtag"], ["written_at", "batch_id", "mentions"], ["mentions"])


def current_hourly_counts(log: DataFrame) -> DataFrame:
    """Current count per hour label, 0 included."""
    return latest_per_key(log, ["hour"], ["written_at", "batch_id", "mentions"], ["mentions"])


def current_leaderboard(log: DataFrame) -> DataFrame:
    """Current leaderboard row per id; a null or empty map stays as stored."""
    return latest_per_key(log, ["id"], ["written_at", "batch_id"], ["users"])


def leaderboard_entries(current: DataFrame) -> DataFrame:
    """One row per map entry of the current leaderboard rows."""
    return current.select("id", F.explode("users").alias("followers_count", "screen_name")).select(
        "id", "screen_name", "followers_count"
    )


def report_lines(leaderboard: DataFrame, hashtags: DataFrame, hours: DataFrame) -> DataFrame:
    """Text lines ``label, count`` in three sections: users, hashtags, hours."""
    users = leaderboard_entries(leaderboard).select(
        F.lit("users").alias("section"),
        F.col("screen_name").alias("label"),
        F.col("followers_count").alias("count"),
    )
    tags = hashtags.select(
        F.lit("hashtags").alias("section"), F.col("hashtag").alias("label"), F.col("mentions").alias("count")
    )
    hrs = hours.select(
        F.lit("hours").alias("section"), F.col("hour").alias("label"), F.col("mentions").alias("count")
    )
    lines = users.unionByName(tags).unionByName(hrs)
    return lines.withColumn(
        "line", F.concat(F.col("label"), F.lit(", "), F.col("count").cast("string"))
    )


def export_results(hashtags: DataFrame, hours: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """``kind, value`` JSON rows with the field names the query service serves."""
    keep_nulls = {"ignoreNullFields": "false"}
    tags = hashtags.select(
        F.lit("hashtags").alias("kind"),
        F.to_json(F.struct(F.col("hashtag"), F.col("mentions").alias("countTweets")), keep_nulls).alias("value"),
    )
    hrs = hours.select(
        F.lit("hours").alias("kind"),
        F.to_json(F.struct(F.col("hour").alias("createdAt"), F.col("mentions").alias("countTweets")), keep_nulls).alias(
            "value"
        ),
    )
    top = leaderboard.select(
        F.lit("top5").alias("kind"),
        F.to_json(F.struct(F.col("id"), F.col("users")), keep_nulls).alias("value"),
    )
    return tags.unionByName(hrs).unionByName(top)


def write_export(exported: DataFrame, path: str) -> DataFrame:
    """Writes each kind as JSON lines to its own folder under ``path``; returns what was written."""
    exported.write.mode("overwrite").partitionBy("kind").text(path)
    return exported.sparkSession.read.schema("value string, kind string").text(path).select("kind", "value")


def read_hashtag_counts(spark, path: str) -> DataFrame:
    """Current hashtag counts of the change log stored at ``path``."""
    return current_hashtag_counts(spark.read.parquet(path))


def read_hourly_counts(spark, path: str) -> DataFrame:
    """Current hourly counts of the change log stored at ``path``."""
    return current_hourly_counts(spark.read.parquet(path))


def read_top_users(spark, path: str) -> DataFrame:
    """Current leaderboard row of the change log stored at ``path``."""
    return current_leaderboard(spark.read.parquet(path))
