"""Per-post derived columns and token explosions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.hashtags import normalized_hashtags, raw_hashtag_count, raw_hashtags
from postlytics.functions.timefmt import hour_label


def explode_hashtags(posts: DataFrame, keep: tuple[str, ...] = ("post_id", "received_at")) -> DataFrame:
    """One row per raw hashtag occurrence, with its 1-based ``position``."""
    return posts.select(
        *keep, F.posexplode(raw_hashtags(F.col("text"))).alias("position", "hashtag")
    ).withColumn("position", F.col("position").cast("bigint") + 1)


def explode_normalized_hashtags(
    posts: DataFrame, keep: tuple[str, ...] = ("post_id", "received_at")
) -> DataFrame:
    """One row per normalized hashtag occurrence, with its 1-based ``position``."""
    return posts.select(
        *keep, F.posexplode(normalized_hashtags(F.col("text"))).alias("position", "hashtag")
    ).withColumn("position", F.col("position").cast("bigint") + 1)


def with_hashtag_count(posts: DataFrame, name: str = "n_hashtags") -> DataFrame:
    """Adds the number of raw hashtags of each post (0 for null text)."""
    return posts.withColumn(name, raw_hashtag_count(F.col("text")))


def with_hour(posts: DataFrame, name: str = "hour") -> DataFrame:
    """Adds the UTC creation hour label; null when ``created_at`` is null."""
    return posts.withColumn(name, hour_label(F.col("created_at")))


def project_authors(posts: DataFrame, name_col: str = "screen_name") -> DataFrame:
    """One (followers, name, post) row per post, with no deduplication."""
    return posts.select("followers_count", name_col, "post_id")
