"""Aggregates over all history (no time window)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.hashtags import normalized_hashtag_count, raw_hashtag_count
from postlytics.functions.timefmt import hour_label
from postlytics.operators.ranking import count_order, hashtag_counts, rank_within


def hashtag_totals(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each raw hashtag over all posts, per ``by`` columns."""
    return hashtag_counts(posts, by=by).select(*by, "hashtag", "mentions")


def normalized_hashtag_totals(posts: DataFrame) -> DataFrame:
    """Occurrences of each normalized hashtag over all posts."""
    return hashtag_counts(posts, normalized=True).select("hashtag", "mentions")


def _dated(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("created_at").isNotNull()).withColumn(
        "hour", hour_label(F.col("created_at"))
    )


def hashtags_per_hour(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of raw hashtag counts per creation hour; hours with 0 are kept."""
    return (
        _dated(posts)
        .groupBy(*by, "hour")
        .agg(F.sum(raw_hashtag_count(F.col("text"))).alias("mentions"))
    )


def posts_per_hour(posts: DataFrame) -> DataFrame:
    """Number of posts per creation hour."""
    return _dated(posts).groupBy("hour").agg(F.count(F.lit(1)).alias("posts"))


def hourly_activity(posts: DataFrame) -> DataFrame:
    """Per creation hour: posts, raw hashtags and normalized hashtags, in one pass."""
    return (
        _dated(posts)
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum(raw_hashtag_count(F.col("text"))).alias("raw_hashtags"),
            F.sum(normalized_hashtag_count(F.col("text"))).alias("normalized_hashtags"),
        )
    )


def top_hashtags_per_hour(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent raw hashtags of each creation hour, ranked.

    Counts are reduced per (hour, hashtag) before the shuffle and the ranking
    keeps k rows per hour in every task, so an hour dominated by one burst
    costs no more than any other.
    """
    counts = hashtag_counts(_dated(posts), by=["hour"])
    ranked = rank_within(counts, ["hour"], count_order(), k)
    return ranked.select("hour", "rank", "hashtag", "mentions")
