"""Top-k rankings with explicit tie-breaks.

Every ranking orders by a total order and returns a ``rank`` column, so the
result does not depend on partitioning. ``row_number() <= k`` per group lets
Spark place a partial group limit before the shuffle, so each task ships at
most k rows per group however skewed the groups are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.hashtags import normalized_hashtags, raw_hashtags


def rank_within(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int | None = None
) -> DataFrame:
    """Adds ``rank`` (1-based, no gaps) within ``by``; keeps ranks up to ``k``."""
    window = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(window).cast("bigint"))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with their ``rank``.

    A global top-k keeps k rows per task and merges them, instead of sorting
    or ranking the whole input in one partition.
    """
    limited = df.orderBy(*order).limit(k)
    return rank_within(limited.coalesce(1), (), order)


def author_order() -> list[Column]:
    """Posts by followers (most first), then screen name, then post id."""
    return [F.col("followers_count").desc(), F.col("screen_name").asc(), F.col("post_id").asc()]


def distinct_author_order() -> list[Column]:
    """Authors by their highest follower count, then screen name."""
    return [F.col("followers_count").desc(), F.col("screen_name").asc()]


def display_name_order() -> list[Column]:
    """Posts by followers, then display name (nulls last), post id and arrival."""
    return [
        F.col("followers_count").desc(),
        F.col("user_name").asc_nulls_last(),
        F.col("post_id").asc(),
        F.col("received_at").asc(),
    ]


def count_order() -> list[Column]:
    """Hashtags by count (most first), then hashtag."""
    return [F.col("mentions").desc(), F.col("hashtag").asc()]


def author_candidates(posts: DataFrame) -> DataFrame:
    """Posts that can enter a leaderboard: known follower count and screen name."""
    return posts.where(F.col("followers_count").isNotNull() & F.col("screen_name").isNotNull())


def top_authors(posts: DataFrame, k: int = 5, by: Sequence[str] = (), distinct_users: bool = False) -> DataFrame:
    """The k posts whose authors have most followers, by screen name.

    With ``by`` the ranking runs within each group (for instance a window).
    With ``distinct_users`` each screen name first takes its highest count,
    so one author holds at most one place.
    """
    if distinct_users:
        return distinct_top_authors(posts, k, by)
    cands = author_candidates(posts).select(*by, "post_id", "screen_name", "followers_count")
    ranked = rank_within(cands, by, author_order(), k) if by else top_k(cands, author_order(), k)
    return ranked.select(*by, "rank", "post_id", "screen_name", "followers_count")


def distinct_top_authors(posts: DataFrame, k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """The k distinct screen names with the highest follower counts."""
    per_author = (
        author_candidates(posts)
        .groupBy(*by, "screen_name")
        .agg(F.max("followers_count").alias("followers_count"))
    )
    order = distinct_author_order()
    ranked = rank_within(per_author, by, order, k) if by else top_k(per_author, order, k)
    return ranked.select(*by, "rank", "screen_name", "followers_count")


def top_display_names(posts: DataFrame, k: int = 5) -> DataFrame:
    """The k posts whose authors have most followers, by display name."""
    cands = posts.where(F.col("followers_count").isNotNull()).select(
        "user_name", "followers_count", "post_id", "received_at"
    )
    return top_k(cands, display_name_order(), k).select("rank", "user_name", "followers_count", "post_id")


def hashtag_counts(posts: DataFrame, by: Sequence[str] = (), normalized: bool = False) -> DataFrame:
    """Occurrences of each hashtag (raw or normalized), per ``by`` columns."""
    tokens = normalized_hashtags(F.col("text")) if normalized else raw_hashtags(F.col("text"))
    exploded = posts.select(*by, F.explode(tokens).alias("hashtag"))
    return exploded.groupBy(*by, "hashtag").agg(F.count(F.lit(1)).alias("mentions"))


def top_hashtags(posts: DataFrame, k: int = 10, normalized: bool = True) -> DataFrame:
    """The k most frequent hashtags, ties by hashtag ascending."""
    counts = hashtag_counts(posts, normalized=normalized)
    return top_k(counts, count_order(), k).select("rank", "hashtag", "mentions")
