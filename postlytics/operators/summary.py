"""One summary row per tracked request, with three maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.hashtags import raw_hashtag_count, raw_hashtags
from postlytics.functions.timefmt import hour_label
from postlytics.operators.filters import match_requests
from postlytics.operators.ranking import rank_within


def topic_summary(
    posts: DataFrame, requests: DataFrame, k_hashtags: int = 10, k_users: int = 5, broadcast_anchors: bool | None = None
) -> DataFrame:
    """``request_id, topic, hashtags, hours, top_users`` for every request.

    Posts of any language that match the request's terms feed three maps:
    the ``k_hashtags`` most frequent raw hashtags, every creation hour with
    its raw hashtag sum, and the ``k_users`` screen names with most
    followers. The posts are read once: each yields tagged
    ``(kind, key, value)`` items for the three maps, which one aggregation
    reduces per request (a sum for hashtags and hours, a maximum for users)
    before a per-request ranking keeps the top k. Every map is bounded by k
    or by the number of hours, and requests that match nothing get empty
    maps.
    """
    item = "struct<kind:string,key:string,value:bigint>"
    tags = F.transform(
        F.coalesce(raw_hashtags(F.col("text")), F.array().cast("array<string>")),
        lambda h: F.struct(F.lit("hashtags").alias("kind"), h.alias("key"), F.lit(1).cast("bigint").alias("value")),
    )
    hour = F.when(
        F.col("created_at").isNotNull(),
        F.array(
            F.struct(
                F.lit("hours").alias("kind"),
                hour_label(F.col("created_at")).alias("key"),
                raw_hashtag_count(F.col("text")).alias("value"),
            )
        ),
    ).otherwise(F.array().cast(f"array<{item}>"))
    user = F.when(
        F.col("screen_name").isNotNull() & F.col("followers_count").isNotNull(),
        F.array(
            F.struct(
                F.lit("top_users").alias("kind"),
                F.col("screen_name").alias("key"),
                F.col("followers_count").alias("value"),
            )
        ),
    ).otherwise(F.array().cast(f"array<{item}>"))
    # A post's items are worked out once, not for each request that it matches.
    matched = match_requests(posts.select("text", F.concat(tags, hour, user).alias("items")), requests, broadcast_anchors)
    # A plain inline would have Spark look for posts without items first, which works all items out twice.
    items = matched.select("request_id", F.inline_outer("items")).where(F.col("kind").isNotNull())
    summed = F.when(F.col("kind") != "top_users", F.col("value"))
    reduced = (
        items.groupBy("request_id", "kind", "key")
        .agg(F.max("value").alias("most"), F.sum(summed).alias("total"))
        .select("request_id", "kind", "key", F.when(F.col("kind") == "top_users", F.col("most")).otherwise(F.col("total")).alias("value"))
    )
    # One ranking with a literal limit, which Spark runs as a partial group
    # limit in every task, so even a request matching most posts ships only
    # k rows per task. Hours are all kept: each hour is a group of its own.
    group = F.when(F.col("kind") == "hours", F.col("key"))
    ranked = rank_within(
        reduced.withColumn("_group", group),
        ["request_id", "kind", "_group"],
        [F.col("value").desc(), F.col("key").asc()],
        max(k_hashtags, k_users),
    )
    limit = (
        F.when(F.col("kind") == "hashtags", F.lit(k_hashtags))
        .when(F.col("kind") == "top_users", F.lit(k_users))
        .otherwise(F.lit(1))
    )
    kept = ranked.where(F.col("rank") <= limit).drop("rank", "_group")
    maps = kept.groupBy("request_id", "kind").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("entries")
    )
    per_request = maps.groupBy("request_id").agg(
        *[
            F.first(F.when(F.col("kind") == kind, F.col("entries")), ignorenulls=True).alias(kind)
            for kind in ("hashtags", "hours", "top_users")
        ]
    )
    empty = F.create_map().cast("map<string,bigint>")
    joined = requests.select("request_id", F.col("terms").alias("topic")).join(per_request, "request_id", "left")
    return joined.select(
        "request_id",
        "topic",
        *[F.coalesce(kind, empty).alias(kind) for kind in ("hashtags", "hours", "top_users")],
    )
