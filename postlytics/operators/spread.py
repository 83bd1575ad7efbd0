"""How hashtags spread: who uses them, and which are used together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.hashtags import normalized_hashtags

SALTS = 16


def hashtag_reach(posts: DataFrame) -> DataFrame:
    """Per normalized hashtag: distinct posts and authors, the authors' summed followers, and its first use.

    Rows are first reduced to one per hashtag and author and one per hashtag and
    post, so neither repeated rows nor a busy account weigh more, and a hashtag
    that many use is reduced within the tasks that read it.
    """
    used = posts.select("post_id", "received_at", "screen_name", "followers_count", F.explode(F.array_distinct(normalized_hashtags(F.col("text")))).alias("hashtag"))
    authors = used.groupBy("hashtag", "screen_name").agg(
        F.max("followers_count").alias("followers"), F.min(F.struct("received_at", "post_id", "screen_name")).alias("first")
    )
    counted = F.when(F.col("screen_name").isNotNull(), F.coalesce("followers", F.lit(0))).otherwise(0)
    reach = authors.groupBy("hashtag").agg(F.count("screen_name").alias("authors"), F.sum(counted.cast("decimal(28,0)")).cast("decimal(38,0)").alias("audience"), F.min("first").alias("first"))
    counts = used.select("hashtag", "post_id").distinct().groupBy("hashtag").agg(F.count("*").alias("posts"))
    return counts.join(reach, "hashtag").select("hashtag", "posts", "authors", "audience", F.col("first.received_at").alias("first_at"), F.col("first.screen_name").alias("first_author"))


def related_hashtags(posts: DataFrame) -> DataFrame:
    """Every pair of normalized hashtags that share a post, with the number of such posts and their ``overlap``.

    The overlap is the share of posts with both among those with either. A
    post's pairs are made within its own row. Pairs meet the counts of their two
    hashtags in several tasks each, since one hashtag may be in most pairs.
    """
    tagged = posts.select("post_id", F.explode(F.array_distinct(normalized_hashtags(F.col("text")))).alias("hashtag")).distinct()
    totals = tagged.groupBy("hashtag").agg(F.count("*").alias("n"))
    of_post = tagged.groupBy("post_id").agg(F.array_sort(F.collect_list("hashtag")).alias("tags")).where(F.size("tags") > 1)
    first = of_post.select("tags", F.posexplode("tags").alias("place", "hashtag_a"))
    pairs = first.select("hashtag_a", F.explode(F.slice("tags", F.col("place") + 2, F.size("tags"))).alias("hashtag_b"))
    pairs = pairs.groupBy("hashtag_a", "hashtag_b").agg(F.count("*").alias("posts"))
    for own, other in (("hashtag_a", "hashtag_b"), ("hashtag_b", "hashtag_a")):
        salted = totals.select(F.col("hashtag").alias(own), F.col("n").alias(f"n_{own}"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
        pairs = pairs.withColumn("salt", F.pmod(F.hash(other), F.lit(SALTS))).join(salted, [own, "salt"]).drop("salt")
    either = F.col("n_hashtag_a") + F.col("n_hashtag_b") - F.col("posts")
    return pairs.select("hashtag_a", "hashtag_b", "posts", (F.col("posts") / either).alias("overlap"))
