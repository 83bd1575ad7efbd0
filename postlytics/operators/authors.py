"""How authors' display names and follower counts changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_COLUMNS = ["screen_name", "first_post_id", "valid_from", "valid_to", "user_name", "followers_count", "posts"]


def author_periods(posts: DataFrame) -> DataFrame:
    """One row per longest run of an author's successive posts with the same name and followers.

    ``posts`` holds every post once; those without a creation time, author, name
    or followers are left out. An author's posts are put in order within each
    hour, in tasks of their own. Only an hour's first and last run can go on in
    another hour, so joining the hours takes two rows of each, however much one
    author posts.
    """
    known = posts.select("screen_name", "post_id", "created_at", F.struct("user_name", "followers_count").alias("state"))
    known = known.where("screen_name is not null and created_at is not null and state.user_name is not null and state.followers_count is not null")
    hour = Window.partitionBy("screen_name", "hour").orderBy("created_at", "post_id")
    changed = F.coalesce(F.col("state") != F.lag("state").over(hour), F.lit(True))
    # Posts that come in by author are dealt out anew, or all hours of one would stay in one task.
    dealt = known.withColumn("hour", F.date_trunc("hour", "created_at")).repartition("screen_name", "hour")
    marked = dealt.withColumn("changed", changed.cast("int"))
    runs = (
        marked.withColumn("run", F.sum("changed").over(hour.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("screen_name", "hour", "run")
        .agg(F.min(F.struct("created_at", "post_id")).alias("first"), F.first("state").alias("state"), F.count("*").alias("posts"))
        .withColumn("next_at", F.lead("first.created_at").over(Window.partitionBy("screen_name", "hour").orderBy("run")))
    )
    outer = (F.col("run") == 1) | F.col("next_at").isNull()
    author = Window.partitionBy("screen_name").orderBy("hour", "run")
    starts = (F.col("run") > 1) | F.coalesce(F.col("state") != F.lag("state").over(author), F.lit(True))
    joined = (
        runs.where(outer)
        .withColumn("starts", starts.cast("int"))
        .withColumn("period", F.sum("starts").over(author.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("screen_name", "period")
        .agg(F.min("first").alias("first"), F.first("state").alias("state"), F.sum("posts").alias("posts"), F.max_by("next_at", F.struct("hour", "run")).alias("next_at"))
        .withColumn("next_at", F.coalesce("next_at", F.lead("first.created_at").over(Window.partitionBy("screen_name").orderBy("period"))))
    )
    periods = runs.where(~outer).select(*[c for c in joined.columns if c != "period"]).unionByName(joined.drop("period"))
    return periods.select(
        "screen_name", F.col("first.post_id").alias("first_post_id"), F.col("first.created_at").alias("valid_from"), F.col("next_at").alias("valid_to"), "state.*", "posts"
    )
