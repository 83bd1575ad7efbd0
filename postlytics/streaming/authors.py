"""A stored history of authors' names and follower counts, kept up to date from a stream of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators.authors import PERIOD_COLUMNS, author_periods
from postlytics.sources.store import current_rows, latest_version_number, put_rows
from postlytics.streaming.sinks import run_to_end

POSTS = "post_id long, received_at timestamp, created_at timestamp, screen_name string, user_name string, followers_count long, batch long"
PERIODS = "screen_name string, first_post_id long, valid_from timestamp, valid_to timestamp, user_name string, followers_count long, posts long, batch long"


def run_author_history(spark: SparkSession, posts: DataFrame, store: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Streams ``posts`` into the periods of :func:`author_periods`; returns all stored periods.

    Of a post's deliveries the earliest counts. A batch works out anew the
    periods of the authors it touches, so posts may land in any order. A period
    that no longer exists is overwritten by one of 0 posts. A batch only reads
    versions before its own, so a retried one counts nothing twice.
    """
    columns = [c.split()[0] for c in POSTS.split(", ")[:-1]]

    values = [c for c in PERIOD_COLUMNS if c != "first_post_id"]

    def stored_posts(before: int) -> DataFrame:
        return current_rows(spark, f"{store}/posts", POSTS, ["post_id"], ["batch", "version"], columns[1:], before)

    def stored_periods(before: int | None = None) -> DataFrame:
        rows = current_rows(spark, f"{store}/periods", PERIODS, ["first_post_id"], ["batch", "version"], values, before)
        return rows.where("posts > 0").select(*PERIOD_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("batch")
        own = _earliest(batch.select(*columns))

        def put_posts(rows: DataFrame) -> None:
            put_rows(rows.select("*", number), f"{store}/posts", ["post_id"], ["batch"], columns[1:], batch_id)

        def put_periods(rows: DataFrame) -> None:
            put_rows(rows.select("*", number), f"{store}/periods", ["first_post_id"], ["batch"], values, batch_id)

        if latest_version_number(spark, f"{store}/posts", batch_id) is None:
            put_posts(own)
            put_periods(author_periods(stored_posts(batch_id + 1)))
            return
        own = own.persist()
        try:
            known = stored_posts(batch_id).join(own, "post_id", "left_semi").select(*columns)
            put_posts(_earliest(own.unionByName(known)))
            touched = own.unionByName(known).select("screen_name").distinct()
            periods = author_periods(stored_posts(batch_id + 1).join(touched, "screen_name", "left_semi")).persist()
            gone = stored_periods(batch_id).join(touched, "screen_name", "left_semi").join(periods, "first_post_id", "left_anti")
            put_periods(periods.unionByName(gone.withColumn("posts", F.lit(0).cast("long"))))
            periods.unpersist()
        finally:
            own.unpersist()

    run_to_end(posts.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)
    return stored_periods()


def _earliest(posts: DataFrame) -> DataFrame:
    return posts.groupBy("post_id").agg(F.min_by(F.struct(*[c for c in posts.columns if c != "post_id"]), "received_at").alias("first")).select("post_id", "first.*")
