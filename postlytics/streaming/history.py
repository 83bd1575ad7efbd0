"""One history of posts from two feeds: landed rows and records of the message topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlytics.operators.ingest import RECORD_KEY, decode_posts
from postlytics.schema import FEED_RECORDS_SCHEMA, POST_COLUMNS, POSTS_SCHEMA
from postlytics.sources.store import current_rows, latest_version_number, put_rows
from postlytics.streaming.sinks import run_to_end

FEED = "feed"
ORDER = ["received_at", FEED, *RECORD_KEY]
"""The delivery that comes first by these gives a post's columns; landed rows have feed 0 and no topic position."""
VALUES = [*[c for c in POST_COLUMNS if c != "post_id"], FEED, *RECORD_KEY]

STORED = StructType([*POSTS_SCHEMA.fields, *[f for f in FEED_RECORDS_SCHEMA.fields if f.name in RECORD_KEY]]).add(FEED, "integer").add("deliveries", "long")


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per ``post_id`` the columns of its first delivery and the sum of ``deliveries``."""
    first = F.min_by(F.struct(*VALUES), F.struct(*ORDER)).alias("first")
    return deliveries.groupBy("post_id").agg(first, F.sum("deliveries").alias("deliveries")).select("post_id", "first.*", "deliveries")


def run_post_history(
    spark: SparkSession, read_posts: Callable[[bool], DataFrame], read_records: Callable[[], DataFrame], store: str, checkpoint: str, trigger: dict | None = None
) -> DataFrame:
    """Streams both feeds into one stored row per post; returns the post columns and ``deliveries``.

    A batch is reduced to one row per post and, if any are stored, merged with
    the stored rows of the same posts. It only reads versions before its own, so a retried batch
    counts no delivery twice.
    """
    landed = read_posts(True).select(*POST_COLUMNS, F.lit(0).alias(FEED))
    decoded = decode_posts(read_records()).select(*POST_COLUMNS, F.lit(1).alias(FEED), *RECORD_KEY)
    both = landed.unionByName(decoded, allowMissingColumns=True).withColumn("deliveries", F.lit(1).cast("bigint"))
    values = [*VALUES, "deliveries"]

    def stored(before: int | None = None) -> DataFrame:
        return current_rows(spark, store, STORED, ["post_id"], ["version"], values, before)

    def write(batch: DataFrame, batch_id: int) -> None:
        own = first_deliveries(batch)
        if latest_version_number(spark, store, batch_id) is None:
            put_rows(own, store, ["post_id"], ["deliveries"], values, batch_id)
            return
        own = own.persist()
        try:
            known = stored(batch_id).join(own, "post_id", "left_semi")
            put_rows(first_deliveries(own.unionByName(known)), store, ["post_id"], ["deliveries"], values, batch_id)
        finally:
            own.unpersist()

    run_to_end(both.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)
    return stored().select(*POST_COLUMNS, "deliveries")
