"""Carrying out the deletion notices of a message topic on a stored history of posts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from postlytics.functions.codec import decoded_post_columns
from postlytics.operators.ingest import classify_records
from postlytics.schema import POST_COLUMNS, POSTS_SCHEMA
from postlytics.sources.store import latest_per_key, latest_version_number, purge_store, read_store, upsert_results, write_store_version
from postlytics.streaming.sinks import run_to_end

COUNTS = ["notices", "posts_removed", "records_removed"]
NOTICES = "post_id long, notices long, posts_removed long, records_removed long, first_notice_at timestamp"
DECODED = "decoded"
"""Whether a delivery came as a topic record instead of a landed row."""
HISTORY = StructType([*POSTS_SCHEMA.fields, StructField(DECODED, BooleanType())])


def notice_id(parsed: Column, complete: Column) -> Column:
    """The post that a parsed record value asks to delete; null if it is no notice."""
    path = "$[0].delete.status.id"
    whole = F.schema_of_variant(F.variant_get(parsed, path, "variant")) == "BIGINT"
    return F.when(complete & whole, F.try_variant_get(parsed, path, "long"))


def record_events(records: DataFrame) -> DataFrame:
    """Each record's post, if it decodes to one, and the ``deleted`` post, if it is a notice."""
    classified = classify_records(records)
    cols = decoded_post_columns(F.col("_parsed"), F.col("record_ts"))
    return classified.select(
        *[F.when(F.col("reason").isNull(), cols[name]).alias(name) for name in POST_COLUMNS],
        F.lit(True).alias(DECODED),
        notice_id(F.col("_parsed"), F.col("_complete")).alias("deleted"),
        "record_ts",
    ).where("post_id is not null or deleted is not null")


def _ledger(known: DataFrame, batch: DataFrame) -> DataFrame:
    """Per deleted post its stored totals with the batch's notices added; ``told`` if it has some, ``first_told`` if it had none before."""
    none_removed = [F.lit(0).cast("long").alias(c) for c in COUNTS[1:]]
    told = batch.where("deleted is not null").select(
        F.col("deleted").alias("post_id"), F.lit(1).cast("long").alias("notices"), *none_removed, F.col("record_ts").alias("first_notice_at"), F.lit(True).alias("told")
    )
    return (
        known.withColumn("told", F.lit(False))
        .unionByName(told)
        .groupBy("post_id")
        .agg(*[F.sum(c).alias(c) for c in COUNTS], F.min("first_notice_at").alias("first_notice_at"), F.bool_or("told").alias("told"), F.bool_and("told").alias("first_told"))
    )


def _changed_totals(ledger: DataFrame, removed: DataFrame) -> DataFrame:
    """The ledger's rows with new notices or ``removed`` deliveries, which are added to their counts."""
    counts = removed.groupBy("post_id").agg(F.count_if(~F.col(DECODED)).alias("posts"), F.count_if(DECODED).alias("records"))
    return (
        ledger.join(counts, "post_id", "left")
        .where("told or posts is not null")
        .select(
            "post_id",
            "notices",
            (F.col("posts_removed") + F.coalesce("posts", F.lit(0))).alias("posts_removed"),
            (F.col("records_removed") + F.coalesce("records", F.lit(0))).alias("records_removed"),
            "first_notice_at",
        )
    )


def stored_notices(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """Per deleted post its notices and removed deliveries."""
    return latest_per_key(read_store(spark, f"{store}/notices", NOTICES, before), ["post_id"], ["notices", "version"], [*COUNTS, "first_notice_at"])


def remaining_posts(spark: SparkSession, store: str) -> DataFrame:
    """All stored deliveries but those of deleted posts."""
    history = read_store(spark, f"{store}/history", HISTORY)
    return history.join(stored_notices(spark, store), "post_id", "left_anti").select(*POST_COLUMNS, DECODED)


def run_deletions(spark: SparkSession, posts: DataFrame, records: DataFrame, store: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Streams landed posts and topic records into a history without deleted posts; returns the notices.

    From the batch that brings a notice on, readers of the history don't see
    its post. Deliveries that arrive with or after their notice are counted and
    never stored. Those stored before are counted when the notice comes, and
    their rows are rewritten without them at the end of the run. A batch only
    reads versions before its own, so a retried one counts nothing twice.
    """
    landed = posts.select(*POST_COLUMNS, F.lit(False).alias(DECODED))
    events = landed.unionByName(record_events(records), allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.DISK_ONLY)  # Whole texts of a large batch would fill the executors' heap.
        ledger = _ledger(stored_notices(spark, store, batch_id), batch).persist()
        try:
            # Fills both caches in one pass; the joins below then know how small the ledger is.
            ledger.count()
            deliveries = batch.where("post_id is not null").select(*POST_COLUMNS, DECODED)
            history = read_store(spark, f"{store}/history", HISTORY, batch_id)
            late = deliveries.join(ledger, "post_id", "left_semi").select("post_id", DECODED)
            earlier = history.join(ledger.where("first_told"), "post_id", "left_semi").select("post_id", DECODED)
            totals = _changed_totals(ledger, late.unionByName(earlier))
            upsert_results(totals, f"{store}/notices", ["post_id"], ["notices"], [*COUNTS, "first_notice_at"], batch_id)
            write_store_version(deliveries.join(ledger, "post_id", "left_anti"), f"{store}/history", batch_id)
        finally:
            ledger.unpersist()
            batch.unpersist()

    run_to_end(events.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)
    notices = stored_notices(spark, store)
    # A version of the history never holds posts that notices up to the same version name.
    purge_store(spark, f"{store}/history", notices, "post_id", latest_version_number(spark, f"{store}/notices"))
    return notices.select("post_id", "notices", "first_notice_at", "posts_removed", "records_removed")
