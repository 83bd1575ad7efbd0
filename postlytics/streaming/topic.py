"""Jobs over the message topic: ingest, running counts and running top-k.

The topic is read as a stream from its earliest record and decoded with the
codec's validation; every job keeps a checkpoint, so a restart resumes at
the next unprocessed record without losing or repeating any.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.hashtags import normalized_hashtags
from postlytics.functions.timefmt import hour_label
from postlytics.operators.ingest import RECORD_KEY, decode_posts, decode_with_outcome
from postlytics.operators.ranking import count_order, top_k
from postlytics.schema import POST_COLUMNS, POSTS_SCHEMA
from postlytics.sources.store import nothing_written, replace_store
from postlytics.streaming.sinks import disk_state, keyed_upsert, previous_version, read_current, read_latest_version, run_to_end

# Reads the topic's records as a stream.
RecordsReader = Callable[[], DataFrame]

# Rows of the stored top list of hashtags.
TOP_HASHTAGS_SCHEMA = "rank bigint, hashtag string, mentions bigint"


def display_name_record_order() -> list:
    """Records by followers, display name (nulls last), post id, then topic position."""
    return [
        F.col("followers_count").desc(),
        F.col("user_name").asc_nulls_last(),
        F.col("post_id").asc(),
        F.col("topic_partition").asc(),
        F.col("record_offset").asc(),
    ]


def run_topic_ingest(
    spark: SparkSession, read_records: RecordsReader, output: str, checkpoint: str, trigger: dict | None = None
) -> None:
    """Decodes the topic into ``<output>/outcome=kept`` (posts) and ``outcome=rejected``.

    One pass classifies every record; kept records become typed posts and the
    rest go to the quarantine with their reason. The file sink's commit log
    makes each record land exactly once across restarts.
    """
    decoded = decode_with_outcome(read_records())
    writer = decoded.writeStream.format("parquet").partitionBy("outcome").option("path", output)
    run_to_end(writer.outputMode("append"), checkpoint, trigger)


def _ingested(spark: SparkSession, output: str) -> DataFrame:
    schema = "topic string, topic_partition int, record_offset bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in POSTS_SCHEMA.fields
    ) + ", record_ts timestamp, value string, reason string, outcome string"
    try:
        return spark.read.parquet(output)
    except AnalysisException as err:
        if not nothing_written(err):
            raise
        return spark.createDataFrame([], schema)


def read_ingested_posts(spark: SparkSession, output: str) -> DataFrame:
    """Posts written by ``run_topic_ingest``, keyed by their topic position."""
    kept = _ingested(spark, output).where(F.col("outcome") == "kept")
    return kept.select(*RECORD_KEY, *POST_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Records dropped by ``run_topic_ingest``, as they were, with their reason."""
    rejected = _ingested(spark, output).where(F.col("outcome") == "rejected")
    return rejected.select(*RECORD_KEY, "record_ts", "value", "reason")


def run_running_counts(
    spark: SparkSession,
    read_records: RecordsReader,
    kind: str,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> DataFrame:
    """Keeps a count per key current over all history; returns the final state.

    ``kind`` is ``hours`` (posts per creation hour) or ``hashtags``
    (normalized hashtag occurrences). The aggregation runs in update mode:
    every batch upserts only the keys it changed, with their new totals.
    """
    decoded = decode_posts(read_records())
    key, value = _count_key(kind)
    counts = _running_counts(decoded, kind)
    upsert = keyed_upsert(store, [key], ["mentions"], ["mentions"])
    with disk_state(spark):
        run_to_end(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)
    current = read_current(spark, store, [key], ["mentions"], ["mentions"], f"{key} string, mentions bigint")
    return current.withColumnRenamed("mentions", value)


def _count_key(kind: str) -> tuple[str, str]:
    if kind == "hours":
        return "hour", "posts"
    if kind == "hashtags":
        return "hashtag", "mentions"
    raise ValueError(f"unknown running count {kind!r}")


def _running_counts(decoded: DataFrame, kind: str) -> DataFrame:
    if kind == "hours":
        keyed = decoded.where(F.col("created_at").isNotNull()).select(hour_label(F.col("created_at")).alias("hour"))
        return keyed.groupBy("hour").agg(F.count(F.lit(1)).alias("mentions"))
    tokens = decoded.select(F.explode(normalized_hashtags(F.col("text"))).alias("hashtag"))
    return tokens.groupBy("hashtag").agg(F.count(F.lit(1)).alias("mentions"))


def run_running_top_hashtags(
    spark: SparkSession,
    read_records: RecordsReader,
    store: str,
    checkpoint: str,
    k: int = 10,
    trigger: dict | None = None,
) -> DataFrame:
    """Keeps the k most frequent normalized hashtags current; returns the final top k.

    Counts only grow, so a hashtag can only enter the top k in a batch that
    changed its count: each batch's new top k is taken from the previous top
    k and the batch's updated totals, never from the whole count table.
    """
    counts = _running_counts(decode_posts(read_records()), "hashtags")
    top_path = f"{store}/top"
    upsert = keyed_upsert(f"{store}/counts", ["hashtag"], ["mentions"], ["mentions"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            upsert(batch, batch_id)
            previous = previous_version(spark, top_path, batch_id)
            pool = batch if previous is None else batch.unionByName(previous.select("hashtag", "mentions"))
            best = pool.groupBy("hashtag").agg(F.max("mentions").alias("mentions"))
            replace_store(top_k(best, count_order(), k).select("rank", "hashtag", "mentions"), top_path, batch_id)
        finally:
            batch.unpersist()

    with disk_state(spark):
        run_to_end(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)
    return read_latest_version(spark, top_path, TOP_HASHTAGS_SCHEMA).select("rank", "hashtag", "mentions")


def run_running_top_display_names(
    spark: SparkSession,
    read_records: RecordsReader,
    store: str,
    checkpoint: str,
    k: int = 5,
    trigger: dict | None = None,
) -> DataFrame:
    """Keeps the k decoded records with most followers current; returns the final top k.

    The stream itself is stateless: each batch's top k is merged with the
    stored top k, so the state is k rows.
    """
    decoded = decode_posts(read_records()).where(F.col("followers_count").isNotNull())
    cols = ["user_name", "followers_count", "post_id", "topic_partition", "record_offset"]

    def write(batch: DataFrame, batch_id: int) -> None:
        previous = previous_version(spark, store, batch_id)
        pool = batch.select(*cols)
        if previous is not None:
            pool = pool.unionByName(previous.select(*cols))
        replace_store(top_k(pool, display_name_record_order(), k).select("rank", *cols), store, batch_id)

    run_to_end(decoded.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)
    schema = "rank bigint, user_name string, followers_count bigint, post_id bigint, topic_partition int, record_offset bigint"
    return read_latest_version(spark, store, schema).select("rank", "user_name", "followers_count", "post_id")


def run_approx_top_hashtags(
    spark: SparkSession,
    read_records: RecordsReader,
    store: str,
    checkpoint: str,
    k: int = 10,
    counters: int = 1000,
    trigger: dict | None = None,
) -> DataFrame:
    """Approximate top k normalized hashtags with state bounded by ``counters``.

    A Misra-Gries summary (mergeable form, Agarwal et al., PODS 2012) of at
    most ``counters`` hashtags is kept with the total amount ``slack`` cut
    from counters so far. Each batch's exact counts are added to the summary;
    when more than ``counters`` hashtags remain, the (counters+1)-th largest
    count is cut from all of them and non-positive ones are dropped. A
    counter never exceeds the true count and misses it by at most ``slack``
    <= N/(counters+1), so reporting counter + slack is never below the true
    count and at most N/(counters+1) above it.
    """
    tokens = decode_posts(read_records()).select(F.explode(normalized_hashtags(F.col("text"))).alias("hashtag"))
    summary_path, slack_path = f"{store}/summary", f"{store}/slack"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_counts = batch.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))
        previous = previous_version(spark, summary_path, batch_id)
        prev_slack = previous_version(spark, slack_path, batch_id)
        slack = 0 if prev_slack is None else (prev_slack.first() or [0])[0]
        pool = batch_counts if previous is None else batch_counts.unionByName(previous.select("hashtag", "count"))
        merged = pool.groupBy("hashtag").agg(F.sum("count").alias("count"))
        kept = merged.orderBy(F.col("count").desc(), F.col("hashtag").asc()).limit(counters + 1).persist()
        try:
            cut_row = kept.orderBy(F.col("count").asc()).limit(1).collect() if kept.count() > counters else []
            cut = cut_row[0]["count"] if cut_row else 0
            summary = kept.select("hashtag", (F.col("count") - F.lit(cut)).alias("count")).where(F.col("count") > 0)
            replace_store(summary, summary_path, batch_id)
            replace_store(spark.createDataFrame([(int(slack + cut),)], "slack bigint"), slack_path, batch_id)
        finally:
            kept.unpersist()

    run_to_end(tokens.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)
    summary = read_latest_version(spark, summary_path, "hashtag string, count bigint")
    slack_row = read_latest_version(spark, slack_path, "slack bigint").first()
    slack = F.lit(0 if slack_row is None else slack_row[0])
    reported = summary.select("hashtag", (F.col("count") + slack).alias("mentions"))
    return top_k(reported, count_order(), k).select("rank", "hashtag", "mentions")
