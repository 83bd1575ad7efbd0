"""Decoding topic records into posts, and encoding posts for a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.codec import decoded_post_columns, encode_post, field_types, is_complete, parse_value, reject_reason
from postlytics.schema import POST_COLUMNS

RECORD_KEY = ("topic", "topic_partition", "record_offset")


def classify_records(records: DataFrame) -> DataFrame:
    """Every record with its parsed value and ``reason`` (null when kept).

    The type name of every known field is produced by a one-row generator
    over the parsed value. A generator is a boundary the optimizer does not
    push filters through, so a filter on ``reason`` stays above it and each
    record is parsed once; pushed below, the filter would repeat the parse
    for every field it checks.

    An object may repeat a key (the last one counts), which Spark allows only
    by a session setting; it is switched on here.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = records.withColumn("_parsed", parse_value(F.col("value")))
    types = field_types(F.col("_parsed"))
    complete = is_complete(F.col("value"), F.col("_parsed"))
    names = {path: f"_type{i}" for i, path in enumerate(types)}
    typed = parsed.select("*", F.inline(F.array(F.struct(complete.alias("_complete"), *[expr.alias(names[p]) for p, expr in types.items()]))))
    type_cols = {path: F.col(name) for path, name in names.items()}
    return typed.withColumn("reason", reject_reason(F.col("value"), F.col("_complete"), type_cols))


def decode_posts(records: DataFrame) -> DataFrame:
    """Typed posts of the records that decode, keyed by their topic position."""
    classified = classify_records(records)
    cols = decoded_post_columns(F.col("_parsed"), F.col("record_ts"))
    return classified.where(F.col("reason").isNull()).select(
        *RECORD_KEY, *[cols[name].alias(name) for name in POST_COLUMNS]
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that fail decoding, with the first reason that applies."""
    return classify_records(records).where(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason")


def decode_with_outcome(records: DataFrame) -> DataFrame:
    """Decoded post columns plus ``reason`` for every record, kept or not.

    One pass that serves both the posts table (``reason`` null) and the
    quarantine (``reason`` set), e.g. as two partitions of one sink. Rejected
    records also keep their ``record_ts`` and ``value``, to be mended and read again.
    """
    classified = classify_records(records)
    cols = decoded_post_columns(F.col("_parsed"), F.col("record_ts"))
    kept = F.col("reason").isNull()
    return classified.select(
        *RECORD_KEY,
        *[F.when(kept, cols[name]).alias(name) for name in POST_COLUMNS],
        *[F.when(~kept, F.col(name)).alias(name) for name in ("record_ts", "value")],
        "reason",
        F.when(kept, F.lit("kept")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def encode_posts(posts: DataFrame) -> DataFrame:
    """One JSON ``value`` per post row, repeated rows included."""
    return posts.select(encode_post(*[F.col(c) for c in POST_COLUMNS]).alias("value"))
