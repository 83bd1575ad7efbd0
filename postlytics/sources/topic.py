"""Message-topic source and sink.

With ``fmt='kafka'`` the records come from Spark's Kafka source, read from the
earliest offset, and are renamed to the record schema used here. Any file
format (``parquet``, ``json``, ``text``) stands in for a topic offline: landed
record files are read with the fixed record schema, and published values are
appended to a text folder, one JSON value per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.schema import FEED_RECORDS_SCHEMA
from postlytics.sources.tables import read_table


def read_topic(
    spark: SparkSession,
    fmt: str = "kafka",
    options: dict | None = None,
    path: str | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Records ``topic, topic_partition, record_offset, record_ts, value``."""
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        reader = spark.readStream if streaming else spark.read
        raw = reader.format("kafka").options(**options).load()
        return raw.select(
            F.col("topic"),
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("record_offset"),
            F.col("timestamp").alias("record_ts"),
            F.col("value").cast("string").alias("value"),
        )
    if path is None:
        raise ValueError("a file-backed topic needs a path")
    return read_table(spark, path, FEED_RECORDS_SCHEMA, fmt, streaming, options)


def write_topic(
    values: DataFrame,
    fmt: str = "kafka",
    options: dict | None = None,
    path: str | None = None,
) -> None:
    """Append a batch of ``value`` strings to a topic, with no key."""
    options = dict(options or {})
    out = values.select(F.col("value").cast("string").alias("value"))
    if fmt == "kafka":
        out.write.format("kafka").options(**options).save()
        return
    if path is None:
        raise ValueError("a file-backed topic needs a path")
    out.write.mode("append").format(fmt).options(**options).save(path)
