"""Reading the landed tables.

Posts are read with a fixed schema in batch and in streaming alike, so the
same operators apply to both and Catalyst can push filters on ``lang`` and
``received_at`` and prune columns at the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlytics.schema import FEED_RECORDS_SCHEMA, POSTS_SCHEMA, TRACKED_TERMS_SCHEMA

SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "feed_records": FEED_RECORDS_SCHEMA,
    "tracked_terms": TRACKED_TERMS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder, on whatever storage it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def _stream_reader(spark: SparkSession, schema: StructType, path: str, fmt: str, options: dict):
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if os.path.basename(path.rstrip("/")).endswith(f".{fmt}") and not _is_folder(spark, path):
        # A single landed file: watch its folder and pick the file by name.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.load(path)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    streaming: bool = False,
    options: dict | None = None,
) -> DataFrame:
    """Read a table in batch or as a stream of newly landed files."""
    options = dict(options or {})
    if streaming:
        if schema is None:
            raise ValueError("a streaming read needs a fixed schema")
        return _stream_reader(spark, schema, path, fmt, options)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None and fmt != "parquet":
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_posts(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    streaming: bool = False,
    options: dict | None = None,
) -> DataFrame:
    """Posts with the fixed eight-column schema, from landed files.

    ``maxFilesPerTrigger`` and similar options pass through to the stream.
    """
    return read_table(spark, path, POSTS_SCHEMA, fmt, streaming, options)


def spread_stream_like(stream: DataFrame, batch: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a stream when the same files read in batch give few partitions.

    Streams have no partition count before they run, so the batch read of
    the same source stands in for it; a source of many files is left alone.
    """
    target = min_partitions or batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() >= target:
        return stream
    return stream.repartition(target)


def spread_over_cores(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a batch input whose scan yields fewer partitions than cores.

    A single landed file with one or two row groups is read by one or two
    tasks, which leaves the CPU-heavy text work (tokenizing, JSON decoding)
    on one core. Spreading it costs one shuffle of the pruned columns; a
    large input already has more partitions than cores and is left alone,
    so no shuffle is added at scale. Column pruning and filters still reach
    the scan below the spread.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
