"""Table access shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.sources.tables import read_posts, read_table, spread_over_cores, table_path


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts table, spread over all cores when its files are few."""
    return spread_over_cores(read_posts(spark, table_path(tables_dir, "posts")))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name))


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic records, spread over all cores when their files are few."""
    return spread_over_cores(table(spark, tables_dir, "feed_records"))
