"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``class``, the least id of its component, for every id above the least one in ``links`` (``a``, ``b``).

    Each step hangs neighbours on their least neighbour, until only stars are
    left. Steps are written below ``folder``, so a lost executor costs one step.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    step, before = 0, None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        large.write.parquet(f"{folder}/large-{step}")
        large = spark.read.parquet(f"{folder}/large-{step}")
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lower, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e")).select("e.u", F.col("e.m").alias("v"))
        small.where("u <> v").distinct().write.parquet(f"{folder}/small-{step}")
        edges = spark.read.parquet(f"{folder}/small-{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).head()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("class"))
        before, step = state, step + 1
