"""Approximate nearest neighbours by cross-polytope hashing.

Pseudo-random rotations, made of sign flips and fast Hadamard transforms, turn
unit vectors; a vector's bucket is the signed axis that it then lies nearest to.
Each rotation gives a table. A query looks into the buckets of its several
nearest axes in every table, and what it finds there is ranked by its exact
distance. How many axes it takes is measured on a sample against brute force.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.session import new_run_folder

TABLES = 8
BLOCK_ROWS = 20_000
"""A bucket is searched in blocks of about so many vectors."""


def usable(vector: Column) -> Column:
    """Whether the vector has a direction: it isn't null, empty or zero, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Unit vectors, padded to a power of two, after three rounds of sign flips and Hadamard transforms."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), width))
    scale = np.abs(vectors).max(1, keepdims=True)
    x[:, : vectors.shape[1]] = vectors / scale
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        x = x * flips
        step = 1
        while step < width:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
            step *= 2
        x /= width**0.5
    return x


def axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The numbers of the ``probes`` signed axes nearest to each vector, nearest first."""
    x = rotated(vectors, table)
    return np.argsort(-np.concatenate([x, -x], 1), axis=1, kind="stable")[:, :probes]


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's id, and the ids and distances of its ``k`` nearest vectors but itself, ties to the smaller id."""
    for q, own in zip(queries, query_ids, strict=True):
        distance = np.sqrt(np.square(vectors - q).sum(1))
        distance[ids == own] = np.inf
        reach = np.partition(distance, k - 1)[k - 1] if len(distance) > k else np.inf
        near = np.flatnonzero((distance <= reach) & (distance < np.inf))
        near = near[np.lexsort((ids[near], distance[near]))][:k]
        yield int(own), ids[near], distance[near]


def probes_needed(sample: np.ndarray, k: int, recall: float) -> int:
    """The fewest axes with which a tenth of the sample finds the share ``recall`` of its ``k`` nearest."""
    every = 2 * (1 << max(0, sample.shape[1] - 1).bit_length())
    if len(sample) <= k + 1:
        return every
    ids = np.arange(len(sample))
    chosen = ids[::10]
    near = [found for _, found, _ in nearest(sample[chosen], chosen, sample, ids, k)]
    depth = np.full((len(chosen), k), every)
    for table in range(TABLES):
        home = axes(sample, table, 1)[:, 0]
        place = np.argsort(axes(sample[chosen], table, every), axis=1)
        depth = np.minimum(depth, np.array([place[i][home[found]] for i, found in enumerate(near)]))
    return int(np.quantile(depth, recall, method="higher")) + 1


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _search(vectors: DataFrame, queries: DataFrame, rows: int, k: int, probes: int, width: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of the nearest vectors in the probed buckets."""
    blocks = max(1, round(rows / (2 * width * BLOCK_ROWS)))

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ids, x = np.asarray(batch.column("id")), _matrix(batch.column("v"))
                for table in range(TABLES):
                    yield pa.record_batch([pa.array(np.full(len(ids), table, np.int32)), pa.array(axes(x, table, 1)[:, 0].astype(np.int32)), pa.array((ids % blocks).astype(np.int32)), batch.column("id"), batch.column("v")], names=["table", "axis", "block", "id", "v"])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("v"))
                for table in range(TABLES):
                    visited = axes(x, table, probes)
                    for block in range(blocks):
                        row = pa.array(np.repeat(np.arange(len(x)), visited.shape[1]))
                        n = len(row)
                        yield pa.record_batch([pa.array(np.full(n, table, np.int32)), pa.array(visited.ravel().astype(np.int32)), pa.array(np.full(n, block, np.int32)), batch.column("id").take(row), batch.column("v").take(row)], names=["table", "axis", "block", "id", "v"])

    def meet(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(there):
            found = list(nearest(_matrix(asked["v"].combine_chunks()), np.asarray(asked["id"]), _matrix(there["v"].combine_chunks()), np.asarray(there["id"]), k))
        return pa.table({
            "query_id": pa.array([q for q, ids, _ in found for _ in ids], pa.int64()),
            "vec_id": pa.array(np.concatenate([ids for _, ids, _ in found]) if found else [], pa.int64()),
            "score": pa.array(np.concatenate([d for *_, d in found]) if found else [], pa.float64()),
        })

    kind = "table int, axis int, block int, id long, v array<double>"
    bucket = ("table", "axis", "block")
    met = queries.mapInArrow(visits, kind).groupBy(*bucket).cogroup(vectors.mapInArrow(homes, kind).groupBy(*bucket))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return met.applyInArrow(meet, "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"]).withColumn("rank", place).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 10, recall: float = 0.97, sample_rows: int = 2000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` nearest rows found for each row that ``queries`` is true for.

    The score is the Euclidean distance of the original vectors in double
    precision; ties go to the smaller id. Every row but the query's own is a
    candidate. The number of probed buckets is fitted on ``sample_rows`` rows
    chosen by hash, whose neighbours lie farther apart than those of all rows.
    A query that finds fewer than ``k`` rows then looks into every bucket, so it
    gets ``k`` rows, or all others if there are fewer.

    Vectors that are null, empty or zero or hold a null or non-finite component
    take no part, nor do rows with a null id or vectors of another length than
    most. Rows that repeat an id count once each, but never for each other.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "neighbours")
    own = vectors.where(F.col(vec_id).isNotNull() & usable(F.col(vector)))
    own = own.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asked"))
    lengths = own.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").head()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, rows = lengths["n"], lengths["count"]
    width = 1 << max(0, length - 1).bit_length()
    own = own.where(F.size("v") == length)
    sample = np.array([r["v"] for r in own.select("v", F.xxhash64("id").alias("h")).orderBy("h").limit(sample_rows).collect()])
    asked = own.where("asked").select("id", "v")
    _search(own.select("id", "v"), asked, rows, k, probes_needed(sample, k, recall), width).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    full = found.where(F.col("rank") == min(k, rows - 1)).select(F.col("query_id").alias("id"))
    short = asked.join(full, "id", "left_anti")
    if short.head() is not None:
        found = found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(_search(own.select("id", "v"), short, rows, k, 2 * width, width))
    return found.select("query_id", "rank", "vec_id", "score")
