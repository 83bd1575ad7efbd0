"""Compressing vectors to short codes by product quantization with ball k-means.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry of a codebook. The codebooks are refined in rounds. An entry and
the parts assigned to it form a ball. By the triangle inequality an entry can
only take a part from a ball if the centres lie within twice the part's distance
from its own entry. So parts near the middle keep their entry without a search,
and the others are compared with as many neighbouring entries as their ring of
the ball reaches. The result is exactly that of a full search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.vectors import floored, usual_length
from postlytics.session import new_run_folder

STRIP = 128
"""Parts of a ball, ordered by distance, that are compared with the same entries."""


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between the rows of ``a`` and those of ``b``; exact for whole numbers."""
    return np.square(a).sum(1)[:, None] - 2 * (a @ b.T) + np.square(b).sum(1)


def nearest_entries(parts: np.ndarray, entries: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, ties to the lower number, starting from ``codes``."""
    apart = distances(entries, entries)
    by_distance = np.argsort(apart, axis=1, kind="stable")
    own = np.square(parts - entries[codes]).sum(1)
    codes = codes.copy()
    order = np.lexsort((own, codes))
    balls = np.searchsorted(codes[order], np.arange(len(entries) + 1))
    for ball in np.flatnonzero(np.diff(balls)):
        members = order[balls[ball] : balls[ball + 1]]
        reach = np.searchsorted(apart[ball][by_distance[ball]], 4 * own[members], side="right")
        # Where only the ball's own centre is in reach, nothing changes.
        members, reach = members[reach > 1], reach[reach > 1]
        for begin in range(0, len(members), STRIP):
            ring = members[begin : begin + STRIP]
            rivals = np.sort(by_distance[ball][: reach[begin : begin + STRIP][-1]])
            found = distances(parts[ring], entries[rivals])
            best = found.argmin(1)
            codes[ring], own[ring] = rivals[best], found[np.arange(len(ring)), best]
    return codes, own


def compress_vectors(
    rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", carry: Sequence[str] = (), parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, the columns ``carry``, ``codes`` (an entry's number for each part) and ``error``; and the codebooks.

    Components are multiplied by ``scale`` and rounded down. The codebooks, an
    array by part, entry and position, start as the parts of the ``entries``
    smallest ids. Each round assigns every part to its nearest entry and then
    moves each entry to the rounded-down mean of its parts; unused ones stay.
    ``error`` is the squared distance of a vector from what its codes stand for.

    Vectors that are null, hold a null or non-finite component or have another
    length than most are left out. A length that can't be cut evenly is filled
    up with zeros. Rows with a null id are coded too and come last in the order
    of ids; rows that repeat an id are coded one by one. An empty table gives an
    empty result and codebooks without entries. Components beyond about
    ``2**26 / length**0.5`` are held at that value.
    """
    spark = rows.sparkSession
    length = usual_length(rows, vector) or 0
    width = -(-length // parts)
    folder = new_run_folder(spark, "vector-codes")
    own = rows.select(F.col(vec_id).cast("long").alias("id"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"), F.col(vector).alias("v"))
    carried = own.schema["carried"].dataType.simpleString()
    kind = f"id long, carried {carried}, v array<int>, codes array<int>, error long"

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.astype(np.int32).ravel()))

    def matrix(column: pa.Array, across: int) -> np.ndarray:
        return np.asarray(column.flatten()).reshape(len(column), across)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = floored(batch.column("v"), length, scale)
            batch = batch.take(pa.array(kept))
            filled = np.zeros((len(kept), parts * width), np.int64)
            filled[:, :length] = values
            nothing = np.zeros((len(kept), parts), np.int64)
            yield pa.record_batch([batch.column("id"), batch.column("carried"), lists(filled), lists(nothing), pa.array(nothing[:, 0])], names=["id", "carried", "v", "codes", "error"])

    own.where("v is not null").mapInArrow(cut, kind).write.parquet(f"{folder}/0")
    coded = spark.read.parquet(f"{folder}/0")
    first = coded.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).select("v").toArrow()["v"].combine_chunks()
    books = matrix(first, parts * width).reshape(len(first), parts, width).swapaxes(0, 1).astype(np.int64)
    if not len(first):
        rounds = -1

    def assigned(coded: DataFrame, books: np.ndarray) -> DataFrame:
        shared = spark.sparkContext.broadcast(books)

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values, codes = matrix(batch.column("v"), parts * width), matrix(batch.column("codes"), parts).copy()
                # Whole numbers up to 53 bits are exact in double precision, and several times faster.
                peak = max(np.abs(values).max(initial=0), np.abs(shared.value).max(initial=0))
                exact = np.float64 if 4 * width * int(peak) ** 2 < 2**53 else np.int64
                values, books = values.astype(exact), shared.value.astype(exact)
                error = np.zeros(len(batch), np.int64)
                for part in range(parts):
                    codes[:, part], away = nearest_entries(values[:, part * width : (part + 1) * width], books[part], codes[:, part])
                    error += away.astype(np.int64)
                yield pa.record_batch([batch.column("id"), batch.column("carried"), batch.column("v"), lists(codes), pa.array(error)], names=["id", "carried", "v", "codes", "error"])

        return coded.mapInArrow(assign, kind)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The number and the sum of the parts of each entry in this task."""
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            place = (matrix(batch.column("codes"), parts) + np.arange(parts) * entries).ravel()
            count += np.bincount(place, minlength=len(count))
            np.add.at(total, place, matrix(batch.column("v"), parts * width).reshape(-1, width))
        used = np.flatnonzero(count)
        sums = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1, dtype=np.int32) * width), pa.array(total[used].ravel()))
        yield pa.record_batch([pa.array(used), pa.array(count[used]), sums], names=["place", "n", "total"])

    for turn in range(1, rounds + 2):
        assigned(coded, books).write.parquet(f"{folder}/{turn}")
        coded = spark.read.parquet(f"{folder}/{turn}")
        if turn <= rounds:
            found = coded.select("codes", "v").mapInArrow(totals, "place long, n long, total array<long>")
            found = found.groupBy("place").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[k]) for k in range(width)]).alias("total"))
            for place, n, total in found.collect():
                books[place // entries, place % entries] = np.array(total, np.int64) // n
    return coded.select(F.col("id").alias("vec_id"), *[F.col("carried")[c].alias(c) for c in carry], "codes", "error"), books
