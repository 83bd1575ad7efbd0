"""Mining hard negatives with Kronecker-packed integer products.

Components are small integers. The same component of several candidates is
biased and packed into separate fields of one 64-bit integer, so that one
multiplication by an anchor's component serves them all; after the last
component each field holds a candidate's exact inner product.

Anchors are sent to all rows in blocks of bounded size. Each block takes two
scans of the rows: one finds every anchor's positives, the other finds the
negatives whose scores lie in the range that each positive sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.vectors import floored, usual_length
from postlytics.session import new_run_folder

BLOCK_VALUES = 1 << 21
"""Anchors sent to all tasks at once, by their number of components."""
STRIP_VALUES = 1 << 20
"""Scores, and components of candidates, worked on at once."""
FOUND = "anchor long, request int, id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Packed:
    """Integer vectors, several to a 64-bit number; ``largest`` bounds the absolute value of every score asked for."""

    def __init__(self, vectors: np.ndarray, largest: int):
        self.rows, length = vectors.shape
        self.bits = largest.bit_length() + 1
        fields = 64 // self.bits
        self.shifts = (np.arange(fields) * self.bits).astype(np.uint64)
        self.bias = -int(vectors.min(initial=0))
        biased = np.zeros((-(-self.rows // fields) * fields, length), np.uint64)
        biased[: self.rows] = vectors + self.bias
        self.words = np.ascontiguousarray((biased.reshape(-1, fields, length) << self.shifts[:, None]).sum(1).T)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products, one row for each anchor."""
        total = np.einsum("ij,jk->ik", anchors.view(np.uint64), self.words)
        # What the bias added goes, and half a field is added, so that no field borrows from the next.
        half = 1 << (self.bits - 1)
        total += ((half - self.bias * anchors.sum(1)).view(np.uint64) * (np.uint64(1) << self.shifts).sum())[:, None]
        fields = total[:, :, None] >> self.shifts & np.uint64((1 << self.bits) - 1)
        return fields.reshape(len(anchors), -1)[:, : self.rows].view(np.int64) - half


def longest(vectors: np.ndarray) -> int:
    """A whole number no smaller than any vector's Euclidean length."""
    return int(np.sqrt(np.square(vectors).sum(1).max(initial=0))) + 1


def first_found(scores: np.ndarray, fitting: np.ndarray, k: int) -> np.ndarray:
    """Of the ``fitting`` positions, the ``k`` with the highest scores, highest first, ties in their order."""
    own = scores[fitting]
    if len(own) > k:
        reach = np.partition(own, len(own) - k)[len(own) - k]
        fitting = fitting[own >= reach]
    return fitting[np.argsort(-scores[fitting], kind="stable")[:k]]


def _search(rows: DataFrame, anchors: dict[str, np.ndarray], requests: dict[str, np.ndarray], k: int, same: bool, scale: int) -> DataFrame:
    """For each request the first ``k`` rows whose scores lie within its bounds, with their ``rank``.

    ``anchors`` holds ``id``, ``label`` and ``vector``; ``requests`` holds the position of an ``anchor``, in
    rising order, and the bounds ``low`` and ``high``. Rows have the anchor's label if ``same``, else another.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, requests))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, requests = shared.value
        who, high, low = requests["anchor"], requests["high"], requests["low"].copy()
        length = anchors["vector"].shape[1]
        reach = longest(anchors["vector"])
        step = max(1, STRIP_VALUES // max(1, length))
        for batch in batches:
            for begin in range(0, len(batch), step):
                part = batch.slice(begin, step)
                kept, vectors = floored(part.column("v"), length, scale)
                if not len(kept):
                    continue
                ids, labels = np.asarray(part.column("id"))[kept], np.asarray(part.column("label"))[kept]
                order = np.argsort(ids, kind="stable")
                ids, labels = ids[order], labels[order]
                packed = Packed(vectors[order], reach * longest(vectors))
                found: list[tuple[int, np.ndarray, np.ndarray]] = []
                strip = max(1, STRIP_VALUES // len(ids))
                for first in range(0, len(anchors["id"]), strip):
                    scores = packed.scores(anchors["vector"][first : first + strip])
                    for r in range(*np.searchsorted(who, [first, first + strip])):
                        own = scores[who[r] - first]
                        fits = (own >= low[r]) & (own <= high[r]) & ((labels == anchors["label"][who[r]]) == same) & (ids != anchors["id"][who[r]])
                        best = first_found(own, np.flatnonzero(fits), k)
                        if len(best) == k:
                            low[r] = own[best[-1]]
                        found.append((r, ids[best], own[best]))
                place = np.repeat([r for r, *_ in found], [len(x) for _, x, _ in found]).astype(np.int32)
                columns = [anchors["id"][who[place]], place, np.concatenate([x for _, x, _ in found]), np.concatenate([s for *_, s in found])]
                yield pa.record_batch([pa.array(x) for x in columns], names=["anchor", "request", "id", "score"])

    order = F.row_number().over(Window.partitionBy("request").orderBy(F.desc("score"), "id"))
    return rows.mapInArrow(search, FOUND).withColumn("rank", order).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product of two vectors whose components are multiplied
    by ``scale`` and rounded down. Rows that ``anchors`` is true for are the
    anchors. An anchor's positives are the ``positives`` best rows of its label;
    each gets the ``negatives`` best rows of other labels that score from
    ``low`` to ``high`` percent of it. Ties go to the smaller id.

    Rows with a null id, label or vector, with a null or non-finite component
    or with vectors of another length than most take no part. A positive whose
    range holds no row gives no rows. Rows that repeat an id count once each,
    but never for each other, and are one anchor. Components beyond about
    ``2**26 / length**0.5`` are held at that value.
    """
    spark = rows.sparkSession
    length = usual_length(rows, vector)
    if length is None:
        return spark.createDataFrame([], RESULT)
    own = rows.select(F.col(vec_id).cast("long").alias("id"), F.xxhash64(label).alias("label"), F.col(vector).alias("v"), F.coalesce(anchors, F.lit(False)).alias("asked"), F.col(label).isNotNull().alias("labelled"))
    own = own.where("labelled and id is not null and v is not null")
    folder = new_run_folder(spark, "hard-negatives")

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(floored(batch.column("v"), length, scale)[0]))

    asked = own.where("asked").select("id", "label", F.col("v").cast("array<double>").alias("v")).mapInArrow(usable, "id long, label long, v array<double>")
    asked.groupBy("id").agg(F.min(F.struct("label", "v")).alias("a")).select("id", "a.*").write.parquet(f"{folder}/anchors")
    asked = spark.read.parquet(f"{folder}/anchors")
    blocks = -(-asked.count() * max(1, length) // BLOCK_VALUES)
    for block in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        if not len(table):
            continue
        held = {"id": np.asarray(table["id"]), "label": np.asarray(table["label"]), "vector": floored(table["v"].combine_chunks(), length, scale)[1]}
        every = np.arange(len(table))
        widest = np.iinfo(np.int64).max
        near = _search(own.select("id", "label", "v"), held, {"anchor": every, "low": np.full(len(table), -widest), "high": np.full(len(table), widest)}, positives, True, scale)
        # At most ``positives`` rows for each anchor of the block.
        pairs = near.orderBy("request", "rank").toArrow()
        score = np.asarray(pairs["score"])
        ranges = {"anchor": np.asarray(pairs["request"]), "low": -(-low * score // 100), "high": high * score // 100}
        met = _search(own.select("id", "label", "v"), held, ranges, negatives, False, scale)
        asked_for = spark.createDataFrame(pa.table({"request": pa.array(np.arange(len(pairs), dtype=np.int32)), "positive_id": pairs["id"], "positive_score": pairs["score"]}))
        named = met.join(F.broadcast(asked_for), "request")
        named.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/found/block={block}")
    if not blocks:
        return spark.createDataFrame([], RESULT)
    return spark.read.schema(RESULT).parquet(f"{folder}/found").drop("block")
