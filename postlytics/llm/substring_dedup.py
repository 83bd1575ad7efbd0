"""Removing passages that an earlier document already holds.

A passage counts from ``window`` equal words on. Every document is cut into
non-overlapping anchor blocks of about half a window, so that any window holds
one whole block wherever it starts. The blocks' fingerprints form the index,
and every rolling run of a block's length is probed against it. Windows around
a hit are confirmed by their own fingerprint, which also finds the first
document that holds them; adjoining windows make up the maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.seen import opened, seen_twice
from postlytics.llm.text import Words, binary_rows, slices, windows

FLUSH_WINDOWS = 4_000_000
"""Suspected windows a task gathers before it sends them on."""


def _dealt(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that has entries, with each column's values packed in one binary value."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order].astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    bounds = np.r_[first, len(bucket)]
    return pa.record_batch({"bucket": pa.array(bucket[first].astype(np.int32)), **{k: binary_rows(v[order], bounds) for k, v in columns.items()}})


def _joined(batches: Iterator[pa.RecordBatch], **kinds: type) -> list[np.ndarray]:
    """The packed columns of all rows, unpacked and put together."""
    parts: dict[str, list[np.ndarray]] = {k: [np.zeros(0, kind)] for k, kind in kinds.items()}
    for batch in batches:
        for k, kind in kinds.items():
            parts[k] += [np.frombuffer(x.as_py(), kind) for x in batch.column(k)]
    return [np.concatenate(x) for x in parts.values()]


def _over_smallest(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same hash."""
    order = np.argsort(hashes, kind="stable")
    h, d = hashes[order], docs[order]
    first = np.flatnonzero(np.r_[True, h[1:] != h[:-1]])
    least = np.repeat(np.minimum.reduceat(d, first), np.diff(np.r_[first, len(h)]))
    over = np.empty(len(h), bool)
    over[order] = d > least
    return over


def repeated_windows(docs: DataFrame, doc_id: str, text: str, window: int, filter_bits: int) -> DataFrame:
    """``id`` and ``starts``: places of windows that a smaller id also holds, one row for each id."""
    block = (window + 1) // 2
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")

    def runs(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        words = Words(part.column("text"))
        hashes = words.hashes()
        at, probes = windows(hashes, words.doc, block)
        return words, hashes, at, probes, (at - words.first[words.doc[at]]) % block == 0

    def blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch):
            *_, probes, aligned = runs(part)
            yield probes[aligned]

    filters = seen_twice(texts, blocks, filter_bits)
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), texts.rdd.getNumPartitions())

    def sent(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Windows that an earlier text of this task holds are settled here, so a very common one is sent once by each task.
        over, starts = _over_smallest(hashes, ids), starts.astype(np.int32)
        settled = _dealt(ids[over] % partitions, ids=ids[over], starts=starts[over])
        yield settled.add_column(1, "hashes", pa.nulls(len(settled), pa.binary()))
        hashes, ids, starts = hashes[~over], ids[~over], starts[~over]
        yield _dealt((hashes >> np.uint64(32)) % np.uint64(partitions), hashes=hashes, ids=ids, starts=starts)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, kept, count = opened(filters), [], 0
        for batch in batches:
            for part in slices(batch):
                words, hashes, at, probes, aligned = runs(part)
                hit = np.where(aligned, seen.repeated(probes), seen.seen(probes))
                hits = np.zeros(len(hashes) + 1, np.int64)
                hits[at[hit] + 1] = 1
                hits = np.cumsum(hits)
                starts, whole = windows(hashes, words.doc, window)
                suspect = hits[starts + window - block + 1] > hits[starts]
                starts, whole = starts[suspect], whole[suspect]
                doc = words.doc[starts]
                kept.append((whole, np.asarray(part.column("id"))[doc], starts - words.first[doc]))
                count += len(starts)
                if count >= FLUSH_WINDOWS:
                    yield from sent(*map(np.concatenate, zip(*kept, strict=True)))
                    kept, count = [], 0
        if count:
            yield from sent(*map(np.concatenate, zip(*kept, strict=True)))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = []
        for batch in batches:
            yield batch.filter(batch.column("hashes").is_null()).select(["bucket", "ids", "starts"])
            open_rows.append(batch.filter(batch.column("hashes").is_valid()))
        hashes, ids, starts = _joined(open_rows, hashes=np.uint64, ids=np.int64, starts=np.int32)
        if len(hashes):
            over = _over_smallest(hashes, ids)
            yield _dealt(ids[over] % partitions, ids=ids[over], starts=starts[over])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts = _joined(batches, ids=np.int64, starts=np.int32)
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.r_[len(ids) > 0, np.diff(ids[order]) != 0][: len(ids)])
        yield pa.record_batch([pa.array(ids[order][first]), binary_rows(starts[order], np.r_[first, len(ids)])], names=["id", "starts"])

    return (
        texts.mapInArrow(probe, "bucket int, hashes binary, ids binary, starts binary")
        .repartition(partitions, "bucket")
        .mapInArrow(confirm, "bucket int, ids binary, starts binary")
        .repartition(partitions, "bucket")
        .mapInArrow(gather, "id long, starts binary")
    )


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13, filter_bits: int = 1 << 28) -> DataFrame:
    """Removes every word covered by a run of ``window`` words that also starts in a document with a smaller id.

    Runs are judged on the input, not on what other removals leave. Returns the
    input's columns with the text's kept words joined by one space, and
    ``n_words`` (before) and ``n_removed``; columns of those names are replaced.

    A null, empty or blank text has no words and comes back empty; texts under
    ``window`` words keep them all. Rows with a null id keep all words and count
    for no other row; ids are whole numbers. Rows that repeat an id count as one
    document: a word place removed in one is removed in all.

    Windows are compared by 64-bit fingerprints, of which two differing ones
    among n agree by chance with probability n / 2^64 each. ``filter_bits`` is
    the size of the anchor index's Bloom filters: beyond what they suit, more
    windows are confirmed and no result changes.
    """
    found = repeated_windows(docs, doc_id, text, window, filter_bits).toDF("__id", "__starts")

    @F.arrow_udf("text string, words long, removed long")
    def rebuilt(texts: pa.Array, starts: pa.Array) -> pa.Array:
        parts = [_rebuild(part.column("text"), part.column("starts"), window) for part in slices(pa.record_batch([texts, starts], names=["text", "starts"]))]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("text", pa.string()), ("words", pa.int64()), ("removed", pa.int64())]))

    return (
        docs.join(found, F.col(doc_id) == F.col("__id"), "left")
        .withColumn("__new", rebuilt(F.col(text), F.col("__starts")))
        .withColumns({text: F.col("__new.text"), "n_words": F.col("__new.words"), "n_removed": F.col("__new.removed")})
        .drop("__id", "__starts", "__new")
    )


def _rebuild(texts: pa.Array, starts: pa.Array, window: int) -> pa.Array:
    words = Words(texts)
    n = len(words.start)
    edges = np.zeros(n + 1, np.int64)
    for k, places in enumerate(starts):
        if places.is_valid and words.counts[k]:
            own = np.frombuffer(places.as_py(), np.int32).astype(np.int64)
            own = own[own + window <= words.counts[k]] + words.first[k]
            np.add.at(edges, own, 1)
            np.add.at(edges, own + window, -1)
    gone = np.cumsum(edges)[:n] > 0
    removed = np.bincount(words.doc[gone], minlength=words.texts)
    # Each kept word is copied with the white space byte behind it, but for the last one of a text.
    doc, start, end = words.doc[~gone], words.start[~gone], words.end[~gone]
    inner = np.ones(len(doc), np.int64)
    if len(doc):
        inner[np.flatnonzero(np.r_[doc[1:] != doc[:-1], True])] = 0
    marks = np.zeros(len(words.data) + 2, np.int8)
    marks[start] += 1
    np.add.at(marks, end + inner, -1)
    copied = np.cumsum(marks[:-2], dtype=np.int8) > 0
    lengths = words.per_text(copied)
    data = np.where(words.space, np.uint8(0x20), words.data)[copied]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    text = pa.Array.from_buffers(pa.string(), words.texts, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.StructArray.from_arrays([text, pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64))], names=["text", "words", "removed"])
