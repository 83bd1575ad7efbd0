"""Two Bloom filters that tell which 64-bit hashes a large input may hold twice.

One filter holds every hash seen, the other those seen again. Each task fills
a pair of its own; pairs merge without loss, since a hash that two tasks have
seen once has all its bits in both. Merging works on single ranges of bits, so
many tasks share it and none reads whole pairs. The filters have a fixed size:
over a larger input they call more hashes repeated, but never miss one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from postlytics.llm.text import mix

PROBES = 3
PIECES = 64
"""The filters are cut into so many ranges of bits, each merged on its own."""


class Seen:
    """The pair of filters, ``bits`` (a power of two) wide each."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros(bits // 8, np.uint8)
        self.again = np.zeros(bits // 8, np.uint8)

    def _places(self, hashes: np.ndarray) -> list[np.ndarray]:
        step = mix(hashes) | np.uint64(1)
        return [((hashes + np.uint64(k) * step) & np.uint64(self.bits - 1)).astype(np.int64) for k in range(PROBES)]

    @staticmethod
    def _all(bits: np.ndarray, places: list[np.ndarray]) -> np.ndarray:
        found = np.ones(len(places[0]), bool)
        for p in places:
            found &= (bits[p >> 3] >> (p & 7).astype(np.uint8)) & 1 > 0
        return found

    @staticmethod
    def _set(bits: np.ndarray, places: list[np.ndarray]) -> None:
        p = np.sort(np.concatenate(places))
        if len(p):
            first = np.flatnonzero(np.diff(p >> 3, prepend=-1))
            bits[p[first] >> 3] |= np.bitwise_or.reduceat((1 << (p & 7)).astype(np.uint8), first)

    def add(self, hashes: np.ndarray) -> None:
        """Counts every entry as one sighting."""
        hashes, times = np.unique(hashes, return_counts=True)
        places = self._places(hashes)
        repeated = (times > 1) | self._all(self.once, places)
        self._set(self.again, [p[repeated] for p in places])
        self._set(self.once, places)

    def seen(self, hashes: np.ndarray) -> np.ndarray:
        return self._all(self.once, self._places(hashes))

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        return self._all(self.again, self._places(hashes))

    def packed(self) -> pa.RecordBatch:
        """One row for each range of bits that holds any."""
        pieces = min(PIECES, len(self.once))
        cut = enumerate(zip(np.split(self.once, pieces), np.split(self.again, pieces), strict=True))
        return _packed({k: x for k, x in cut if x[0].any()})

    @classmethod
    def unpacked(cls, bits: int, rows: list[tuple[int, bytes, bytes]]) -> Seen:
        seen = cls(bits)
        size = len(seen.once) // min(PIECES, len(seen.once))
        for k, once, again in rows:
            seen.once[k * size : (k + 1) * size] = _loose(once, size)
            seen.again[k * size : (k + 1) * size] = _loose(again, size)
        return seen


def _packed(pieces: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    pack = lambda side: pa.array([pa.compress(x[side].tobytes(), "zstd", asbytes=True) for x in pieces.values()], pa.binary())
    return pa.record_batch([pa.array(list(pieces), pa.int32()), pack(0), pack(1)], names=["piece", "once", "again"])


def _loose(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True), np.uint8)


def seen_twice(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> Broadcast:
    """Fills the filters from all rows and sends them, packed, to every executor. They are ``bits`` wide at most.

    ``hashes_of`` turns an Arrow batch into arrays of hashes, one entry for
    each sighting. Read the result with :func:`opened`.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Seen(bits)
        for batch in batches:
            for hashes in hashes_of(batch):
                own.add(hashes)
        yield own.packed()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, totals = bits // 8 // min(PIECES, bits // 8), {}
        for batch in batches:
            for k, *packed in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                once, again = (_loose(x, size) for x in packed)
                if k in totals:
                    known, repeated = totals[k]
                    repeated |= again | (known & once)
                    known |= once
                else:
                    totals[k] = once.copy(), again.copy()
        yield _packed(totals)

    kind = "piece int, once binary, again binary"
    rows = rows.mapInArrow(fill, kind).repartition(PIECES, "piece").mapInArrow(merge, kind)
    return rows.sparkSession.sparkContext.broadcast((bits, [(r["piece"], bytes(r["once"]), bytes(r["again"])) for r in rows.collect()]))


def opened(filters: Broadcast) -> Seen:
    return Seen.unpacked(*filters.value)
