"""Words of many texts at once, as numpy arrays over their shared UTF-8 bytes.

Spark hands a task its texts in Arrow batches; the functions here split such a
batch into words and fingerprint words and word windows without a Python loop
over rows. Fingerprints are 64-bit values that agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
"""Texts are worked on in slices of about this size; one longer text is a slice."""

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, _MULTIPLIER, np.uint64))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's first position (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, (offsets - offsets[0]).astype(np.int64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of ``data[start:end]`` for each ordered, disjoint span; an empty span has one too."""
    out = np.zeros(len(starts), np.uint64)
    lengths = ends - starts
    full = np.flatnonzero(lengths)
    if len(full):
        s, n = starts[full], lengths[full]
        first = np.cumsum(n) - n
        within = np.arange(int(n.sum())) - np.repeat(first, n)
        longest = max(64, 1 << int(n.max() - 1).bit_length())
        out[full] = np.add.reduceat(_BYTE_VALUES[data[within + np.repeat(s, n)]] * _powers(longest)[within], first)
    return mix(out + lengths.astype(np.uint64))


def string_hashes(texts: pa.Array) -> np.ndarray:
    """A fingerprint of each string."""
    data, offsets = _bytes_of(texts)
    return span_hashes(data, offsets[:-1], offsets[1:])


class Words:
    """The words of a slice of texts.

    ``start`` and ``end`` are byte positions in ``data``, ``doc`` is the number
    of each word's text within the slice, ``offsets`` bounds the texts' bytes.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.offsets = _bytes_of(texts)
        self.texts = len(texts)
        if lower:
            self.data = _LOWER[self.data]
        self.space = _SPACE[self.data]
        begins = np.zeros(len(self.data) + 1, bool)
        begins[self.offsets] = True
        word = ~self.space
        before, after = np.ones(len(word), bool), np.ones(len(word), bool)
        before[1:] = self.space[:-1]
        after[:-1] = self.space[1:]
        self.start = np.flatnonzero(word & (before | begins[:-1]))
        self.end = np.flatnonzero(word & (after | begins[1:])) + 1
        bound = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(bound)
        self.first = bound[:-1]
        self.doc = np.repeat(np.arange(self.texts), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text ``flags`` marks."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def windows(hashes: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of every run of ``size`` words that lies in one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled *= _MULTIPLIER
        rolled += hashes[k : k + n]
    at = np.flatnonzero(doc[:n] == doc[size - 1 :])
    return at, mix(rolled[at])


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about ``SLICE_BYTES`` of text, in order."""
    if not batch.num_rows:
        return
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)).astype(np.int64))
    begin = 0
    while begin < batch.num_rows:
        done = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each run ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (np.asarray(bounds) * values.dtype.itemsize).astype(np.int64)
    rows = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
    return rows.cast(pa.binary())
