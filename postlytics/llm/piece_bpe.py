"""SentencePiece BPE encoding and decoding over a table of distinct marked words.

SentencePiece marks white space and merges characters into pieces. If no piece
goes on with a marker after another character, a text can be cut before each run
of markers. What lies between two cuts, a marked word, is segmented once for all
places where it occurs, and its ids are joined back by position.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import SentencePieceProcessor

from postlytics.llm.byte_bpe import joined
from postlytics.llm.text import slices

MARKER = "▁"
MAX_MODEL_BYTES = 64 << 20
NEVER = float("inf")
SHORT = 64
"""Words of up to so many characters are merged without a heap."""
MAX_TABLE_CHARS = 4 << 20
"""A task's table of marked words is emptied when it holds so many characters."""


class Pieces:
    """The pieces of a BPE model with byte fallback that keeps white space and adds a marker before each text."""

    def __init__(self, model: bytes):
        own = SentencePieceProcessor(model_proto=model)
        if own.normalize(" Ａ  a ") != f"{MARKER}{MARKER}Ａ{MARKER}{MARKER}a{MARKER}":
            raise ValueError("the model changes texts before it segments them")
        self.ids: dict[str, int] = {}
        self.cost: dict[str, float] = {}
        self.bytes = [own.unk_id()] * 256
        surfaces, marked = [], []
        for i in range(own.vocab_size()):
            piece = own.id_to_piece(i)
            marked.append(piece.startswith(MARKER))
            if own.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[value] = i
                surfaces.append(bytes([value]))
            elif own.is_control(i) or own.is_unknown(i):
                surfaces.append(b"" if own.is_control(i) else " \u2047 ".encode())
            else:
                self.ids[piece], self.cost[piece] = i, -own.get_score(i)
                surfaces.append(piece.replace(MARKER, " ").encode())
        if any(MARKER in piece.lstrip(MARKER) for piece in self.ids):
            raise ValueError("the model has pieces that cross white space")
        self.surfaces, self.marked = pa.array(surfaces, pa.binary()), np.array(marked)

    def segment(self, word: str) -> list[int]:
        """Merges neighbours into the piece of the best score, leftmost first, until no two make a piece."""
        parts = list(word) if len(word) <= SHORT else self._merged(word)
        cost = self.cost.get
        costs = [cost(a + b, NEVER) for a, b in pairwise(parts)]
        while costs and (least := min(costs)) < NEVER:
            k = costs.index(least)
            parts[k] += parts.pop(k + 1)
            del costs[k]
            if k < len(costs):
                costs[k] = cost(parts[k] + parts[k + 1], NEVER)
            if k:
                costs[k - 1] = cost(parts[k - 1] + parts[k], NEVER)
        out: list[int] = []
        for part in parts:
            known = self.ids.get(part)
            out += [known] if known is not None else map(self.bytes.__getitem__, part.encode())
        return out

    def _merged(self, word: str) -> list[str]:
        """The parts of a long word after all merges, whose order a heap keeps."""
        parts, after, before = list(word), [*range(1, len(word)), -1], [*range(-1, len(word) - 1)]
        waiting: list[tuple[float, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] >= 0:
                piece = parts[left] + parts[after[left]]
                cost = self.cost.get(piece)
                if cost is not None:
                    heappush(waiting, (cost, left, len(piece)))

        for left in range(len(parts)):
            offer(left)
        while waiting:
            _, left, length = heappop(waiting)
            right = after[left]
            # Skips pairs of which a part has been merged meanwhile.
            if parts[left] and right >= 0 and len(parts[left]) + len(parts[right]) == length:
                parts[left] += parts[right]
                parts[right] = ""
                after[left] = after[right]
                if after[left] >= 0:
                    before[after[left]] = left
                offer(before[left])
                offer(left)
        return [part for part in parts if part]


@lru_cache(maxsize=1)
def pieces_of(model: bytes) -> Pieces:
    return Pieces(model)


class WordTable(dict):
    """The ids of marked words, as the bytes of 32-bit numbers; each word is segmented when it is first asked for."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces, self.chars = pieces, 0

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.pieces.segment(word.replace(" ", MARKER)), np.int32).tobytes()
        if self.chars > MAX_TABLE_CHARS:
            self.clear()
            self.chars = 0
        self[word] = ids
        self.chars += len(word)
        return ids


def marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The marked words of all texts, their markers as spaces, and each text's first word (one more entry than texts)."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), MARKER, " ")
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise("", texts, " "))
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    gap = np.r_[data == 0x20, False]
    begins = gap & ~np.r_[False, gap[:-1]]
    begins[offsets] = True
    begins[-1] = False
    starts = np.flatnonzero(begins).astype(np.int32)
    bounds = pa.py_buffer(np.r_[starts, np.int32(len(data))].astype(np.int32))
    return pa.StringArray.from_buffers(len(starts), bounds, pa.py_buffer(data)), np.searchsorted(starts, offsets)


def encode_slice(texts: pa.Array, table: WordTable) -> pa.Array:
    """The ids of each text: those of its distinct words, put where the words stand."""
    words, first = marked_words(texts)
    distinct = words.dictionary_encode()
    ids = [table[word] for word in distinct.dictionary.to_pylist()]
    ends = np.cumsum([0, *map(len, ids)]) // 4
    flat = np.frombuffer(b"".join(ids), np.int32)
    which = np.asarray(distinct.indices)
    count = np.diff(ends)[which]
    before = np.r_[0, np.cumsum(count)]
    tokens = flat[np.repeat(ends[which] - before[:-1], count) + np.arange(before[-1])]
    return pa.ListArray.from_arrays(pa.array(before[first].astype(np.int32)), pa.array(tokens))


codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def decode_pieces(tokens: pa.Array, pieces: Pieces) -> pa.Array:
    """The text of each list of ids, without the marker added before it; each malformed byte becomes U+FFFD."""
    tokens = pc.fill_null(tokens, pa.scalar([], tokens.type))
    begins, length = np.asarray(tokens.offsets)[:-1] - tokens.offsets[0].as_py(), np.asarray(pc.list_value_length(tokens))
    added = np.zeros(len(tokens), bool)
    added[length > 0] = pieces.marked[np.asarray(tokens.flatten())[begins[length > 0]]]
    return pa.array([str(data[cut:], "utf-8", "each-byte") for data, cut in zip(joined(tokens, pieces.surfaces), added.astype(int), strict=True)], pa.string())


def read_model(path: str) -> bytes:
    """A model file's content. It goes to every executor, so its size is checked."""
    with open(path, "rb") as f:
        model = f.read(MAX_MODEL_BYTES + 1)
    if len(model) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is larger than {MAX_MODEL_BYTES} bytes")
    return model


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Adds the text's piece ids as an array; a column named as ``tokens`` is replaced. Null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(pieces_of(shared.value))
        for texts in batches:
            parts = [encode_slice(part.column("text"), table) for part in slices(pa.record_batch([texts], names=["text"]))]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(tokens, encode(F.col(text)))


def decode_documents(docs: DataFrame, model: bytes, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """Adds the text that the ids stand for; a column named as ``text`` is replaced. Null and empty arrays give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        return decode_pieces(ids, pieces_of(shared.value))

    return docs.withColumn(text, decode(F.col(tokens)))
