"""Byte-level BPE encoding and decoding by a finite-state transducer.

A BPE merge table is usually applied by merging pairs over and over. Here it is
compiled into a transducer whose states are the places in a trie of all tokens.
It reads on through the trie as far as it can and emits the longest token there
that merging would leave after the one before it. Only one sequence of such tokens
leads to any place in a piece, so a place from which none goes on is given up for
good, and the time grows with the piece's length.

Decoding streams: bytes of tokens go through an incremental UTF-8 decoder, which
holds back the bytes of a character until it is whole.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from postlytics.llm.text import slices

SPACE = r"\t-\r \x85\xa0  -     　"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
"""How texts are split before merging."""
BESIDE_SPACE = regex.compile(rf" (?:[{SPACE}]|\Z)|(?:\A|[{SPACE}]) ")
LONE_SPACE = regex.compile(rf"(?<=[^{SPACE}]) (?=[^{SPACE}])")
NEVER = 1 << 40
MAX_PAIRS = 500_000
MAX_KEPT = 300_000
MAX_RANK_BYTES = 64 << 20
BLOCK = 1 << 20


class Transducer:
    """Encodes byte strings with the merges that ``ranks`` (token bytes to id, lowest merged first) implies."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {i: t for t, i in ranks.items()}
        # The trie of all tokens: every beginning of one, with the tokens that it begins with, shortest first.
        self.trie: dict[bytes, tuple[int, ...]] = {b"": ()}
        for text in sorted({t[:n] for t in ranks for n in range(1, len(t) + 1)}):
            above = self.trie[text[:-1]]
            self.trie[text] = (*above, ranks[text]) if text in ranks else above
        self.length = {i: len(t) for t, i in ranks.items()}
        self.edges: dict[tuple[int, int], list[int]] = {}
        self.own: dict[int, bool] = {}
        self.pairs = Pairs(self._follows)

    def merged(self, text: bytes, parts_left: int = 1) -> list[int]:
        """Merging by definition: the pair of lowest rank first, leftmost first, down to ``parts_left`` tokens."""
        parts = [text[k : k + 1] for k in range(len(text))]
        while len(parts) > parts_left:
            rank, k = min((self.ranks.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == NEVER:
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [self.ranks[p] for p in parts]

    def _edge(self, token: int, side: int) -> list[int]:
        """The tokens that hold the first (0) or last (-1) byte of a token while it is merged, smallest first."""
        key = (token, side)
        if key not in self.edges:
            text = self.bytes[token]
            self.edges[key] = [*(self._edge(self.merged(text, 2)[side], side) if len(text) > 1 else ()), token]
        return self.edges[key]

    def _follows(self, before: int, token: int) -> bool:
        """Whether ``token`` can come after ``before``, so that no merge across their boundary comes first."""
        if token not in self.own:
            self.own[token] = self.merged(self.bytes[token]) == [token]
        if before < 0 or not self.own[token]:
            return self.own[token]
        left, right = self._edge(before, -1), self._edge(token, 0)
        i = j = 0
        while True:
            next_left = left[i + 1] if i + 1 < len(left) else NEVER
            next_right = right[j + 1] if j + 1 < len(right) else NEVER
            across = self.ranks.get(self.bytes[left[i]] + self.bytes[right[j]], NEVER)
            if across < next_left and across <= next_right and across < NEVER:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of one piece; a piece that is a token itself is that token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        size, deeper, pairs, length = len(piece), self.trie.get, self.pairs, self.length
        out, waiting, dead = [], [], set()
        begin, before = 0, -1
        while True:
            for end in range(begin + 1, size + 1):
                place = deeper(piece[begin:end])
                if place is None:
                    break
                tokens = place
            left = len(tokens)
            while True:
                if left:
                    left -= 1
                    token = tokens[left]
                    if pairs[before << 32 | token] and (not dead or begin + length[token] not in dead):
                        break
                else:
                    dead.add(begin)
                    tokens, left = waiting.pop()
                    begin -= length[out.pop()]
                    before = out[-1] if out else -1
            out.append(token)
            begin += length[token]
            if begin == size:
                return out
            waiting.append((tokens, left))
            before = token


class Pairs(dict):
    """Whether a token can follow another one (-1: none), worked out when first asked for; forgotten when there are ``MAX_PAIRS``."""

    def __init__(self, follows: Callable[[int, int], bool]):
        super().__init__()
        self.follows = follows

    def __missing__(self, pair: int) -> bool:
        if len(self) >= MAX_PAIRS:
            self.clear()
        out = self[pair] = self.follows(pair >> 32, pair & 0xFFFFFFFF)
        return out


class Kept(dict):
    """The results of ``work`` for short strings; all are forgotten when there are ``MAX_KEPT``."""

    def __init__(self, work: Callable[[str], bytes]):
        super().__init__()
        self.work = work

    def __missing__(self, text: str) -> bytes:
        out = self.work(text)
        if len(text) <= 64:
            if len(self) >= MAX_KEPT:
                self.clear()
            self[text] = out
        return out


class Tokenizer:
    """Encodes texts and decodes token ids with the rank file's content ``ranks``."""

    def __init__(self, ranks: bytes):
        self.transducer = Transducer({base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines()) if t})
        # Token ids are kept as the bytes of 32-bit numbers: of words, and of words with the space before them.
        # Most new words are known ones with other punctuation, so their pieces are kept, too.
        self.pieces = Kept(lambda piece: array("i", self.transducer.encode(piece.encode())).tobytes())
        encode = lambda text: b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))
        self.first, self.later = Kept(encode), Kept(lambda word: encode(" " + word))
        tokens = self.transducer.bytes
        self.table = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())

    def encode(self, text: str) -> bytes:
        """The ids as the bytes of 32-bit numbers.

        A single space between words always starts a piece, so the text can be
        cut there and each word looked up.
        """
        first, *later = LONE_SPACE.split(text) if BESIDE_SPACE.search(text) else text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))

    def forget(self) -> None:
        """Gives up the memory of all words and pairs of tokens met so far."""
        self.transducer.pairs.clear()
        self.pieces.clear()
        self.first.clear()
        self.later.clear()

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of each token as far as its characters are whole; malformed bytes become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            yield decoder.decode(self.transducer.bytes[i])
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=1)
def tokenizer(ranks: bytes) -> Tokenizer:
    """One for each worker process, so that the vocabulary is read once; tasks forget what else they have gathered."""
    return Tokenizer(ranks)


def encode_texts(texts: pa.Array, ranks: bytes) -> pa.Array:
    own = tokenizer(ranks)
    encoded = [own.encode(t) if t else b"" for t in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def joined(tokens: pa.Array, table: pa.Array) -> Iterator[memoryview]:
    """For each list of ids, the table's entries put together; nothing for a null."""
    tokens = pc.fill_null(tokens, pa.scalar([], tokens.type))
    entries = table.take(tokens.flatten())
    ends = np.frombuffer(entries.buffers()[1], np.int32)[entries.offset :]
    data = memoryview(entries.buffers()[2] or b"")
    rows = np.asarray(tokens.offsets)
    for begin, end in zip(ends[rows[:-1] - rows[0]], ends[rows[1:] - rows[0]], strict=True):
        yield data[begin:end]


def decode_tokens(tokens: pa.Array, ranks: bytes) -> pa.Array:
    """The text of each list of ids, decoded in blocks that may end within a character."""
    out = []
    for data in joined(tokens, tokenizer(ranks).table):
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        out.append("".join(decoder.decode(data[k : k + BLOCK], final=k + BLOCK >= len(data)) for k in range(0, len(data), BLOCK)))
    return pa.array(out, pa.string())


def read_ranks(path: str) -> bytes:
    """A rank file's content: a token in base 64 and its id on each line. It goes to every executor, so its size is checked."""
    with open(path, "rb") as f:
        ranks = f.read(MAX_RANK_BYTES + 1)
    if len(ranks) > MAX_RANK_BYTES:
        raise ValueError(f"{path} is larger than {MAX_RANK_BYTES} bytes")
    return ranks


def encode_documents(docs: DataFrame, ranks: bytes, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Adds the text's token ids as an array; a column named as ``tokens`` is replaced. Null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            for texts in batches:
                parts = [encode_texts(part.column("text"), shared.value) for part in slices(pa.record_batch([texts], names=["text"]))]
                yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
        finally:
            tokenizer(shared.value).forget()

    return docs.withColumn(tokens, encode(F.col(text)))


def decode_documents(docs: DataFrame, ranks: bytes, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """Adds the text that the ids stand for; a column named as ``text`` is replaced. Null and empty arrays give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        return decode_tokens(ids, shared.value)

    return docs.withColumn(text, decode(F.col(tokens)))
