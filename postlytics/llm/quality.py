"""Rejecting documents by a cascade of quality rules.

A text is rejected by the first rule it breaks, and later rules don't look at
it. The rules' order decides what that costs and nothing else: each rule is
timed on a sample, and the one that rejects most texts per second goes first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postlytics.llm.text import Words, slices, span_hashes, windows

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(0x80, 0x100)]] = True
MEASURES = StructType([StructField(x, LongType()) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])
REPEAT_WINDOW = 8


def word_chars(words: Words) -> np.ndarray:
    """Code points within words: each UTF-8 byte that doesn't continue one."""
    return words.per_text(~words.space & (words.data & 0xC0 != 0x80))


def repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = words.data == 0x0A
    edges = np.union1d(np.flatnonzero(breaks) + 1, words.offsets[:-1]).astype(np.int64)
    if not len(edges):
        return np.zeros(words.texts, np.int64)
    full = np.searchsorted(words.start, np.r_[edges[1:], len(words.data)]) > np.searchsorted(words.start, edges)
    start = edges[full]
    end = np.r_[edges[1:], len(words.data)][full]
    end = end - breaks[end - 1]
    doc = np.searchsorted(words.offsets, start, side="right") - 1
    hashes = span_hashes(words.data, start, end)
    order = np.lexsort((hashes, doc))
    again = (np.diff(doc[order]) == 0) & (np.diff(hashes[order]) == 0)
    return np.bincount(doc[order][1:][again], minlength=words.texts)


def repeated_words(words: Words) -> np.ndarray:
    """Words in runs of ``REPEAT_WINDOW`` words that are found twice or more in their text, the first one's included."""
    at, runs = windows(words.hashes(), words.doc, REPEAT_WINDOW)
    doc = words.doc[at]
    order = np.lexsort((runs, doc))
    same = (np.diff(doc[order]) == 0) & (np.diff(runs[order]) == 0)
    twice = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
    edges = np.zeros(len(words.start) + 1, np.int64)
    edges[at[twice]] += 1
    edges[at[twice] + REPEAT_WINDOW] -= 1
    covered = np.cumsum(edges)[:-1] > 0
    return np.bincount(words.doc[covered], minlength=words.texts)


@F.arrow_udf(MEASURES)
def text_measures(texts: pa.Array) -> pa.Array:
    """Counts that quality rules build on; all are 0 for a null or empty text."""
    names = MEASURES.fieldNames()
    parts = []
    for part in slices(pa.record_batch([texts], names=["text"])):
        words = Words(part.column("text"))
        counts = (words.counts, word_chars(words), words.per_text(SYMBOLS[words.data]), repeated_lines(words), repeated_words(words))
        parts.append(pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in counts], names=names))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(n, pa.int64()) for n in names]))


@dataclass(frozen=True)
class Rule:
    """``rejects`` marks, for the words of some texts, the texts that break the rule."""

    name: str
    rejects: Callable[[Words], np.ndarray]


def _stutters(words: Words) -> np.ndarray:
    hashes = words.hashes()
    same = (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])
    return np.bincount(words.doc[1:][same], minlength=words.texts) > 0.25 * words.counts


def _without_letters(words: Words) -> np.ndarray:
    letters = np.r_[0, np.cumsum(LETTERS[words.data])]
    spelled = letters[words.end] > letters[words.start]
    return np.bincount(words.doc[spelled], minlength=words.texts) < 0.6 * words.counts


RULES = (
    Rule("under 20 words", lambda w: w.counts < 20),
    Rule("over 30 % of the words in repeated passages", lambda w: 100 * repeated_words(w) > 30 * w.counts),
    Rule("over 5 symbols in 100 characters", lambda w: 100 * w.per_text(SYMBOLS[w.data]) > 5 * word_chars(w)),
    Rule("over 25 % of the words repeat the word before", _stutters),
    Rule("under 60 % of the words have a letter", _without_letters),
    Rule("over half of the lines repeat an earlier line", lambda w: 2 * repeated_lines(w) > 1 + w.per_text(w.data == 0x0A)),
)


def _survivors(texts: pa.Array, rules: tuple[Rule, ...], seen: Callable[[Rule, float, int, int], None] | None = None) -> np.ndarray:
    """Which texts break no rule; each rule sees only what those before it let pass."""
    left = np.arange(len(texts))
    for rule in rules:
        if not len(left):
            break
        began = time.perf_counter()
        rejected = rule.rejects(Words(texts.take(pa.array(left))))
        if seen:
            seen(rule, time.perf_counter() - began, len(left), int(rejected.sum()))
        else:
            left = left[~rejected]
    return left


def rule_order(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, sample_rows: int = 100) -> tuple[Rule, ...]:
    """The rules by texts rejected per second, measured on the first ``sample_rows`` rows of each partition, highest first."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in islice(batches, 1):
            for part in slices(batch.slice(0, sample_rows)):
                found: list[tuple[int, float, int]] = []
                _survivors(part.column("text"), rules, lambda rule, s, _, rejected: found.append((rules.index(rule), s, rejected)))
                place, seconds, rejected = zip(*found, strict=True)
                yield pa.record_batch([pa.array(place, pa.int32()), pa.array(seconds), pa.array(rejected, pa.int64())], names=["rule", "seconds", "rejected"])

    sample = docs.select(F.col(text).alias("text")).mapInArrow(profile, "rule int, seconds double, rejected long")
    rate = {r["rule"]: r["rate"] for r in sample.groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("rate")).collect()}
    return tuple(sorted(rules, key=lambda rule: -rate.get(rules.index(rule), 0)))


def apply_quality_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, sample_rows: int = 100) -> DataFrame:
    """Adds ``kept``: whether the text breaks none of the rules; a column of that name is replaced.

    The sample only sets the rules' order; every rule holds for every text. A
    null, empty or blank text has no words and is rejected by the length rule.
    """
    ordered = rule_order(docs, text, rules, sample_rows)

    @F.arrow_udf("boolean")
    def kept(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(pa.record_batch([texts], names=["text"])):
            good = np.zeros(len(part), bool)
            good[_survivors(pc.fill_null(part.column("text"), ""), ordered)] = True
            parts.append(good)
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, bool))

    return docs.withColumn("kept", kept(F.col(text)))
