"""Scoring texts for toxicity with a learned lexicon and misspelling-tolerant matching.

Abusive terms are word stems that labelled toxic texts use far more often than
others. They form a trie, and a Levenshtein automaton that allows one error is
run against it; the joint automaton is determinised only as far as words need
it. Where the matches stand then separates abuse from quotation and chance: how
dense they are, how they cluster in windows of the text, and whether quotation
marks surround them. A logistic model weighs these features.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.session import new_run_folder

STEM_CHARS = range(4, 13)
FUZZY_CHARS = 4
"""Terms of this length or longer may have one error."""
WINDOW = 40
QUOTES = re.compile("[\"“”„«»]")
CACHED_WORDS = 1_000_000
WORD = re.compile(r"[^\W\d_]+")


class Matcher(dict):
    """Maps a word to its term's weight, of 2 or more, if it starts with one, to 1 if it does so but for one error, else to 0.

    ``near`` has, for each word of the second kind, its beginnings that are a term but
    for one error. Those in ``clean``, which texts without abuse use, don't count.

    The states of the automaton are sets of (trie node, errors so far). A
    transition is worked out when a word first takes it and then kept.
    """

    def __init__(self, terms: dict[str, int], clean: frozenset[str] = frozenset()):
        super().__init__()
        self.terms = terms
        self.clean = clean
        self.near: dict[str, set[str]] = {}
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str] = [""]
        for term in terms:
            node = 0
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.ends.append("")
                node = self.children[node][char]
            self.ends[node] = term
        self.moves: dict[tuple[frozenset, str], tuple[frozenset, int, bool]] = {}
        self.begin = self._closed({(0, 0)})

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """With the states reached by leaving out one letter of a term."""
        return frozenset(states | {(child, 1) for node, errors in states if not errors for child in self.children[node].values()})

    def _move(self, states: frozenset, char: str) -> tuple[frozenset, int, bool]:
        """The states after ``char``, the weight of a term that ends there, and whether one ends there with an error."""
        after = set()
        for node, errors in states:
            if char in self.children[node]:
                after.add((self.children[node][char], errors))
            if not errors:
                after.add((node, 1))
                after |= {(child, 1) for child in self.children[node].values()}
        closed = self._closed(after)
        near = any(errors and len(self.ends[node]) >= FUZZY_CHARS for node, errors in closed)
        return closed, max((self.terms[self.ends[node]] for node, errors in closed if self.ends[node] and not errors), default=0), near

    def __missing__(self, word: str) -> int:
        states, exact, near = self.begin, 0, set()
        rest = word.lstrip("\"'“”„«»([{*_-")
        for k, char in enumerate(rest, 1):
            key = (states, char)
            if key not in self.moves:
                self.moves[key] = self._move(states, char)
            states, exact, ends = self.moves[key]
            if ends and rest[:k] not in self.clean:
                near.add(rest[:k])
            if exact or not states:
                break
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.near.clear()
        self[word] = exact or int(bool(near))
        if near and not exact:
            self.near[word] = near
        return self[word]


def features(text: str | None, matcher: Matcher, misspelled: bool = False) -> tuple[float, ...]:
    """Densities of the terms' weight, of near and of quoted matches, and the most weight in a window; all 0 without a match.

    With ``misspelled``, as if each term in the text had an error.
    """
    words = (text or "").lower().split()
    found = np.frombuffer(bytes(map(matcher.__getitem__, words)), np.uint8)
    found = np.minimum(found, 1) if misspelled else found
    at = np.flatnonzero(found)
    if not len(at):
        return 0.0, 0.0, 0.0, 0.0
    exact = at[found[at] > 1]
    quoted = 0
    if QUOTES.search(text):
        quoted = sum(bool(QUOTES.search(" ".join(words[max(0, k - 5) : k + 6]))) for k in at)
    weight = np.r_[0, np.cumsum(found[exact] / 10)]
    most = (weight[np.searchsorted(exact, exact + WINDOW)] - weight[:-1]).max() if len(exact) else 0
    n = len(words)
    return (weight[-1] / n) ** 0.5, ((len(at) - len(exact)) / n) ** 0.5, (quoted / n) ** 0.5, (most / min(n, WINDOW)) ** 0.5


def learn_terms(labelled: DataFrame, limit: int = 1000) -> dict[str, int]:
    """Stems that toxic texts use at least 12 times as often as others, at most ``limit`` of them, and their weights.

    ``labelled`` has ``text`` and ``toxic``. A stem is left out where a longer
    one stands for nearly all its uses, or a shorter one already matches them.
    """

    counts = ("clean", "toxic", "clean_texts", "texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                stems = [w[:n] for w in WORD.findall(text.lower()) for n in STEM_CHARS if n <= len(w)]
                for stem in stems:
                    uses[stem][toxic] += 1
                for stem in set(stems):
                    uses[stem][2 + toxic] += 1
        rows = [(k, *v) for k, v in uses.items()]
        for k in range(0, len(rows), 50_000):
            yield pa.record_batch([pa.array(x) for x in zip(*rows[k : k + 50_000], strict=True)], names=["stem", *counts])

    def surprise(toxic: str, clean: str, chance: float) -> F.Column:
        """How far a toxic count lies above its share by chance: the log-likelihood ratio of a Poisson count."""
        expected = chance * (F.col(toxic) + F.col(clean))
        return F.col(toxic) * F.ln(F.col(toxic) / expected) - F.col(toxic) + expected

    totals = labelled.agg(F.sum("toxic").alias("texts"), F.count("*").alias("all"), *(F.sum(F.when(F.col("toxic") == k, F.length("text"))).alias(n) for k, n in ((0, "clean"), (1, "toxic")))).head()
    if not totals["texts"] or not totals["clean"]:
        return {}
    share = totals["toxic"] / totals["clean"]
    found = (
        labelled.mapInArrow(count, "stem string, clean long, toxic long, clean_texts long, texts long")
        .groupBy("stem")
        .agg(*(F.sum(x).alias(x) for x in counts))
        .where((F.col("texts") >= max(3, 0.005 * totals["texts"])) & (F.col("toxic") >= 12 * share * (F.col("clean") + 1)))
        .where(surprise("toxic", "clean", share / (1 + share)) + surprise("texts", "clean_texts", totals["texts"] / totals["all"]) >= 25)
        .orderBy(F.desc("texts"), "stem")
        .limit(50 * limit)
        .collect()
    )
    texts = {r["stem"]: r["texts"] for r in found}
    weights = {r["stem"]: min(30, int(10 * (math.log(r["toxic"] / share / (r["clean"] + 1)) - 2))) for r in found}
    longer: dict[str, int] = defaultdict(int)
    for stem, n in texts.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], n)
    whole = {stem for stem, n in texts.items() if longer[stem] < 0.9 * n}
    return {s: weights[s] for s in [s for s in texts if s in whole and not any(s[:n] in whole for n in range(STEM_CHARS[0], len(s)))][:limit]}


def similar_beginnings(labelled: DataFrame, terms: dict[str, int]) -> tuple[frozenset[str], frozenset[str]]:
    """The beginnings of clean texts' words that are a term but for one error, from the texts of either ``half``."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, found = Matcher(terms), set()
        for batch in batches:
            for text, half in zip(batch.column("text").to_pylist(), batch.column("half").to_pylist(), strict=True):
                found.update((start, half) for word in text.lower().split() if matcher[word] == 1 for start in matcher.near[word])
        yield pa.record_batch([pa.array([w for w, _ in found], pa.string()), pa.array([h for _, h in found], pa.int32())], names=["word", "half"])

    rows = labelled.where("toxic = 0").select("text", "half").mapInArrow(similar, "word string, half int").distinct().collect()
    return tuple(frozenset(r["word"] for r in rows if r["half"] == half) for half in (0, 1))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(y) + penalty * np.r_[w[:-1], 0] / 10
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + np.eye(len(w)) * penalty / 10
        w -= np.linalg.solve(curve, slope)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", max_training_rows: int = 20_000) -> DataFrame:
    """Adds ``score``, from 0 to 1 and higher for likelier toxic texts; a column of that name is replaced.

    ``labels`` has ``toxic`` (0 or 1) for some of the ids; rows with a null in
    either don't count. The lexicon and the model are learned from at most
    ``max_training_rows`` labelled rows, chosen by hash, and then score every text
    of ``docs`` in full. Equal texts with equal labels are learned from once. Texts without a match, null and empty ones
    included, share the lowest score. Without labelled texts of both kinds the
    score is 0.
    """
    spark = docs.sparkSession
    chosen = labels.select(F.col(doc_id).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("id"), "toxic").limit(max_training_rows)
    path = f"{new_run_folder(spark, 'toxicity')}/training"
    (
        docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
        .where("text is not null")
        .join(F.broadcast(chosen), "id")
        .groupBy(F.xxhash64("text").alias("hash"), "toxic")
        .agg(F.min("text").alias("text"))
        .repartition(8, "hash")
        .select("text", "toxic", F.pmod("hash", F.lit(2)).cast("int").alias("half"))
        .write.parquet(path)
    )
    training = spark.read.parquet(path)
    terms = learn_terms(training)
    halves = similar_beginnings(training, terms) if terms else (frozenset(), frozenset())

    def observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A text's own words mustn't count as known to be clean, or near matches would look surer than they are in new texts.
        matchers = [Matcher(terms, halves[1]), Matcher(terms, halves[0])]
        for batch in batches:
            for text, toxic, half in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "half")), strict=True):
                # Toxic texts also teach what they would look like with their terms misspelled, which few labelled ones show.
                x = [features(text, matchers[half], misspelled) for misspelled in ((False, True) if toxic else (False,))]
                yield pa.record_batch([pa.array(x, pa.list_(pa.float64())), pa.array([toxic] * len(x), pa.int32())], names=["x", "toxic"])

    rows = training.mapInArrow(observed, "x array<double>, toxic int").collect() if terms else []
    weights = fit(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows])) if rows else None
    model = spark.sparkContext.broadcast((terms, halves[0] | halves[1], weights))
    matchers: list[Matcher] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        terms, clean, weights = model.value
        if weights is None:
            return pa.array(np.zeros(len(texts)))
        if not matchers:
            matchers.append(Matcher(terms, clean))
        x = np.array([features(t.as_py(), matchers[0]) for t in texts]).reshape(len(texts), len(weights) - 1)
        return pa.array(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

    return docs.withColumn("score", score(F.col(text)))
