"""The language model on small texts made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlytics.llm.language_model import Vocabulary, restaurant_groups, run_chances, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def sentences(rng, count):
    """Words that mostly follow one another in a fixed order, so contexts say much."""
    texts = []
    for _ in range(count):
        at, words = int(rng.integers(50)), []
        for _ in range(60):
            words.append(f"W{at}")
            at = (at * 7 + 3) % 50 if rng.random() < 0.8 else int(rng.integers(50))
        texts.append(" ".join(words))
    return texts


def test_base_figures_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    texts = [*sentences(rng, 20), None, "", " \n ", "never seen", "W1 w1 É é", " ".join(sentences(rng, 40))]
    rows = [(k, t) for k, t in enumerate(texts)] + [(3, texts[3]), (None, "W1"), (None, None)]
    scored = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("doc_id") % 5 != 3).collect()
    tokens = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + ["\n"]
    counts = Counter(w for k, t in rows if k is not None and k % 5 != 3 for w in tokens(t))
    total = sum(counts.values())
    expected = sorted(
        (-1 if k is None else k, len(own := tokens(t)), sum(counts[w] > 0 for w in own), round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), 6)) for k, t in rows
    )
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in scored) == expected
    assert {r.train_tokens for r in scored} == {total} and all(r.score < 0 for r in scored)
    assert len({r.score for r in scored if r.doc_id == 3}) == 1


def test_word_order_matters_and_held_out_texts_score_above_the_base(spark):
    rng = np.random.default_rng(2)
    texts = sentences(rng, 300)
    shuffled = [" ".join(rng.permutation(t.split())) for t in texts[250:]]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts + shuffled)], SCHEMA)
    # With rooms this small every restaurant is split.
    for room_tokens, margin in ((2_000_000, 10), (100, 5)):
        rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 250, room_tokens=room_tokens).collect()}
        assert all(rows[k].score > rows[k].base_score for k in range(250, 300))
        assert np.mean([rows[k].score - rows[k + 50].score for k in range(250, 300)]) > margin


def test_probabilities_after_a_context_add_up_to_one():
    counts = np.array([9, 5, 3])
    vocabulary = Vocabulary(np.array([30, 10, 20]), counts, tokens=24, kinds=6, texts=4)
    rare = 0x80000001
    # Three frequent words, a text's end, two rare words and one for all unknown ones; the last seven runs only ask.
    every = np.array([0, 1, 2, 0x7FFFFFFF, rare, rare + 1, rare + 2], np.uint32)
    w = np.r_[np.array([0, 0, 0, 1, rare], np.uint32), every]
    corpus = vocabulary.chances(w)
    assert corpus[5:].sum() == pytest.approx(1)
    u, v = np.full(len(w), 2, np.uint32), np.full(len(w), 1, np.uint32)
    u[2] = 0
    chance = run_chances(u, v, w, np.arange(len(w)) < 5, corpus, np.random.default_rng(0))
    assert chance[5:].sum() == pytest.approx(1)
    assert chance[5] > chance[6] > chance[7]


def test_restaurants_are_learned_in_small_whole_groups():
    v = np.random.default_rng(3).zipf(1.3, 5000).astype(np.uint32)
    groups = list(restaurant_groups(v, 400))
    assert sorted(np.concatenate(groups)) == list(range(len(v)))
    assert sum(len(set(v[at])) for at in groups) == len(set(v))
    assert all(len(at) <= 400 or len(set(v[at])) == 1 for at in groups)
    assert not list(restaurant_groups(v[:0]))


def test_no_training_and_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], SCHEMA)
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.score) for r in score_texts(docs, F.lit(False)).collect()} == {(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_scores_are_the_same_when_restaurants_are_dealt_to_several_tasks(spark):
    rng = np.random.default_rng(5)
    texts = [*sentences(rng, 120), "W1 " * 900, "W1 W2 " * 300, "W1 never seen W1", None]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), SCHEMA).repartition(3)
    whole, dealt = ({r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 7 != 2, room_tokens=size).collect()} for size in (2_000_000, 150))
    assert dealt == pytest.approx(whole, abs=1e-6)
