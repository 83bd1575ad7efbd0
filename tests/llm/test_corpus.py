"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlytics.llm.byte_bpe import Tokenizer, decode_documents, encode_documents
from postlytics.llm.language_model import score_texts
from postlytics.llm.line_dedup import drop_repeated_lines
from postlytics.llm.mixing import flight, mix_sources
from postlytics.llm.near_dedup import keep_one, near_duplicates, signatures, similarity
from postlytics.llm.neighbours import nearest_neighbours
from postlytics.llm.quality import apply_quality_rules, text_measures
from postlytics.llm.queries import default_ranks, toxicity
from postlytics.llm.sharding import assign_shards
from postlytics.llm.substring_dedup import remove_repeated_passages
from postlytics.llm.toxicity import Matcher, features, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, id int"


def made_up_texts():
    """Repeated lines and passages, near copies, ties, and odd texts: null, empty, blank, one very long line."""
    rng = np.random.default_rng(3)
    vocabulary = [f"w{k}é" if k % 7 == 0 else f"w{k}" for k in range(400)]
    line = lambda n: " ".join(rng.choice(vocabulary, n))
    shared, passage = [line(12) for _ in range(4)], line(20)
    texts = []
    for k in range(60):
        lines = [line(int(rng.integers(5, 40))) for _ in range(4)]
        if k % 3 == 0:
            lines.insert(k % 4, "  " + shared[k % 4].upper().replace("É", "é") + "\t")
        if k % 5 == 0:
            lines[1] += " " + passage
        texts.append("\n".join(lines))
    texts += [texts[7], texts[7] + " more", None, "", " \n\t ", "one", "a b\n\na b", " ".join(vocabulary * 30)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", None if k % 9 == 0 else f"s{k % 4}", len(t or ""), "x", 1) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_lines_are_dropped_as_by_brute_force(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for k, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(k)
    gone = lambda k, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and max(holders[key(line)]) != k
    expected = {k: "\n".join(x for x in t.split("\n") if not gone(k, x)) for k, t in texts.items()}
    assert any(expected[k] != texts[k] for k in texts)
    for bits in (1 << 20, 1 << 6):
        result = drop_repeated_lines(docs, filter_bits=bits)
        assert {r.doc_id: r.text for r in result.collect()} == expected


def test_passages_are_removed_as_by_brute_force(docs):
    words = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    first = {}
    for k in sorted(words):
        for s in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][s : s + 13]), k)
    expected = {}
    for k, own in words.items():
        gone = set()
        for s in range(len(own) - 12):
            if first[tuple(own[s : s + 13])] < k:
                gone.update(range(s, s + 13))
        expected[k] = (" ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone))
    assert sum(n for *_, n in expected.values())
    for bits in (1 << 20, 1 << 6):
        result = remove_repeated_passages(docs, filter_bits=bits)
        assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in result.collect()} == expected


def test_near_duplicates_share_a_group(docs):
    groups = {r.doc_id: r.group_id for r in near_duplicates(docs).collect()}
    assert groups[60] == groups[61] == 7
    assert sum(k != g for k, g in groups.items()) == 2
    assert keep_one(docs).count() == docs.count() - 2


def test_edited_copies_join_by_their_original(spark):
    # Made-up texts: each copy has other words edited, so it is similar to the original but not to other copies.
    rng = np.random.default_rng(8)
    original = [f"w{k}" for k in range(300)]
    rows = [(5000, " ".join(original))]
    for k in range(1500):
        copy = list(original)
        for at in rng.choice(60, 5, replace=False) * 5:
            copy[at] = f"edit{k}x{at}"
        rows.append((k, " ".join(copy)))
    groups = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.group_id for r in groups} == {0}


def test_signatures_estimate_the_similarity_of_weighted_sets():
    items, rng = np.arange(1, 301, dtype=np.uint64), np.random.default_rng(1)
    a, b = (items[:240], rng.integers(1, 4, 240)), (items[40:], rng.integers(1, 4, 260))
    doc = np.r_[np.zeros(240, np.int64), np.ones(260, np.int64)]
    agree = []
    for salt in range(20):
        own = signatures(doc, np.r_[a[0], b[0]] + np.uint64(salt * 100_000), np.r_[a[1], b[1]], 2)
        agree.append((own[0] == own[1]).mean())
    assert abs(np.mean(agree) - similarity(a, b)) < 0.04
    assert similarity(a, a) == pytest.approx(1)


def test_quality_measures_and_rules(spark):
    good = " ".join(f"word{k}" for k in range(40))
    rows = [(1, good), (2, "w " * 19), (3, " ".join(f"{w}###" for w in good.split())), (4, "a b c d e f g h " * 5), (5, None), (6, "a\n\na\n \na")]
    result = apply_quality_rules(spark.createDataFrame(rows, "doc_id int, text string"))
    measured = {r.doc_id: (r.kept, *r.m) for r in result.select("doc_id", "kept", text_measures("text").alias("m")).collect()}
    assert measured[1] == (True, 40, len(good) - 39, 0, 0, 0)
    assert not any(measured[k][0] for k in range(2, 7))
    assert measured[3][3] == 120 and measured[4][5] == 40 and measured[5][1:] == (0, 0, 0, 0, 0) and measured[6][4] == 2


def test_matcher_accepts_one_error():
    matcher = Matcher({"pathetic": 20, "oaf": 9})
    found = {w: matcher[w] for w in ("pathetic,", "pathetik", "pthetic", "patthetic", "path", "oafs", "oap", "")}
    assert found == {"pathetic,": 20, "pathetik": 1, "pthetic": 1, "patthetic": 1, "path": 0, "oafs": 9, "oap": 0, "": 0}


def test_toxicity_learns_from_texts_that_share_a_line(spark):
    # Made-up texts: all have a blank line, and every fifth one an insult.
    rows = [(k, f"text{k} about thing{k % 7}\n\n{'you numbskull' if k % 5 == 0 else 'good morning'}", int(k % 5 == 0)) for k in range(300)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic")).collect()}
    assert min(s for k, s in scores.items() if k % 5 == 0) > 0.5 > max(s for k, s in scores.items() if k % 5)


def test_misspelled_short_terms_match_unless_clean_texts_have_such_words():
    # Deliberately misspelled insults, made up for the test.
    matcher = Matcher({"idiot": 20, "trash": 20, "moron": 20, "scum": 20}, frozenset({"sum", "summ"}))
    assert [matcher[w] for w in ("idi0t", "trsh", "mor0n!", "scuum", "summer,", "scum")] == [1, 1, 1, 1, 0, 20]
    assert features("what an idi0t and mor0n", matcher) == features("what an idiot and moron", matcher, misspelled=True) > (0, 0, 0, 0)


def test_held_out_toxicity(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    counts = Counter((r.toxic, r.predicted) for r in held_out.select("toxic", "predicted").collect())
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts[1, 0])
    assert counts[0, 1] <= 0.02 * (counts[0, 0] + counts[0, 1])


def test_mixture_meets_targets_and_repeats(docs):
    # The one very long text holds most of all words, so no choice of whole texts could meet its source's target.
    sized = docs.withColumn("words", F.length("text")).where("doc_id <> 67")
    mixed = mix_sources(sized, "words")
    rows = mixed.collect()
    assert sorted(rows, key=lambda r: r.doc_id) == sorted(mix_sources(sized.repartition(2), "words").collect(), key=lambda r: r.doc_id)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += (r.words or 0) * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(r.words or 0 for r in rows))
    assert all(abs(taken[s] - target[s]) < 0.05 * target[s] + 5 for s in target)


def test_flight_keeps_number_and_words():
    rng = np.random.default_rng(5)
    size, chance = rng.integers(1, 900, 500), np.full(500, 0.3)
    after = flight(size, chance, rng.random(500))
    assert ((after > 0) & (after < 1)).sum() <= 2
    assert after.sum() == pytest.approx(150) and (after * size).sum() == pytest.approx((chance * size).sum())


def test_flight_draws_small_and_large_texts_alike():
    rng = np.random.default_rng(6)
    size = np.sort(rng.lognormal(4, 1, 200)).astype(int)
    drawn = np.zeros(200)
    for _ in range(400):
        order = rng.permutation(200)
        drawn[order] += flight(size[order], np.full(200, 0.1), rng.random(200)) / 400
    # Each class of 20 texts is drawn 8,000 times with probability 0.1: a standard deviation is 0.0034.
    assert np.abs(drawn.reshape(10, 20).mean(1) - 0.1).max() < 0.014


def test_columns_of_any_name_stay_as_they_are(spark):
    names = ("hash", "homes", "pieces", "home", "piece", "n", "order", "whole", "share", "group", "groups", "chance", "taken", "weight", "limit", "bytes", "rows")
    rows = [(k, "hot" if k < 40 else f"t{k}", f"s{k % 3}", 1 + k % 9, *(f"{n}{k}" for n in names)) for k in range(120)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", "size", *names])
    for result in (mix_sources(docs, "size"), assign_shards(docs, "text", "size", "doc_id")):
        assert sorted(tuple(r) for r in result.select(docs.columns).collect()) == rows
    empty = docs.limit(0)
    assert mix_sources(empty, "size").count() == assign_shards(empty, "text", "size", "doc_id").count() == 0


def test_shards_are_even_and_gapless(spark):
    rows = [(k, f"t{k % 900}" if k > 300 else "hot", 1 + k % 50) for k in range(4000)] + [(9999, None, None)]
    placed = assign_shards(spark.createDataFrame(rows, "id int, text string, size int"), "text", "size", "id").collect()
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in placed:
        size[r.shard] += r["size"] or 0
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    assert len(placed) == len(rows) and max(size.values()) < 1.1 * min(size.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, (v for k, v in homes.items() if k != "hot"))) == 1


def test_language_scores_prefer_known_words(spark, docs):
    held_out = spark.createDataFrame([(100, "w1 w2 w3 w5"), (107, "zq xv yk jj")], "doc_id long, text string")
    rows = {r.doc_id: r for r in score_texts(docs.select("doc_id", "text").union(held_out), F.col("doc_id") % 7 != 2).collect()}
    assert len(rows) == docs.count() + 2 and rows[62].n_tokens == 1
    assert all(r.n_known <= r.n_tokens and r.score < 0 for r in rows.values())
    assert rows[100].n_known == 5 and rows[107].n_known == 1
    assert rows[100].score > rows[107].score


def test_tokens_round_trip(docs):
    ranks = default_ranks()
    own = decode_documents(encode_documents(docs, ranks), ranks, text="again").select("text", "again").collect()
    assert all((r.text or "") == r.again for r in own)
    tokenizer = Tokenizer(ranks)
    for word in ("the", "aaaaaaa", "naïveté", "token ization", "  two", "日本語"):
        ids = np.frombuffer(tokenizer.encode(word), np.int32).tolist()
        assert "".join(tokenizer.stream(ids)) == word


def test_each_piece_is_worked_out_once_and_as_merging_would():
    tokenizer = Tokenizer(default_ranks())
    own, seen = tokenizer.transducer.encode, []
    tokenizer.transducer.encode = lambda piece: seen.append(piece) or own(piece)
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("aeinorstüñ"), rng.integers(1, 30))) for _ in range(300)]
    for mark in ("", ",", "!?"):
        tokenizer.encode("".join(f" {word}{mark}" for word in words))
    assert len(seen) == len(set(seen))
    assert all(own(piece) == tokenizer.transducer.merged(piece) for piece in seen)


def test_tokens_equal_the_reference_library(spark, data_root):
    tiktoken = pytest.importorskip("tiktoken")
    import base64

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, default_ranks().splitlines())}
    encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    tokenizer = Tokenizer(default_ranks())
    for row in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect():
        assert np.frombuffer(tokenizer.encode(row.text), np.int32).tolist() == encoding.encode_ordinary(row.text)


def test_neighbours_are_nearly_exact(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 24))
    x[5] = x[6]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [])]
    result = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    found = defaultdict(set)
    for r in result:
        found[r.query_id].add(r.vec_id)
    hits = 0
    for q, own in found.items():
        distance = ((x - x[q]) ** 2).sum(1)
        distance[q] = np.inf
        hits += len(own & set(np.argsort(distance)[:10].tolist()))
    assert len(found) == 30 and len(result) == 300 and hits >= 270
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert nearest_neighbours(few, F.lit(True)).count() == 6


@pytest.mark.parametrize("stage", range(5))
def test_stages_take_an_empty_table(spark, docs, stage):
    _, apply = corpus_pipeline.STAGES[stage]
    assert apply(spark, docs.limit(0), "").count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    corpus = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert corpus.where("size(tokens) = 0 or tokens is null").count() == 0
    assert corpus.select("doc_id").distinct().count() > 500
