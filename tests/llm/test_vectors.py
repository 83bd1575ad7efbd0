"""Hard negatives and vector codes against brute-force versions, on small vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlytics.llm.hard_negatives import Packed, hard_negatives
from postlytics.llm.vector_codes import compress_vectors, nearest_entries

SCHEMA = "vec_id long, label int, embedding array<float>, id string, v int, score int"
NAN, INF = float("nan"), float("inf")


def made_up_vectors(seed, rows, length):
    """Clustered vectors with ties: many repeat an earlier one. Then odd ones: null, empty, short, not finite, zero, huge."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, length))
    vectors = [(centres[k % 6] + 0.6 * rng.normal(size=length)).astype(np.float32).tolist() for k in range(rows)]
    for k in range(0, rows, 5):
        vectors[k] = vectors[k // 2]
    odd = [None, [], [1.0], [None] + [0.5] * (length - 1), [NAN] * length, [INF] * length, [0.0] * length]
    labels = [k % 3 for k in range(rows)] + [None if k == 6 else 1 for k in range(7)]
    return [(k, label, v, "x", 1, 2) for k, (label, v) in enumerate(zip(labels, vectors + odd, strict=True))]


def whole(rows, length, scale):
    fits = lambda v: v is not None and len(v) == length and all(x is not None and np.isfinite(x) for x in v)
    return {r[0]: (r[1], [int(np.floor(scale * x)) for x in r[2]]) for r in rows if fits(r[2])}


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for length, peak in ((1, 1), (7, 300), (64, 40), (3, 1 << 24)):
        a, b = rng.integers(-peak, peak + 1, (9, length)), rng.integers(-peak, peak + 1, (50, length))
        assert (Packed(b, length * peak * peak).scores(a) == a @ b.T).all()


def test_hard_negatives_are_those_of_brute_force(spark):
    rows = made_up_vectors(2, 150, 9)
    known = {k: x for k, x in whole(rows, 9, 256).items() if x[0] is not None}
    expected = []
    for a in (k for k in known if k % 10 == 0):
        scored = sorted((-sum(x * y for x, y in zip(known[a][1], v, strict=True)), k, label) for k, (label, v) in known.items() if k != a)
        for p, positive, _ in [s for s in scored if s[2] == known[a][0]][:5]:
            near = [(n, k) for n, k, label in scored if label != known[a][0] and 30 * -p <= 100 * -n <= 90 * -p][:10]
            expected += [(a, positive, rank, k, -p, -n) for rank, (n, k) in enumerate(near, 1)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected) != []


def test_restricted_search_finds_the_nearest_entry():
    rng = np.random.default_rng(4)
    parts, entries = rng.integers(-5, 6, (3000, 3)).astype(float), rng.integers(-5, 6, (40, 3)).astype(float)
    every = np.square(parts[:, None] - entries).sum(2)
    for start in (np.zeros(3000, np.int64), rng.integers(0, 40, 3000), every.argmin(1)):
        codes, error = nearest_entries(parts, entries, start)
        assert (codes == every.argmin(1)).all() and (error == every.min(1)).all()


def brute_force_codes(known, parts, entries, rounds):
    ids = sorted(known)
    vectors = np.array([known[k][1] for k in ids]).reshape(len(ids), parts, -1)
    books = vectors[:entries].swapaxes(0, 1).copy()
    nearest = lambda: np.stack([np.square(vectors[:, p, None] - books[p]).sum(2).argmin(1) for p in range(parts)], 1)
    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for e in set(codes[:, p]):
                books[p, e] = vectors[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    codes = nearest()
    error = sum(np.square(vectors[:, p] - books[p][codes[:, p]]).sum(1) for p in range(parts))
    return {k: (c.tolist(), int(e)) for k, c, e in zip(ids, codes, error, strict=True)}, books


@pytest.mark.parametrize("entries", [16, 1000])
def test_vector_codes_are_those_of_brute_force(spark, entries):
    rows = made_up_vectors(3, 200, 8)
    expected, books = brute_force_codes(whole(rows, 8, 1024), 4, entries, 4)
    coded, found = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), carry=["id", "v", "label"], entries=entries)
    assert (found == books).all()
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == expected
    assert coded.columns == ["vec_id", "id", "v", "label", "codes", "error"]


def test_empty_tables_and_unusable_vectors_give_empty_results(spark):
    for rows in ([], [(1, 1, None, "x", 1, 2)], [(0, 1, [NAN, 1.0], "x", 1, 2)]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert hard_negatives(table, F.lit(True)).count() == 0
        coded, books = compress_vectors(table)
        assert coded.count() == 0 and books.size == 0


def test_vectors_of_uneven_length_and_repeated_or_null_ids_are_coded(spark):
    rows = [(1, 1, [1.0, 2.0, 3.0], "x", 1, 2), (1, 1, [1.0, 2.0, 3.0], "x", 1, 2), (None, None, [4.0, 5.0, 6.0], None, None, None)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert sorted((r.vec_id or 0, r.codes, r.error) for r in coded.collect()) == [(0, [2, 2], 0), (1, [0, 0], 0), (1, [0, 0], 0)]
    assert books.shape == (2, 3, 2)
