"""Near-duplicate groups against a comparison of all pairs, on texts made up for the tests."""

import glob

import numpy as np
import pyarrow as pa
import pytest

from postlytics.llm import near_dedup
from postlytics.llm.near_dedup import likely_partners, near_duplicates, shingles, similarity
from postlytics.llm.text import Words


def edited_copies(rng, copies, edits, length=300):
    """An original among copies that each have words of their own in ``edits`` places."""
    original = [f"w{k}" for k in rng.integers(0, 5000, length)]
    texts = []
    for k in range(copies):
        words = list(original)
        for place in rng.choice(length // 6, edits, replace=False) * 6 + 3:
            words[place] = f"own{k}x{place}"
        texts.append(" ".join(words))
    texts.insert(copies // 2, " ".join(original))
    return texts


def linked_groups(texts):
    """The least position in each text's group, by the similarities of all pairs; and the number of links."""
    doc, items, counts = shingles(Words(pa.array(texts), lower=True), 5)
    ends = np.searchsorted(doc, np.arange(len(texts) + 1))
    sets = [(items[i:j], counts[i:j]) for i, j in zip(ends, ends[1:], strict=False)]
    group, links = list(range(len(texts))), 0
    for a in range(len(texts)):
        for b in range(a):
            if similarity(sets[a], sets[b]) >= 0.8:
                links += 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group, links


@pytest.mark.parametrize("edits", [6, 8, None])
def test_groups_are_those_of_all_pairs_and_compared_pairs_stay_few(spark, scratch, monkeypatch, edits):
    rng = np.random.default_rng(6)
    # 6 edits leave a copy just above the threshold to its original, 8 just below it; copies are less alike among themselves.
    texts = edited_copies(rng, 240, edits) if edits else [t for e in range(1, 13) for t in edited_copies(rng, 15, e)]
    expected, links = linked_groups(texts)
    assert links == {6: 240, 8: 0}.get(edits, links)
    monkeypatch.setattr(near_dedup, "new_run_folder", lambda *_: f"{scratch}/run")
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    groups = {r.doc_id: r.group_id for r in found.collect()}
    agree = np.mean([groups[k] == g for k, g in enumerate(expected)])
    assert agree >= 0.97
    pairs = sum(spark.read.parquet(p).count() for p in glob.glob(f"{scratch}/run/*-pairs"))
    assert pairs <= 8 * len(texts)


def test_large_bands_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 16)
    texts = edited_copies(np.random.default_rng(7), 100, 6)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert np.mean([r.group_id == 0 for r in found]) >= 0.97


def test_partners_are_the_closest_of_other_classes():
    rng = np.random.default_rng(8)
    own, others = rng.integers(0, 3, (300, 50), np.uint8), rng.integers(0, 3, (400, 50), np.uint8)
    classes, other_classes = rng.integers(0, 2, 300), rng.integers(0, 2, 400)
    bands, other_bands = rng.integers(0, 2, (300, 3)), rng.integers(0, 2, (400, 3))
    bands[:, 1] = other_bands[:, 1] = 7
    # All share the band with key 7; a pair that also shares the one before it is found there.
    agree = np.where((classes[:, None] == other_classes) | (bands[:, None, 0] == other_bands[:, 0]), 0, (own[:, None] == others).sum(2))
    found = {k: (near, more) for k, near, more in likely_partners((classes, own, bands), (other_classes, others, other_bands), 7, 25, 3)}
    for k, row in enumerate(agree):
        best = sorted((-n, j) for j, n in enumerate(row) if n >= 25)
        assert (k in found) == bool(best)
        if best:
            assert found[k][0].tolist() == [j for _, j in best[:3]] and found[k][1] == (len(best) > 3)
