"""Accounts and spellings: influence, periods of names and followers, hashtags as written. All rows are made up."""

import numpy as np
import pytest

from postlytics.operators.authors import author_periods
from postlytics.operators.influence import account_influence
from postlytics.schema import POSTS_SCHEMA
from postlytics.sources.tables import read_posts
from postlytics.streaming.authors import run_author_history
from tests.handmade import at


def _posts(spark, rows):
    """Posts from ``(post_id, created, received, screen_name, user_name, followers, text)``, times in seconds."""
    return spark.createDataFrame([(p, None if c is None else at(c), at(r), "pt", text, name, shown, n) for p, c, r, name, shown, n, text in rows], POSTS_SCHEMA)


def _mentions(spark, rows):
    return _posts(spark, [(i, 0, 0, name, name, 1, text) for i, name, text in rows])


def _walk(edges):
    """Influence by the whole matrix of the walk."""
    names = sorted({n for e in edges for n in e})
    weight = np.zeros((len(names), len(names)))
    for (a, b), n in edges.items():
        weight[names.index(a), names.index(b)] = n
    total = weight.sum(1, keepdims=True)
    step = np.where(total > 0, 0.85 * weight / np.maximum(total, 1) + 0.15 / len(names), 1 / len(names))
    share = np.full(len(names), 1 / len(names))
    for _ in range(500):
        share = share @ step
    return dict(zip(names, share, strict=True))


def test_influence_equals_the_walk_over_the_whole_matrix(spark, scratch):
    rows = [
        (1, "Ana", "RT @bia: oi @BIA @caio"),
        (1, "Ana", "RT @bia: oi @BIA @caio"),
        (2, "ana", "@bia @ana"),
        (3, "bia", "@caio x@davi @@eva"),
        (4, "caio", "@ana"),
        (5, "davi", "@davi"),
        (6, "solo", None),
        (7, None, "@ana"),
        (8, "fã", "@bia e @ "),
    ]
    result = {r.account: r for r in account_influence(_mentions(spark, rows), f"{scratch}/run").collect()}
    edges = {("ana", "bia"): 2, ("ana", "caio"): 1, ("bia", "caio"): 1, ("bia", "eva"): 1, ("caio", "ana"): 1, ("fã", "bia"): 1}
    expected = _walk(edges)
    assert {a: r.influence for a, r in result.items()} == pytest.approx(expected, rel=1e-3)
    assert sum(r.influence for r in result.values()) == pytest.approx(1)
    assert {a: r.mentioned_by for a, r in result.items()} == {a: sum(b == a for _, b in edges) for a in expected}


def test_nobody_mentioned(spark, scratch):
    assert account_influence(_mentions(spark, [(1, "ana", "oi"), (2, None, None)]), f"{scratch}/run").collect() == []


# Ana keeps her first values over two hours, changes them twice within the third and returns to them.
ANA = [(1, 0, 0), (2, 100, 0), (3, 3700, 0), (4, 7300, 0), (5, 7301, 1), (6, 7302, 0), (7, 11000, 0), (8, 11001, 2)]


def _periods(rows):
    return sorted((r.screen_name, r.first_post_id, r.valid_from, r.valid_to, r.user_name, r.followers_count, r.posts) for r in rows.collect())


def test_periods_go_on_over_hours(spark):
    posts = _posts(spark, [(p, c, 0, "ana", "Ana", 10 + n, "") for p, c, n in ANA] + [(9, None, 0, "ana", "Ana", 5, ""), (10, 0, 0, "bia", None, 5, "")])
    ends = [(1, 0, 7301, 10, 4), (5, 7301, 7302, 11, 1), (6, 7302, 11001, 10, 2), (8, 11001, None, 12, 1)]
    got = [(p, start.timestamp(), end and end.timestamp(), n, posts) for _, p, start, end, _, n, posts in _periods(author_periods(posts))]
    assert got == [(p, at(a).timestamp(), b and at(b).timestamp(), n, k) for p, a, b, n, k in ends]


def test_late_posts_correct_stored_periods(spark, scratch):
    """Three landings, the oldest posts last; post 2 is first delivered under another name, and post 5's first delivery has none."""
    rows = [(p, c, 50, "ana", "Ana", 10 + n, "") for p, c, n in ANA]
    late = [(2, 100, 40, "bia", "Bia", 7, ""), (5, 7301, 30, None, None, None, ""), rows[3]]
    inbox = f"{scratch}/inbox"
    for part in (rows[4:], rows[:4], late):
        _posts(spark, part).coalesce(1).write.mode("append").parquet(inbox)
        stream = read_posts(spark, inbox, streaming=True, options={"maxFilesPerTrigger": "1"})
        stored = run_author_history(spark, stream, f"{scratch}/store", f"{scratch}/checkpoint")
    first = [r for r in rows if r[0] not in (2, 5)] + late[:2]
    assert _periods(stored) == _periods(author_periods(_posts(spark, first)))
    assert {r.first_post_id for r in stored.collect()} == {1, 2, 8}
