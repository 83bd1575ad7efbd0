"""Sliding windows on a hand-worked case, and stored values against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from postlytics.operators import filters, history, windows
from postlytics.schema import POSTS_SCHEMA
from tests.handmade import ORIGIN, at, window_case_posts


def _by_end(rows, key, value):
    out = {}
    for r in rows:
        out.setdefault(r["window_end"], {})[r[key]] = r[value]
    return out


def test_hand_worked_windows(spark):
    pt = filters.filter_language(window_case_posts(spark), "pt")
    counts = _by_end(windows.sliding_hashtag_counts(pt, 30, 1).collect(), "hashtag", "mentions")
    assert counts[at(14).replace(tzinfo=None)] == {"#gol": 3, "#Gol": 1, "#copa": 1}
    assert counts[at(31).replace(tzinfo=None)] == {"#gol": 1, "#copa": 1}
    assert counts[at(45).replace(tzinfo=None)] == {"#copa": 2}
    assert at(71).replace(tzinfo=None) not in counts

    hours = _by_end(windows.sliding_hashtags_per_hour(pt, 30, 1).collect(), "hour", "mentions")
    assert hours[at(14).replace(tzinfo=None)] == {"2024-01-01 12": 5, "2024-01-01 13": 0}
    assert hours[at(31).replace(tzinfo=None)] == {"2024-01-01 12": 2, "2024-01-01 13": 0}
    assert hours[at(45).replace(tzinfo=None)] == {"2024-01-01 13": 2}

    top = windows.sliding_top_authors(pt, 30, 1, 5)
    maps = {
        r["window_end"]: r["users"]
        for r in windows.top_users_map(top, ["window_end"]).collect()
    }
    assert maps[at(14).replace(tzinfo=None)] == {500: "davi", 700: "caio", 900: "ana"}
    assert maps[at(31).replace(tzinfo=None)] == {100: "eva", 500: "davi", 700: "caio", 900: "ana"}
    assert maps[at(45).replace(tzinfo=None)] == {701: "bia"}


def test_stored_values_as_of(spark):
    pt = filters.filter_language(window_case_posts(spark), "pt")
    as_of = int(at(45).timestamp())
    tags = windows.latest_window_values(windows.hashtag_panes(pt), "hashtag", 30, 1, as_of)
    assert {r["hashtag"]: r["mentions"] for r in tags.collect()} == {"#gol": 1, "#Gol": 1, "#copa": 2}
    hours = windows.latest_window_values(windows.hour_panes(pt), "hour", 30, 1, as_of)
    assert {r["hour"]: r["mentions"] for r in hours.collect()} == {"2024-01-01 12": 1, "2024-01-01 13": 2}
    totals = history.hashtag_totals(pt)
    assert {r["hashtag"]: r["mentions"] for r in totals.collect()} == {"#gol": 3, "#Gol": 1, "#copa": 3}


def test_history_without_language_filter(spark):
    posts = window_case_posts(spark)
    assert {r["hour"]: r["posts"] for r in history.posts_per_hour(posts).collect()} == {
        "2024-01-01 12": 4,
        "2024-01-01 13": 4,
    }
    norm = history.normalized_hashtag_totals(posts)
    assert {r["hashtag"]: r["mentions"] for r in norm.collect()} == {"#GOL": 5, "#COPA": 3}


def _random_posts(spark, n=400, seed=7):
    rng = random.Random(seed)
    tags = ["#a", "#b", "#B", "#c,", "#"]
    rows = []
    for i in range(n):
        sec = rng.uniform(0, 240)
        text = " ".join(rng.choice(tags + ["x", "y"]) for _ in range(rng.randint(0, 4)))
        created = None if rng.random() < 0.1 else at(int(sec) - rng.choice([0, 0, 3600]))
        rows.append((i % 300, created, at(sec), "pt", text, f"u{rng.randint(0, 9)}", None, rng.randint(0, 5)))
    return spark.createDataFrame(rows, POSTS_SCHEMA)


def test_latest_window_values_match_brute_force(spark):
    posts = _random_posts(spark)
    for length, slide in [(30, 1), (60, 15)]:
        counts = windows.sliding_hashtag_counts(posts, length, slide).collect()
        for offset in [17, 95, 160, 1000]:
            as_of = int(ORIGIN.timestamp()) + offset
            expected = {}
            for r in counts:
                end = int(r["window_end"].replace(tzinfo=dt.timezone.utc).timestamp())
                if end <= as_of and (r["hashtag"] not in expected or end > expected[r["hashtag"]][1]):
                    expected[r["hashtag"]] = (r["mentions"], end)
            got = windows.latest_window_values(windows.hashtag_panes(posts, slide), "hashtag", length, slide, as_of)
            actual = {
                r["hashtag"]: (r["mentions"], int(r["window_end"].replace(tzinfo=dt.timezone.utc).timestamp()))
                for r in got.collect()
            }
            assert actual == expected, (length, slide, offset)


def test_window_sums_law_and_partitioning(spark):
    posts = _random_posts(spark)
    counts = windows.sliding_hashtag_counts(posts, 30, 1)
    total = history.hashtag_totals(posts).agg(F.sum("mentions")).first()[0]
    assert counts.agg(F.sum("mentions")).first()[0] == 30 * total
    again = windows.sliding_hashtag_counts(posts.repartition(7), 30, 1)
    assert sorted(counts.collect()) == sorted(again.collect())


def test_approx_distinct_within_bounds(spark):
    posts = _random_posts(spark, n=600)
    exact = {r["window_end"]: r["hashtags"] for r in windows.window_totals(posts, 30, 1).collect()}
    approx = {r["window_end"]: r["hashtags"] for r in windows.approx_window_distinct_hashtags(posts, 30, 1).collect()}
    assert exact.keys() == approx.keys()
    for end, value in exact.items():
        assert abs(approx[end] - value) <= 0.05 * value, end
        if value == 0:
            assert approx[end] == 0.0


def test_leaderboard_grid_gives_empty_maps(spark):
    pt = filters.filter_language(window_case_posts(spark), "pt")
    start = int(at(10).timestamp())
    snaps = windows.leaderboard_snapshots_at(pt, start, start + 60, 20, 30, 5)
    got = {int(r["as_of"].replace(tzinfo=dt.timezone.utc).timestamp()) - start: r["users"] for r in snaps.collect()}
    # windows [at(-20), at(10)), [at(0), at(30)), [at(20), at(50)), [at(40), at(70))
    assert got[0] == {900: "ana", 700: "bia"}
    assert got[20] == {900: "ana", 700: "caio", 500: "davi"}
    assert got[40] == {701: "bia"}
    assert got[60] == {701: "bia"}


def test_keyword_filter_and_author_options(spark):
    posts = window_case_posts(spark)
    from postlytics.operators.ranking import top_authors

    matched = filters.filter_keywords(posts, "GOL, bom dia")
    assert sorted(r["post_id"] for r in matched.collect()) == [1, 2, 4, 6]
    assert filters.filter_keywords(posts, " , ").count() == 0
    per_lang = {(r["lang"], r["rank"]): r["screen_name"] for r in top_authors(posts, 2, by=["lang"]).collect()}
    assert per_lang == {("pt", 1): "ana", ("pt", 2): "ana", ("en", 1): "zed"}
    distinct = [r["screen_name"] for r in top_authors(posts, 3, distinct_users=True).orderBy("rank").collect()]
    assert distinct == ["zed", "ana", "bia"]
