"""The tracking job end to end on hand-made post files."""

import os
import time

import pytest
from pyspark.sql import functions as F

from postlytics.operators import windows
from postlytics.operators.runs import timed_runs
from postlytics.schema import POSTS_SCHEMA
from postlytics.sources.tables import read_posts
from postlytics.streaming.analysis import analysis_mode, run_analysis
from postlytics.streaming.closing import ClosingWindows
from postlytics.streaming.sinks import read_latest_version
from postlytics.streaming.windowed import publish_leaderboard, read_current_leaderboard
from tests.handmade import at, window_case_posts


def _landed(spark, scratch):
    folder = os.path.join(scratch, "posts")
    window_case_posts(spark).coalesce(1).write.parquet(folder)
    return folder


def test_mode_is_checked():
    assert analysis_mode("hashtags_por_hora") == "HASHTAGS_POR_HORA"
    for bad in (" HASHTAGS_POR_HORA", "TOP_USERS", None, ""):
        with pytest.raises(ValueError):
            analysis_mode(bad)


def test_tracking_job_stores_last_window_counts(spark, scratch):
    folder = _landed(spark, scratch)

    def reader(streaming):
        return read_posts(spark, folder, streaming=streaming)

    terms = "gol,copa,sem tag,bom,oi"
    tags = run_analysis(spark, reader, terms, "hashtags_mais_populares", f"{scratch}/tags", f"{scratch}/c1")
    assert {r["hashtag"]: r["mentions"] for r in tags.collect()} == {"#gol": 1, "#Gol": 1, "#copa": 2}
    hours = run_analysis(spark, reader, terms, "HASHTAGS_POR_HORA", f"{scratch}/hours", f"{scratch}/c2")
    assert {r["hour"]: r["mentions"] for r in hours.collect()} == {"2024-01-01 12": 1, "2024-01-01 13": 2}
    top = run_analysis(spark, reader, terms, "USUARIOS_COM_MAIS_SEGUIDORES", f"{scratch}/top", f"{scratch}/c3")
    maps = {r["window_end"]: r["users"] for r in top.collect()}
    assert maps[at(14).replace(tzinfo=None)] == {500: "davi", 700: "caio", 900: "ana"}
    assert maps[at(45).replace(tzinfo=None)] == {701: "bia"}
    shown = lambda **when: [r["users"] for r in read_current_leaderboard(spark, f"{scratch}/top", **when).collect()]
    assert shown(at=at(14)) == [{500: "davi", 700: "caio", 900: "ana"}]
    assert shown(at=at(4000)) == [{}] and shown() != [{}]
    # the Portuguese filter applies: the English post never shows up
    assert all(9999 not in users for users in maps.values())


def test_live_job_stops_after_its_run_length(spark, scratch):
    folder = _landed(spark, scratch)
    begun = time.monotonic()
    run_analysis(
        spark,
        lambda streaming: read_posts(spark, folder, streaming=streaming),
        "gol",
        "USUARIOS_COM_MAIS_SEGUIDORES",
        f"{scratch}/top",
        f"{scratch}/c",
        trigger={"processingTime": "1 second"},
        run_seconds=5,
    )
    assert 5 <= time.monotonic() - begun < 60


def test_stream_windows_close_like_batch(spark, scratch):
    folder = _landed(spark, scratch)
    job = ClosingWindows(spark, f"{scratch}/w", windows.hashtag_panes, lambda panes: windows.windowed_sums(panes, "hashtag", 30, 1), 30, 1, lateness=5)
    emitted = job.run(read_posts(spark, folder, streaming=True), f"{scratch}/c")
    batch = windows.sliding_hashtag_counts(window_case_posts(spark), 30, 1)
    assert sorted(emitted.collect()) == sorted(batch.collect())
    closed = spark.read.parquet(f"{scratch}/w/windows").select(*batch.columns)
    watermark = at(40.5 - 5).replace(tzinfo=None)
    assert sorted(closed.collect()) == sorted(batch.where(F.col("window_end") <= F.lit(watermark)).collect())


def test_each_run_ends_after_its_minute_and_clears_an_empty_leaderboard(spark):
    # Runs begin at 12:59, 13:00 and 13:01; the English post of 13:01 makes a run without any matching post.
    late = spark.createDataFrame([(9, at(75), at(75.5), "en", "#gol", "zed", "Zed", 1)], POSTS_SCHEMA)
    posts = window_case_posts(spark).unionByName(late)
    requests = [(1, "gol,copa", "hashtags_mais_populares"), (2, "gol,copa", "USUARIOS_COM_MAIS_SEGUIDORES"), (3, "gol", "OTHER"), (4, " ", "HASHTAGS_POR_HORA")]
    found = timed_runs(posts, spark.createDataFrame(requests, "request_id long, terms string, mode string")).collect()
    shown = {(r.request_id, r.run_start.strftime("%H:%M"), r.key): (r.mentions, r.users, r.window_end.strftime("%H:%M:%S")) for r in found}
    assert shown == {
        (1, "12:59", "#gol"): (3, None, "13:00:00"),
        (1, "12:59", "#Gol"): (1, None, "13:00:00"),
        (1, "12:59", "#copa"): (1, None, "13:00:00"),
        (1, "13:00", "#copa"): (2, None, "13:01:00"),
        (2, "12:59", "top5"): (None, {900: "ana", 700: "bia"}, "13:00:00"),
        (2, "13:00", "top5"): (None, {701: "bia"}, "13:01:00"),
        (2, "13:01", "top5"): (None, {}, "13:02:00"),
    }


def test_leaderboard_changes_return_to_an_empty_map(spark):
    changes = {r.window_end: r.users for r in windows.leaderboard_changes(window_case_posts(spark)).collect()}
    steps = {1: {900: "ana"}, 3: {700: "bia", 900: "ana"}, 71: {}}
    assert {second: changes[at(second).replace(tzinfo=None)] for second in steps} == steps
    assert (min(changes), max(changes)) == (at(1).replace(tzinfo=None), at(71).replace(tzinfo=None))


def test_an_empty_window_clears_the_served_leaderboard(spark, scratch):
    folder = _landed(spark, scratch)
    run_analysis(spark, lambda streaming: read_posts(spark, folder, streaming=streaming), "gol,copa", "USUARIOS_COM_MAIS_SEGUIDORES", f"{scratch}/top", f"{scratch}/c")
    served = lambda: [(r.id, r.users) for r in read_latest_version(spark, f"{scratch}/top/leaderboard", "id string").collect()]
    assert served() == [("top5", {701: "bia"})]
    for second, users in ((3, {900: "ana", 700: "bia"}), (36, {}), (41, {701: "bia"}), (500, {}), (-500, {})):
        publish_leaderboard(spark, f"{scratch}/top", at(second))
        assert served() == [("top5", users)]
