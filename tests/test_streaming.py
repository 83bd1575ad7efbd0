"""Streaming jobs against batch statements, across restarts and out-of-order files."""

import glob
import os

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from postlytics.operators import windows as operators
from postlytics.operators.filters import filter_language
from postlytics.operators.requests import requests_for_mode
from postlytics.plans import ingest, jobs, windows
from postlytics.schema import MODE_HASHTAGS_BY_HOUR, MODE_POPULAR_HASHTAGS, MODE_TOP_FOLLOWERS
from postlytics.sources import store as store_module
from postlytics.sources.store import latest_per_key, read_store, store_versions, upsert_results
from postlytics.sources.tables import read_posts, read_table, table_path
from postlytics.sources.topic import read_topic
from postlytics.streaming import topic, windowed
from postlytics.streaming.closing import ClosingWindows
from postlytics.streaming.history import run_post_history
from tests.compare import diff


def _write_chunks(table, folder, keys):
    """Writes ``table`` as one Parquet file per distinct chunk key, in key order."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    for key in sorted(set(keys)):
        mask = pc.equal(keys_array(keys), key)
        path = os.path.join(folder, f"chunk-{key:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def keys_array(keys):
    import pyarrow as pa

    return pa.array(keys)


def _oracle(tables_dir, posts_glob, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW posts AS SELECT * FROM read_parquet('{posts_glob}')")
    con.execute(f"CREATE VIEW tracked_terms AS SELECT * FROM read_parquet('{table_path(tables_dir, 'tracked_terms')}')")
    return con


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _staged_input(tables, scratch, chunk_of):
    """Posts split into files by ``chunk_of(i, row)``; returns (folder, chunk keys)."""
    table = pq.read_table(table_path(tables, "posts"))
    rows = table.to_pylist()
    keys = [chunk_of(i, row) for i, row in enumerate(rows)]
    stage = os.path.join(scratch, "stage")
    _write_chunks(table, stage, keys)
    return stage, sorted(set(keys))


def _publish(stage, inbox, key):
    os.makedirs(inbox, exist_ok=True)
    name = f"chunk-{key:03d}.parquet"
    with open(os.path.join(stage, name), "rb") as src, open(os.path.join(inbox, name), "wb") as dst:
        dst.write(src.read())


def test_popular_hashtags_job_resumes_over_new_files(spark, tables, scratch):
    table = pq.read_table(table_path(tables, "posts"), columns=["received_at"])
    times = sorted(t.value for t in table.column("received_at"))
    cut1, cut2 = times[len(times) // 3], times[2 * len(times) // 3]

    def chunk_of(i, row):
        t = int(row["received_at"].timestamp() * 1_000_000)
        chunk = 0 if t < cut1 else 1 if t < cut2 else 2
        # every 17th row of a chunk lands with the next file, a little late
        return min(chunk + 1, 2) if i % 17 == 0 else chunk

    stage, keys = _staged_input(tables, scratch, chunk_of)
    inbox = os.path.join(scratch, "inbox")
    store, checkpoint = os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint")
    requests = requests_for_mode(read_table(spark, table_path(tables, "tracked_terms")), MODE_POPULAR_HASHTAGS)

    def reader(streaming):
        return read_posts(spark, inbox, streaming=streaming, options={"maxFilesPerTrigger": "1"} if streaming else None)

    for key in keys[:2]:
        _publish(stage, inbox, key)
    windowed.run_windowed_store_job(spark, reader, requests, "hashtags", store, checkpoint)
    _publish(stage, inbox, keys[2])
    result = windowed.run_windowed_store_job(spark, reader, requests, "hashtags", store, checkpoint)

    con = _oracle(tables, os.path.join(inbox, "*.parquet"), jobs.POPULAR_HASHTAGS_JOB_SQL)
    problem = diff(result, con, jobs.POPULAR_HASHTAGS_JOB_SQL)
    assert problem is None, problem


def test_top_followers_job_with_files_in_any_order(spark, tables, scratch):
    stage, keys = _staged_input(tables, scratch, lambda i, row: (i * 7919) % 4)
    inbox = os.path.join(scratch, "inbox")
    store, checkpoint = os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint")
    requests = requests_for_mode(read_table(spark, table_path(tables, "tracked_terms")), MODE_TOP_FOLLOWERS)

    def reader(streaming):
        return read_posts(spark, inbox, streaming=streaming, options={"maxFilesPerTrigger": "1"} if streaming else None)

    for key in keys[:3]:
        _publish(stage, inbox, key)
    windowed.run_top_followers_job(spark, reader, requests, store, checkpoint)
    _publish(stage, inbox, keys[3])
    result = windowed.run_top_followers_job(spark, reader, requests, store, checkpoint)

    con = _oracle(tables, os.path.join(inbox, "*.parquet"), jobs.TOP_FOLLOWERS_JOB_SQL)
    problem = diff(result, con, jobs.TOP_FOLLOWERS_JOB_SQL)
    assert problem is None, problem
    current = windowed.read_current_leaderboard(spark, store)
    assert current.select("id").distinct().collect() == [("top5",)] or current.count() == 0


def _staged_records(tables, scratch, parts=3):
    table = pq.read_table(table_path(tables, "feed_records"))
    keys = [i * parts // table.num_rows for i in range(table.num_rows)]
    stage = os.path.join(scratch, "stage")
    _write_chunks(table, stage, keys)
    return stage, sorted(set(keys))


def _records_oracle(tables, inbox):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW feed_records AS SELECT * FROM read_parquet('{os.path.join(inbox, '*.parquet')}')")
    return con


@pytest.mark.parametrize("kind", ["counts", "top", "display", "ingest"])
def test_topic_jobs_resume_without_loss_or_repeats(spark, tables, scratch, kind):
    stage, keys = _staged_records(tables, scratch)
    inbox = os.path.join(scratch, "inbox")
    store, checkpoint = os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint")

    def reader():
        return read_topic(spark, fmt="parquet", path=inbox, options={"maxFilesPerTrigger": "1"})

    def run():
        if kind == "counts":
            return topic.run_running_counts(spark, reader, "hashtags", store, checkpoint), jobs.RUNNING_HASHTAG_COUNTS_SQL
        if kind == "top":
            return topic.run_running_top_hashtags(spark, reader, store, checkpoint), jobs.RUNNING_TOP_HASHTAGS_SQL
        if kind == "display":
            return topic.run_running_top_display_names(spark, reader, store, checkpoint), jobs.RUNNING_TOP_DISPLAY_NAMES_SQL
        topic.run_topic_ingest(spark, reader, store, checkpoint)
        return topic.read_ingested_posts(spark, store), ingest.DECODED_POSTS_SQL

    _publish(stage, inbox, keys[0])
    run()
    for key in keys[1:]:
        _publish(stage, inbox, key)
    result, sql = run()
    problem = diff(result, _records_oracle(tables, inbox), sql)
    assert problem is None, problem
    if kind in ("counts", "top"):
        assert glob.glob(os.path.join(checkpoint, "state", "**", "*.changelog"), recursive=True)


def test_approx_top_hashtags_error_bound(spark, tables, scratch):
    stage, keys = _staged_records(tables, scratch, parts=4)
    inbox = os.path.join(scratch, "inbox")
    for key in keys:
        _publish(stage, inbox, key)

    def reader():
        return read_topic(spark, fmt="parquet", path=inbox, options={"maxFilesPerTrigger": "1"})

    counters = 20
    result = topic.run_approx_top_hashtags(
        spark, reader, os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint"), k=10, counters=counters
    ).collect()
    exact = dict(_records_oracle(tables, inbox).execute(jobs.RUNNING_HASHTAG_COUNTS_SQL).fetchall())
    total = sum(exact.values())
    slack = total / (counters + 1)
    for row in result:
        assert exact.get(row["hashtag"], 0) <= row["mentions"] <= exact.get(row["hashtag"], 0) + slack
    tenth = sorted(exact.values(), reverse=True)[9]
    reported = {row["hashtag"] for row in result}
    assert all(h in reported for h, c in exact.items() if c > tenth + slack)
    assert [row["rank"] for row in result] == list(range(1, len(result) + 1))


@pytest.mark.parametrize("kind", ["hashtags", "hours"])
def test_count_jobs_take_older_files_after_a_restart(spark, tables, scratch, kind):
    middle = sorted(t.value for t in pq.read_table(table_path(tables, "posts"), columns=["received_at"]).column("received_at"))
    middle = middle[len(middle) // 2]
    stage, keys = _staged_input(tables, scratch, lambda i, row: int(row["received_at"].timestamp() * 1_000_000) < middle)
    inbox = os.path.join(scratch, "inbox")
    store, checkpoint = os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint")
    mode, sql = {"hashtags": (MODE_POPULAR_HASHTAGS, jobs.POPULAR_HASHTAGS_JOB_SQL), "hours": (MODE_HASHTAGS_BY_HOUR, jobs.HASHTAGS_BY_HOUR_JOB_SQL)}[kind]
    requests = requests_for_mode(read_table(spark, table_path(tables, "tracked_terms")), mode)
    for key in keys:
        _publish(stage, inbox, key)
        result = windowed.run_windowed_store_job(spark, lambda streaming: read_posts(spark, inbox, streaming=streaming), requests, kind, store, checkpoint)
    problem = diff(result, _oracle(tables, os.path.join(inbox, "*.parquet"), sql), sql)
    assert problem is None, problem


CLOSING = {
    "counts": (operators.hashtag_panes, lambda panes: operators.windowed_sums(panes, "hashtag", 30, 1), 30, 1, 0, windows.SLIDING_HASHTAG_COUNTS_SQL),
    "authors": (operators.author_pane_candidates, lambda panes: operators.top_authors_of_panes(panes, 30, 1), 30, 1, 0, windows.SLIDING_TOP_AUTHORS_SQL),
    "trending": (operators.normalized_hashtag_panes, operators.rising_hashtags, 60, 15, 60, jobs.TRENDING_HASHTAGS_JOB_SQL),
}


@pytest.mark.parametrize("kind", CLOSING)
def test_windows_close_once_over_several_files_and_a_restart(spark, tables, scratch, kind):
    times = sorted(t.value for t in pq.read_table(table_path(tables, "posts"), columns=["received_at"]).column("received_at"))

    def chunk_of(i, row):
        chunk = sum(int(row["received_at"].timestamp() * 1_000_000) >= times[len(times) * k // 5] for k in range(1, 5))
        # Some rows land with the next file, late, but not by more than an hour after the newest one of their own.
        late = i % 17 == 0 and chunk < 4 and times[len(times) * (chunk + 1) // 5] - row["received_at"].timestamp() * 1_000_000 < 1200e6
        return chunk + late

    stage, keys = _staged_input(tables, scratch, chunk_of)
    inbox, store = os.path.join(scratch, "inbox"), os.path.join(scratch, "store")
    to_panes, to_windows, length, slide, past, sql = CLOSING[kind]
    for some in (keys[:3], keys[3:]):
        for key in some:
            _publish(stage, inbox, key)
        stream = filter_language(read_posts(spark, inbox, streaming=True, options={"maxFilesPerTrigger": "1", "latestFirst": "false"}), "pt")
        job = ClosingWindows(spark, store, to_panes, to_windows, length, slide, past, lateness=3 * 3600)
        result = job.run(stream, os.path.join(scratch, "checkpoint"))
        problem = diff(result, _oracle(tables, os.path.join(inbox, "*.parquet"), sql), sql)
        assert problem is None, problem
    # Windows closed during the stream, not only at its end.
    assert spark.read.parquet(f"{store}/windows").count() > 0


def test_post_history_adds_up_deliveries_across_restarts(spark, tables, scratch):
    posts_stage, posts_keys = _staged_input(tables, os.path.join(scratch, "posts"), lambda i, row: (i * 7919) % 3)
    records_stage, records_keys = _staged_records(tables, os.path.join(scratch, "records"), parts=3)
    inboxes = [os.path.join(scratch, name) for name in ("posts-inbox", "records-inbox")]
    one = {"maxFilesPerTrigger": "1"}
    for last in (1, 3):
        for key in range(last):
            _publish(posts_stage, inboxes[0], posts_keys[-1 - key])
            _publish(records_stage, inboxes[1], records_keys[-1 - key])
        result = run_post_history(
            spark,
            lambda streaming: read_posts(spark, inboxes[0], streaming=streaming, options=one),
            lambda: read_topic(spark, fmt="parquet", path=inboxes[1], options=one),
            os.path.join(scratch, "store"),
            os.path.join(scratch, "checkpoint"),
        )
    con = _oracle(tables, os.path.join(inboxes[0], "*.parquet"), "")
    con.execute(f"CREATE VIEW feed_records AS SELECT * FROM read_parquet('{os.path.join(inboxes[1], '*.parquet')}')")
    problem = diff(result, con, jobs.POST_HISTORY_JOB_SQL)
    assert problem is None, problem


def test_stores_keep_few_versions_and_readers_see_all_keys(spark, scratch, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_EVERY", 4)
    path, expected = f"{scratch}/store", {}
    other = f"{scratch}/store/version=-5"
    spark.range(1).selectExpr("'old' AS key", "1L AS n", "0L AS at").write.parquet(other)
    expected["old"] = 1
    for version in range(14):
        rows = [("hot", version * 10, version), (f"k{version}", 1, version)]
        upsert_results(spark.createDataFrame(rows, "key string, n long, at long"), path, ["key"], ["at"], ["n"], version)
        expected |= {key: n for key, n, _ in rows}
        current = latest_per_key(read_store(spark, path, "key string, n long, at long"), ["key"], ["version"], ["n"])
        assert {r["key"]: r["n"] for r in current.collect()} == expected
        assert len(store_versions(spark, path)) <= 2 * 4 + 1 and len(store_versions(spark, f"{path}/_merged")) <= 2
    # A folder that this process has not written is never removed.
    assert os.path.exists(other)


def test_jobs_on_empty_input_return_empty_results(spark, tables, scratch):
    inbox = os.path.join(scratch, "empty-posts")
    records = os.path.join(scratch, "empty-records")
    os.makedirs(inbox)
    os.makedirs(records)
    requests = requests_for_mode(read_table(spark, table_path(tables, "tracked_terms")), MODE_POPULAR_HASHTAGS)

    def reader(streaming):
        return read_posts(spark, inbox, streaming=streaming)

    def record_reader():
        return read_topic(spark, fmt="parquet", path=records)

    def run(name):
        return os.path.join(scratch, name), os.path.join(scratch, name + "-checkpoint")

    assert windowed.run_windowed_store_job(spark, reader, requests, "hashtags", *run("a")).count() == 0
    assert windowed.run_windowed_store_job(spark, reader, requests, "hours", *run("b")).count() == 0
    assert windowed.run_top_followers_job(spark, reader, requests, *run("c")).count() == 0
    assert topic.run_running_counts(spark, record_reader, "hours", *run("d")).count() == 0
    assert topic.run_running_top_hashtags(spark, record_reader, *run("e")).count() == 0
    assert topic.run_running_top_display_names(spark, record_reader, *run("f")).count() == 0
    assert topic.run_approx_top_hashtags(spark, record_reader, *run("g")).count() == 0
    out, checkpoint = run("h")
    topic.run_topic_ingest(spark, record_reader, out, checkpoint)
    assert topic.read_ingested_posts(spark, out).count() == 0
