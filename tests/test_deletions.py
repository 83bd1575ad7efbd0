"""Deletion notices and compaction of stores. All rows are made up."""

import glob

import pyarrow.parquet as pq

from postlytics.schema import FEED_RECORDS_SCHEMA, POSTS_SCHEMA
from postlytics.sources.store import compact_store, latest_per_key, purge_store, read_store, store_versions, write_store_version
from postlytics.sources.tables import read_posts
from postlytics.sources.topic import read_topic
from postlytics.streaming import deletions
from postlytics.streaming.deletions import remaining_posts, run_deletions
from tests.handmade import at

NOTICE = '{"delete":{"status":{"id":%s}}}'


def test_deleted_posts_leave_the_history_and_stay_out(spark, scratch):
    def land(posts, values, offset):
        rows = [(p, at(0), at(0), "pt", "oi", "ana", "Ana", 1) for p in posts]
        spark.createDataFrame(rows, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/posts")
        records = [("feed", 0, offset + i, at(offset + i), v) for i, v in enumerate(values)]
        spark.createDataFrame(records, FEED_RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/records")

    landings = [
        ([1, 1, 2, 3], ['{"id":1}', '{"id":4}', NOTICE % 3, None, ""]),
        ([3, 5], [NOTICE % 1, NOTICE % '"2"', NOTICE % 2.5, NOTICE % 9, NOTICE % 1 + "x", "[" + NOTICE % 2 + "]"]),
        ([1, 2], ['{"id":1}', NOTICE % 1, '{"id":5,"delete":{"status":{"id":5}}}', '{"id":"x","delete":{"status":{"id":4}}}']),
    ]
    for k, (posts, values) in enumerate(landings):
        land(posts, values, 10 * k)
        options = {"maxFilesPerTrigger": "1"}
        notices = run_deletions(
            spark,
            read_posts(spark, f"{scratch}/posts", streaming=True, options=options),
            read_topic(spark, fmt="parquet", path=f"{scratch}/records", options=options),
            f"{scratch}/store",
            f"{scratch}/checkpoint",
        )
    rows = {r.post_id: (r.notices, r.first_notice_at.timestamp(), r.posts_removed, r.records_removed) for r in notices.collect()}
    assert rows == {
        1: (2, at(10).timestamp(), 3, 2),
        3: (1, at(2).timestamp(), 2, 0),
        4: (1, at(23).timestamp(), 0, 1),
        5: (1, at(22).timestamp(), 1, 1),
        9: (1, at(13).timestamp(), 0, 0),
    }
    assert [r.post_id for r in remaining_posts(spark, f"{scratch}/store").collect()] == [2, 2]
    files = glob.glob(f"{scratch}/store/history/**/*.parquet", recursive=True)
    assert {post_id for file in files for post_id in pq.read_table(file, columns=["post_id"])["post_id"].to_pylist()} == {2}


def test_few_notices_cost_no_shuffle_of_the_history(spark, scratch, monkeypatch):
    plans = []

    def write(rows, path, version):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write_store_version(rows, path, version)

    monkeypatch.setattr(deletions, "write_store_version", write)
    posts = [(1, at(0), at(0), "pt", None, None, None, None)] * 2 + [(2, None, at(0), None, "", "", "", 0)]
    records = [("feed", 0, 0, at(0), NOTICE % 1), ("feed", 0, 1, at(0), None), ("feed", 0, 2, at(0), '{"id":2}')]
    spark.createDataFrame(posts, POSTS_SCHEMA).write.parquet(f"{scratch}/posts")
    spark.createDataFrame(records, FEED_RECORDS_SCHEMA).write.parquet(f"{scratch}/records")
    streams = read_posts(spark, f"{scratch}/posts", streaming=True), read_topic(spark, fmt="parquet", path=f"{scratch}/records")
    notices = run_deletions(spark, *streams, f"{scratch}/store", f"{scratch}/checkpoint")
    assert [tuple(r) for r in notices.drop("first_notice_at").collect()] == [(1, 1, 2, 0)]
    assert sorted((r.post_id, r.text or "") for r in remaining_posts(spark, f"{scratch}/store").collect()) == [(2, ""), (2, "")]
    assert "StorageLevel(disk, 1 replicas)" in plans[0]
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "Exchange hashpartitioning" not in plans[0].split("InMemoryRelation")[0]


def test_purge_searches_only_the_versions_that_may_hold_unwanted_rows(spark, scratch):
    path, unwanted = f"{scratch}/store", spark.createDataFrame([(2,)], "key long")
    keys = lambda: sorted(r.key for r in read_store(spark, path, "key long").collect())
    write = lambda version, *rows: write_store_version(spark.createDataFrame([(k,) for k in rows], "key long"), path, version)
    write(0, 1, 2)
    purge_store(spark, path, unwanted, "key", 0)
    assert keys() == [1, 2] and store_versions(spark, path) == [0]
    write(1, 3)
    purge_store(spark, path, unwanted, "key", 1)
    assert keys() == [1, 3] and store_versions(spark, path) == []


def test_compaction_keeps_current_rows_and_later_writes(spark, scratch):
    path, spec = f"{scratch}/store", (["key"], ["at"], ["n"])
    write = lambda version, *rows: write_store_version(spark.createDataFrame(rows, "key string, n long, at long"), path, version)
    read = lambda: {r.key: r.n for r in latest_per_key(read_store(spark, path, "key string"), ["key"], ["at", "version"], ["n"]).collect()}
    counted = lambda rows: {r.key: (r.n, r.replaced) for r in rows.collect()}
    write(0, ("a", 1, 1), ("a", 2, 2), ("b", 5, 1), (None, 7, 1))
    write(1, ("a", 3, 3), ("b", None, 2))
    before = read()
    first = counted(compact_store(spark, path, *spec))
    assert first == {"a": (3, 2), "b": (None, 1), None: (7, 0)} and read() == before
    assert counted(compact_store(spark, path, *spec)) == first and store_versions(spark, path) == []
    write(2, ("a", 9, 4), ("c", 1, 1))
    assert read() == {**before, "a": 9, "c": 1}
    assert counted(compact_store(spark, path, *spec)) == {**first, "a": (9, 3), "c": (1, 0)}
    assert read() == {**before, "a": 9, "c": 1}
