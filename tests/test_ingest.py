"""Decoding topic records, and the encode-decode round trip."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlytics.functions.timefmt import parse_iso_instant
from postlytics.operators.ingest import decode_posts, encode_posts, rejected_records
from postlytics.schema import FEED_RECORDS_SCHEMA, POST_COLUMNS
from postlytics.sources.tables import read_posts, table_path
from postlytics.sources.topic import read_topic
from postlytics.streaming.topic import read_quarantine, run_topic_ingest

TS = dt.datetime(2026, 5, 17, 20, 0, 0, tzinfo=dt.timezone.utc)

# Record values made up for the test, with the expected outcome.
JSON_CASES = [
    (
        '{"id":1,"createdAt":"Jul 7, 2019 3:04:05 PM","lang":"pt","text":"#gol",'
        '"user":{"name":"Ana","screenName":"ana","followersCount":900}}',
        None,
    ),
    ('{"id":2,"createdAt":"Jul 07, 2019 12:04:05 AM","extra":true}', None),
    ('{"id":3,"createdAt":"ontem"}', None),
    ('{"id":"x","text":"#gol"}', "wrong_type"),
    ('{"id":5,"user":{"followersCount":"900"}}', "wrong_type"),
    ('{"id":6,"user":"ana"}', "wrong_type"),
    ('{"id":7,"text":12}', "wrong_type"),
    ('{"id":7.5}', "wrong_type"),
    ("{bad", "malformed"),
    ('{"id":1', "malformed"),
    ("[1,2]", "malformed"),
    ('"text"', "malformed"),
    ("", "empty"),
    (None, "null"),
    ('{"delete":{"status":{"id":1}}}', "no_id"),
    ('{"id":null,"text":"x"}', "no_id"),
    ('{"id":1} xyz', "malformed"),
    ('{"id":1}{"id":2}', "malformed"),
    ('{"id":1},{"id":2}', "malformed"),
    ('{"id":1}]', "malformed"),
    (' {"id":1,"x":1,"x":2}\n', None),
    ('{"id":9,"text":"a \\u003cb\\u003e \\u0026 c","lang":null,"user":null}', None),
]


def _records(spark, values):
    rows = [("t", 0, offset, TS, value) for offset, value in enumerate(values)]
    return spark.createDataFrame(rows, FEED_RECORDS_SCHEMA)


def test_json_cases(spark):
    records = _records(spark, [v for v, _ in JSON_CASES])
    reasons = {r["record_offset"]: r["reason"] for r in rejected_records(records).collect()}
    kept = {r["record_offset"]: r for r in decode_posts(records).collect()}
    for offset, (_, reason) in enumerate(JSON_CASES):
        assert reasons.get(offset) == reason, JSON_CASES[offset]
        assert (offset in kept) == (reason is None)
    assert kept[0]["created_at"] == dt.datetime(2019, 7, 7, 15, 4, 5)
    assert (kept[0]["screen_name"], kept[0]["user_name"], kept[0]["followers_count"]) == ("ana", "Ana", 900)
    assert kept[1]["created_at"] == dt.datetime(2019, 7, 7, 0, 4, 5)
    assert kept[1]["screen_name"] is None and kept[1]["received_at"] == TS.replace(tzinfo=None)
    assert kept[2]["created_at"] is None
    assert kept[21]["text"] == "a <b> & c" and kept[21]["lang"] is None


def test_received_at_is_an_iso_date_time_in_utc(spark):
    texts = ["2026-05-17T20:00:00Z", "2026-05-17T20:00:00.5", "2026-05-17T17:00:00-03:00", "20:00:00", "2026-05-17", "ontem"]
    times = spark.createDataFrame([(x,) for x in texts], "t string").select(parse_iso_instant(F.col("t"))).collect()
    eight = dt.datetime(2026, 5, 17, 20)
    assert [r[0] for r in times] == [eight, eight.replace(microsecond=500000), eight, None, None, None]


def test_quarantine_keeps_the_records(spark, scratch):
    values = [v for v, _ in JSON_CASES]
    _records(spark, values).write.parquet(f"{scratch}/topic")
    run_topic_ingest(spark, lambda: read_topic(spark, fmt="parquet", path=f"{scratch}/topic"), f"{scratch}/out", f"{scratch}/c")
    found = {r["record_offset"]: (r["value"], r["reason"], r["record_ts"]) for r in read_quarantine(spark, f"{scratch}/out").collect()}
    assert found == {k: (v, reason, TS.replace(tzinfo=None)) for k, (v, reason) in enumerate(JSON_CASES) if reason}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_publish_round_trip(spark, data_root, folder):
    posts = read_posts(spark, table_path(os.path.join(data_root, folder), "posts"))
    values = encode_posts(posts).withColumn("record_offset", F.monotonically_increasing_id())
    records = values.select(
        F.lit("t").alias("topic"),
        F.lit(0).alias("topic_partition"),
        "record_offset",
        F.lit(TS).cast("timestamp").alias("record_ts"),
        "value",
    )
    decoded = decode_posts(records).select(*POST_COLUMNS)
    assert rejected_records(records).count() == 0
    assert Counter(map(tuple, decoded.collect())) == Counter(map(tuple, posts.collect()))
