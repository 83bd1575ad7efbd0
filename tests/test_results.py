"""Store readers, export and report lines against each other."""

import json
import os
from collections import Counter

import pytest

from postlytics.operators.filters import filter_language
from postlytics.plans import ingest, store
from postlytics.plans.common import posts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_round_trips_the_store_state(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exported = Counter()
    for row in store.export_results_job(spark, tables).collect():
        value = json.loads(row["value"])
        if row["kind"] == "hashtags":
            exported[("hashtags", value["hashtag"], value["countTweets"])] += 1
        elif row["kind"] == "hours":
            exported[("hours", value["createdAt"], value["countTweets"])] += 1
        else:
            users = value["users"]
            users = None if users is None else tuple(sorted((int(k), v) for k, v in users.items()))
            exported[("top5", value["id"], users)] += 1
    expected = Counter()
    for r in store.read_hashtag_counts(spark, tables).collect():
        expected[("hashtags", r["hashtag"], r["mentions"])] += 1
    for r in store.read_hourly_counts(spark, tables).collect():
        expected[("hours", r["hour"], r["mentions"])] += 1
    for r in store.read_top_users(spark, tables).collect():
        users = None if r["users"] is None else tuple(sorted(r["users"].items()))
        expected[("top5", r["id"], users)] += 1
    assert exported == expected


def test_sql_view_runs_caller_sql(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    by_sql = {r["hour"]: r["posts"] for r in ingest.posts_sql_view(spark, tables).collect()}
    from postlytics.plans import history

    assert by_sql == {r["hour"]: r["posts"] for r in history.posts_per_hour(spark, tables).collect()}
    custom = ingest.posts_sql_view(spark, tables, "SELECT count(*) AS n FROM posts WHERE lang = 'pt'")
    assert custom.first()["n"] == filter_language(posts(spark, tables), "pt").count()


def test_publish_job_writes_every_row(spark, data_root):
    tables = os.path.join(data_root, "odd")
    published = ingest.publish_posts_job(spark, tables)
    assert published.count() == posts(spark, tables).count()
