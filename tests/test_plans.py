"""Physical plans: no Python in the hot path, filters at the scan, partial work before shuffles."""

import os
import re

import pytest

from postlytics.operators.authors import author_periods
from postlytics.operators.filters import match_requests
from postlytics.operators.summary import topic_summary
from postlytics.plans import history, requests, windows
from postlytics.plans.common import posts, table
from postlytics.sources.store import current_rows, upsert_results


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _summaries(spark, tables):
    return topic_summary(posts(spark, tables), table(spark, tables, "tracked_terms"))


def test_no_python_in_plans(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for query in (
        windows.sliding_hashtag_counts,
        windows.sliding_top_authors,
        windows.window_totals,
        requests.keyword_posts,
        _summaries,
        history.hourly_activity,
    ):
        plan = _plan(query(spark, tables))
        for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
            assert node not in plan, (query.__name__, node)


def test_language_filter_reaches_the_scan(spark, data_root):
    df = windows.sliding_hashtag_counts(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,pt)]" in plan
    assert "ReadSchema: struct<received_at:timestamp,lang:string,text:string>" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, data_root):
    df = windows.sliding_hashtag_counts(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") >= 4
    assert "partial_count" in plan and "partial_sum" in plan


def test_window_top_k_limits_groups_before_the_shuffle(spark, data_root):
    df = windows.sliding_top_authors(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_keyword_join_broadcasts_bounded_anchors(spark, data_root):
    df = requests.keyword_posts(spark, os.path.join(data_root, "sf0.001"))
    assert "BroadcastHashJoin" in df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keyword_join_without_broadcast_finds_the_same(spark, data_root, folder):
    rows = posts(spark, os.path.join(data_root, folder)).select("post_id", "received_at", "text")
    tracked = table(spark, os.path.join(data_root, folder), "tracked_terms")
    shuffled, sent = (match_requests(rows, tracked, broadcast_anchors=b).groupBy("request_id", *rows.columns).count() for b in (False, True))
    assert shuffled.count() > 0
    assert shuffled.exceptAll(sent).count() == sent.exceptAll(shuffled).count() == 0


def test_summary_limits_groups_before_the_shuffle(spark, data_root):
    df = _summaries(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_store_drift_needs_no_join(spark, data_root):
    df = windows.hashtag_store_drift(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan


def test_summary_matches_keywords_once(spark, data_root):
    df = _summaries(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1


def test_summary_items_are_worked_out_once(spark, data_root):
    plan = _plan(_summaries(spark, os.path.join(data_root, "sf0.001")))
    assert "concat(transform(" in plan and "size(concat(" not in plan


def test_later_anchors_of_a_request_are_only_checked_against_earlier_ones(spark):
    # Made-up posts and requests.
    texts = ["gol e final", "final, gol!", "final", "gol", "so bom", "bom dia", None, "", " #!", "bom dia"]
    rows = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    tracked = spark.createDataFrame([(1, "gol,final,gol"), (2, "bom dia,gol de placa,final"), (3, None), (4, " , "), (1, "bom")], "request_id long, terms string")
    matched = match_requests(rows, tracked, broadcast_anchors=True)
    assert sorted((r.request_id, r.post_id) for r in matched.collect()) == [(1, p) for p in (0, 1, 2, 3, 4, 5, 9)] + [(2, p) for p in (0, 1, 2, 5, 9)]
    assert "earlier_anchors" in _plan(matched)


def test_words_are_found_without_a_function_per_piece(spark, data_root):
    assert "regexp_extract_all(lower(text" in _plan(requests.keyword_posts(spark, os.path.join(data_root, "sf0.001")))


def test_an_authors_hours_are_dealt_to_several_tasks(spark, data_root):
    by_author = posts(spark, os.path.join(data_root, "sf0.001")).repartition("screen_name")
    plan = author_periods(by_author)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(screen_name#\d+, hour#\d+", plan)


def test_a_store_of_one_version_is_read_without_a_shuffle(spark, tmp_path):
    path, columns = str(tmp_path / "store"), (["key"], ["at"], ["at", "value"])
    read = lambda: current_rows(spark, path, "key long, at long, value string", *columns)
    assert read().count() == 0
    upsert_results(spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "key long, at long, value string"), path, *columns, 0)
    assert "Exchange" not in _plan(read()) and sorted(map(tuple, read().collect())) == [(1, 2, "b"), (2, 1, "c")]
    upsert_results(spark.createDataFrame([(2, 3, "d")], "key long, at long, value string"), path, *columns, 1)
    assert sorted(map(tuple, read().collect())) == [(1, 2, "b"), (2, 3, "d")]


def test_only_anchor_words_become_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    assert "explode(filter(" in _plan(requests.keyword_posts(spark, tables))
    assert "explode(filter(" in _plan(_summaries(spark, tables))
