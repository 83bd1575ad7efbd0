"""The tracking job as one call: keyword, mode, sliding windows and store.

It follows posts that match a keyword expression, keeps those in one
language (Portuguese, ``pt``, unless told otherwise) and runs one of three analyses over sliding windows of arrival time, each
written to its keyed store:

* ``HASHTAGS_MAIS_POPULARES``: most popular hashtags (count per hashtag);
* ``HASHTAGS_POR_HORA``: hashtags per creation hour (sum per hour);
* ``USUARIOS_COM_MAIS_SEGUIDORES``: users with most followers (leaderboard).

The mode is matched in any letter case; an unknown mode is an error.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from postlytics.schema import KNOWN_MODES, MODE_HASHTAGS_BY_HOUR, MODE_POPULAR_HASHTAGS, MODE_TOP_FOLLOWERS
from postlytics.streaming.windowed import PostsReader, publish_leaderboard, run_top_followers_job, run_windowed_store_job


def analysis_mode(mode: str | None) -> str:
    """The canonical mode name, or ``ValueError`` for an unknown one."""
    key = (mode or "").upper()
    if key not in KNOWN_MODES:
        raise ValueError(f"unknown analysis mode {mode!r}; expected one of {', '.join(KNOWN_MODES)}")
    return key


def run_analysis(
    spark: SparkSession,
    read_posts: PostsReader,
    terms: str,
    mode: str,
    store: str,
    checkpoint: str,
    length: int = 30,
    slide: int = 1,
    trigger: dict | None = None,
    lang: str = "pt",
    run_seconds: float | None = None,
) -> DataFrame:
    """Runs the analysis ``mode`` for posts in ``lang`` matching ``terms``; returns the store state.

    The job stops after ``run_seconds``, or else when its trigger ends it. The
    leaderboard's row below ``store`` is then that of this moment, or, for a run
    without a time limit, of the latest window with posts.
    """
    key = analysis_mode(mode)
    if not terms or not terms.strip():
        raise ValueError("the tracking job needs keyword terms")
    requests = spark.createDataFrame([(0, terms)], "request_id bigint, terms string")
    if key == MODE_TOP_FOLLOWERS:
        snapshots = run_top_followers_job(
            spark, read_posts, requests, store, checkpoint, length, slide, 5, trigger, run_seconds, lang=lang
        )
        publish_leaderboard(spark, store, datetime.now(timezone.utc) if run_seconds else None, slide)
        return snapshots
    kind = "hashtags" if key == MODE_POPULAR_HASHTAGS else "hours"
    assert key in (MODE_POPULAR_HASHTAGS, MODE_HASHTAGS_BY_HOUR)
    return run_windowed_store_job(
        spark, read_posts, requests, kind, store, checkpoint, length, slide, trigger=trigger, run_seconds=run_seconds, lang=lang
    )
