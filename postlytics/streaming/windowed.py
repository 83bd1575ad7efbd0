"""The live analyses: sliding-window stores fed by a stream of posts.

Each job keeps Portuguese posts that match a tracked request's terms and
keeps a store the way a live tracking job updates it every second:

* popular hashtags: each closed window's count per raw hashtag overwrites
  that hashtag's stored count;
* hashtags by hour: each closed window's hashtag sum per creation hour
  overwrites that hour's stored value;
* top followers: each window's five most-followed posts, folded into a map,
  overwrite the single leaderboard row.

Windows follow arrival time (``received_at``), are epoch-aligned and cover
``[start, end)``. The last window that holds a key starts with the key's last
pane (a ``slide``-second interval), so a count job only keeps each key's last
pane and its sum, in the store itself. A batch adds to that sum or replaces it
by a later pane's. So posts count however late or out of order their files
land, also across restarts, and the stream has no state of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.hashtags import raw_hashtag_count, raw_hashtags
from postlytics.functions.maps import ranked_map
from postlytics.functions.timefmt import hour_label
from postlytics.operators.filters import filter_language, match_requests
from postlytics.operators.ranking import author_order, rank_within
from postlytics.operators.windows import (
    author_pane_candidates,
    expand_to_windows,
    panes_per_window,
    window_bounds,
    with_pane,
)
from postlytics.schema import LEADERBOARD_ID
from postlytics.sources.store import latest_per_key, latest_version_number, read_store, replace_snapshot, upsert_results, write_store_version
from postlytics.streaming.sinks import read_latest_version, run_to_end

# Reads the posts source; the flag asks for a stream (True) or a batch (False).
PostsReader = Callable[[bool], DataFrame]

# Key column of each windowed count store.
STORE_KEYS = {"hashtags": "hashtag", "hours": "hour"}


def matched_portuguese(
    posts: DataFrame, requests: DataFrame, broadcast_anchors: bool | None = None, lang: str = "pt"
) -> DataFrame:
    """Posts in ``lang`` (Portuguese by default) matching each request, with its ``request_id``."""
    return match_requests(filter_language(posts, lang), requests, broadcast_anchors)


def weighted_rows(matched: DataFrame, kind: str) -> DataFrame:
    """``request_id, received_at, <key>, weight`` rows a count store sums."""
    if kind == "hashtags":
        return matched.select(
            "request_id",
            "received_at",
            F.explode(raw_hashtags(F.col("text"))).alias("hashtag"),
            F.lit(1).cast("bigint").alias("weight"),
        )
    if kind == "hours":
        return matched.where(F.col("created_at").isNotNull()).select(
            "request_id",
            "received_at",
            hour_label(F.col("created_at")).alias("hour"),
            raw_hashtag_count(F.col("text")).alias("weight"),
        )
    raise ValueError(f"unknown store kind {kind!r}")


def _count_writer(spark: SparkSession, store: str, key: str, length: int, slide: int):
    """Batch writer of the count jobs: brings the last pane's sum of every key in the batch up to date.

    Only versions before the batch are read, so a retried batch gives the same.
    """
    keys, n = ["request_id", key], panes_per_window(length, slide)
    last = (F.unix_seconds("window_end") / slide).cast("bigint") - n

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = with_pane(batch, slide).groupBy(*keys, "pane").agg(F.sum("weight").alias("mentions"))
        latest = sums.groupBy(*keys).agg(F.max("pane").alias("pane"), F.max_by("mentions", "pane").alias("mentions"))
        latest = latest.persist()
        try:
            stored = read_store_state(spark, store, key, batch_id).join(latest, keys, "left_semi")
            both = latest.unionByName(stored.select(*keys, last.alias("pane"), "mentions"))
            sums = both.groupBy(*keys, "pane").agg(F.sum("mentions").alias("mentions"))
            end = F.timestamp_seconds((F.col("pane") + n) * slide).alias("window_end")
            upsert_results(sums.select(*keys, "mentions", end), f"{store}/counts", keys, ["window_end"], ["mentions", "window_end"], batch_id)
        finally:
            latest.unpersist()

    return write


def run_windowed_store_job(
    spark: SparkSession,
    read_posts: PostsReader,
    requests: DataFrame,
    kind: str,
    store: str,
    checkpoint: str,
    length: int = 30,
    slide: int = 1,
    trigger: dict | None = None,
    run_seconds: float | None = None,
    broadcast_anchors: bool | None = None,
    lang: str = "pt",
) -> DataFrame:
    """Streams posts into the keyed ``kind`` store and returns its current state.

    ``requests`` holds ``request_id, terms`` of the requests to run (already
    restricted to this job's mode).
    """
    key = STORE_KEYS[kind]
    stream = weighted_rows(matched_portuguese(read_posts(True), requests, broadcast_anchors, lang), kind)
    writer = stream.writeStream.outputMode("append").foreachBatch(_count_writer(spark, store, key, length, slide))
    run_to_end(writer, checkpoint, trigger, run_seconds)
    return read_store_state(spark, store, key)


def read_store_state(spark: SparkSession, store: str, key: str, before: int | None = None) -> DataFrame:
    """Current ``request_id, <key>, mentions, window_end`` of a count store (below version ``before``)."""
    schema = f"request_id bigint, {key} string, mentions bigint, window_end timestamp"
    log = read_store(spark, f"{store}/counts", schema, before)
    return latest_per_key(log, ["request_id", key], ["version"], ["mentions", "window_end"])


def _leaderboard_writer(spark: SparkSession, store: str, length: int, slide: int, k: int):
    """Batch writer of the top-followers job.

    Each batch reduces its posts to the top k candidates per request and
    one-second pane (plus a marker row for every pane with posts) and stores
    them as a pane version. Then every window touched by the batch is
    recomputed from the stored panes of all batches so far, so rows arriving
    late or out of order still land in the right windows, and the windows'
    snapshots are written as a new version. State is k rows per pane,
    whatever the number of posts.
    """
    n = panes_per_window(length, slide)
    panes_path, snapshots_path = f"{store}/panes", f"{store}/snapshots"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _write_panes_and_snapshots(batch, batch_id)
        finally:
            batch.unpersist()

    def _write_panes_and_snapshots(batch: DataFrame, batch_id: int) -> None:
        marks = with_pane(batch, slide).select("request_id", "pane").distinct()
        cands = author_pane_candidates(batch, k, slide, by=["request_id"])
        nothing = F.lit(None)
        pane_rows = cands.unionByName(
            marks.select(
                "request_id",
                "pane",
                nothing.cast("bigint").alias("post_id"),
                nothing.cast("string").alias("screen_name"),
                nothing.cast("bigint").alias("followers_count"),
            )
        )
        write_store_version(pane_rows, panes_path, batch_id)
        bounds = marks.agg(F.min("pane").alias("lo"), F.max("pane").alias("hi")).first()
        if bounds["lo"] is None:
            return
        touched = expand_to_windows(marks, n).select("request_id", "start_pane").distinct()
        stored = (
            spark.read.parquet(panes_path)
            .where(F.col("version") <= F.lit(batch_id))
            .where(F.col("pane").between(bounds["lo"] - (n - 1), bounds["hi"] + (n - 1)))
            .drop("version")
        )
        expanded = expand_to_windows(stored, n).join(touched, ["request_id", "start_pane"], "left_semi")
        # Marker rows have no follower count and rank after every candidate,
        # so a window with posts but no candidate keeps a row and folds into
        # an empty map.
        ranked = rank_within(expanded, ["request_id", "start_pane"], author_order(), k)
        entry = F.when(
            F.col("post_id").isNotNull(),
            F.struct(F.col("rank"), F.col("followers_count").alias("key"), F.col("screen_name").alias("value")),
        )
        snapshots = ranked.groupBy("request_id", "start_pane").agg(
            ranked_map(F.collect_list(entry)).alias("users")
        ).select(
            "request_id",
            F.lit(LEADERBOARD_ID).alias("id"),
            *window_bounds(F.col("start_pane"), length, slide),
            "users",
        )
        write_store_version(snapshots, snapshots_path, batch_id)

    return write


def run_top_followers_job(
    spark: SparkSession,
    read_posts: PostsReader,
    requests: DataFrame,
    store: str,
    checkpoint: str,
    length: int = 30,
    slide: int = 1,
    k: int = 5,
    trigger: dict | None = None,
    run_seconds: float | None = None,
    broadcast_anchors: bool | None = None,
    lang: str = "pt",
) -> DataFrame:
    """Streams posts into leaderboard snapshots; returns one per request and window."""
    matched = matched_portuguese(read_posts(True), requests, broadcast_anchors, lang).select(
        "request_id", "received_at", "post_id", "screen_name", "followers_count"
    )
    writer = matched.writeStream.outputMode("append").foreachBatch(_leaderboard_writer(spark, store, length, slide, k))
    run_to_end(writer, checkpoint, trigger, run_seconds)
    return read_leaderboard_snapshots(spark, store)


# Rows of the leaderboard snapshot store.
SNAPSHOT_SCHEMA = (
    "request_id bigint, id string, window_start timestamp, window_end timestamp, users map<bigint,string>"
)


def read_leaderboard_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """The latest snapshot of every request and window written by the job."""
    log = read_store(spark, f"{store}/snapshots", SNAPSHOT_SCHEMA)
    latest = latest_per_key(log, ["request_id", "window_start"], ["version"], ["window_end", "users"])
    return latest.select("request_id", "window_start", "window_end", "users")


def read_current_leaderboard(spark: SparkSession, store: str, at: datetime | None = None, slide: int = 1) -> DataFrame:
    """The leaderboard row per request: the map of its latest window with posts.

    With ``at``, the map of the last window that ended by then, which is empty
    if no matching post arrived in that window.
    """
    log = read_store(spark, f"{store}/snapshots", SNAPSHOT_SCHEMA)
    if at is None:
        return latest_per_key(log, ["request_id", "id"], ["window_end", "version"], ["users"])
    now = F.lit(at)
    latest = latest_per_key(log.where(F.col("window_end") <= now), ["request_id", "id"], ["window_end", "version"], ["window_end", "users"])
    is_last = F.col("window_end") + F.expr(f"INTERVAL {slide} SECONDS") > now
    users = F.when(is_last, F.col("users")).otherwise(F.create_map().cast("map<bigint,string>"))
    return latest.select("request_id", "id", users.alias("users"))


def publish_leaderboard(spark: SparkSession, store: str, at: datetime | None = None, slide: int = 1) -> DataFrame:
    """Replaces the one served row ``id, users`` by the leaderboard at the time ``at``; returns it.

    If no matching post arrived in the window that ended then, the row's map is
    emptied. Without ``at`` it is that of the latest window with posts. The
    store belongs to a job of one request.
    """
    path = f"{store}/leaderboard"
    nobody = F.create_map().cast("map<bigint,string>")
    users = read_current_leaderboard(spark, store, at, slide).agg(F.coalesce(F.first("users"), nobody).alias("users"))
    last = latest_version_number(spark, path)
    replace_snapshot(users, path, 0 if last is None else last + 1, LEADERBOARD_ID)
    return read_latest_version(spark, path, "id string, users map<bigint,string>")
