"""Analyses run for a fixed time, stopped and started anew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.hashtags import raw_hashtag_count, raw_hashtags
from postlytics.functions.timefmt import hour_label
from postlytics.operators.filters import filter_language, match_requests
from postlytics.operators.requests import validate_requests
from postlytics.operators.windows import author_pane_candidates, latest_window_values, top_users_map
from postlytics.operators.ranking import author_order, rank_within
from postlytics.schema import LEADERBOARD_ID, MODE_HASHTAGS_BY_HOUR, MODE_POPULAR_HASHTAGS, MODE_TOP_FOLLOWERS


def timed_runs(posts: DataFrame, requests: DataFrame, run_length: int = 60, length: int = 30, k: int = 5, lang: str = "pt") -> DataFrame:
    """What each run of each valid request leaves in the keyed store.

    Runs are ``run_length`` seconds long, aligned to the epoch, and take place
    wherever any post arrives. A run only sees its own posts. Every second it
    overwrites the stored values of the keys in the last ``length`` seconds, so a
    hashtag or hour keeps its value from the last window that held it, while the
    leaderboard is that of the run's last window, empty if it has no posts.

    Returns ``request_id, run_start, key, mentions, users, window_end``.
    """
    second = F.unix_seconds("received_at")
    begun = second - F.pmod(second, F.lit(run_length))
    valid = validate_requests(requests).where("status = 'ok'").join(requests.select("request_id", "terms"), "request_id")
    matched = match_requests(filter_language(posts, lang), valid).join(F.broadcast(valid.select("request_id", "mode_key")), "request_id")
    matched = matched.withColumn("run", begun).withColumn("pane", second - begun)

    tags = matched.where(F.col("mode_key") == MODE_POPULAR_HASHTAGS).select("request_id", "run", "pane", F.explode(raw_hashtags(F.col("text"))).alias("key"), F.lit(1).alias("weight"))
    hours = matched.where((F.col("mode_key") == MODE_HASHTAGS_BY_HOUR) & F.col("created_at").isNotNull())
    hours = hours.select("request_id", "run", "pane", hour_label(F.col("created_at")).alias("key"), raw_hashtag_count(F.col("text")).alias("weight"))
    panes = tags.unionByName(hours).groupBy("request_id", "run", "pane", "key").agg(F.sum("weight").alias("mentions"))
    # Seconds count from the run's start, so that all runs end at the same one.
    counts = latest_window_values(panes, "key", length, 1, run_length, by=["request_id", "run"])
    ended = F.least(F.unix_seconds("window_end"), F.lit(run_length)) + F.col("run")
    counts = counts.select("request_id", "run", "key", "mentions", F.lit(None).cast("map<bigint,string>").alias("users"), F.timestamp_seconds(ended).alias("window_end"))

    last = matched.where((F.col("mode_key") == MODE_TOP_FOLLOWERS) & (F.col("pane") >= run_length - length)).drop("pane")
    ranked = rank_within(author_pane_candidates(last, k, 1, by=["request_id", "run"]), ["request_id", "run"], author_order(), k)
    boards = top_users_map(ranked, ["request_id", "run"])
    # Each run has a board for every such request, also without posts. Requests are as few as ``match_requests`` broadcasts.
    asked = valid.where(F.col("mode_key") == MODE_TOP_FOLLOWERS).agg(F.collect_list("request_id").alias("ids"))
    runs = posts.select(begun.alias("run")).distinct().withColumn("all", F.lit(1))
    every = runs.join(F.broadcast(asked.withColumn("all", F.lit(1))), "all").select("run", F.explode("ids").alias("request_id"))
    boards = every.join(boards, ["request_id", "run"], "left").select(
        "request_id",
        "run",
        F.lit(LEADERBOARD_ID).alias("key"),
        F.lit(None).cast("bigint").alias("mentions"),
        F.coalesce("users", F.create_map().cast("map<bigint,string>")).alias("users"),
        F.timestamp_seconds(F.col("run") + run_length).alias("window_end"),
    )
    return counts.unionByName(boards).select("request_id", F.timestamp_seconds("run").alias("run_start"), "key", "mentions", "users", "window_end")
