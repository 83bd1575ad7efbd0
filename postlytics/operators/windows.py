"""Sliding and tumbling windows over arrival time, in batch.

Windows are epoch-aligned, ``length`` seconds long, start every ``slide``
seconds and cover ``[start, end)`` of ``received_at``; a post lies in
``length / slide`` windows. Expanding every post into all of its windows
multiplies the input by that factor, so these operators first reduce the
input to *panes* (the ``slide``-second intervals), one row per pane and key,
and only expand the reduced rows (Li et al., "No pane, no gain", 2005).
Rankings keep the top k per pane before expanding, which is exact because a
window's top k is always drawn from its panes' top k.

Windows are identified internally by ``start_pane``, the index of their first
pane; ``window_bounds`` turns it into timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.hashtags import normalized_hashtags, raw_hashtag_count, raw_hashtags
from postlytics.functions.maps import ranked_map
from postlytics.functions.timefmt import epoch_pane, hour_label
from postlytics.operators.ranking import (
    author_order,
    count_order,
    distinct_author_order,
    author_candidates,
    rank_within,
)


def panes_per_window(length: int, slide: int) -> int:
    """Number of panes in a window; the length must be a multiple of the slide."""
    if length <= 0 or slide <= 0 or length % slide:
        raise ValueError(f"window length {length}s must be a positive multiple of slide {slide}s")
    return length // slide


def with_pane(df: DataFrame, slide: int, time_col: str = "received_at") -> DataFrame:
    """Adds ``pane``: the index of the ``slide``-second interval of ``time_col``."""
    return df.withColumn("pane", epoch_pane(F.col(time_col), slide))


def expand_to_windows(panes: DataFrame, n: int) -> DataFrame:
    """One row per pane row and window covering it, as ``start_pane``."""
    return panes.withColumn(
        "start_pane", F.explode(F.sequence(F.col("pane") - F.lit(n - 1), F.col("pane")))
    )


def window_bounds(start_pane: Column, length: int, slide: int) -> list[Column]:
    """``window_start`` and ``window_end`` timestamps of a window index."""
    start = start_pane * F.lit(slide)
    return [
        F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + F.lit(length)).alias("window_end"),
    ]


def assign_windows(posts: DataFrame, length: int = 30, slide: int = 1, time_col: str = "received_at") -> DataFrame:
    """Every post once per window covering its arrival, all columns kept."""
    n = panes_per_window(length, slide)
    expanded = expand_to_windows(with_pane(posts, slide, time_col), n)
    return expanded.select(*window_bounds(F.col("start_pane"), length, slide), *posts.columns)


def hashtag_panes(posts: DataFrame, slide: int = 1) -> DataFrame:
    """Raw hashtag occurrences per (pane, hashtag), as ``mentions``."""
    tokens = with_pane(posts, slide).select("pane", F.explode(raw_hashtags(F.col("text"))).alias("hashtag"))
    return tokens.groupBy("pane", "hashtag").agg(F.count(F.lit(1)).alias("mentions"))


def normalized_hashtag_panes(posts: DataFrame, slide: int = 15) -> DataFrame:
    """Normalized hashtag occurrences per (pane, hashtag), as ``mentions``."""
    tokens = with_pane(posts, slide).select("pane", F.explode(normalized_hashtags(F.col("text"))).alias("hashtag"))
    return tokens.groupBy("pane", "hashtag").agg(F.count(F.lit(1)).alias("mentions"))


def hour_panes(posts: DataFrame, slide: int = 1) -> DataFrame:
    """Raw hashtag sums per (pane, creation hour), as ``mentions``; 0 kept."""
    dated = with_pane(posts.where(F.col("created_at").isNotNull()), slide)
    return dated.groupBy("pane", hour_label(F.col("created_at")).alias("hour")).agg(
        F.sum(raw_hashtag_count(F.col("text"))).alias("mentions")
    )


def windowed_sums(panes: DataFrame, key: str, length: int, slide: int) -> DataFrame:
    """Per window, the sum of its panes' ``mentions`` for each key; a pane may have several rows."""
    n = panes_per_window(length, slide)
    sums = expand_to_windows(panes, n).groupBy("start_pane", key).agg(F.sum("mentions").alias("mentions"))
    return sums.select(*window_bounds(F.col("start_pane"), length, slide), key, "mentions")


def sliding_hashtag_counts(posts: DataFrame, length: int = 30, slide: int = 1) -> DataFrame:
    """Occurrences of each raw hashtag in every window holding it."""
    return windowed_sums(hashtag_panes(posts, slide), "hashtag", length, slide)


def sliding_hashtags_per_hour(posts: DataFrame, length: int = 30, slide: int = 1) -> DataFrame:
    """Per window and creation hour, the raw hashtag sum of its posts; 0 kept."""
    return windowed_sums(hour_panes(posts, slide), "hour", length, slide)


def rank_hashtags(counts: DataFrame) -> DataFrame:
    """Ranks every hashtag within its window by count, then hashtag; no limit."""
    ranked = rank_within(counts, ["window_end"], count_order())
    return ranked.select("window_end", "rank", "hashtag", "mentions")


def rank_hours(counts: DataFrame) -> DataFrame:
    """Ranks the hours within each window by hashtag sum, then hour; no limit."""
    ranked = rank_within(counts, ["window_end"], (F.col("mentions").desc(), F.col("hour").asc()))
    return ranked.select("window_end", "rank", "hour", "mentions")


def author_pane_candidates(posts: DataFrame, k: int = 5, slide: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """The top k candidate posts of each pane (and ``by`` group)."""
    cands = with_pane(author_candidates(posts), slide).select(
        *by, "pane", "post_id", "screen_name", "followers_count"
    )
    return rank_within(cands, [*by, "pane"], author_order(), k).drop("rank")


def sliding_top_authors(
    posts: DataFrame, length: int = 30, slide: int = 1, k: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Per window, the k posts whose authors have most followers, ranked."""
    return top_authors_of_panes(author_pane_candidates(posts, k, slide, by), length, slide, k, by)


def top_authors_of_panes(panes: DataFrame, length: int, slide: int, k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """The same from the candidates of each pane."""
    expanded = expand_to_windows(panes, panes_per_window(length, slide))
    ranked = rank_within(expanded, [*by, "start_pane"], author_order(), k)
    return ranked.select(
        *by,
        *window_bounds(F.col("start_pane"), length, slide),
        "rank",
        "post_id",
        "screen_name",
        "followers_count",
    )


def sliding_top_distinct_authors(posts: DataFrame, length: int = 30, slide: int = 1, k: int = 5) -> DataFrame:
    """Per window, the k distinct screen names with most followers, ranked."""
    return distinct_authors_of_panes(distinct_author_panes(posts, k, slide), length, slide, k)


def distinct_author_panes(posts: DataFrame, k: int = 5, slide: int = 1) -> DataFrame:
    """The top k distinct screen names of each pane."""
    per_pane = (
        with_pane(author_candidates(posts), slide)
        .groupBy("pane", "screen_name")
        .agg(F.max("followers_count").alias("followers_count"))
    )
    return rank_within(per_pane, ["pane"], distinct_author_order(), k).drop("rank")


def distinct_authors_of_panes(panes: DataFrame, length: int, slide: int, k: int = 5) -> DataFrame:
    """Per window, the k distinct screen names with most followers, from the top names of each pane."""
    per_window = (
        expand_to_windows(panes, panes_per_window(length, slide))
        .groupBy("start_pane", "screen_name")
        .agg(F.max("followers_count").alias("followers_count"))
    )
    ranked = rank_within(per_window, ["start_pane"], distinct_author_order(), k)
    return ranked.select(
        *window_bounds(F.col("start_pane"), length, slide), "rank", "screen_name", "followers_count"
    )


def top_users_map(ranked: DataFrame, group: Sequence[str]) -> DataFrame:
    """Folds ranked (followers, screen name) rows into the stored map per group."""
    entry = F.struct(
        F.col("rank"), F.col("followers_count").alias("key"), F.col("screen_name").alias("value")
    )
    return ranked.groupBy(*group).agg(ranked_map(F.collect_list(entry)).alias("users"))


def leaderboard_changes(posts: DataFrame, length: int = 30, slide: int = 1, k: int = 5) -> DataFrame:
    """The windows whose leaderboard map differs from that of the window before, with the new map.

    A window without a ranked post has an empty map. Each map is set beside the
    one before it by an equi-join on the window's end, so a gap in the posts, or
    their end, shows as a window that only the earlier side has.
    """
    maps = top_users_map(sliding_top_authors(posts, length, slide, k), ["window_end"])
    entries = F.array_sort(F.map_entries("users"))
    before = maps.select((F.col("window_end") + F.expr(f"INTERVAL {slide} SECONDS")).alias("window_end"), entries.alias("earlier"))
    both = maps.withColumn("entries", entries).join(before, "window_end", "full")
    changed = both.where(~F.col("entries").eqNullSafe(F.col("earlier")))
    users = F.coalesce("users", F.create_map().cast("map<bigint,string>"))
    return changed.select((F.col("window_end") - F.expr(f"INTERVAL {length} SECONDS")).alias("window_start"), "window_end", users.alias("users"))


def arrival_counts(posts: DataFrame, interval: int = 1) -> DataFrame:
    """Posts per epoch-aligned tumbling interval of arrival."""
    counts = with_pane(posts, interval).groupBy("pane").agg(F.count(F.lit(1)).alias("posts"))
    return counts.select(*window_bounds(F.col("pane"), interval, interval), "posts")


def rising_hashtags(panes: DataFrame, length: int = 60, slide: int = 15, k: int = 10) -> DataFrame:
    """Per window, the k hashtags whose mentions rose most over the window just before it, ranked.

    A pane counts for the windows that cover it and, as their past, for those
    that begin within one window length after it, so one aggregation of the
    panes' ``mentions`` gives both counts.
    """
    n = panes_per_window(length, slide)
    expanded = panes.withColumn("start_pane", F.explode(F.sequence(F.col("pane") - (n - 1), F.col("pane") + n)))
    now = F.when(F.col("start_pane") <= F.col("pane"), F.col("mentions")).otherwise(0)
    counts = expanded.groupBy("start_pane", "hashtag").agg(F.sum(now).alias("mentions"), F.sum(F.col("mentions") - now).alias("previous"))
    rises = counts.withColumn("rise", F.col("mentions") - F.col("previous")).where("rise > 0")
    ranked = rank_within(rises, ["start_pane"], (F.desc("rise"), F.desc("mentions"), F.asc("hashtag")), k)
    return ranked.select(*window_bounds(F.col("start_pane"), length, slide), "rank", "hashtag", "mentions", "previous", "rise")


def window_totals(posts: DataFrame, length: int = 30, slide: int = 1) -> DataFrame:
    """Per window: posts, distinct raw hashtags and distinct creation hours.

    Posts, hashtags and hours are reduced to one row per pane and key in a
    single pass, expanded once, made distinct per window and counted.
    """
    n = panes_per_window(length, slide)
    paned = with_pane(posts, slide)
    keyed = paned.select(
        "pane",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit("post").alias("kind"), F.lit(None).cast("string").alias("key"))),
                F.transform(
                    F.coalesce(raw_hashtags(F.col("text")), F.array().cast("array<string>")),
                    lambda h: F.struct(F.lit("hashtag").alias("kind"), h.alias("key")),
                ),
                F.when(
                    F.col("created_at").isNotNull(),
                    F.array(F.struct(F.lit("hour").alias("kind"), hour_label(F.col("created_at")).alias("key"))),
                ).otherwise(F.array().cast("array<struct<kind:string,key:string>>")),
            )
        ).alias("item"),
    ).select("pane", "item.kind", "item.key")
    per_pane = keyed.groupBy("pane", "kind", "key").agg(F.count(F.lit(1)).alias("n"))
    per_window = (
        expand_to_windows(per_pane, n)
        .groupBy("start_pane", "kind", "key")
        .agg(F.sum("n").alias("n"))
    )
    totals = per_window.groupBy("start_pane").agg(
        F.sum(F.when(F.col("kind") == "post", F.col("n"))).alias("posts"),
        F.count(F.when(F.col("kind") == "hashtag", F.lit(1))).cast("bigint").alias("hashtags"),
        F.count(F.when(F.col("kind") == "hour", F.lit(1))).cast("bigint").alias("hours"),
    )
    return totals.select(*window_bounds(F.col("start_pane"), length, slide), "posts", "hashtags", "hours")


def approx_window_distinct_hashtags(
    posts: DataFrame, length: int = 30, slide: int = 1, lg_nom_entries: int = 14
) -> DataFrame:
    """Estimated distinct raw hashtags per window, from mergeable theta sketches.

    One sketch per pane is expanded to its windows and unioned there, so the
    expansion moves one sketch per pane instead of one row per hashtag. A
    theta sketch is exact up to 2**lg_nom_entries distinct values and has a
    relative standard error of about 2**(-lg_nom_entries/2) beyond.
    """
    n = panes_per_window(length, slide)
    tokens = with_pane(posts, slide).select("pane", F.explode_outer(raw_hashtags(F.col("text"))).alias("hashtag"))
    sketches = tokens.groupBy("pane").agg(F.theta_sketch_agg("hashtag", lg_nom_entries).alias("sketch"))
    merged = expand_to_windows(sketches, n).groupBy("start_pane").agg(
        F.theta_union_agg("sketch", lg_nom_entries).alias("sketch")
    )
    return merged.select(
        *window_bounds(F.col("start_pane"), length, slide),
        F.theta_sketch_estimate("sketch").cast("double").alias("hashtags"),
    )


def latest_window_values(
    panes: DataFrame,
    key: str,
    length: int = 30,
    slide: int = 1,
    as_of_epoch_seconds: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """What a windowed keyed store holds: each key's value in its latest window.

    Equivalent to taking, per key, the row with the latest ``window_end``
    among the windowed sums whose end is at or before ``as_of``, but computed
    from the panes without expanding them. With pane index ``p*`` the key's
    last pane before ``as_of`` and ``a`` the last allowed end (in panes), that
    window is ``[a - n, a)`` when ``p* >= a - n`` (its value is the sum of the
    key's panes there) and otherwise ``[p*, p* + n)``, whose only pane with
    the key is ``p*``. Without ``as_of`` it is always the latter.
    """
    n = panes_per_window(length, slide)
    group = [*by, key]
    if as_of_epoch_seconds is None:
        latest = panes.groupBy(*group).agg(
            F.max_by("mentions", "pane").alias("mentions"), F.max("pane").alias("last_pane")
        )
        end_pane = F.col("last_pane") + F.lit(n)
        return latest.select(*group, "mentions", F.timestamp_seconds(end_pane * F.lit(slide)).alias("window_end"))
    a = as_of_epoch_seconds // slide
    before = panes.where(F.col("pane") <= F.lit(a - 1))
    latest = before.groupBy(*group).agg(
        F.max("pane").alias("last_pane"),
        F.max_by("mentions", "pane").alias("last_value"),
        F.sum(F.when(F.col("pane") >= F.lit(a - n), F.col("mentions"))).alias("tail_sum"),
    )
    recent = F.col("last_pane") >= F.lit(a - n)
    end_pane = F.when(recent, F.lit(a)).otherwise(F.col("last_pane") + F.lit(n))
    return latest.select(
        *group,
        F.when(recent, F.col("tail_sum")).otherwise(F.col("last_value")).alias("mentions"),
        F.timestamp_seconds(end_pane * F.lit(slide)).alias("window_end"),
    )


def leaderboard_snapshots_at(
    posts: DataFrame,
    start_epoch_seconds: int,
    end_epoch_seconds: int,
    step: int = 60,
    length: int = 30,
    k: int = 5,
) -> DataFrame:
    """The leaderboard map of the window ending at each point of a time grid.

    The grid runs from ``start`` to ``end`` (inclusive) every ``step``
    seconds; each point ``as_of`` reads the window ``[as_of - length, as_of)``.
    One-second panes are reduced to their top k and each pane is sent to the
    grid points whose window covers it, at most ``length / step + 1`` of
    them. A grid point with no candidate gets an empty map, never null.
    """
    if step <= 0 or end_epoch_seconds < start_epoch_seconds:
        raise ValueError("the grid needs a positive step and start <= end")
    cands = author_pane_candidates(posts, k, 1)
    # Grid points A with A - length <= pane < A, i.e. A in [pane + 1, pane + length].
    first = F.col("pane") + F.lit(1) + F.pmod(F.lit(start_epoch_seconds) - F.col("pane") - F.lit(1), F.lit(step))
    last = F.least(F.col("pane") + F.lit(length), F.lit(end_epoch_seconds))
    placed = cands.withColumn(
        "as_of_s",
        F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step))).otherwise(F.array())),
    ).where(F.col("as_of_s") >= F.lit(start_epoch_seconds))
    ranked = rank_within(placed, ["as_of_s"], author_order(), k)
    maps = top_users_map(ranked, ["as_of_s"])
    points = (end_epoch_seconds - start_epoch_seconds) // step + 1
    grid = posts.sparkSession.range(points).select(
        (F.lit(start_epoch_seconds) + F.col("id") * F.lit(step)).alias("as_of_s")
    )
    empty = F.create_map().cast("map<bigint,string>")
    joined = grid.join(maps, "as_of_s", "left")
    return joined.select(
        F.timestamp_seconds("as_of_s").alias("as_of"),
        F.coalesce(F.col("users"), empty).alias("users"),
    )


def stored_values_series(
    panes: DataFrame,
    key: str,
    start_epoch_seconds: int,
    end_epoch_seconds: int,
    step: int = 60,
    length: int = 30,
) -> DataFrame:
    """What a windowed keyed store holds at every point of a time grid.

    For each grid point ``as_of`` and each key with a window ending at or
    before it: the value and end of the key's latest such window, as
    ``latest_window_values`` gives for one point (one-second panes). A key
    with panes in ``[as_of - length, as_of)`` holds their sum, with the
    window ending at ``as_of``; otherwise it holds its last pane's count,
    carried forward from ``pane + length + 1`` until its next pane. The
    next pane comes from ``lead`` over each key's panes, whose number is
    bounded by the seconds of the span, not by the rows.
    """
    if step <= 0 or end_epoch_seconds < start_epoch_seconds:
        raise ValueError("the grid needs a positive step and start <= end")

    def grid_points(low: Column, high: Column) -> Column:
        low = F.greatest(low, F.lit(start_epoch_seconds))
        high = F.least(high, F.lit(end_epoch_seconds))
        first = low + F.pmod(F.lit(start_epoch_seconds) - low, F.lit(step))
        return F.when(first <= high, F.sequence(first, high, F.lit(step))).otherwise(F.array().cast("array<bigint>"))

    recent = panes.select(
        key,
        "mentions",
        F.explode(grid_points(F.col("pane") + 1, F.col("pane") + length)).alias("as_of_s"),
    )
    sums = recent.groupBy(key, "as_of_s").agg(F.sum("mentions").alias("mentions")).select(
        key, "as_of_s", "mentions", F.col("as_of_s").alias("end_s")
    )
    following = F.lead("pane").over(Window.partitionBy(key).orderBy("pane"))
    with_next = panes.withColumn("next_pane", following)
    carried = with_next.select(
        key,
        "mentions",
        (F.col("pane") + F.lit(length)).alias("end_s"),
        F.explode(
            grid_points(
                F.col("pane") + F.lit(length + 1),
                F.coalesce(F.col("next_pane"), F.lit(end_epoch_seconds)),
            )
        ).alias("as_of_s"),
    ).select(key, "as_of_s", "mentions", "end_s")
    return sums.unionByName(carried).select(
        F.timestamp_seconds("as_of_s").alias("as_of"),
        key,
        "mentions",
        F.timestamp_seconds("end_s").alias("window_end"),
    )
