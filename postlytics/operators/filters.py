"""Row filters: language, keyword requests and a repeatable sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.keywords import term_alternatives, text_words

# Upper bound on the words that the keyword join ships to every task: those of
# a request's alternatives, for each of its anchors.
MAX_BROADCAST_WORDS = 500_000

# Up to so many anchor words are looked for in a post before its words become rows.
MAX_LISTED_ANCHORS = 5_000


def filter_language(posts: DataFrame, lang: str = "pt") -> DataFrame:
    """Posts whose language code equals ``lang`` exactly (case-sensitive)."""
    return posts.where(F.col("lang") == F.lit(lang))


def sample_posts(posts: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeatable sample decided by ``post_id`` alone.

    A row is kept when the first 8 hex digits of md5('<seed>:<post_id>'),
    read as an unsigned number, fall below ``fraction * 2**32``. Copies of a
    post are kept or dropped together and partitioning has no effect.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("post_id").cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return posts.where(bucket < F.lit(fraction * 2**32))


def request_anchors(requests: DataFrame) -> DataFrame:
    """Per request, its alternatives and one row per anchor word.

    The anchor of an alternative is its first word; a post can only match an
    alternative if it contains the anchor, so matching becomes an equi-join
    of post words with anchors instead of a comparison of every pair. Two
    columns, computed here on the small side, spare most joined rows any
    further work: ``earlier_anchors`` (those that yield the post instead, if
    it contains one; none for the first anchor) and ``anchor_suffices`` (some
    alternative is the anchor word alone).
    """
    alts = requests.select(
        "request_id", term_alternatives(F.col("terms")).alias("alternatives")
    ).where(F.size("alternatives") > 0)
    anchors = F.array_distinct(F.transform("alternatives", lambda a: a[0]))
    exploded = alts.select(
        "request_id",
        "alternatives",
        anchors.alias("anchors"),
        F.explode(anchors).alias("anchor"),
    )
    return exploded.select(
        "*",
        F.slice("anchors", 1, F.array_position("anchors", F.col("anchor")).cast("int") - 1).alias("earlier_anchors"),
        F.exists("alternatives", lambda a: (F.size(a) == 1) & (a[0] == F.col("anchor"))).alias("anchor_suffices"),
    )


def match_requests(posts: DataFrame, requests: DataFrame, broadcast_anchors: bool | None = None) -> DataFrame:
    """``request_id`` plus the post columns, once per request and matching post row.

    Each post's distinct words are joined on the anchors (only those that are
    one, if the anchors are few enough to be listed), then the row is
    kept when some alternative's words are all among the post's words. Of the
    request's anchors present in the post only the first one yields the row,
    so a post matching several alternatives still appears once per request.
    The anchors are broadcast when ``broadcast_anchors`` is set, or, when it
    is None, if ``anchors_fit_broadcast`` finds them few enough. Otherwise the
    words are joined by a shuffle, without their posts (see ``_match_shuffled``).
    """
    if broadcast_anchors is None:
        broadcast_anchors = anchors_fit_broadcast(requests)
    if not broadcast_anchors and not posts.isStreaming:
        return _match_shuffled(posts, requests)
    anchors = request_anchors(requests)
    looked_up = F.col("_words")
    if broadcast_anchors:
        listed = [r.anchor for r in anchors.select("anchor").distinct().limit(MAX_LISTED_ANCHORS + 1).collect()]
        if len(listed) <= MAX_LISTED_ANCHORS:
            looked_up = F.filter("_words", lambda word: word.isin(listed))
        anchors = F.broadcast(anchors)
    post_cols = posts.columns
    words = posts.withColumn("_words", F.array_distinct(text_words(F.col("text"))))
    exploded = words.withColumn("_word", F.explode(looked_up))
    joined = exploded.join(anchors, exploded["_word"] == anchors["anchor"], "inner")
    full_match = F.exists(
        "alternatives", lambda alt: F.size(F.array_except(alt, F.col("_words"))) == 0
    )
    once = ~F.exists("earlier_anchors", lambda a: F.array_contains(F.col("_words"), a))
    matches = F.col("anchor_suffices") | full_match
    return joined.where(once & matches).select("request_id", *post_cols)


def _match_shuffled(posts: DataFrame, requests: DataFrame) -> DataFrame:
    """As ``match_requests``, for more requests than fit in a broadcast.

    Only words and a fingerprint of their text meet the anchors. Each text's
    possible requests are then joined to the posts by the fingerprint, with the
    alternatives that start with a word of the text, and checked in full.
    """
    # Requests that repeat an id stay apart.
    anchors = request_anchors(requests.withColumn("request_id", F.struct("request_id", F.monotonically_increasing_id().alias("row"))))
    keyed = posts.withColumn("_text_key", F.xxhash64("text"))
    words = keyed.select(F.col("_text_key").alias("_key"), F.explode(F.array_distinct(text_words(F.col("text")))).alias("_word"))
    own = anchors.select("request_id", "anchor", F.filter("alternatives", lambda a: a[0] == F.col("anchor")).alias("own"))
    possible = (
        words.join(own, words["_word"] == own["anchor"])
        .groupBy("_key", F.col("request_id").alias("_request"))
        .agg(F.flatten(F.collect_set("own")).alias("_alternatives"))
    )
    in_text = F.array_distinct(text_words(F.col("text")))
    full_match = F.exists("_alternatives", lambda alt: F.size(F.array_except(alt, F.col("_words"))) == 0)
    joined = keyed.join(possible, F.col("_text_key") == F.col("_key")).withColumn("_words", in_text)
    return joined.where(full_match).select(F.col("_request.request_id").alias("request_id"), *posts.columns)


def filter_keywords(posts: DataFrame, terms: str) -> DataFrame:
    """Posts whose text matches one ``terms`` string by the keyword rule."""
    requests = posts.sparkSession.createDataFrame([(0, terms)], "request_id bigint, terms string")
    return match_requests(posts, requests).drop("request_id")


def anchors_fit_broadcast(requests: DataFrame, limit: int = MAX_BROADCAST_WORDS) -> bool:
    """Whether the request anchors and their alternatives have few enough words to ship to every task."""
    words = request_anchors(requests).agg(F.sum(F.size(F.flatten("alternatives")))).head()[0]
    return (words or 0) <= limit
