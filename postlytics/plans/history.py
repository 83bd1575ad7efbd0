"""Queries over all posts in history: counts, rankings and per-post labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import filters, history, influence, ranking, spellings, spread, tokens
from postlytics.plans.common import posts
from postlytics.session import new_run_folder

# Raw hashtags of a post in DuckDB: pieces of text split on ' ' starting with '#'.
_RAW = "list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))"
# Normalized hashtags in DuckDB; its upper() maps 'ß' to 'ẞ', so that letter is
# spelled out first as full Unicode upper-casing does.
_NORMALIZED = (
    "list_filter(regexp_split_to_array(upper(replace(text, 'ß', 'SS')), '[^#A-Z0-9]+'), "
    "lambda x: regexp_full_match(x, '#[A-Z0-9]+'))"
)
_HOUR = "strftime(timezone('UTC', created_at), '%Y-%m-%d %H')"


def hashtag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every raw hashtag over all posts."""
    return history.hashtag_totals(posts(spark, tables_dir))


HASHTAG_TOTALS_SQL = f"""
SELECT hashtag, count(*) AS mentions
FROM (SELECT unnest({_RAW}) AS hashtag FROM posts)
GROUP BY hashtag
"""


def hashtag_totals_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every raw hashtag per exact language code (null is a group)."""
    return history.hashtag_totals(posts(spark, tables_dir), by=["lang"])


HASHTAG_TOTALS_BY_LANGUAGE_SQL = f"""
SELECT lang, hashtag, count(*) AS mentions
FROM (SELECT lang, unnest({_RAW}) AS hashtag FROM posts)
GROUP BY lang, hashtag
"""


def hashtags_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hashtags per creation hour over all posts; hours with 0 kept."""
    return history.hashtags_per_hour(posts(spark, tables_dir))


HASHTAGS_PER_HOUR_SQL = f"""
SELECT {_HOUR} AS hour, CAST(sum(coalesce(len({_RAW}), 0)) AS BIGINT) AS mentions
FROM posts WHERE created_at IS NOT NULL
GROUP BY 1
"""


def posts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per creation hour over all posts."""
    return history.posts_per_hour(posts(spark, tables_dir))


POSTS_PER_HOUR_SQL = f"""
SELECT {_HOUR} AS hour, count(*) AS posts
FROM posts WHERE created_at IS NOT NULL
GROUP BY 1
"""


def normalized_hashtag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every normalized hashtag over all posts."""
    return history.normalized_hashtag_totals(posts(spark, tables_dir))


NORMALIZED_HASHTAG_TOTALS_SQL = f"""
SELECT hashtag, count(*) AS mentions
FROM (SELECT unnest({_NORMALIZED}) AS hashtag FROM posts)
GROUP BY hashtag
"""


def top_normalized_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent normalized hashtags, ties by hashtag."""
    return ranking.top_hashtags(posts(spark, tables_dir), k=10, normalized=True)


TOP_NORMALIZED_HASHTAGS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY mentions DESC, hashtag) AS rank, hashtag, mentions
  FROM ({NORMALIZED_HASHTAG_TOTALS_SQL})
) WHERE rank <= 10
"""


def top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five posts whose authors have most followers, by screen name."""
    return ranking.top_authors(posts(spark, tables_dir), k=5)


TOP_AUTHORS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY followers_count DESC, screen_name, post_id) AS rank,
         post_id, screen_name, followers_count
  FROM posts WHERE followers_count IS NOT NULL AND screen_name IS NOT NULL
) WHERE rank <= 5
"""


def distinct_top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five distinct authors with the highest follower counts."""
    return ranking.distinct_top_authors(posts(spark, tables_dir), k=5)


DISTINCT_TOP_AUTHORS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY followers_count DESC, screen_name) AS rank, screen_name, followers_count
  FROM (SELECT screen_name, max(followers_count) AS followers_count FROM posts
        WHERE followers_count IS NOT NULL AND screen_name IS NOT NULL GROUP BY screen_name)
) WHERE rank <= 5
"""


def top_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five posts whose authors have most followers, by display name."""
    return ranking.top_display_names(posts(spark, tables_dir), k=5)


TOP_DISPLAY_NAMES_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY followers_count DESC, user_name NULLS LAST, post_id, received_at) AS rank,
         user_name, followers_count, post_id
  FROM posts WHERE followers_count IS NOT NULL
) WHERE rank <= 5
"""


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation hour: posts, raw hashtags and normalized hashtags."""
    return history.hourly_activity(posts(spark, tables_dir))


HOURLY_ACTIVITY_SQL = f"""
SELECT {_HOUR} AS hour, count(*) AS posts,
       CAST(sum(coalesce(len({_RAW}), 0)) AS BIGINT) AS raw_hashtags,
       CAST(sum(coalesce(len({_NORMALIZED}), 0)) AS BIGINT) AS normalized_hashtags
FROM posts WHERE created_at IS NOT NULL
GROUP BY 1
"""


def raw_hashtag_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw hashtag occurrence with its position in the post."""
    return tokens.explode_hashtags(posts(spark, tables_dir))


RAW_HASHTAG_TOKENS_SQL = f"""
SELECT post_id, received_at, unnest(range(1, len(tags) + 1)) AS position, unnest(tags) AS hashtag
FROM (SELECT post_id, received_at, {_RAW} AS tags FROM posts)
"""


def post_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of raw hashtags in each post row."""
    return tokens.with_hashtag_count(posts(spark, tables_dir)).select("post_id", "received_at", "n_hashtags")


POST_HASHTAG_COUNTS_SQL = f"""
SELECT post_id, received_at, CAST(coalesce(len({_RAW}), 0) AS BIGINT) AS n_hashtags FROM posts
"""


def normalized_hashtag_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per normalized hashtag occurrence with its position."""
    return tokens.explode_normalized_hashtags(posts(spark, tables_dir))


NORMALIZED_HASHTAG_TOKENS_SQL = f"""
SELECT post_id, received_at, unnest(range(1, len(tags) + 1)) AS position, unnest(tags) AS hashtag
FROM (SELECT post_id, received_at, {_NORMALIZED} AS tags FROM posts)
"""


def post_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post row labelled with its UTC creation hour."""
    return tokens.with_hour(posts(spark, tables_dir)).select("post_id", "received_at", "hour")


POST_HOURS_SQL = f"""
SELECT post_id, received_at, {_HOUR} AS hour FROM posts
"""


def portuguese_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose language code is exactly 'pt'."""
    return filters.filter_language(posts(spark, tables_dir), "pt")


PORTUGUESE_POSTS_SQL = """
SELECT * FROM posts WHERE lang = 'pt'
"""


def sample_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable ten-percent sample of posts by id (seed 42)."""
    return filters.sample_posts(posts(spark, tables_dir), fraction=0.1, seed=42)


SAMPLE_POSTS_SQL = """
SELECT * FROM posts
WHERE ('0x' || substr(md5('42:' || CAST(post_id AS VARCHAR)), 1, 8))::UBIGINT < 0.1 * 4294967296
"""



def top_hashtags_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent raw hashtags within each creation hour."""
    return history.top_hashtags_per_hour(posts(spark, tables_dir), k=10)


TOP_HASHTAGS_PER_HOUR_SQL = f"""
SELECT * FROM (
  SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY mentions DESC, hashtag) AS rank, hashtag, mentions
  FROM (SELECT hour, hashtag, count(*) AS mentions
        FROM (SELECT {_HOUR} AS hour, unnest({_RAW}) AS hashtag FROM posts WHERE created_at IS NOT NULL)
        GROUP BY hour, hashtag)
) WHERE rank <= 10
"""


def hashtag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalized hashtag: posts, distinct authors, their combined followers and who used it first."""
    return spread.hashtag_reach(posts(spark, tables_dir))


_TAGGED = f"SELECT *, unnest(list_distinct({_NORMALIZED})) AS hashtag FROM posts"
HASHTAG_REACH_SQL = f"""
WITH tagged AS ({_TAGGED})
SELECT t.hashtag, count(DISTINCT post_id) AS posts, count(DISTINCT t.screen_name) AS authors, any_value(a.audience) AS audience,
       min(received_at) AS first_at, any_value(f.screen_name) AS first_author
FROM tagged t
JOIN (SELECT hashtag, coalesce(sum(followers), 0) AS audience
      FROM (SELECT hashtag, CASE WHEN screen_name IS NOT NULL THEN max(followers_count) END AS followers FROM tagged GROUP BY hashtag, screen_name)
      GROUP BY hashtag) a USING (hashtag)
JOIN (SELECT hashtag, screen_name FROM tagged
      QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY received_at, post_id) = 1) f USING (hashtag)
GROUP BY t.hashtag
"""


def related_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of normalized hashtags that share a post, with their number of shared posts and their overlap."""
    return spread.related_hashtags(posts(spark, tables_dir))


RELATED_HASHTAGS_SQL = f"""
WITH tagged AS (SELECT DISTINCT post_id, hashtag FROM ({_TAGGED})),
totals AS (SELECT hashtag, count(*) AS n FROM tagged GROUP BY hashtag),
pairs AS (
  SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS posts
  FROM tagged a JOIN tagged b ON a.post_id = b.post_id AND a.hashtag < b.hashtag GROUP BY ALL)
SELECT hashtag_a, hashtag_b, posts, posts / (x.n + y.n - posts) AS overlap
FROM pairs JOIN totals x ON x.hashtag = hashtag_a JOIN totals y ON y.hashtag = hashtag_b
"""


def hashtag_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a hashtag with its tag's commonest spelling, and the mentions of both."""
    return spellings.hashtag_spellings(posts(spark, tables_dir))


# DuckDB has no look-behind: a '#' after a word character is blanked out first.
HASHTAG_SPELLINGS_SQL = r"""
WITH found AS (
  SELECT unnest(regexp_extract_all(regexp_replace(text, '([\p{L}\p{N}\p{M}_])#', '\1 ', 'g'), '#[\p{L}\p{N}_][\p{L}\p{N}\p{M}_]*')) AS spelling
  FROM posts),
counts AS (
  SELECT spelling, count(*) AS mentions, strip_accents(lower(replace(spelling, 'ß', 'ss'))) AS folded FROM found GROUP BY spelling)
SELECT spelling, first_value(spelling) OVER (PARTITION BY folded ORDER BY mentions DESC, spelling) AS tag, mentions,
       sum(mentions) OVER (PARTITION BY folded) AS tag_mentions
FROM counts
"""


def account_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account its share of attention, in mentions by accounts that get attention themselves."""
    return influence.account_influence(posts(spark, tables_dir), new_run_folder(spark, "influence"))
