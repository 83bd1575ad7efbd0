"""Running caller-supplied SQL over posts, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query_posts(posts: DataFrame, sql: str, view: str = "posts") -> DataFrame:
    """Names ``posts`` as a temporary view and runs ``sql`` on it.

    On a streaming DataFrame the result is a streaming DataFrame too; the
    SQL then has to be valid for streams (for example, no sort outside an
    aggregation in complete mode).
    """
    posts.createOrReplaceTempView(view)
    return posts.sparkSession.sql(sql)
