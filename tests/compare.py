"""Comparing a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "posts",
    "feed_records",
    "tracked_terms",
    "hashtag_count_writes",
    "hourly_count_writes",
    "leaderboard_writes",
)


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(value.timestamp() * 1_000_000))
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dict):
        return ("map", tuple(sorted((_norm(k), _norm(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    left, right = spark_rows(df), duckdb_rows(con, sql)
    if left == right:
        return None
    only_spark = list((left - right).elements())[:limit]
    only_duck = list((right - left).elements())[:limit]
    return (
        f"spark {sum(left.values())} rows, duckdb {sum(right.values())} rows;\n"
        f"  only spark: {only_spark}\n  only duckdb: {only_duck}"
    )
