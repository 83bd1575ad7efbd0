"""Readers and writers: post tables, message topics and keyed result stores."""

from postlytics.sources.store import latest_per_key, read_store, write_store_version
from postlytics.sources.tables import read_posts, read_table, table_path
from postlytics.sources.topic import read_topic, write_topic

__all__ = [
    "latest_per_key",
    "read_posts",
    "read_store",
    "read_table",
    "read_topic",
    "table_path",
    "write_store_version",
    "write_topic",
]
