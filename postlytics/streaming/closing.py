"""Windows of a stream, each given out once, when it has closed.

Every micro-batch is reduced to panes, which are stored. A pane closes when a
post arrives that is ``lateness`` seconds newer, and a window closes with its
last pane: it is then computed from the stored panes and written. When the
input is exhausted, the windows still open are written apart; a later run over
further input replaces them. Posts that are later than ``lateness`` don't change
windows that have closed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlytics.operators.windows import panes_per_window
from postlytics.sources.store import discard_versions, latest_version_number, read_store, replace_store, write_store_version
from postlytics.streaming.sinks import run_to_end

PROGRESS = "newest bigint, closed bigint, oldest_needed bigint"


class ClosingWindows:
    """Turns a stream of posts into closed windows below the folder ``store``.

    ``to_panes`` reduces posts to rows with a ``pane``, the number of their
    ``slide``-second interval. ``to_windows`` turns the panes of any range into
    rows with ``window_start`` and ``window_end``; it gets all panes of the
    windows asked for, and those of the ``past`` seconds before them.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        to_panes: Callable[[DataFrame], DataFrame],
        to_windows: Callable[[DataFrame], DataFrame],
        length: int,
        slide: int,
        past: int = 0,
        lateness: int = 1200,
    ):
        self.spark, self.store, self.to_panes, self.to_windows = spark, store, to_panes, to_windows
        self.slide, self.reach = slide, panes_per_window(length, slide) - 1 + -(-past // slide)
        self.lateness = -(-lateness // slide)

    def _progress(self, before: int | None = None):
        """The last row written before a version: newest pane, last closed pane, first version whose panes are still needed."""
        last = latest_version_number(self.spark, f"{self.store}/progress", before)
        return None if last is None else self.spark.read.parquet(f"{self.store}/progress/version={last}").first()

    def _windows(self, panes: DataFrame, after: int | None, upto: int | None) -> DataFrame:
        """Windows whose last pane comes after ``after`` and not after ``upto``."""
        last = F.unix_seconds("window_end") / self.slide - 1
        if after is not None:
            panes = panes.where(F.col("pane") > after - self.reach)
        if upto is not None:
            panes = panes.where(F.col("pane") <= upto)
        windows = self.to_windows(panes)
        if after is not None:
            windows = windows.where(last > after)
        return windows if upto is None else windows.where(last <= upto)

    def _panes(self, first: int, before: int | None = None) -> DataFrame:
        return read_store(self.spark, f"{self.store}/panes", "pane bigint", before).where(F.col("version") >= first)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Stores the batch's panes and writes the windows that have closed with it."""
        write_store_version(self.to_panes(batch), f"{self.store}/panes", batch_id)
        own = self.spark.read.parquet(f"{self.store}/panes/version={batch_id}")
        done, newest = self._progress(batch_id), own.agg(F.max("pane")).first()[0]
        newest = max((x for x in (newest, done and done["newest"]) if x is not None), default=None)
        if newest is None:
            return
        before = done and done["closed"]
        closed = newest - self.lateness
        first = done["oldest_needed"] if done else 0
        if before is None or closed > before:
            windows = self._windows(self._panes(first, batch_id + 1), before, closed)
            write_store_version(windows, f"{self.store}/windows", batch_id)
            needed = self._panes(first, batch_id + 1).where(F.col("pane") > closed - self.reach).agg(F.min("version")).first()[0]
            first = batch_id if needed is None else needed
            discard_versions(self.spark, f"{self.store}/panes", done["oldest_needed"] if done else 0)
        replace_store(self.spark.createDataFrame([(newest, max(closed, before if before is not None else closed), first)], PROGRESS), f"{self.store}/progress", batch_id)

    def run(self, posts: DataFrame, checkpoint: str, trigger: dict | None = None, run_seconds: float | None = None) -> DataFrame:
        """Runs the stream to its end and returns all windows, each once."""
        schema = self.to_windows(self.to_panes(self.spark.createDataFrame([], posts.schema))).schema
        run_to_end(posts.writeStream.outputMode("append").foreachBatch(self.write), checkpoint, trigger, run_seconds)
        done = self._progress()
        if done is not None:
            still_open = self._windows(self._panes(done["oldest_needed"]), done["closed"], None)
            replace_store(still_open, f"{self.store}/open", (latest_version_number(self.spark, f"{self.store}/open") or 0) + 1)
        return self.read(schema)

    def read(self, schema: StructType) -> DataFrame:
        """The windows that have closed, and those that were open when the last run ended."""
        columns = schema.fieldNames()
        closed = read_store(self.spark, f"{self.store}/windows", schema).select(*columns)
        last = latest_version_number(self.spark, f"{self.store}/open")
        if last is None:
            return closed
        return closed.unionByName(self.spark.read.parquet(f"{self.store}/open/version={last}").select(*columns))
