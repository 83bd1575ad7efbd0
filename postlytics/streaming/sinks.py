"""``foreachBatch`` writers for keyed, versioned stores."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from postlytics.sources.store import latest_per_key, latest_version_number, read_store, upsert_results

# State kept in files with a log of changes, so that its keys don't fill the executors' heap.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk; the session's own settings come back afterwards.

    A checkpoint remembers how its state is kept, so older ones go on as they were.
    """
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def keyed_upsert(
    path: str, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> Callable[[DataFrame, int], None]:
    """A batch writer that upserts one row per key into the store at ``path``.

    A micro-batch may carry several rows for one key (for instance one per
    closed window); only its latest row by ``order`` is written. The batch's
    rows go to ``version=<batch id>``, so a retried batch overwrites itself.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_results(batch, path, keys, order, values, batch_id)

    return write


def previous_version(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows of the latest version before ``batch_id``, or None if there is none."""
    last = latest_version_number(spark, path, before=batch_id)
    if last is None:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/version={last}")


def read_current(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    schema: str,
) -> DataFrame:
    """Current state of a keyed store: the latest row per key; empty before any write.

    ``schema`` is the DDL of the stored rows, used when nothing was written.
    """
    return latest_per_key(read_store(spark, path, schema), keys, order, values)


def read_latest_version(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of the newest version of a store; empty before any write."""
    last = latest_version_number(spark, path)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path.rstrip('/')}/version={last}")


def run_to_end(writer, checkpoint: str, trigger: dict | None = None, timeout_s: float | None = None):
    """Starts a stream writer and waits for it; ``availableNow`` by default.

    With ``availableNow`` the query processes everything available at start
    and stops, which is how a batch-scheduled run consumes its input.
    """
    trigger = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
    return query


def stream_upsert(
    stream: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    checkpoint: str,
    output_mode: str = "update",
    trigger: dict | None = None,
    batch_writer: Callable[[DataFrame, int], None] | None = None,
):
    """Runs ``stream`` into the keyed store at ``path``; returns the finished query.

    Each micro-batch's changed rows replace their keys' stored values.
    ``batch_writer`` replaces the default Parquet upsert, for instance to
    write to an external keyed database instead.
    """
    writer = batch_writer or keyed_upsert(path, keys, order, values)
    return run_to_end(stream.writeStream.outputMode(output_mode).foreachBatch(writer), checkpoint, trigger)
