"""Keyed result stores kept as versioned Parquet.

A keyed store (hashtag counts, hourly counts, the leaderboard) is a change
log: every write is a set of rows for some keys, and the current value of a
key is the one from its latest write. Each micro-batch writes its rows to its
own ``version=<n>`` folder in overwrite mode, so a retried batch replaces
its own output instead of adding to it; a folder counts once its write has
left the ``_SUCCESS`` mark. Readers reduce the log to one row per key.

Every ``MERGE_EVERY`` versions the whole log is reduced to one row per key and
written below ``_merged``. Readers take the newest complete merged version and
the versions after it, so they see either the old or the new state. What a
merged version replaces stays until the next one is complete, for readers that
have begun; then the folders that this process wrote are removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


MERGE_EVERY = 16

_written: set[str] = set()
"""Version folders written by this process; only these are ever removed."""


def _files(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def store_versions(spark: SparkSession, path: str, before: int | None = None) -> list[int]:
    """Numbers of the complete versions of a store (below ``before``), in order; only folder names are read."""
    place, files = _files(spark, path)
    if not files.exists(place):
        return []
    found = []
    for entry in files.listStatus(place):
        name = entry.getPath().getName()
        if name.startswith("version=") and files.exists(spark._jvm.org.apache.hadoop.fs.Path(entry.getPath(), "_SUCCESS")):
            found.append(int(name.removeprefix("version=")))
    return sorted(v for v in found if before is None or v < before)


def latest_version_number(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest complete version of a store (below ``before``); None when there is none yet."""
    return max(store_versions(spark, path, before), default=None)


def discard_versions(spark: SparkSession, path: str, before: int) -> None:
    """Removes the versions below ``before`` that this process has written."""
    for version in store_versions(spark, path, before):
        folder = _folder(path, version)
        if folder in _written:
            place, files = _files(spark, folder)
            files.delete(place, True)
            _written.discard(folder)


def _folder(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/version={int(version)}"


def nothing_written(err: AnalysisException) -> bool:
    """Whether a read failed only because no data has been written there yet."""
    condition = (err.getCondition() or "") if hasattr(err, "getCondition") else ""
    text = f"{condition} {err}"
    return any(
        marker in text for marker in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "Unable to infer schema")
    )


def write_store_version(rows: DataFrame, path: str, version: int) -> None:
    """Write ``rows`` as version ``version`` of the store at ``path``."""
    rows.write.mode("overwrite").parquet(_folder(path, version))
    _written.add(_folder(path, version))


def replace_store(rows: DataFrame, path: str, version: int) -> None:
    """Writes ``rows`` as the whole content of the store, where readers take only the newest version.

    The version before stays, since a retried batch starts from it.
    """
    write_store_version(rows, path, version)
    discard_versions(rows.sparkSession, path, latest_version_number(rows.sparkSession, path, version) or 0)


def read_store(spark: SparkSession, path: str, schema: StructType | str, before: int | None = None) -> DataFrame:
    """The store's newest merged version and all later ones (below ``before``), with a ``version`` column.

    ``schema`` describes the rows without ``version``; it is used when nothing
    has been written, so that readers still get the right columns.
    """
    path = path.rstrip("/")
    merged = latest_version_number(spark, f"{path}/_merged", before)
    parts = [(f"{path}/_merged", [merged])] if merged is not None else []
    later = [v for v in store_versions(spark, path, before) if merged is None or v > merged]
    if later:
        parts.append((path, later))
    rows = [spark.read.option("basePath", base).parquet(*[_folder(base, v) for v in versions]) for base, versions in parts]
    if not rows:
        return spark.createDataFrame([], schema).withColumn("version", F.lit(None).cast("int"))
    return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1], allowMissingColumns=True)


def current_rows(
    spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str], order: Sequence[str], values: Sequence[str], before: int | None = None
) -> DataFrame:
    """The latest row per key of a store of keyed writes (below ``before``).

    One version holds every key once, so only several ones have to be reduced.
    """
    path = path.rstrip("/")
    merged = latest_version_number(spark, f"{path}/_merged", before)
    later = [v for v in store_versions(spark, path, before) if merged is None or v > merged]
    log = read_store(spark, path, schema, before)
    if (merged is not None) + len(later) <= 1:
        return log.select(*keys, *values)
    return latest_per_key(log, keys, order, values)


def merge_versions(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str], values: Sequence[str], version: int) -> None:
    """Reduces all versions up to ``version`` to the latest row per key; ``order`` and ``values`` are kept."""
    path = path.rstrip("/")
    before = latest_version_number(spark, f"{path}/_merged", version)
    columns = [c for c in dict.fromkeys([*values, *order]) if c != "version"]
    log = read_store(spark, path, "version int", version + 1)
    write_store_version(latest_per_key(log, keys, [*order, "version"], columns), f"{path}/_merged", version)
    if before is not None:
        discard_versions(spark, path, before + 1)
        discard_versions(spark, f"{path}/_merged", before)


def purge_store(spark: SparkSession, path: str, unwanted: DataFrame, key: str, before: int | None = None) -> None:
    """Rewrites the store without the rows whose ``key`` is in ``unwanted``, if it has any or many versions.

    The rows that stay become one merged version. The versions it replaces are
    removed at once if this process wrote them, since their rows are to go;
    others are no longer read, and removing them is up to the store's owner.
    Callers that know the versions from ``before`` on to be free of unwanted
    rows name it, so that only older ones are searched for them.
    """
    path = path.rstrip("/")
    newest = latest_version_number(spark, path)
    if newest is None:
        return
    rows = read_store(spark, path, "version int")
    merged = latest_version_number(spark, f"{path}/_merged")
    few = len(store_versions(spark, path)) < MERGE_EVERY
    older = merged is not None or store_versions(spark, path, before)
    searched = rows if before is None else rows.where(F.col("version") < before)
    if merged == newest or (few and (not older or searched.join(unwanted, key, "left_semi").isEmpty())):
        return
    write_store_version(rows.join(unwanted, key, "left_anti").drop("version"), f"{path}/_merged", newest)
    discard_versions(spark, path, newest + 1)
    discard_versions(spark, f"{path}/_merged", newest)


def compact_store(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Reduces the store to the current row of each key and returns its rows.

    ``replaced`` counts the writes that a key's row stands for, besides its own,
    over all compactions. The new state counts once it is complete, so readers
    see the old or the new one, also if this stops midway; versions written
    meanwhile come after it and stay. The versions that an earlier compaction
    replaced are dropped first, so readers have until the next one to finish.
    A store without new versions stays as it is.
    """
    path = path.rstrip("/")
    newest, merged = latest_version_number(spark, path), latest_version_number(spark, f"{path}/_merged")
    if merged is not None:
        discard_versions(spark, path, merged + 1)
        discard_versions(spark, f"{path}/_merged", merged)
    if newest is not None and (merged is None or newest > merged):
        log = read_store(spark, path, "version int", newest + 1)
        earlier = F.coalesce("replaced", F.lit(0)) if "replaced" in log.columns else F.lit(0)
        latest = F.max_by(F.struct(*dict.fromkeys([*values, *order])), F.struct(*order, "version")).alias("latest")
        rows = log.groupBy(*keys).agg(latest, (F.sum(earlier + 1) - 1).cast("long").alias("replaced"))
        write_store_version(rows.select(*keys, "latest.*", "replaced"), f"{path}/_merged", newest)
    return read_store(spark, path, "version int").drop("version")


def latest_per_key(
    log: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the ``values`` of its row with the greatest ``order``.

    ``max_by`` is a declarative aggregate, so each task reduces its own rows
    per key before the shuffle and a key written very often (a hot hashtag)
    costs no more than one row per task.
    """
    order_key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), order_key).alias("_latest")
    reduced = log.groupBy(*keys).agg(latest)
    return reduced.select(*keys, *[F.col("_latest")[v].alias(v) for v in values])


def upsert_results(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    version: int,
) -> None:
    """Replaces the stored value of every key in ``rows``; other keys stay.

    ``rows`` may hold several rows per key; the one with the greatest
    ``order`` is written. Writing the same version again replaces it.
    """
    columns = [c for c in dict.fromkeys([*values, *order]) if c != "version"]
    put_rows(latest_per_key(rows, keys, order, columns), path, keys, order, values, version)


def put_rows(rows: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], values: Sequence[str], version: int) -> None:
    """As :func:`upsert_results`, for ``rows`` that hold every key once."""
    write_store_version(rows, path, version)
    if version % MERGE_EVERY == MERGE_EVERY - 1:
        merge_versions(rows.sparkSession, path, keys, order, values, version)


def replace_snapshot(users: DataFrame, path: str, version: int, snapshot_id: str = "top5") -> None:
    """Replaces the whole leaderboard row ``snapshot_id`` with ``users``.

    ``users`` holds one row with a ``users`` map column; an empty map is
    written as it is, so an empty window clears the leaderboard.
    """
    row = users.select(F.lit(snapshot_id).alias("id"), F.col("users"))
    write_store_version(row, path, version)
