"""Dividing rows into shards of equal bytes by histogram sort.

Rows are ordered by a hash of their group, so equal groups lie together. Where
the order is cut is found by counting: each round counts, over all partitions,
the exact bytes below a set of candidate boundaries and places the next ones
closer, until every boundary is within tolerance. Rows are then exchanged once.
Groups so large that they would tip a shard are placed first, and the cuts even
out what they leave.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.session import new_run_folder

LOW, HIGH = -(1 << 63), (1 << 63) - 1
SLOT_ROWS = 1_000_000
"""A shard is numbered in ranges of about so many rows."""


def _bytes_below(keys: DataFrame, probes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a hash below each of the ordered probes."""
    places = np.array(probes, np.int64)

    def count(batches):
        size, rows = np.zeros(len(places) + 1, np.int64), np.zeros(len(places) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(places, np.asarray(batch.column("hash")), side="right")
            np.add.at(size, at, np.asarray(batch.column("bytes")))
            np.add.at(rows, at, np.asarray(batch.column("rows")))
        used = np.flatnonzero(rows)
        yield pa.record_batch([pa.array(used), pa.array(size[used]), pa.array(rows[used])], names=["at", "bytes", "rows"])

    counted = keys.mapInArrow(count, "at long, bytes long, rows long").groupBy("at").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).collect()
    size, rows = np.zeros(len(places) + 1, np.int64), np.zeros(len(places) + 1, np.int64)
    for r in counted:
        size[r["at"]], rows[r["at"]] = r["bytes"], r["rows"]
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def splitters(keys: DataFrame, targets: list[float], tolerance: float, probes: int = 32) -> list[int]:
    """Hashes that have about the target bytes below them, each within ``tolerance`` bytes or next to its target's group."""
    low, high = [LOW] * len(targets), [HIGH] * len(targets)
    under, over = [0.0] * len(targets), [None] * len(targets)
    found: list[int | None] = [None] * len(targets)
    while any(x is None for x in found):
        wanted = sorted({int(x) for k, f in enumerate(found) if f is None for x in np.linspace(float(low[k]), float(high[k]), probes + 2)[1:-1] if low[k] < int(x) < high[k]})
        if wanted:
            size, _ = _bytes_below(keys, wanted)
        for k, target in enumerate(targets):
            if found[k] is not None:
                continue
            inside = [(p, float(s)) for p, s in zip(wanted, size, strict=True) if low[k] < p < high[k]] if wanted else []
            for p, s in inside:
                if s <= target:
                    low[k], under[k] = p, s
                else:
                    high[k], over[k] = p, s
                    break
            near = low[k] if target - under[k] <= (over[k] if over[k] is not None else float("inf")) - target else high[k]
            error = min(target - under[k], (over[k] if over[k] is not None else float("inf")) - target)
            # Where no bytes lie between the bounds but those of one hash, it can't get closer.
            if error <= tolerance or high[k] - low[k] <= 1 or not inside:
                found[k] = near
    return sorted(x for x in found if x is not None)


def assign_shards(rows: DataFrame, group: str, size: str, row_id: str, shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Adds ``shard``, from 0, and ``slot``, the row's place in its shard, from 0 without a gap.

    Shards have nearly equal sums of ``size`` (within ``tolerance`` of a shard,
    where groups allow). Rows with an equal ``group`` share a shard, unless the
    group is larger than one; then it is spread over as many as it fills. Columns
    named ``shard`` and ``slot`` are replaced.

    A null size counts as 0; rows with a null group are one group. An empty
    input gives an empty result. Rows equal in group and id are placed together
    and numbered in no set order.
    """
    spark = rows.sparkSession
    hashed = rows.drop("shard", "slot").withColumn("__hash", F.xxhash64(group)).withColumn("__size", F.coalesce(F.col(size), F.lit(0)).cast("long"))
    folder = new_run_folder(spark, "sharding")
    hashed.groupBy(F.col("__hash").alias("hash")).agg(F.sum("__size").alias("bytes"), F.count("*").alias("rows")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    total = groups.agg(F.sum("bytes")).head()[0] or 0
    share = max(total / shards, 1)
    # At most 50 groups for each shard can be this large.
    large = groups.where(F.col("bytes") > share / 50).orderBy(F.desc("bytes"), "hash").collect()
    load = [(0.0, k) for k in range(shards)]
    placed: list[tuple[int, int, int, int]] = []
    for g in large:
        pieces = -(-g["bytes"] // int(share)) if g["bytes"] > share else 1
        for piece in range(pieces):
            used, k = heapq.heappop(load)
            placed.append((g["hash"], piece, pieces, k))
            heapq.heappush(load, (used + g["bytes"] / pieces, k))
    filled = [used for used, _ in sorted(load, key=lambda x: x[1])]
    small = groups.where(F.col("bytes") <= share / 50)
    room = np.maximum(share - np.array(filled), 0)
    rest = total - sum(filled)
    room = room / room.sum() * rest if room.sum() else np.full(shards, rest / shards)
    cuts = splitters(small, list(np.cumsum(room)[:-1]), tolerance * share) if rest else [HIGH] * (shards - 1)

    at = F.lit(0)
    for cut in cuts:
        at = at + (F.col("__hash") >= F.lit(cut)).cast("int")
    if placed:
        table = spark.createDataFrame(placed, "hash long, piece int, pieces int, home int")
        piece = F.pmod(F.xxhash64(row_id), F.col("__pieces"))
        homes = table.groupBy(F.col("hash").alias("__placed")).agg(F.max("pieces").alias("__pieces"), F.map_from_entries(F.collect_list(F.struct("piece", "home"))).alias("__homes"))
        hashed = hashed.join(F.broadcast(homes), F.col("__hash") == F.col("__placed"), "left")
        at = F.coalesce(F.element_at("__homes", piece.cast("int")), at)
    # Rows are numbered within ranges of a shard's hashes; a range's first number follows from the counts of those before it.
    count = groups.agg(F.sum("rows")).head()[0] or 0
    ranges = max(1, -(-count // (shards * SLOT_ROWS)))
    part = F.pmod(F.xxhash64("__hash", row_id), F.lit(ranges)).cast("int")
    dealt = hashed.withColumn("shard", at.cast("int")).withColumn("__part", part).drop("__placed", "__pieces", "__homes")
    starts = (
        dealt.groupBy("shard", "__part")
        .agg(F.count("*").alias("n"))
        .withColumn("__before", F.sum("n").over(Window.partitionBy("shard").orderBy("__part")) - F.col("n"))
        .select("shard", "__part", "__before")
    )
    place = F.row_number().over(Window.partitionBy("shard", "__part").orderBy("__hash", row_id))
    return dealt.withColumn("slot", place - 1).join(F.broadcast(starts), ["shard", "__part"]).withColumn("slot", F.col("slot") + F.col("__before")).drop("__hash", "__size", "__part", "__before")
