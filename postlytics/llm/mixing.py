"""Mixing sources to target weights by balanced sampling.

A source that should count ``f`` times its size takes every document ``floor(f)``
times, and once more a sample in which each document has the remaining fraction
as its inclusion probability. The cube method draws that sample: it moves the
probabilities of three documents at a time along the one line that keeps
both their expected number and their expected words, until one of them is
decided. Which way along the line is drawn by lot, with odds that keep each
document's own probability. A group of documents ends with at most two undecided ones, which move
on to a next, much smaller round; the last few of a source are settled outright.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.llm.text import mix
from postlytics.session import new_run_folder

EPSILON = 1e-9
ROUND_ROWS = 2_000
"""About so many documents of a source are balanced in one group."""
LANDING_ROWS = 12
"""A source's last documents stay out of the flight, so that the landing has enough to even out the words."""
DRAW = "source string, doc_id long, size long, chance double, taken boolean"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Adds ``target`` to ``source`` and ``source_size``: shares of the whole size by weight, none above ``most`` times its source.

    Weights go round the sources in code point order, null last. What a target
    can't take is shared among the others by weight, again and again.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double")).withColumn("limit", most * F.col("source_size"))
    level = 0.0
    while True:
        # Targets are the lower of the limit and level times weight; a level that is too low only rises.
        full = F.col("limit") <= level * F.col("weight")
        row = weighed.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, F.col("limit"))).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("free")).head()
        if not row["free"]:
            break
        higher = (row["all"] - (row["full"] or 0)) / row["free"]
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return weighed.withColumn("target", F.least("limit", F.lit(level) * F.col("weight"))).select("source", "source_size", "target")


def flight(size: np.ndarray, chance: np.ndarray, lots: np.ndarray) -> np.ndarray:
    """The cube method's flight phase over one group: chances of 0 or 1, but for two documents at most.

    The sum of the chances and that of chance times size stay as they are. With ``lots``
    drawn evenly from 0 to 1, one for each document, so does each document's mean over many draws.
    """
    chance = chance.copy()
    held: list[int] = []
    for k in range(len(chance)):
        if not EPSILON < chance[k] < 1 - EPSILON:
            continue
        held.append(k)
        while len(held) == 3:
            a, b, c = held
            # The one direction that is at right angles to both (1, 1, 1) and the sizes.
            move = (float(size[b] - size[c]), float(size[c] - size[a]), float(size[a] - size[b]))
            if not any(move):
                move = (1.0, -1.0, 0.0)
            ahead = min(((1 - chance[i]) / m if m > 0 else -chance[i] / m) for i, m in zip(held, move, strict=True) if m)
            back = min((chance[i] / m if m > 0 else (chance[i] - 1) / m) for i, m in zip(held, move, strict=True) if m)
            step = ahead if lots[k] * (ahead + back) < back else -back
            for i, m in zip(held, move, strict=True):
                chance[i] = min(1.0, max(0.0, chance[i] + step * m))
            held = [i for i in held if EPSILON < chance[i] < 1 - EPSILON]
    return np.where(chance <= EPSILON, 0.0, np.where(chance >= 1 - EPSILON, 1.0, chance))


def landing(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Settles the last few documents so that their words, and then their number, come nearest to what is expected."""
    choices = np.arange(1 << len(size))[:, None] >> np.arange(len(size)) & 1
    words = np.abs(choices @ size - (size * chance).sum())
    documents = np.abs(choices.sum(1) - chance.sum())
    return choices[np.argmin(words + documents * size.mean() / 20)].astype(float)


def _balanced(last: bool):
    def balance(table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending"), ("doc_id", "ascending")])
        size, chance = np.asarray(table["size"]), np.asarray(table["chance"]).copy()
        in_flight = max(0, len(size) - LANDING_ROWS) if last else len(size)
        lots = (mix(~np.asarray(table["order"]).view(np.uint64)) >> np.uint64(11)) / 2.0**53
        chance[:in_flight] = flight(size[:in_flight], chance[:in_flight], lots)
        open_ones = np.flatnonzero((chance > EPSILON) & (chance < 1 - EPSILON))
        if last and len(open_ones):
            chance[open_ones] = landing(size[open_ones], chance[open_ones])
        decided = (chance <= EPSILON) | (chance >= 1 - EPSILON)
        return table.select(["source", "doc_id", "size"]).append_column("chance", pa.array(chance)).append_column("taken", pa.array(chance > 0.5, mask=~decided))

    return balance


def balanced_sample(rows: DataFrame, run_folder: str) -> DataFrame:
    """Draws from ``source``, ``doc_id``, ``size`` and ``chance`` a sample balanced within each source; adds ``taken``.

    Documents are grouped and ordered by a hash of their id, so every run draws
    the same ones, however the input is partitioned.
    """
    spark = rows.sparkSession
    left, decided, level = rows, None, 0
    while True:
        counts = left.groupBy("source").agg(F.ceil(F.count("*") / ROUND_ROWS).alias("groups"))
        sized = left.join(counts, left["source"].eqNullSafe(counts["source"])).drop(counts["source"]).withColumn("order", F.xxhash64("doc_id", F.lit(level)))
        most = counts.agg(F.max("groups")).head()[0] or 1
        balance = _balanced(last=most == 1)
        drawn = sized.withColumn("group", F.pmod("order", "groups")).groupBy("source", "group").applyInArrow(balance, DRAW)
        path = f"{run_folder}/round-{level}"
        drawn.write.parquet(path)
        drawn = spark.read.parquet(path)
        done = drawn.where("taken is not null")
        decided = done if decided is None else decided.unionByName(done)
        if most == 1:
            return decided
        left, level = drawn.where("taken is null").drop("taken"), level + 1


def mix_sources(
    docs: DataFrame, size: str, source: str = "source", doc_id: str = "doc_id", weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0
) -> DataFrame:
    """Says how often to take each document so that the sources' words come in the ratio of ``weights``.

    ``size`` names a column of word counts. Adds ``source_size`` and ``target``
    (of the row's source), and ``copies``, from 0 to ``ceil(most)``; columns of
    those names are replaced. ``size`` times ``copies`` adds up to about the
    target in each source.

    A null size counts as 0, and such documents are taken by their chance like
    others. A null source is a source of its own. Rows with a null id are taken
    ``floor(target / source_size)`` times; rows that repeat an id are drawn as
    one document of the largest size.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"))
    spark = docs.sparkSession
    folder = new_run_folder(spark, "mixing")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals.write.parquet(f"{folder}/totals")
    source_targets(spark.read.parquet(f"{folder}/totals"), weights, most).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets").withColumn("share", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    targets = targets.withColumn("whole", F.floor(F.col("share") + EPSILON)).select(F.col("source").alias("__source"), F.struct("source_size", "target", "share", "whole").alias("__mix"))
    one_each = rows.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.struct("size", "source")).alias("r")).select("doc_id", "r.*")
    fractions = one_each.join(targets, F.col("source").eqNullSafe(F.col("__source"))).select("source", "doc_id", "size", F.greatest(F.col("__mix.share") - F.col("__mix.whole"), F.lit(0.0)).alias("chance"))
    taken = balanced_sample(fractions, folder).where("taken").select(F.col("doc_id").alias("__id"))
    return (
        docs.drop("source_size", "target", "copies")
        .join(targets, F.col(source).eqNullSafe(F.col("__source")))
        .join(taken, F.col(doc_id) == F.col("__id"), "left")
        .withColumns({"source_size": F.col("__mix.source_size"), "target": F.col("__mix.target")})
        .withColumn("copies", (F.col("__mix.whole") + F.col("__id").isNotNull().cast("int")).cast("int"))
        .drop("__source", "__id", "__mix")
    )
