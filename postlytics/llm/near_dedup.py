"""Finding near-duplicate texts by ProbMinHash, banding and verification.

A text's word shingles, weighted by how often they occur, throw arrivals of a
Poisson process at the registers of a signature; the first to arrive at a
register holds it. A text stops as soon as no later arrival can be a first.
Two texts agree in a register with the probability Jaccard similarity of their
shingles. Texts that agree in a whole band of registers are candidates. Within
a band's task their signatures tell which of them may be similar enough; only
pairs that would join two groups go on, and their similarity is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from postlytics.llm.components import components
from postlytics.llm.seen import opened, seen_twice
from postlytics.llm.text import Words, binary_rows, mix, slices, windows
from postlytics.session import new_run_folder

BANDS, BAND_ROWS = 25, 5
REGISTERS = 160
"""The bands use the first ones; all serve to estimate similarities."""
SALTS = 16
BLOCK_ROWS = 2048
"""Texts of a band whose signatures meet in one task; a larger band is cut into blocks, and all pairs of blocks meet."""
STRIP = 128
MARGIN = 1.5
"""How many standard deviations an estimate may lie below the threshold."""
PARTNERS, MORE = 2, 64
"""How many likely partners each text gets at first, and how many times as many when these haven't joined it to all."""
FILTER_BITS = 1 << 26


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each distinct shingle; a text under ``size`` words has one of all its words."""
    hashes = words.hashes()
    at, runs = windows(hashes, words.doc, size)
    doc = words.doc[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    own = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        there = words.counts[short] > k
        own[there] = mix(own[there] * np.uint64(31) + hashes[words.first[short[there]] + k])
    doc, runs = np.r_[doc, short], np.r_[runs, own]
    order = np.lexsort((runs, doc))
    doc, runs = doc[order], runs[order]
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (runs[1:] != runs[:-1])]) if len(doc) else np.zeros(0, np.int64)
    return doc[first], runs[first], np.diff(np.r_[first, len(doc)])


def signatures(doc: np.ndarray, items: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """One row of registers for each text, each with the item whose arrival came first."""
    soonest = np.full(texts * REGISTERS, np.inf)
    holder = np.zeros(texts * REGISTERS, np.uint64)
    time, turn = np.zeros(len(items)), 0
    while len(items):
        turn += 1
        draw = mix(items + np.uint64(turn * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF))
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) / 2.0**53) / weights
        place = doc * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(soonest, place, time)
        won = time == soonest[place]
        holder[place[won]] = items[won]
        going = time < soonest.reshape(texts, REGISTERS).max(1)[doc]
        doc, items, weights, time = doc[going], items[going], weights[going], time[going]
    return holder.reshape(texts, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(registers), 1))
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(31) + registers[:, k : BANDS * BAND_ROWS : BAND_ROWS])
    return keys.view(np.int64)


def likely_partners(asking: tuple[np.ndarray, ...], asked: tuple[np.ndarray, ...], band: int, needed: int, most: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """For each text that asks, its ``most`` likeliest partners in other classes, and whether there are more.

    Both sides have a class, a byte of each register and the keys of all bands. Partners agree in ``needed``
    registers or more, and share no band that comes before ``band``, so that each pair is found once.
    """
    (own_class, own, own_bands), (classes, others, bands) = asking, asked
    across = np.ascontiguousarray(others.T)
    for begin in range(0, len(own), STRIP):
        strip = own[begin : begin + STRIP]
        agree = np.zeros((len(strip), len(others)), np.uint8)
        for k, register in enumerate(across):
            agree += strip[:, k, None] == register
        agree[own_class[begin : begin + STRIP, None] == classes] = 0
        for row in np.flatnonzero(agree.max(1, initial=0) >= needed):
            near = np.flatnonzero(agree[row] >= needed)
            shared = own_bands[begin + row] == bands[near]
            near = near[own_bands[begin + row][shared.argmax(1)] == band]
            if len(near):
                yield begin + int(row), near[np.argsort(-agree[row][near].astype(np.int16), kind="stable")[:most]], len(near) > most


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two sets of ordered items with weights."""
    items = np.union1d(a[0], b[0])
    x, y = np.zeros(len(items)), np.zeros(len(items))
    x[np.searchsorted(items, a[0])] = a[1]
    y[np.searchsorted(items, b[0])] = b[1]
    with np.errstate(divide="ignore"):
        ratio = y / x
    order = np.argsort(ratio, kind="stable")
    ratio, x, y = ratio[order], x[order], y[order]
    upto = np.searchsorted(ratio, ratio, side="right")
    below, above = np.r_[0, np.cumsum(x)][upto], y.sum() - np.r_[0, np.cumsum(y)][upto]
    both = (x > 0) & (y > 0)
    return float((1 / (below[both] / x[both] + above[both] / y[both])).sum())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``group_id``, the least id of its group, for every row.

    Texts are linked if the shingles of ``size`` lower-case words have a
    similarity of ``threshold`` or more; a group is what links connect.

    Texts without a word, null ones included, are groups of their own. Rows that
    repeat an id share its group; rows with a null id have a null group. Texts
    under ``size`` words are linked only if they have equal words.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-dedup")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("id is not null")
    # Rows that repeat an id are compared by any of their texts.

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"), lower=True)
                full = np.flatnonzero(words.counts)
                whole = np.zeros(words.texts, np.uint64)
                if len(full):
                    turns = np.arange(len(words.doc)) - words.first[words.doc] + 1
                    whole[full] = np.add.reduceat(mix(words.hashes() + mix(turns)), words.first[full])
                registers = signatures(*shingles(words, size), words.texts)[full]
                keys, sketch = band_keys(registers), mix(registers).astype(np.uint8)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))
                yield pa.record_batch([part.column("id").take(pa.array(full)), pa.array(whole[full].view(np.int64)), bands, binary_rows(sketch.ravel(), np.arange(len(full) + 1) * REGISTERS)], names=["id", "words", "bands", "sketch"])

    texts.mapInArrow(sign, "id long, words long, bands array<long>, sketch binary").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    # Equal texts have equal bands, so only the first of each kind goes on.
    signed.groupBy("words").agg(F.min("id").alias("first")).write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    firsts = signed.join(kinds.select(F.col("first").alias("id"), F.col("words").alias("own")), "id").where("words = own").dropDuplicates(["id"])
    buckets = firsts.select("id", F.explode("bands").alias("band"))

    def by_band(members: DataFrame, bands: DataFrame) -> DataFrame:
        """Joins on the band. The rows of ``bands`` are repeated, so that a large band's members lie in several tasks."""
        salted = bands.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        return members.withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS))).join(salted, ["band", "salt"]).drop("salt")

    by_band(buckets, buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    # An original shares larger bands than its edited copies do, so the texts that share most are compared with the others first.
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    known = shared.join(company, "id").join(firsts.select("id", "sketch", "bands"), "id")
    known.select("band", "id", F.struct("company", "id").alias("place"), "sketch", "bands").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs ``a``, ``b`` that are similar enough."""
        pairs.write.parquet(f"{folder}/{name}-pairs")
        pairs = spark.read.parquet(f"{folder}/{name}-pairs")
        # A filter of the ids keeps texts that no pair needs from being moved; a few others that pass it find no pair.
        needed = pairs.select(F.explode(F.array("a", "b")).alias("id"))
        ids = seen_twice(needed, lambda batch: [np.asarray(batch.column("id")).view(np.uint64)], FILTER_BITS)

        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = opened(ids)
            for batch in batches:
                yield batch.filter(pa.array(seen.seen(np.asarray(batch.column("id")).view(np.uint64))))

        own = texts.mapInArrow(chosen, "id long, text string")
        of = lambda side: own.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"))

        @F.arrow_udf(DoubleType())
        def alike(a: pa.Array, b: pa.Array) -> pa.Array:
            out = []
            for part in slices(pa.record_batch([a, b], names=["text", "other"])):
                sides = []
                for side in ("text", "other"):
                    doc, items, counts = shingles(Words(part.column(side), lower=True), size)
                    ends = np.searchsorted(doc, np.arange(len(part) + 1))
                    sides.append([(items[i:j], counts[i:j]) for i, j in zip(ends, ends[1:], strict=False)])
                out += [similarity(x, y) for x, y in zip(*sides, strict=True)]
            return pa.array(out, pa.float64())

        pairs.join(of("a"), "a").join(of("b"), "b").where(alike("text_a", "text_b") >= threshold).select("a", "b").distinct().write.parquet(f"{folder}/{name}-links")
        return spark.read.parquet(f"{folder}/{name}-links")

    def pairs_of(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}-pairs").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))

    # First each text is compared with one hub, the foremost text of its bands. That joins the large groups.
    foremost = buckets.groupBy("band").agg(F.max("place").alias("hub"))
    pairs = by_band(buckets, foremost).groupBy("id").agg(F.max("hub").alias("hub")).select(F.col("id").alias("a"), F.col("hub.id").alias("b")).where("a <> b")
    classes = components(verified(pairs, "0"), f"{folder}/0")
    needed = int(REGISTERS * threshold - MARGIN * (REGISTERS * threshold * (1 - threshold)) ** 0.5)

    def meet(cell: pa.Table) -> pa.Table:
        """The likeliest partners of the texts that ask, among those of their band that are asked."""
        cell = cell.combine_chunks()
        asks, ids, band = np.asarray(cell["asks"].combine_chunks()), np.asarray(cell["id"]), cell["band"][0].as_py()
        sketch = np.frombuffer(b"".join(cell["sketch"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
        sides = [(np.asarray(cell["class"])[side], sketch[side], np.asarray(cell["bands"].combine_chunks().flatten()).reshape(-1, BANDS)[side]) for side in (asks, ~asks)]
        found = [(ids[asks][k], ids[~asks][near], more) for k, near, more in likely_partners(*sides, band, needed, partners)]
        count = [len(near) for _, near, _ in found]
        own, more = (np.repeat(np.array([x[side] for x in found], kind), count) for side, kind in ((0, np.int64), (2, bool)))
        other = np.concatenate([np.zeros(0, np.int64), *[near for _, near, _ in found]])
        return pa.table({"band": pa.array(np.full(len(own), band)), "a": pa.array(own), "b": pa.array(other), "more": pa.array(more)})

    # Then, in each band that holds several classes, the texts outside its largest class look for partners among all. Those
    # that have more likely partners than they were given look again, unless they have joined them by then.
    grouped = lambda: buckets.join(classes, "id", "left").select("band", "id", "sketch", "bands", F.coalesce("class", "id").alias("class"))
    blocks = lambda rows: F.ceil(rows / BLOCK_ROWS).cast("int")
    place = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    largest = grouped().groupBy("band", "class").agg(F.count("*").alias("n")).groupBy("band").agg(F.max(F.struct("n", "class")).alias("most"), F.sum("n").alias("n")).where("most.n < n")
    by_band(buckets.join(classes, "id", "left").select("band", "id", F.coalesce("class", "id").alias("class")), largest).where("class <> most.class").select("band", "id").write.parquet(f"{folder}/0-asking")
    asking = spark.read.parquet(f"{folder}/0-asking")
    sizes = buckets.groupBy("band").agg(blocks(F.count("*")).alias("across"))
    compared, partners, turn = pairs_of("0"), PARTNERS, 0
    while not asking.isEmpty():
        turn += 1
        waiting = by_band(grouped(), sizes.join(asking.groupBy("band").agg(blocks(F.count("*")).alias("down")), "band"))
        columns = ("band", "id", "class", "sketch", "bands")
        own = waiting.join(asking, ["band", "id"], "left_semi").select(*columns, F.lit(True).alias("asks"), place("down").alias("i"), every("across").alias("j"))
        others = waiting.select(*columns, F.lit(False).alias("asks"), every("down").alias("i"), place("across").alias("j"))
        own.unionByName(others).groupBy("band", "i", "j").applyInArrow(meet, "band long, a long, b long, more boolean").write.parquet(f"{folder}/{turn}-met")
        met = spark.read.parquet(f"{folder}/{turn}-met")
        pairs = met.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().join(compared, ["high", "low"], "left_anti")
        links = classes.select(F.col("id").alias("a"), F.col("class").alias("b")).unionByName(verified(pairs.select(F.col("high").alias("a"), F.col("low").alias("b")), str(turn)))
        asking = met.where("more").select("band", F.col("a").alias("id")).distinct()
        classes = components(links, f"{folder}/{turn}")
        compared = compared.unionByName(pairs_of(str(turn)))
        partners *= MORE
    members = (
        signed.select("id", "words")
        .join(kinds, "words")
        .join(classes.withColumnRenamed("id", "first"), "first", "left")
        .groupBy(F.col("id").alias("__id"))
        .agg(F.min(F.coalesce("class", "first")).alias("__group"))
    )
    return docs.select(F.col(doc_id).cast("long").alias("doc_id")).join(members, F.col("doc_id") == F.col("__id"), "left").select("doc_id", F.coalesce("__group", "doc_id").alias("group_id"))


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the least of its near-duplicate group, and those with a null id."""
    dropped = near_duplicates(docs.select(doc_id, text), doc_id, text).where("doc_id <> group_id").select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(dropped, docs[doc_id] == F.col("__id"), "left_anti")
