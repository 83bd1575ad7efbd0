"""Scoring texts with a hierarchical Pitman-Yor language model over words.

Its restaurants follow the Chinese restaurant process. Each two words in a row
are a context with a restaurant of its own, whose customers are the words that
followed them in the training texts. The tables opened there are the customers
of the restaurant for the second of the two words, so contexts with the same
ending share what they have learned. The parent of those is the whole corpus,
where every training token has a seat. Gibbs sampling seats the customers, and
a word's probability is averaged over the seatings.

All runs of three words are dealt to tasks by the middle word, so a task holds
whole restaurants with their parents. It both learns there and scores the runs
of all texts; only sums for each text leave it.

The contexts that end in a very frequent word are more than one task can hold.
They are dealt to several, which add up their tables after every sweep, so all
see the same parent. Each draw depends on its words and sweep alone. The scores
are therefore the same however the restaurants are dealt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.text import Words, mix, slices
from postlytics.session import new_run_folder

FREQUENT = 2_000_000
"""Words that make up one in so many training tokens or more are sent to every task: never more words than this."""
DISCOUNTS = (0.7, 0.8, 0.9)
"""What each table takes from its dish's customers, in the corpus and after one and two words."""
STRENGTH = 1.0
SWEEPS, BURN_IN = 8, 3
SEED = 0
END_WORD = 1
NOBODY, BEGIN, END, RARE = 0x7FFFFFFD, 0x7FFFFFFE, 0x7FFFFFFF, 0x80000000
GROUP_WORDS = 1_000_000
SEND_TOKENS = 2_000_000
LEARN_TOKENS = 500_000
PARTS, PART_TOKENS = 32, 2_500_000
RUNS = "part int, texts binary, lengths binary, u binary, v binary, w binary"


class Vocabulary:
    """The frequent words, numbered from the most frequent on, and every word's probability in the corpus.

    All rarer words, and those not seen in training, have the same probability there.
    ``tokens`` and ``kinds`` count the ends of ``texts`` as a word too.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, tokens: int, kinds: int, texts: int):
        by_key = np.argsort(keys)
        self.keys, self.number, self.counts = keys[by_key], by_key.astype(np.uint32), counts
        self.texts = texts
        seats, new = STRENGTH + tokens, (STRENGTH + DISCOUNTS[0] * kinds) / (kinds + 1)
        self.chance = (counts - DISCOUNTS[0] + new) / seats
        others = kinds - len(keys) - bool(texts)
        self.rare = ((tokens - texts - counts.sum() - DISCOUNTS[0] * others) / (others + 1) + new) / seats
        self.end = (texts - DISCOUNTS[0] + new) / seats if texts else self.rare

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number, and whether it is frequent."""
        if not len(self.keys):
            return np.zeros(len(keys), np.uint32), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.number[at], self.keys[at] == keys

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """32 bits for each word: its number if it is frequent, else a fingerprint."""
        number, frequent = self.find(hashes.view(np.int64))
        return np.where(frequent, number, (hashes >> np.uint64(33)).astype(np.uint32) | np.uint32(RARE))

    def uses(self, codes: np.ndarray) -> np.ndarray:
        """How often frequent words, and texts' beginnings, occur in training; 0 for others."""
        out = np.where(codes == BEGIN, self.texts, 0)
        frequent = codes < len(self.counts)
        out[frequent] = self.counts[codes[frequent]]
        return out

    def chances(self, codes: np.ndarray) -> np.ndarray:
        out = np.where(codes == END, self.end, self.rare)
        frequent = codes < len(self.counts)
        out[frequent] = self.chance[codes[frequent]]
        return out


def draw(customers: np.ndarray, chance: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Binomial numbers that depend on ``key``, not on what else is drawn; large ones by the normal approximation."""
    level = (mix(key) >> np.uint64(11)) * 2.0**-53
    less = np.minimum(chance, 1 - chance)
    mean = customers * less
    turn = (mix(key ^ np.uint64(RARE)) >> np.uint64(11)) * 2.0**-53
    normal = np.sqrt(-2 * np.log1p(-level)) * np.cos(2 * np.pi * turn)
    out = np.clip(np.rint(mean + normal * np.sqrt(mean * (1 - less))), 0, customers)
    at = np.flatnonzero(mean < 30)
    out[at] = 0
    n, odds, left = customers[at], (less / (1 - less))[at], level[at]
    mass, k = (1 - less[at]) ** n, 0
    while len(on := np.flatnonzero((left >= mass) & (n > k))):
        at, n, odds, left, mass = at[on], n[on], odds[on], left[on] - mass[on], mass[on]
        mass = mass * odds * (n - k) / (k + 1)
        k += 1
        out[at] = k
        if k > 200:
            break
    return np.where(chance > 0.5, customers - out, out)


def seat(customers: np.ndarray, opened: np.ndarray, above: np.ndarray, discount: float, key: np.ndarray) -> np.ndarray:
    """New numbers of tables for each dish, given its customers, all tables of its restaurant so far and its probability in the parent.

    A dish's customers come in blocks that double in size; within a block the chance to open a table is held.
    """
    opening = (STRENGTH + discount * opened) * above
    out, seated = np.minimum(customers, 1).astype(float), 1
    while len(waiting := np.flatnonzero(customers > seated)):
        block = np.minimum(customers[waiting] - seated, seated).astype(np.int64)
        weight = opening[waiting]
        out[waiting] += draw(block, weight / (weight + seated + block / 2 - discount * out[waiting]), key[waiting] + np.uint64(seated))
        seated *= 2
    return out


def draw_keys(seed: int, turn: int, pairs: np.ndarray, u: np.ndarray | int = NOBODY) -> np.ndarray:
    """What the draws of a sweep depend on, for each pair of words and the word before them."""
    return mix(mix(pairs + np.uint64(seed)) + (np.uint64(turn) << np.uint64(32) | np.asarray(u, np.uint64)))


def predictive(customers: np.ndarray, room: np.ndarray, tables: np.ndarray, above: np.ndarray, discount: float) -> np.ndarray:
    """Each dish's probability in its restaurant; an empty restaurant leaves all to its parent."""
    seats = STRENGTH + np.bincount(room, customers)
    left = (STRENGTH + discount * np.bincount(room, tables)) / seats
    return (customers - discount * tables) / seats[room] + left[room] * above


def run_chances(
    u: np.ndarray, v: np.ndarray, w: np.ndarray, training: np.ndarray, corpus: np.ndarray, rng: np.random.Generator, parents: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
) -> np.ndarray:
    """The probability of each ``w`` after ``u`` and ``v``, learned from as many uses of each run as ``training`` says.

    ``corpus`` is the probability of each ``w`` without a context. The first number of ``rng`` seeds all draws.
    ``parents`` gives the probabilities after ``v`` before each sweep and after the last, if they are known already.
    """
    wide, seed = np.uint64(32), rng.integers(1 << 62)
    pairs, first, pair = np.unique(v.astype(np.uint64) << wide | w, return_index=True, return_inverse=True)
    above = corpus[first]
    second = np.unique(pairs >> wide, return_inverse=True)[1]
    triples, first, triple = np.unique(pair.astype(np.uint64) << wide | u, return_index=True, return_inverse=True)
    parent = (triples >> wide).astype(np.int64)
    both = np.unique(v[first].astype(np.uint64) << wide | u[first], return_inverse=True)[1]
    customers = np.bincount(triple, training, len(triples)).astype(np.int64)
    tables = np.minimum(customers, 1).astype(float)
    shared = np.bincount(parent, tables, len(pairs))
    shared_tables = np.minimum(shared, 1)
    known = parents(pairs, above) if parents else None
    after_one = known[0] if parents else predictive(shared, second, shared_tables, above, DISCOUNTS[1])
    total = np.zeros(len(triples))
    for turn in range(SWEEPS):
        tables = seat(customers, np.bincount(both, tables)[both], after_one[parent], DISCOUNTS[2], draw_keys(seed, turn, pairs[parent], u[first]))
        if parents:
            after_one = known[turn + 1]
        else:
            shared = np.bincount(parent, tables, len(pairs))
            shared_tables = seat(shared, np.bincount(second, shared_tables)[second], above, DISCOUNTS[1], draw_keys(seed, turn, pairs))
            after_one = predictive(shared, second, shared_tables, above, DISCOUNTS[1])
        if turn >= BURN_IN:
            total += predictive(customers, both, tables, after_one[parent], DISCOUNTS[2])
    return (total / (SWEEPS - BURN_IN))[triple]


def restaurant_groups(v: np.ndarray, size: int = LEARN_TOKENS) -> Iterator[np.ndarray]:
    """Positions of the runs, all of a middle word together, in groups of about ``size``.

    Different middle words share nothing but the corpus, so each group can be
    learned by itself. Only a single word's runs make a larger group.
    """
    order = np.argsort(v, kind="stable").astype(np.int32)
    starts = np.r_[np.flatnonzero(np.diff(v[order], prepend=~v[order[:1]])), len(v)]
    begin = 0
    while begin < len(starts) - 1:
        end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + size, side="right")) - 1)
        yield order[starts[begin] : starts[end]]
        begin = end


def count_words(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's fingerprint and count, in a few rows for each task; texts' ends count as a word."""
    gathered: list[pa.Table] = []

    def flush() -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(gathered).group_by("key").aggregate([("n", "sum")]).rename_columns(["key", "n"])
        gathered.clear()
        yield from table.to_batches(100_000)

    for batch in texts:
        for part in slices(batch):
            words = Words(part.column("text"), lower=True)
            kinds, times = np.unique(words.hashes(), return_counts=True)
            gathered.append(pa.table({"key": np.r_[kinds.view(np.int64), END_WORD], "n": np.r_[times, words.texts]}))
            if sum(map(len, gathered)) >= GROUP_WORDS:
                yield from flush()
    if gathered:
        yield from flush()


def _pack(values: np.ndarray) -> bytes:
    """Compressed with all first bytes together, then all second ones and so on, so small numbers take little room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(packed[:4], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[4:], n * width, "zstd", asbytes=True), np.uint8).reshape(width, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def word_runs(part: pa.RecordBatch, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """For every token and text's end of a slice: its text's number, the two words before it, and itself."""
    words = Words(part.column("text"), lower=True)
    length = words.counts + 1
    first = np.cumsum(length) - length
    text = np.repeat(np.arange(words.texts), length)
    w = np.full(len(text), END, np.uint32)
    w[np.arange(len(words.doc)) + words.doc] = vocabulary.codes(words.hashes())
    v = np.r_[np.uint32(BEGIN), w[:-1]][: len(w)]
    v[first] = BEGIN
    u = np.r_[np.uint32(BEGIN), v[:-1]][: len(w)]
    u[first] = BEGIN
    return text, u, v, w


def join_words(v: np.ndarray, w: np.ndarray) -> np.ndarray:
    return v.astype(np.uint64) << np.uint64(32) | w


class Rooms:
    """Which task has which runs.

    The contexts that end in a word with ``size`` uses or more are dealt to several tasks, whole. Only the
    runs of a context with as many uses itself (``busy``, with its ``uses``) are dealt by their texts.
    """

    def __init__(self, vocabulary: Vocabulary, parts: int, size: int, busy: np.ndarray, uses: np.ndarray):
        order = np.argsort(busy)
        self.vocabulary, self.parts, self.size = vocabulary, parts, size
        self.busy, self.shares = busy[order], uses[order] // size + 1

    def crowded(self, v: np.ndarray) -> np.ndarray:
        return self.vocabulary.uses(v) >= self.size

    def pieces(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """How many tasks have a context's runs."""
        if not len(self.busy):
            return np.ones(len(u), np.int64)
        context = join_words(v, u)
        at = np.minimum(np.searchsorted(self.busy, context), len(self.busy) - 1)
        return np.where(self.busy[at] == context, self.shares[at], 1)

    def place(self, u: np.ndarray, v: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """The task for each run; ``piece`` is any number that tells apart the texts of a busy context."""
        room = v.astype(np.uint64) << np.uint64(32)
        at = np.flatnonzero(self.crowded(v))
        rooms = (self.vocabulary.uses(v[at]) // self.size + 1).astype(np.uint64)
        room[at] |= (mix(u[at]) % rooms) << np.uint64(16) | piece[at] % self.pieces(u[at], v[at]).astype(np.uint64)
        return (mix(room) % np.uint64(self.parts)).astype(np.int32)


class Parents:
    """The restaurants for single words whose contexts are dealt to several tasks: all customers and tables before each sweep and after the last."""

    def __init__(self) -> None:
        self.words, self.customers, self.tables = np.zeros(0, np.int64), [], []

    def add(self, totals: pa.Table) -> None:
        totals = totals.sort_by("v")
        self.words = np.asarray(totals["v"])
        self.customers.append(np.asarray(totals["customers"]))
        self.tables.append(np.asarray(totals["tables"]))

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's restaurant, and whether it has any customers."""
        v = (pairs >> np.uint64(32)).astype(np.int64)
        at = np.minimum(np.searchsorted(self.words, v), len(self.words) - 1)
        return at, self.words[at] == v

    def chances(self, pairs: np.ndarray, above: np.ndarray, dishes: pa.Table) -> np.ndarray:
        """Each pair's probability before every sweep and after the last, given the customers and tables of ``dishes``."""
        turns = len(self.customers)
        out = np.tile(above, (turns, 1))
        room, open_ = self.find(pairs)
        keys = np.asarray(dishes["pair"]).view(np.uint64)
        order = np.argsort(keys)
        at = np.minimum(np.searchsorted(keys, pairs, sorter=order), max(len(keys) - 1, 0))
        at = order[at] if len(keys) else at
        served = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
        customers, tables = (np.asarray(dishes[name].combine_chunks().flatten()).reshape(-1, turns) for name in ("customers", "tables"))
        for turn in range(turns):
            seats = STRENGTH + self.customers[turn]
            left = (STRENGTH + DISCOUNTS[1] * self.tables[turn]) / seats
            own = np.zeros(len(pairs))
            own[served] = customers[at[served], turn] - DISCOUNTS[1] * tables[at[served], turn]
            out[turn, open_] = (own / seats[room] + left[room] * above)[open_]
        return out


def learn_parents(texts: DataFrame, vocabulary: Vocabulary, parts: int, size: int, folder: str) -> tuple[Rooms, Parents, DataFrame]:
    """Learns the restaurants for words with ``size`` uses or more, whose contexts are dealt to several tasks.

    In every sweep each task seats the customers of its contexts, and the tables are added up over all
    tasks. Tasks repeat the earlier sweeps instead of keeping their seatings; runs that occur once have one table
    in all of them. The last result has what each task (``part``) needs to seat its customers in the same way: the
    parents' dishes, and the training uses of runs in busy contexts.
    """
    spark = texts.sparkSession
    seed = np.random.default_rng(SEED).integers(1 << 62)
    word = F.shiftright("pair", 32).alias("v")

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[pa.Table] = []

        def flush() -> Iterator[pa.RecordBatch]:
            table = pa.concat_tables(gathered).group_by(["pair", "u"]).aggregate([("n", "sum")]).rename_columns(["pair", "u", "n"])
            gathered.clear()
            yield from table.to_batches(100_000)

        for batch in batches:
            for part in slices(batch):
                text, u, v, w = word_runs(part, vocabulary_of.value)
                at = np.flatnonzero(vocabulary_of.value.uses(v) >= size)
                training = np.asarray(part.column("training").cast(pa.int64()))[text[at]]
                gathered.append(pa.table({"pair": join_words(v[at], w[at]).view(np.int64), "u": u[at].astype(np.int64), "n": training}))
                if sum(map(len, gathered)) >= GROUP_WORDS:
                    yield from flush()
        if gathered:
            yield from flush()

    vocabulary_of = spark.sparkContext.broadcast(vocabulary)
    texts.select("text", "training").mapInArrow(list_runs, "pair long, u long, n long").groupBy("pair", "u").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    busy = runs.groupBy(word, "u").agg(F.sum("n").alias("n")).where(F.col("n") >= size).toArrow()
    rooms = Rooms(vocabulary, parts, size, join_words(np.asarray(busy["v"]), np.asarray(busy["u"]).astype(np.uint64)), np.asarray(busy["n"]))
    rooms_of = spark.sparkContext.broadcast(rooms)

    def place_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            u, v = np.asarray(batch["u"]).astype(np.uint32), (np.asarray(batch["pair"]) >> 32).astype(np.uint32)
            pieces = rooms_of.value.pieces(u, v)
            at = np.repeat(np.arange(len(u)), pieces)
            piece = np.arange(len(at)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            part = rooms_of.value.place(u[at], v[at], piece.astype(np.uint64))
            yield pa.record_batch([pa.array(part), pa.array(piece), pa.array(pieces[at] > 1), *(batch[name].take(pa.array(at)) for name in ("pair", "u", "n"))], names=["part", "piece", "busy", "pair", "u", "n"])

    placed = runs.mapInArrow(place_runs, "part int, piece long, busy boolean, pair long, u long, n long")
    own = F.col("piece") == 0
    one, many = F.count_if(own & (F.col("n") == 1)), F.col("n") > 1
    dishes = placed.groupBy("pair").agg(F.collect_set(F.when(own & many, F.col("part"))).alias("learners"), one.alias("single"), F.count_if(own & (F.col("n") > 0)).alias("all")).where("all > 0")
    dishes.select("pair", "learners", "single", F.array("all").alias("customers"), F.array(F.lit(1).cast("long")).alias("tables")).write.parquet(f"{folder}/sweep-0")
    contexts = placed.where(own).groupBy("part", word, "u").agg(one.alias("single"), F.collect_list(F.when(many, F.col("pair"))).alias("pairs"), F.collect_list(F.when(many, F.col("n"))).alias("uses"))
    contexts.where(F.size("pairs") > 0).drop("v").write.parquet(f"{folder}/contexts")
    contexts = spark.read.parquet(f"{folder}/contexts")
    parents = Parents()

    def seat_contexts(contexts: pa.Table, dishes: pa.Table) -> pa.Table:
        lists = contexts["pairs"].combine_chunks()
        of = np.repeat(np.arange(len(contexts)), np.asarray(lists.value_lengths()).astype(np.int64))
        pairs, customers = np.asarray(lists.flatten()).view(np.uint64), np.asarray(contexts["uses"].combine_chunks().flatten())
        u, single = np.asarray(contexts["u"])[of], np.asarray(contexts["single"])
        kinds, kind = np.unique(pairs, return_inverse=True)
        known = parents.chances(kinds, vocabulary_of.value.chances(kinds.astype(np.uint32)), dishes)
        tables = np.ones(len(pairs))
        for turn, after_one in enumerate(known):
            opened = np.bincount(of, tables, len(contexts)) + single
            tables = seat(customers, opened[of], after_one[kind], DISCOUNTS[2], draw_keys(seed, turn, pairs, u))
        return pa.table({"pair": kinds.view(np.int64), "n": np.bincount(kind, tables, len(kinds)).astype(np.int64)})

    def seat_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, customers = np.asarray(batch["pair"]).view(np.uint64), np.asarray(batch["now"])
            above = vocabulary_of.value.chances(pairs.astype(np.uint32))
            tables = seat(customers, parents.tables[-1][parents.find(pairs)[0]], above, DISCOUNTS[1], draw_keys(seed, len(parents.tables) - 1, pairs))
            yield pa.record_batch([*batch.columns, pa.array(tables.astype(np.int64))], names=[*batch.schema.names, "opened"])

    for sweep in range(SWEEPS + 1):
        dishes = spark.read.parquet(f"{folder}/sweep-{sweep}")
        parents.add(dishes.groupBy(word).agg(F.sum(F.element_at("customers", -1)).alias("customers"), F.sum(F.element_at("tables", -1)).alias("tables")).toArrow())
        if sweep < SWEEPS:
            sent = dishes.select(F.explode("learners").alias("part"), "pair", "customers", "tables")
            seated = contexts.groupBy("part").cogroup(sent.groupBy("part")).applyInArrow(seat_contexts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
            now = dishes.join(seated, "pair", "left").withColumn("now", F.col("single") + F.coalesce("n", F.lit(0))).drop("n")
            after = now.mapInArrow(seat_parents, "pair long, learners array<int>, single long, customers array<long>, tables array<long>, now long, opened long")
            after.select("pair", "learners", "single", F.concat("customers", F.array("now")).alias("customers"), F.concat("tables", F.array("opened")).alias("tables")).write.parquet(f"{folder}/sweep-{sweep + 1}")
    known = placed.select("part", "pair").distinct().join(dishes.select("pair", "customers", "tables"), "pair")
    return rooms, parents, known.unionByName(placed.where("busy and n > 0").select("part", "pair", "u", "n"), allowMissingColumns=True)


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", room_tokens: int = 2_000_000) -> DataFrame:
    """Scores every text by the model learned from those that ``training`` is true for.

    A text's tokens are its words, ASCII letters in lower case, and one end.
    Returns for each row ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``: the text's log10
    probability by word frequency with add-one smoothing, and by the model. Both
    treat all unknown words as one. The perplexity of a token is
    ``10 ** (-score / n_tokens)``.

    Null and empty texts have the end token only. Without a training text, both
    scores treat all words alike. Rows that repeat an id stay apart; a null id
    is kept. Equal texts have equal scores.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "language-model")
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), F.xxhash64(whole).bitwiseAND(F.lit(-2)).alias("key"), F.coalesce(training, F.lit(False)).alias("training"))
    counted = texts.where("training").select("text").mapInArrow(count_words, "key long, n long")
    counted.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("kinds"), F.coalesce(F.sum(F.when(F.col("key") == END_WORD, F.col("n"))), F.lit(0)).alias("texts")).head()
    frequent = words.where((F.col("n") * FREQUENT >= total["tokens"]) & (F.col("key") != END_WORD)).toArrow().sort_by([("n", "descending"), ("key", "ascending")])
    vocabulary = Vocabulary(np.asarray(frequent["key"]), np.asarray(frequent["n"]), total["tokens"], total["kinds"], total["texts"])
    shared = spark.sparkContext.broadcast(vocabulary)
    parts = max(PARTS, -(-total["tokens"] // PART_TOKENS))
    crowded = max(total["texts"], vocabulary.counts.max(initial=0)) >= room_tokens
    if crowded:
        rooms, parents, learned = learn_parents(texts, vocabulary, parts, room_tokens, folder)
    else:
        rooms = Rooms(vocabulary, parts, room_tokens, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    rooms_of = spark.sparkContext.broadcast(rooms)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, keys = [], []

        def flush() -> pa.RecordBatch:
            part, text, u, v, w = map(np.concatenate, zip(*runs, strict=True))
            key = np.concatenate(keys)
            runs.clear(), keys.clear()
            order = np.argsort(part, kind="stable")
            rows = []
            for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                own, lengths = np.unique(text[at], return_counts=True)
                rows.append((int(part[at[0]]), key[own].tobytes(), *map(_pack, (lengths.astype(np.uint32), u[at], v[at], w[at]))))
            return pa.record_batch([pa.array(x, pa.binary() if k else pa.int32()) for k, x in enumerate(zip(*rows, strict=True))], names=["part", "texts", "lengths", "u", "v", "w"])

        for batch in batches:
            for part in slices(batch):
                text, u, v, w = word_runs(part, shared.value)
                place = rooms_of.value.place(u, v, mix(np.asarray(part.column("key")).view(np.uint64))[text])
                runs.append((place, text + sum(map(len, keys)), u, v, w))
                keys.append(np.asarray(part.column("key")) | np.asarray(part.column("training").cast(pa.int64())))
                if sum(len(x[0]) for x in runs) >= SEND_TOKENS:
                    yield flush()
        if runs:
            yield flush()

    def learn(rows: pa.Table, learned: pa.Table | None) -> pa.Table:
        if not len(rows):
            return pa.table({"key": np.zeros(0, np.int64), "n": np.zeros(0, np.int64), "score": np.zeros(0)})
        texts = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in rows["texts"]])
        lengths, u, v, w = (np.concatenate([_unpack(x.as_py(), np.uint32) for x in rows[name]]) for name in ("lengths", "u", "v", "w"))
        keys, text = np.unique(texts & -2, return_inverse=True)
        of, uses = np.repeat(text.astype(np.int32), lengths), np.repeat((texts & 1).astype(np.int32), lengths)
        score = np.zeros(len(keys) + 1)

        def add(at: np.ndarray, known: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> None:
            for group in restaurant_groups(v[at]):
                own = at[group]
                chance = run_chances(u[own], v[own], w[own], uses[own], shared.value.chances(w[own]), np.random.default_rng(SEED), known)
                score[:] += np.bincount(of[own], np.log10(chance), len(score))

        if learned is None:
            add(np.arange(len(v), dtype=np.int32))
        else:
            # The runs of a busy context are counted over all tasks; such counts belong to no text.
            counted = learned.filter(pc.is_valid(learned["n"]))
            pairs = np.asarray(counted["pair"])
            uses[rooms_of.value.pieces(u, v) > 1] = 0
            u, v, w = np.r_[u, np.asarray(counted["u"]).astype(np.uint32)], np.r_[v, (pairs >> 32).astype(np.uint32)], np.r_[w, pairs.astype(np.uint32)]
            of, uses = np.r_[of, np.full(len(pairs), len(keys), np.int32)], np.r_[uses, np.asarray(counted["n"])]
            dishes = learned.filter(pc.is_null(learned["n"]))
            dealt = rooms_of.value.crowded(v)
            add(np.flatnonzero(~dealt))
            add(np.flatnonzero(dealt), lambda pairs, above: parents.chances(pairs, above, dishes))
        return pa.table({"key": keys, "n": np.bincount(text, lengths).astype(np.int64), "score": score[:-1]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"), lower=True)
                hashes = words.hashes().view(np.int64)
                number, known = shared.value.find(hashes)
                base = np.log10(1.0 + shared.value.counts[number[known]])
                ends = np.r_[0, np.cumsum(np.bincount(words.doc[~known], minlength=words.texts))]
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        part.column("key"),
                        pa.array(words.counts.astype(np.int64) + 1),
                        pa.array(np.bincount(words.doc[known], minlength=words.texts) + int(shared.value.texts > 0)),
                        pa.array(np.bincount(words.doc[known], base, words.texts) + np.log10(1.0 + shared.value.texts)),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[~known])),
                    ],
                    names=["doc_id", "key", "n_tokens", "known", "base", "rare"],
                )

    dealt = texts.select("text", "key", "training").mapInArrow(deal, RUNS).groupBy("part")
    scores = "key long, n long, score double"
    modelled = dealt.cogroup(learned.groupBy("part")).applyInArrow(learn, scores) if crowded else dealt.applyInArrow(lambda rows: learn(rows, None), scores)
    # Equal texts are summed together, so their score is the mean.
    modelled = modelled.groupBy(F.col("key").alias("of")).agg(F.sum("n").alias("all_tokens"), F.sum("score").alias("all_scores"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    counts = texts.select("doc_id", "text", "key").mapInArrow(count, f"doc_id {kind}, key long, n_tokens long, known long, base double, rare array<long>")
    counts.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    # Words beyond the frequent ones get their counts by a join; new ones have none.
    rest = (
        counts.select("row", F.explode("rare").alias("key"))
        .join(words, "key")
        .groupBy(F.col("row").alias("r"))
        .agg(F.count("n").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("base_rest"))
    )
    size = float(np.log10(total["tokens"] + total["kinds"] + 1))
    return (
        counts.drop("rare")
        .join(rest, F.col("row") == F.col("r"), "left")
        .join(modelled, F.col("key") == F.col("of"))
        .select(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
            F.lit(total["tokens"]).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("base_rest", F.lit(0.0)) - F.col("n_tokens") * size).alias("base_score"),
            (F.col("all_scores") * F.col("n_tokens") / F.col("all_tokens")).alias("score"),
        )
    )
