"""Named queries ``(spark, tables_dir) -> DataFrame`` over ``documents`` and ``embeddings``."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postlytics.llm.byte_bpe import decode_tokens, encode_documents, joined, read_ranks
from postlytics.llm.hard_negatives import hard_negatives
from postlytics.llm.language_model import score_texts
from postlytics.llm.line_dedup import drop_repeated_lines
from postlytics.llm.mixing import mix_sources
from postlytics.llm.near_dedup import near_duplicates
from postlytics.llm.neighbours import nearest_neighbours
from postlytics.llm.piece_bpe import decode_pieces, encode_pieces, pieces_of, read_model
from postlytics.llm.quality import apply_quality_rules, text_measures
from postlytics.llm.sharding import assign_shards
from postlytics.llm.substring_dedup import remove_repeated_passages
from postlytics.llm.toxicity import score_toxicity
from postlytics.llm.vector_codes import compress_vectors

DIGESTS = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")


def digest(text: str) -> F.Column:
    return F.sha2(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"), 256)


def lines_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses to line deduplication, and a digest of the rest."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", digest("text").alias("kept_sha256"))


def passages_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words it has and loses to earlier documents' passages, and a digest of the rest."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", digest("text").alias("kept_sha256"))


def remainder(doc_id: str, divisor: int) -> F.Column:
    """A fold of the documents: the CRC-32 of the id's digits, modulo ``divisor``."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % divisor


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, a toxicity score learned from four of five folds of the labels, and the verdict at 0.5."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(remainder("doc_id", 5) != 0).select("doc_id", "toxic")
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, counts of words, symbols and repetition, and whether it passes all quality rules."""
    docs = apply_quality_rules(documents(spark, tables_dir).select("doc_id", "text"))
    measured = docs.select("doc_id", text_measures("text").alias("m"), "kept").select("doc_id", "m.*", "kept")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept")


WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its source's target in words, and the words that the mix takes from it."""
    docs = documents(spark, tables_dir).select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))
    mixed = mix_sources(docs, "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its size and its place in one of 16 shards of nearly equal bytes; equal texts stay together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("version")
    )
    placed = assign_shards(docs, "version", "size", "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def default_ranks() -> bytes:
    """The rank file of the multilingual byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def digested(encoded: DataFrame, decode: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Per document, its number of tokens, and digests of their ids and of the text that ``decode`` makes of them."""

    @F.arrow_udf(DIGESTS)
    def digests(tokens: pa.Array) -> pa.Array:
        counts = pc.fill_null(pc.list_value_length(tokens), 0).cast(pa.int64())
        decimals = pa.array([b"%d," % k for k in range(1 + (pc.max(tokens.flatten()).as_py() or 0))], pa.binary())
        ids = pa.array([hashlib.sha256(x[:-1]).hexdigest() for x in joined(tokens, decimals)], pa.string())
        texts = pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decode(tokens).to_pylist()], pa.string())
        return pa.StructArray.from_arrays([counts, ids, texts], names=DIGESTS.fieldNames())

    return encoded.select("doc_id", digests("tokens").alias("d")).select("doc_id", "d.*")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level tokens of each document: their number, and digests of their ids and of the text decoded from them."""
    ranks = default_ranks()
    shared = spark.sparkContext.broadcast(ranks)
    return digested(encode_documents(documents(spark, tables_dir).select("doc_id", "text"), ranks), lambda tokens: decode_tokens(tokens, shared.value))


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of each document: their number, and digests of their ids and of the text decoded from them."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = spark.sparkContext.broadcast(model)
    return digested(encode_pieces(documents(spark, tables_dir).select("doc_id", "text"), model), lambda tokens: decode_pieces(tokens, pieces_of(shared.value)))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the smallest id of its group of near duplicates."""
    return near_duplicates(documents(spark, tables_dir).select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one, with their distances."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its log probability by word frequency and by a language model, both learned from six of seven folds."""
    held_out = remainder("doc_id", 7) == 2
    scored = score_texts(documents(spark, tables_dir).select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding and its five best matches of the same label, the ten hardest negatives.

    Every seventh row's label is moved on by one first, so that labels don't just follow the clusters of the vectors.
    """
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.select("vec_id", "embedding", label.alias("label")), F.col("vec_id") % 100 == 0)


MAX_BROADCAST_LABELS = 100_000


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's four-byte code, its squared error and that of its whole label, and a digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), carry=["label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    if totals.limit(MAX_BROADCAST_LABELS + 1).count() <= MAX_BROADCAST_LABELS:
        totals = F.broadcast(totals)
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
