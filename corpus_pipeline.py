"""Turns raw documents into a deduplicated, mixed and tokenized training corpus.

``STAGES`` are applied in order. Each takes the session, the documents left by
the stage before, and the folder of the input tables; its result is written as
Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.byte_bpe import encode_documents
from postlytics.llm.line_dedup import drop_repeated_lines
from postlytics.llm.mixing import mix_sources
from postlytics.llm.near_dedup import keep_one
from postlytics.llm.quality import apply_quality_rules
from postlytics.llm.queries import WORD_PATTERN, default_ranks
from postlytics.session import new_run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return apply_quality_rules(docs).where("kept").select(*COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines that repeat across documents, and documents left without a word."""
    shorter = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return shorter.where(F.col("text").rlike(WORD_PATTERN)).select(*COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one(docs).select(*COLUMNS)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each document as often as its source's target asks for; repeats are rows of their own."""
    sized = docs.withColumn("words", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)))
    mixed = mix_sources(sized, "words").where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids of each text."""
    return encode_documents(docs, default_ranks()).withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the tokenized corpus."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
