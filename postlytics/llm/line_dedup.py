"""Dropping lines that repeat across documents.

Boilerplate such as licence notices, menus and footers repeats line by line
over many documents. Two Bloom filters, for line hashes seen once and seen
again, are filled in one pass. Only lines that the second filter suspects are
shuffled, to count their documents exactly and to choose the one that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postlytics.llm.seen import opened, seen_twice
from postlytics.llm.text import slices, string_hashes
from postlytics.session import new_run_folder

SALTS = 32
"""A very common line's documents are dealt to so many tasks."""
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_keys(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The lines' keys of ``min_chars`` code points or more, each with its text and its place there.

    Outer ASCII white space and ASCII case don't count in a key.
    """
    split = pc.split_pattern(texts, "\n")
    first = np.asarray(split.offsets)
    text = np.asarray(pc.list_parent_indices(split))
    keys = pc.ascii_lower(pc.utf8_trim(split.flatten(), WHITE_SPACE))
    long = np.asarray(pc.greater_equal(pc.utf8_length(keys), min_chars))
    return text[long], (np.arange(len(text)) - (first - first[0])[text])[long], keys.filter(pa.array(long))


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5, filter_bits: int = 1 << 26
) -> DataFrame:
    """Drops lines whose key is found in ``min_docs`` documents or more, except in the largest id holding it.

    Texts are split at newlines; keys under ``min_chars`` code points never
    count. Returns the input's columns with the shortened text, and ``n_lines``
    (before dropping) and ``n_dropped``; columns of those names are replaced.

    A null or empty text is one empty line and comes back empty. Rows with a
    null id keep all lines and count for no other row. Rows that repeat an id
    and text count as one document and all lose the same lines. ``filter_bits``
    is the size of each Bloom filter: a larger corpus than it suits makes more
    lines go through the exact count, and changes no result.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(whole).alias("version"), whole.alias("text")).where("id is not null")

    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch):
            yield string_hashes(line_keys(part.column("text"), min_chars)[2])

    filters = seen_twice(texts.select("text"), hashes, filter_bits)

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = opened(filters)
        for batch in batches:
            for part in slices(batch):
                row, line, keys = line_keys(part.column("text"), min_chars)
                again = seen.repeated(string_hashes(keys))
                ids = part.select(["id", "version"]).take(pa.array(row[again]))
                yield pa.record_batch([*ids.columns, pa.array(line[again].astype(np.int32)), keys.filter(pa.array(again))], names=["id", "version", "line", "key"])

    spark, path = docs.sparkSession, f"{new_run_folder(docs.sparkSession, 'line-dedup')}/suspected"
    id_type = texts.schema["id"].dataType.simpleString()
    texts.mapInArrow(suspected, f"id {id_type}, version long, line int, key string").write.parquet(path)
    holders = spark.read.parquet(path)
    repeated = (
        holders.groupBy("key", "id")
        .agg(F.lit(1).alias("doc"))
        .groupBy("key")
        .agg(F.count("doc").alias("docs"), F.max("id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select("key", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    dropped = (
        holders.withColumn("salt", F.pmod(F.hash("id"), F.lit(SALTS)))
        .join(repeated, ["key", "salt"])
        .where("id <> keeper")
        .groupBy(F.col("id").alias("__id"), F.col("version").alias("__version"))
        .agg(F.collect_set("line").alias("__lines"))
    )
    return (
        docs.withColumn(text, whole)
        .join(dropped, (F.col(doc_id) == F.col("__id")) & (F.xxhash64(text) == F.col("__version")), "left")
        .withColumn("n_lines", F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"))) + F.lit(1).cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("__lines"), F.lit(0)).cast("long"))
        .withColumn(text, F.when(F.col("__lines").isNull(), F.col(text)).otherwise(_without(F.col(text), F.col("__lines"))))
        .drop("__id", "__version", "__lines")
    )


@F.arrow_udf(StringType())
def _without(texts: pa.Array, lines: pa.Array) -> pa.Array:
    """Each text without the lines at the given places."""
    out = []
    for text, gone in zip(texts, lines, strict=True):
        if not gone.is_valid:
            out.append("")
            continue
        places = set(gone.values.to_pylist())
        out.append("\n".join(x for k, x in enumerate(text.as_py().split("\n")) if k not in places))
    return pa.array(out, pa.string())
