"""Vectors of an Arrow column as integer matrices."""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_length(rows: DataFrame, vector: str) -> int | None:
    """The commonest length of the vectors, the smaller one of equally common ones; None if there are none."""
    lengths = rows.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("n")).count()
    found = lengths.orderBy(F.desc("count"), "n").head()
    return found and found["n"]


def largest_component(length: int) -> int:
    """Components are held within this bound, so that products and distances of whole vectors fit into 55 bits."""
    return isqrt(2**53 // max(1, length))


def floored(column: pa.Array, length: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the vectors that have ``length`` finite components, and these, times ``scale`` and rounded down."""
    right = np.flatnonzero(np.asarray(pc.fill_null(pc.list_value_length(column), -1)) == length)
    flat = column.take(pa.array(right)).flatten().cast(pa.float64())
    x = np.asarray(pc.fill_null(flat, np.nan)).reshape(len(right), length)
    finite = np.isfinite(x).all(1)
    bound = largest_component(length)
    return right[finite], np.floor(np.clip(x[finite], -bound / scale, bound / scale) * scale).astype(np.int64)
