"""Analysis requests: which mode they ask for and whether they can run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.keywords import term_alternatives
from postlytics.schema import KNOWN_MODES


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id, mode_key, status`` for every request.

    ``mode_key`` is the mode upper-cased and otherwise unchanged (no
    trimming). ``status`` is ``bad_mode`` for an unknown or null mode, else
    ``no_terms`` when the terms name no word, else ``ok``.
    """
    mode_key = F.upper(F.col("mode"))
    has_words = F.coalesce(F.size(term_alternatives(F.col("terms"))) > 0, F.lit(False))
    status = (
        F.when(mode_key.isNull() | ~mode_key.isin(*KNOWN_MODES), F.lit("bad_mode"))
        .when(~has_words, F.lit("no_terms"))
        .otherwise(F.lit("ok"))
    )
    return requests.select("request_id", mode_key.alias("mode_key"), status.alias("status"))


def requests_for_mode(requests: DataFrame, mode: str) -> DataFrame:
    """Requests a job for ``mode`` runs; unknown or null modes are rejected."""
    if mode not in KNOWN_MODES:
        raise ValueError(f"unknown analysis mode {mode!r}; expected one of {', '.join(KNOWN_MODES)}")
    return requests.where(F.upper(F.col("mode")) == F.lit(mode)).select("request_id", "terms")
