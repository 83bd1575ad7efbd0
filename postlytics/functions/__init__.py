"""Column expressions shared by every operator.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage generated code and run the same way on batch and streaming plans.
"""

from postlytics.functions.hashtags import (
    normalized_hashtag_count,
    normalized_hashtags,
    raw_hashtag_count,
    raw_hashtags,
)
from postlytics.functions.keywords import term_alternatives, text_words
from postlytics.functions.maps import ranked_map
from postlytics.functions.timefmt import (
    epoch_pane,
    format_created_at,
    format_iso_instant,
    hour_label,
    parse_created_at,
    parse_iso_instant,
)

__all__ = [
    "epoch_pane",
    "format_created_at",
    "format_iso_instant",
    "hour_label",
    "normalized_hashtag_count",
    "normalized_hashtags",
    "parse_created_at",
    "parse_iso_instant",
    "ranked_map",
    "raw_hashtag_count",
    "raw_hashtags",
    "term_alternatives",
    "text_words",
]
