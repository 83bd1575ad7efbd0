"""Hashtag tokens of a post text, in the two spellings the analyses use.

*Raw* hashtags are what the live jobs count: the text is split on the space
character only and every piece that starts with ``#`` is kept as it is, so
case, accents and trailing punctuation stay, a lone ``#`` counts and a
newline or tab does not split.

*Normalized* hashtags are what the SQL analyses count: the text is
upper-cased with full Unicode mapping (``ß`` becomes ``SS``), every character
other than ``#``, ``A-Z`` and ``0-9`` separates tokens, and only tokens made of
one ``#`` followed by letters or digits are kept. ``#eleição`` gives
``#ELEI`` and ``#a#b`` gives nothing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of raw hashtags: the space character U+0020 only (a regex for split).
RAW_SEPARATOR = " "
# A kept normalized token: a whole run of '#', A-Z and 0-9 characters that is
# one '#' followed by one or more upper-case letters or digits.
NORMALIZED_TOKEN = "(?<![#A-Z0-9])#[A-Z0-9]+(?![#A-Z0-9])"


def raw_hashtags(text: Column) -> Column:
    """Array of raw hashtags of ``text`` in order; null when text is null."""
    return F.filter(F.split(text, RAW_SEPARATOR), lambda piece: piece.startswith("#"))


def raw_hashtag_count(text: Column) -> Column:
    """Number of raw hashtags of ``text``; 0, never null, for null text."""
    return F.when(text.isNull(), F.lit(0)).otherwise(F.size(raw_hashtags(text))).cast("bigint")


def normalized_hashtags(text: Column) -> Column:
    """Array of normalized hashtags of ``text`` in order; null when text is null.

    Splitting the upper-cased text on runs of other characters and keeping
    the pieces shaped like ``#`` plus letters or digits is the same as
    extracting every such shape not touched by another ``#``, letter or digit
    on either side, which one regular-expression scan does. Trimming is not
    needed: blanks are separators either way.
    """
    return F.regexp_extract_all(F.upper(text), F.lit(NORMALIZED_TOKEN), 0)


def normalized_hashtag_count(text: Column) -> Column:
    """Number of normalized hashtags of ``text``; 0, never null, for null text."""
    return F.when(text.isNull(), F.lit(0)).otherwise(F.size(normalized_hashtags(text))).cast("bigint")
