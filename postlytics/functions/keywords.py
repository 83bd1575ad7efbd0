"""The keyword rule that decides whether a post matches a tracked request.

Words of a text are its lower-cased pieces between characters that are not
Unicode letters, digits or underscores. A request's terms are split on commas
into alternatives and each alternative into words by the same rule; a post
matches when every word of some non-empty alternative is among its words.
Case does not matter, accents do, and ``#AoVivo`` names the word ``aovivo``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a whole run of letters, digits and '_'.
WORD = r"[\p{L}\p{N}_]+"


def text_words(text: Column) -> Column:
    """Array of the words of ``text`` (with repeats); null for null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def term_alternatives(terms: Column) -> Column:
    """Array of alternatives, each a distinct-word array; empty ones dropped."""
    alternatives = F.transform(F.split(terms, ","), lambda alt: F.array_distinct(text_words(alt)))
    return F.filter(alternatives, lambda words: F.size(words) > 0)
