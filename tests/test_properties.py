"""Tokenizers against plain-Python versions on generated texts."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlytics.functions import normalized_hashtags, raw_hashtags, text_words

# Characters the generated texts are made of: separators of every kind,
# hashtag marks, accents, a letter with a two-letter upper case, digits,
# punctuation and an emoji.
ALPHABET = "#aAbZz09_ ,.()\n\t  éçßÉ⚽-"

texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=50, max_size=120)


def raw_in_python(text):
    return [piece for piece in text.split(" ") if piece.startswith("#")]


def normalized_in_python(text):
    pieces = re.split(r"[^#A-Z0-9]+", text.strip().upper())
    return [p for p in pieces if re.fullmatch(r"#[A-Z0-9]+", p)]


def words_in_python(text):
    return [w for w in re.split(r"[^\w]+", text.lower()) if w]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_tokenizers_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "text string")
    rows = df.select(
        "text",
        raw_hashtags(F.col("text")).alias("raw"),
        normalized_hashtags(F.col("text")).alias("norm"),
        text_words(F.col("text")).alias("words"),
    ).collect()
    for row in rows:
        assert row["raw"] == raw_in_python(row["text"]), row["text"]
        assert row["norm"] == normalized_in_python(row["text"]), row["text"]
        assert row["words"] == words_in_python(row["text"]), row["text"]
