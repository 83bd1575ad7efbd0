"""Column functions on hand-made rows, including awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlytics.functions import (
    format_created_at,
    hour_label,
    normalized_hashtags,
    parse_created_at,
    ranked_map,
    raw_hashtag_count,
    raw_hashtags,
    term_alternatives,
    text_words,
)

# text, raw hashtags, normalized hashtags
HASHTAG_CASES = [
    ("#Gol #gol #gol", ["#Gol", "#gol", "#gol"], ["#GOL", "#GOL", "#GOL"]),
    ("#gol, # fim", ["#gol,", "#"], ["#GOL"]),
    ("#eleição", ["#eleição"], ["#ELEI"]),
    ("oi\n#gol", [], ["#GOL"]),
    ("#gol\n#copa", ["#gol\n#copa"], ["#GOL", "#COPA"]),
    ("#a#b", ["#a#b"], []),
    ("##gol", ["##gol"], []),
    ("#copa_2024", ["#copa_2024"], ["#COPA"]),
    ("(#gol) x#y", [], ["#GOL"]),
    ("  #gol  ", ["#gol"], ["#GOL"]),
    ("#straße", ["#straße"], ["#STRASSE"]),
    ("#gol\t#copa  #x", ["#gol\t#copa", "#x"], ["#GOL", "#COPA", "#X"]),
    ("", [], []),
]


def test_hashtag_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in HASHTAG_CASES] + [(None,)], "text string")
    rows = df.select(
        "text",
        raw_hashtags(F.col("text")).alias("raw"),
        normalized_hashtags(F.col("text")).alias("norm"),
        raw_hashtag_count(F.col("text")).alias("n"),
    ).collect()
    got = {r["text"]: (r["raw"], r["norm"], r["n"]) for r in rows}
    for text, raw, norm in HASHTAG_CASES:
        assert got[text] == (raw, norm, len(raw)), text
    assert got[None] == (None, None, 0)


def test_keyword_words_and_terms(spark):
    df = spark.createDataFrame(
        [("Vamos #AoVivo, café_1 e CAFÉ!", "#AoVivo,cafe ,  , Café x")], "text string, terms string"
    )
    row = df.select(text_words(F.col("text")).alias("w"), term_alternatives(F.col("terms")).alias("t")).first()
    assert row["w"] == ["vamos", "aovivo", "café_1", "e", "café"]
    assert row["t"] == [["aovivo"], ["cafe"], ["café", "x"]]


def test_hour_label_is_utc_whatever_the_session_zone(spark):
    ts = dt.datetime(2026, 5, 17, 23, 59, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,), (None,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        labels = [r[0] for r in df.select(hour_label(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert labels == ["2026-05-17 23", None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("May 7, 2026 9:05:02 PM", dt.datetime(2026, 5, 7, 21, 5, 2)),
        ("Jul 07, 2019 12:04:05 AM", dt.datetime(2019, 7, 7, 0, 4, 5)),
        ("May 17, 2026 11:20:06 PM", dt.datetime(2026, 5, 17, 23, 20, 6)),
        ("may 7, 2026 9:05:02 pm", dt.datetime(2026, 5, 7, 21, 5, 2)),
        ("ontem", None),
        ("2026-05-18T01:32:06Z", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_created_at(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_created_at(F.col("s"))).first()[0]
    assert got == expected


def test_created_at_round_trip(spark):
    ts = dt.datetime(2026, 5, 17, 20, 3, 7, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    text = df.select(format_created_at(F.col("t")).alias("s")).first()["s"]
    assert text == "May 17, 2026 8:03:07 PM"
    back = spark.createDataFrame([(text,)], "s string").select(parse_created_at(F.col("s"))).first()[0]
    assert back == dt.datetime(2026, 5, 17, 20, 3, 7)


def test_ranked_map_later_rank_wins(spark):
    df = spark.createDataFrame(
        [([(1, 900, "ana"), (2, 900, "bia"), (3, 700, "caio")],), ([],)],
        "e array<struct<rank:int,key:bigint,value:string>>",
    )
    got = [r[0] for r in df.select(ranked_map(F.col("e"))).collect()]
    assert got == [{900: "bia", 700: "caio"}, {}]
