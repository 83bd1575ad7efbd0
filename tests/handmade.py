"""Small post tables built by the tests; all rows are made up."""

import datetime as dt

from postlytics.schema import POSTS_SCHEMA

ORIGIN = dt.datetime(2024, 1, 1, 12, 59, 50, tzinfo=dt.timezone.utc)

# post_id, seconds after ORIGIN of arrival, lang, screen_name, followers, text
WINDOW_CASE = [
    (1, 0.5, "pt", "ana", 900, "#gol #gol #Gol"),
    (2, 1.5, "pt", "ana", 900, "#gol"),
    (3, 2.5, "pt", "bia", 700, "#copa"),
    (4, 3.5, "en", "zed", 9999, "#gol"),
    (5, 11.5, "pt", "caio", 700, "sem tag"),
    (6, 12.5, "pt", "davi", 500, "bom dia"),
    (7, 13.5, "pt", "eva", 100, "oi"),
    (8, 40.5, "pt", "bia", 701, "#copa #copa"),
]


def at(seconds: float) -> dt.datetime:
    return ORIGIN + dt.timedelta(seconds=seconds)


def window_case_posts(spark):
    rows = [
        (pid, at(int(sec)), at(sec), lang, text, name, name.title(), followers)
        for pid, sec, lang, name, followers, text in WINDOW_CASE
    ]
    return spark.createDataFrame(rows, POSTS_SCHEMA)
