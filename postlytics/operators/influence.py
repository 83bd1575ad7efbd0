"""Which accounts get attention from accounts that get attention themselves."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MENTION = "(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"
FOLLOWED = 0.85
"""Probability that the walk goes on to a mentioned account instead of any account."""
STEPS = 5
"""Steps of the walk worked out in one Spark job."""
TOLERANCE = 5e-4


def _account(name: Column) -> Column:
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def mention_shares(posts: DataFrame) -> DataFrame:
    """``author, account, share``: how an author's mentions divide among the accounts, by distinct posts.

    Names are compared without ASCII case. Mentions of oneself and posts without
    text or author don't count.
    """
    named = posts.where("text is not null and screen_name is not null").select(
        "post_id", _account(F.col("screen_name")).alias("author"), F.explode(F.regexp_extract_all("text", F.lit(MENTION), F.lit(1))).alias("account")
    )
    mentions = named.withColumn("account", _account(F.col("account"))).where("author <> account").distinct()
    weights = mentions.groupBy("author", "account").agg(F.count("*").alias("posts"))
    totals = weights.groupBy("author").agg(F.sum("posts").alias("total"))
    return weights.join(totals, "author").select("author", "account", (F.col("posts") / F.col("total")).alias("share"))


def account_influence(posts: DataFrame, folder: str) -> DataFrame:
    """Per account that mentions or is mentioned: its ``influence`` and the number of accounts mentioning it.

    Influence is the share of time that an endless random walk spends at an
    account: mostly it follows a mention, otherwise it starts anew anywhere, as
    it does at accounts that mention nobody. Up to a common factor, this is the
    number of visits before a new start, summed over all starts: 1 for the
    account's own start and the visits passed on by those who mention it. So no
    step needs a total over all accounts, and accounts that nobody mentions stay
    at 1. The jobs end when ``STEPS`` more steps add less than ``TOLERANCE`` to
    every account. Each writes its result below ``folder``, which keeps plans
    short and survives lost executors.
    """
    spark = posts.sparkSession

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    shares = saved(mention_shares(posts), "shares")
    visits = shares.groupBy("account").agg(F.lit(1.0).alias("visits"), F.count("*").alias("mentioned_by"))
    mentioned = visits = saved(visits, "visits-0")
    job, growth = 0, 1.0
    while growth > TOLERANCE:
        job += 1
        for _ in range(STEPS):
            passed = shares.join(visits.select(F.col("account").alias("author"), "visits"), "author", "left")
            gained = F.sum(F.col("share") * F.coalesce("visits", F.lit(1.0)))
            visits = passed.groupBy("account").agg((1 + FOLLOWED * gained).alias("visits"))
        before = mentioned.select("account", F.col("visits").alias("before"), "mentioned_by")
        mentioned = saved(visits.join(before, "account"), f"visits-{job}").drop("before")
        visits = mentioned
        growth = spark.read.parquet(f"{folder}/visits-{job}").agg(F.max(1 - F.col("before") / F.col("visits"))).first()[0] or 0.0
    authors = shares.select(F.col("author").alias("account")).distinct()
    accounts = saved(authors.join(mentioned, "account", "full").na.fill({"visits": 1.0, "mentioned_by": 0}), "accounts")
    total = accounts.agg(F.sum("visits")).first()[0]
    return accounts.select("account", (F.col("visits") / F.lit(total)).alias("influence"), "mentioned_by")
