"""Influence of accounts, from who mentions whom.

An account's score is a base share plus what the accounts linking to it pass
on, each its own score divided by the number of its links.  Accounts that link
to nobody pass their score to all alike.

That last part needs no links of its own.  It raises every score by the same
factor, so the scores are first summed up without it and then scaled to one.
The sum runs over paths: what reaches an account directly, then over one
account in between, and so on, each step weaker by the damping.  Steps end when
they no longer change any score noticeably, soon where few mention each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.quality import mentioned_handles
from tidings.sources import storage

DAMPING = 0.85

# Steps end when none adds more than this part to any score.
TOLERANCE = 1e-5

# Steps between two written tables.
STEPS_AT_ONCE = 4


def mention_links(posts: DataFrame) -> DataFrame:
    """(source, target): distinct links from each author to the handles that its texts mention, itself left out.

    posts holds (screen_name, raw_text).  Handles are compared in lower case;
    authors whose name is not a handle are left out.
    """
    authors = posts.where(F.col("screen_name").rlike(r"^[A-Za-z0-9_]+\z")).select(
        F.lower("screen_name").alias("source"), F.explode(mentioned_handles(F.col("raw_text"))).alias("target")
    )
    return authors.where("source <> target").distinct()


def account_influence(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(handle, n_mentioned_by, score) of every account with a link from or to it; scores sum to one."""
    links = storage.stored(links, "links")
    passed = links.join(links.groupBy("source").agg(F.count("*").alias("links")), "source")
    passed = storage.stored(passed.select("source", "target", (F.lit(damping) / F.col("links")).alias("part")), "passed_on")
    mentioned = links.groupBy(F.col("target").alias("handle")).agg(F.count("*").alias("n_mentioned_by"))
    accounts = links.select(F.col("source").alias("handle")).distinct().join(mentioned, "handle", "full")
    accounts = accounts.select("handle", F.coalesce("n_mentioned_by", F.lit(0)).cast("long").alias("n_mentioned_by"))
    scores = storage.stored(accounts.select("*", F.lit(1.0).alias("score"), F.lit(1.0).alias("added")), "scores")
    while scores.where(F.col("added") > F.lit(tolerance) * F.col("score")).limit(1).count():
        for _ in range(STEPS_AT_ONCE):
            moving = scores.where("added > 0").select(F.col("handle").alias("source"), "added")
            received = passed.join(moving.hint("merge"), "source").groupBy(F.col("target").alias("handle")).agg(F.sum(F.col("added") * F.col("part")).alias("received"))
            added = F.coalesce("received", F.lit(0.0))
            scores = scores.join(received.hint("merge"), "handle", "left").select("handle", "n_mentioned_by", (F.col("score") + added).alias("score"), added.alias("added"))
        scores = storage.stored(scores, "scores")
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("handle", "n_mentioned_by", (F.col("score") / F.lit(total or 1.0)).alias("score"))
