"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F

from tidings.operators import analytics as A
from tidings.operators import sketches as SK
from tidings.plans import batch


def test_distinct_tags_within_five_percent(spark, sf001):
    posts = batch.cleaned_posts(spark, sf001).where(F.col("created_at").isNotNull())
    exact = {
        r["day"]: r["n"]
        for r in A.post_tags(posts, ["created_at"])
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count_distinct("hashtag").alias("n"))
        .collect()
    }
    est = {r["day"]: r["est_distinct"] for r in batch.approx_distinct_hashtags_daily(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_error(spark, sf001):
    scored = batch.scored_posts(spark, sf001).where(F.col("created_at").isNotNull())
    by_day = collections.defaultdict(list)
    for r in scored.select(F.to_date("created_at").alias("day"), "polarity").collect():
        by_day[r["day"]].append(r["polarity"])
    got = {r["day"]: r for r in batch.approx_polarity_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day]["n_posts"] == n
        tol = max(1, 0.01 * n)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[day][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_heavy_hitters_bounds(spark, sf001):
    posts = batch.cleaned_posts(spark, sf001)
    tags = A.post_tags(posts)
    n = posts.count()
    true = {r["hashtag"]: r["c"] for r in tags.groupBy("hashtag").agg(F.count("*").alias("c")).collect()}
    top = batch.approx_top_hashtags(spark, sf001).orderBy("rank").collect()
    assert len(top) == min(20, len(true))
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r["est_posts"] - true[r["hashtag"]]) <= 0.005 * n
    c20 = sorted(true.values(), reverse=True)[min(20, len(true)) - 1]
    names = {r["hashtag"] for r in top}
    assert all(t in names for t, c in true.items() if c > c20 + 0.01 * n)
    assert all(true[t] >= c20 - 0.01 * n for t in names)


def test_misra_gries_with_few_counters_undercounts_within_bound(spark):
    # A skewed made-up stream: one item a third of all rows, then a long tail.
    items = ["hot"] * 300 + [f"t{i % 50}" for i in range(600)]
    df = spark.createDataFrame([(x,) for x in items], "tag string").repartition(4)
    est = {r["tag"]: r["est"] for r in SK.heavy_hitters(df, "tag", 5, counters=10).collect()}
    assert "hot" in est
    assert 300 - len(items) / 11 <= est["hot"] <= 300
