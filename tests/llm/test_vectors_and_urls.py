"""Vector search and URL rules against brute-force versions."""

import math
import random
import re

from pyspark.sql import functions as F

from tidings.llm.url_rules import Rule, build_cascade, judge_urls
from tidings.llm.vector_search import top_inner_products


def test_top_inner_products(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)], i) for i in range(700)]
    rows += [(i, rows[7][1], 0) for i in range(700, 730)]  # ties
    rows += [(730, None, 0), (731, [1.0, None], 0), (732, [math.nan] * 8, 0), (740, [math.inf] * 8, 0), (760, [0.0] * 8, 0), (None, [1.0] * 8, 0)]
    rows += [rows[20], rows[20]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").repartition(4)
    stored = vectors.dropDuplicates(["vec_id"]).where("vec_id IS NOT NULL").collect()
    whole = {
        r.vec_id: [math.floor(1024 * x) for x in r.embedding]
        for r in stored
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
    }
    expected = []
    for q in sorted(whole):
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    found = top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=10, scale=1024)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_fewer_rows_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<float>")
    found = top_inner_products(vectors, F.col("vec_id") == 0, k=10, scale=1)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 2, 2, -1)]
    assert top_inner_products(vectors.where("false"), F.lit(True), k=10, scale=1).count() == 0


RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "a.example.org", ""), Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def _judge(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.key), default=None)
    return host, path, best and best.key, best.verdict if best else "allow"


def test_url_rules(spark):
    hosts = ["example.org", "A.Example.ORG", "notexample.org", "org", "x.com", "com", "", "b.c.com", "com.net", "ÄÖ.com"]
    paths = ["", "/", "/es/1", "/es", "/fr/?q=/de/", "/de/#x", "/de/a://b", "?x://com/de/", "/\n/de/"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "example.org/es/", "://", "a://b://com/de/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    found = judge_urls(pages, RULES).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == _judge(r.page.url), r.page.url
    assert judge_urls(pages.where("false"), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_cascade_is_exact_over_its_universe(spark):
    """Enough keys for false positives on the first levels."""
    universe = spark.range(20_000).select(F.concat(F.lit("key"), "id").alias("key"))
    listed = universe.where("substring(key, -1) = '3'")
    cascade = build_cascade(universe, listed)
    assert len(cascade.levels) > 1
    wrong = universe.where(cascade.contains(F.col("key")) != F.col("key").endswith("3"))
    assert wrong.count() == 0
