"""Spark jobs against plain-Python versions of the same rules, over sf0.01 tables."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F
from tidings.plans import batch

import brute


@pytest.fixture(scope="module")
def posts(spark, sf001):
    rows = batch.cleaned_posts(spark, sf001, keep=["arrived_at"]).collect()
    return {r["msg_id"]: r for r in rows}


@pytest.fixture(scope="module")
def lexicon(spark, sf001):
    return {r["word"]: r.asDict() for r in spark.read.parquet(f"{sf001}/lexicon.parquet").collect()}


@pytest.fixture(scope="module")
def requests(spark, sf001):
    return spark.read.parquet(f"{sf001}/search_requests.parquet").collect()


def test_sentiment_matches_rule(spark, sf001, posts, lexicon):
    got = {r["msg_id"]: (r["polarity"], r["subjectivity"]) for r in batch.sentiment_scores(spark, sf001).collect()}
    assert set(got) == set(posts)
    for mid, row in posts.items():
        want = brute.score(row["text"], lexicon)
        assert got[mid] == pytest.approx(want, abs=1e-12)


def test_sentiment_traced_cases(spark):
    lex = spark.createDataFrame(
        [("good", 0.7, 0.6, 1.0, False), ("very", 0.2, 0.3, 1.3, True), ("bad", -0.7, 0.66, 1.0, False)],
        "word string, polarity double, subjectivity double, intensity double, is_modifier boolean",
    )
    from tidings.operators.sentiment import add_sentiment

    texts = ["good", "very good", "not a good", "not very good", "very", "nothing here", "", "good bad", "very very good"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    got = {r["id"]: (r["polarity"], r["subjectivity"]) for r in add_sentiment(df, lex).collect()}
    lookup = {r["word"]: r.asDict() for r in lex.collect()}
    for i, t in enumerate(texts):
        assert got[i] == pytest.approx(brute.score(t, lookup), abs=1e-12)
    assert got[2] == pytest.approx((-0.35, 0.6))
    assert got[4] == pytest.approx((0.2, 0.3))
    assert got[5] == (0.0, 0.0)


def test_hashtag_counts_and_ranks(spark, sf001, posts):
    counts = collections.Counter()
    for row in posts.values():
        for tag in set(row["hashtags"] or []):
            if len(tag) <= 256:
                counts[tag] += 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    full = batch.top_hashtags_sentiment(spark, sf001).orderBy("rank").collect()
    assert [(r["hashtag"], r["n_posts"]) for r in full] == ranked
    assert [r["rank"] for r in full] == list(range(1, len(ranked) + 1))
    top = batch.hashtag_counts(spark, sf001).orderBy("rank").collect()
    assert [(r["rank"], r["hashtag"], r["n_posts"]) for r in top] == [
        (i + 1, t, n) for i, (t, n) in enumerate(ranked[:20])
    ]


def test_cooccurrence(spark, sf001, posts):
    pairs = collections.Counter()
    for row in posts.values():
        tags = sorted({t for t in (row["hashtags"] or []) if len(t) <= 256})
        for i in range(len(tags)):
            for j in range(i + 1, len(tags)):
                pairs[(tags[i], tags[j])] += 1
    got = {(r["tag_a"], r["tag_b"]): r["n_posts"] for r in batch.hashtag_cooccurrence(spark, sf001).collect()}
    assert got == dict(pairs)


def _text_terms(row, field):
    if field == "text":
        toks = brute.search_tokens(row["text"])
    else:
        toks = [t for tag in (row["hashtags"] or []) for t in brute.search_tokens(tag)]
    return toks


def test_prefix_search_matches_rule(spark, sf001, posts, requests):
    terms = {}
    for mid, row in posts.items():
        for field in ("text", "hashtags"):
            terms[(mid, field)] = {p for t in _text_terms(row, field) for p in brute.prefixes(t)}
    want = set()
    for rq in requests:
        q = {t for t in brute.search_tokens(rq["query"]) if 3 <= len(t) <= 20}
        for mid in posts:
            if rq["field"] in ("text", "hashtags") and q & terms[(mid, rq["field"])]:
                want.add((rq["query_id"], mid))
    got_text = {(r[0], r[1]) for r in batch.search_text(spark, sf001).collect()}
    got_tags = {(r[0], r[1]) for r in batch.search_hashtags(spark, sf001).collect()}
    assert got_text | got_tags == want
    hits = {r["query_id"]: r["n_hits"] for r in batch.search_hits_per_request(spark, sf001).collect()}
    assert len(hits) == len(requests)
    per = collections.Counter(q for q, _ in want)
    assert all(hits[rq["query_id"]] == per.get(rq["query_id"], 0) for rq in requests)


def test_ranked_search_matches_formula(spark, sf001, posts, requests):
    stats = {}
    for field in ("text", "hashtags"):
        tf = {}
        dl = {}
        for mid, row in posts.items():
            toks = _text_terms(row, field)
            all_terms = [p for t in toks for p in brute.prefixes(t)]
            if all_terms:
                dl[mid] = len(all_terms)
                tf[mid] = collections.Counter(all_terms)
        df = collections.Counter(t for c in tf.values() for t in c)
        stats[field] = (tf, dl, df, len(dl), sum(dl.values()) / max(len(dl), 1))
    got = collections.defaultdict(list)
    for r in batch.search_ranked_hits(spark, sf001).collect():
        got[r["query_id"]].append((r["rank"], r["msg_id"], r["score"]))
    for rq in requests:
        if rq["field"] not in stats:
            continue
        tf, dl, df, n, avgdl = stats[rq["field"]]
        q = {t for t in brute.search_tokens(rq["query"]) if 3 <= len(t) <= 20}
        scores = {}
        for mid, counts in tf.items():
            s = 0.0
            for t in q:
                if t in counts:
                    idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                    s += idf * counts[t] * 2.2 / (counts[t] + 1.2 * (0.25 + 0.75 * dl[mid] / avgdl))
            if any(t in counts for t in q):
                scores[mid] = s
        best = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        mine = sorted(got.get(rq["query_id"], []))
        assert len(mine) == len(best)
        for (rank, mid, sc), (bmid, bsc) in zip(mine, best):
            assert sc == pytest.approx(bsc, rel=1e-9)
            assert scores[mid] == pytest.approx(bsc, rel=1e-9)


def test_areas_match_brute_force(spark, sf001, posts):
    areas = spark.read.parquet(f"{sf001}/geo_areas.parquet").collect()
    want_box, want_circle = set(), {}
    for a in areas:
        for mid, p in posts.items():
            lat, lon = p["lat"], p["lon"]
            if not brute.located(lat, lon):
                continue
            if a["kind"] == "box":
                if a["min_lon"] > a["max_lon"]:
                    lon_ok = lon >= a["min_lon"] or lon <= a["max_lon"]
                else:
                    lon_ok = a["min_lon"] <= lon <= a["max_lon"]
                if a["min_lat"] <= lat <= a["max_lat"] and lon_ok:
                    want_box.add((a["area_id"], mid))
            else:
                d = brute.haversine_km(a["center_lat"], a["center_lon"], lat, lon)
                if d <= a["radius_km"]:
                    want_circle[(a["area_id"], mid)] = d
    got_box = {(r[0], r[1]) for r in batch.geo_within_box(spark, sf001).collect()}
    assert got_box == want_box
    got_circle = {(r[0], r[1]): r[2] for r in batch.geo_within_km(spark, sf001).collect()}
    assert set(got_circle) == set(want_circle)
    for k, d in want_circle.items():
        assert got_circle[k] == pytest.approx(d, rel=1e-9)
    per_area = collections.Counter(a for a, _ in want_box) + collections.Counter(a for a, _ in want_circle)
    summary = {r["area_id"]: r["n_posts"] for r in batch.area_sentiment(spark, sf001).collect()}
    assert summary == {a["area_id"]: per_area.get(a["area_id"], 0) for a in areas}


def test_late_arrivals(spark, sf001, posts):
    days = collections.defaultdict(lambda: [0, 0, 0, None])
    for p in posts.values():
        if p["created_at"] is None:
            continue
        delay = (p["arrived_at"] - p["created_at"]).total_seconds()
        d = days[p["created_at"].date()]
        d[0] += 1
        d[1] += delay > 3600
        d[2] += delay < 0
        d[3] = delay if d[3] is None else max(d[3], delay)
    got = {r["day"]: [r["n_posts"], r["n_late"], r["n_early"], r["max_delay_s"]] for r in batch.late_arrival_report(spark, sf001).collect()}
    assert got == {k: [v[0], v[1], v[2], pytest.approx(v[3])] for k, v in days.items()}
