"""Tokens, stop words, Porter stems and TF-IDF."""

from __future__ import annotations

import collections
import math

import pyarrow as pa
import pytest
from tidings.plans import batch

# Word and stem pairs given as examples in Porter's 1980 paper.
PAPER_STEMS = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "generalizations": "gener", "sample": "sampl", "triplicate": "triplic",
    "hopeful": "hope", "goodness": "good", "revival": "reviv", "adoption": "adopt", "probate": "probat",
    "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
}


def test_tfidf_matches_rule_on_posts(spark, sf001):
    pre = {r["msg_id"]: r["preprocessed"] for r in batch.preprocess_text(spark, sf001).collect()}
    docs = {m: [w for w in p.lower().split(" ") if len(w) >= 2] for m, p in pre.items()}
    n = len(docs)
    df = collections.Counter(t for ts in docs.values() for t in set(ts))
    idf = {t: math.log((1 + n) / (1 + d)) + 1 for t, d in df.items()}
    want = {}
    for m, ts in docs.items():
        tf = collections.Counter(ts)
        norm = math.sqrt(sum((c * idf[t]) ** 2 for t, c in tf.items()))
        for t, c in tf.items():
            want[(m, t)] = (c, c * idf[t] / norm)
    got = {(r["msg_id"], r["term"]): (r["tf"], r["weight"]) for r in batch.tfidf_transform(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (tf, w) in want.items():
        assert got[k][0] == tf
        assert got[k][1] == pytest.approx(w, rel=1e-9)
    fitted = {r["term"]: (r["df"], r["idf"]) for r in batch.tfidf_fit(spark, sf001).collect()}
    assert fitted == {t: (df[t], pytest.approx(idf[t], rel=1e-12)) for t in df}
