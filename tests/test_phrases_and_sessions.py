"""Phrases, misspelled tags, nearest posts and sessions beside plain versions, on small made-up rows."""

from __future__ import annotations

import collections
import datetime as dt
import json
import random

import pytest

from brute import haversine_km, located, search_tokens
from tidings.operators import  spelling


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelled_tags_are_all_found(spark):
    draw = random.Random(4)

    def misspelled(word):
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(word) + 1)
            word = word[:at] + draw.choice(["", "a", "é", "ab"]) + word[at + draw.randrange(2) :]
        return word

    words = ["", "a", "ab", "abc", "spark", "größe", *("".join(draw.choices("abc", k=n)) for n in (17, 18, 19, 20, 21, 22, 23, 24, 60))]
    tags = words + [misspelled(draw.choice(words)) for _ in range(200)]
    posts = [(i, [f"#{tag}", f"#{tag.upper()}!", f"#{draw.choice(tags)}"]) for i, tag in enumerate(tags)] + [(999, []), (1000, None)]
    queries = [None, "#", "sprak", "#Spark", *(misspelled(draw.choice(words)) for _ in range(200))]

    def spelled(text):
        return "".join(c for c in (text or "").lower() if c.isalnum() or c == "_")

    counts = collections.Counter(s for _, held in posts for s in {spelled(t) for t in held or []} if s)
    expected = {}
    for query_id, query in enumerate(queries):
        for tag, n_posts in counts.items():
            if spelled(query) and edits(spelled(query), tag) <= 2:
                expected[query_id, tag] = (edits(spelled(query), tag), n_posts)
    requests = spark.createDataFrame(list(enumerate(queries)), "query_id long, query string")
    found = spelling.similar_tags(requests, spelling.spelling_counts(spark.createDataFrame(posts, "msg_id long, hashtags array<string>"))).collect()
    assert {(r.query_id, r.spelling): (r.distance, r.n_posts) for r in found} == expected and len(found) == len(expected)
