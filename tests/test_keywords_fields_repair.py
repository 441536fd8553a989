"""Typical words, the field catalogue and repairs of the serving table beside plain Python."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

from tidings.operators import fields, keywords
from tidings.operators import wire as W
from tidings.plans import batch
from tidings.sources import storage


def plain_typical_words(posts, limit):
    """[(group, rank, word, posts with it, score)] of the rows (group, distinct words)."""
    sizes = Counter(group for group, _ in posts)
    everywhere = Counter(w for _, words in posts for w in words)
    inside = Counter((group, w) for group, words in posts for w in words)
    found = defaultdict(list)
    for (group, word), k in inside.items():
        if k * len(posts) > sizes[group] * everywhere[word]:
            score = k * math.log(k * len(posts) / (sizes[group] * everywhere[word]))
            found[group].append((-round(score, 9), word, k, score))
    return [(g, i, w, k, s) for g in sorted(found) for i, (_, w, k, s) in enumerate(sorted(found[g])[:limit], 1)]


def same(found, want):
    assert [tuple(r)[:4] for r in found] == [r[:4] for r in want]
    assert all(math.isclose(r[4], w[4], rel_tol=1e-9) for r, w in zip(found, want))


def test_typical_words_with_ties_and_empty_posts(spark):
    rows = [(1, ["b", "a"]), (1, ["a", "b", "c"]), (1, []), (2, ["c"]), (2, ["c", "d"]), (3, []), (4, ["a", "b", "c", "d"])]
    df = spark.createDataFrame(rows, "day int, words array<string>")
    same(keywords.typical_words(df, "day", 2).orderBy("day", "rank").collect(), plain_typical_words(rows, 2))
    assert keywords.typical_words(df.where("false"), "day", 2).count() == 0


def test_words_have_two_letters(spark):
    df = spark.createDataFrame([(["a", "ab", "a_", "ab", "abc"],)], "tokens array<string>")
    assert df.select(keywords.distinct_words(df.tokens)).first()[0] == ["ab", "abc"]


def test_daily_keywords_over_the_sample(spark, sf001):
    stop_words = {r.word for r in spark.read.parquet(f"{sf001}/stop_words.parquet").collect()}
    posts = []
    for r in batch.cleaned_posts(spark, sf001).where("created_at IS NOT NULL").select("text", "created_at").collect():
        words = {w for w in r.text.split(" ") if w not in stop_words and sum(c.isalpha() for c in w) >= 2}
        posts.append((r.created_at.date(), words))
    same(batch.daily_keywords(spark, sf001).orderBy("day", "rank").collect(), plain_typical_words(posts, 10))


# Made-up payloads with odd keys, nested lists and values that are no values.
PAYLOADS = [
    '{"id": 42, "user": {"name": "", "verified": false, "bio": null}, "geo": {"coordinates": [1.5, -2]}}',
    '{"id": "42", "tags": [{"text": "a"}, {"text": "b", "at": [[0], [], [1, "x"]]}], "Id": 1e400, " a.b": {}, "": [true, {"c": 1}]}',
    '{"big": %s, "half": {"\\ud800": 1}}' % ("9" * 900),
    "{}",
]


def test_fields_of_any_depth_and_type(spark):
    rows = [(i, p) for i, p in enumerate([*PAYLOADS, PAYLOADS[0], "[1]", "not json", None])] + [(0, PAYLOADS[0])]
    found = fields.field_catalogue(fields.whole_posts(spark.createDataFrame(rows, "msg_id long, value string")))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == {
        ("id", "number"): (2, 2),
        ("id", "string"): (1, 1),
        ("Id", "number"): (1, 1),
        ("user.name", "string"): (2, 2),
        ("user.verified", "boolean"): (2, 2),
        ("geo.coordinates", "number"): (2, 4),
        ("tags.text", "string"): (1, 2),
        ("tags.at", "number"): (1, 2),
        ("tags.at", "string"): (1, 1),
        ("", "boolean"): (1, 1),
        (".c", "number"): (1, 1),
        ("big", "number"): (1, 1),
        ("half.?", "number"): (1, 1),
    }


def test_undeclared_fields_stay_searchable(spark):
    posts = fields.whole_posts(spark.createDataFrame([(1, '{"place": {"country": "NO"}}'), (2, '{"text": "a"}')], "msg_id long, value string"))
    found = storage.stored(posts, "whole_posts").where("variant_get(post, '$.place.country', 'string') = 'NO'")
    assert [r.msg_id for r in found.collect()] == [1]


def test_repair_mends_every_kind_of_damage_once(spark, scratch_dir):
    payloads = [json.dumps({"text": f"post {i}", "created_at": f"2024-03-0{1 + i % 3}T00:00:00.000Z"}) for i in range(9)]
    payloads += ['{"text": "undated"}', '[{"text": "post 0"}, {"text": "post 0"}]', "not json"]
    records = spark.createDataFrame(list(enumerate(payloads)), "msg_id long, value string")
    right = W.serving_rows(W.unwrap(records)).select(*W.SERVING_COLUMNS)
    table = os.path.join(scratch_dir, "serving")
    # Lost: 0 and 10; three copies: 1; altered: 2; unknown to the topic: 99, with a day of its own.
    kept = right.where("msg_id NOT IN (0, 2, 10)")
    copies = right.where("msg_id = 1")
    altered = right.where("msg_id = 2").selectExpr("msg_id", "pos", "'altered' AS text", "hashtags", "created_at", "created_date", "location", "sentiment")
    unknown = copies.selectExpr("99L AS msg_id", "pos", "text", "hashtags", "created_at", "DATE'2023-01-01' AS created_date", "location", "sentiment")
    storage.write_version(kept.union(copies).union(copies).union(altered).union(unknown), table, 0, ["created_date"])

    def report():
        return {str(r.created_date): (r.n_posts, r.n_missing, r.n_extra) for r in batch.repair_serving(records, table).collect()}

    assert report() == {"2024-03-01": (3, 1, 0), "2024-03-02": (3, 0, 2), "2024-03-03": (3, 1, 1), "None": (3, 2, 0)}
    mended = storage.read_newest(spark, table, W.SERVING_SCHEMA).select(*W.SERVING_COLUMNS)
    assert mended.orderBy("msg_id", "pos").collect() == right.orderBy("msg_id", "pos").collect()
    assert report() == {"2024-03-01": (3, 0, 0), "2024-03-02": (3, 0, 0), "2024-03-03": (3, 0, 0), "None": (3, 0, 0)}
    assert storage.newest_version(spark, table) == 1
