"""Languages, toxicity and web archives: held-out accuracy and an exact round trip over made-up rows."""

import hashlib
import os
import random

from pyspark.sql import functions as F

from tidings.llm import languages, toxicity, warc

WORDS = {"en": "the house and water with their night".split(), "de": "das haus und wasser mit ihrer nacht".split()}


def _text(rng, lang, n=40):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "er"]) for _ in range(n))


def test_languages_are_found_and_odd_rows_kept(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang), lang, "one host") for i, lang in enumerate(["en", "de", "en"] * 60)]
    odd = [(900, None, "en", None), (901, "", None, "one host"), (902, "12 34", "de", None), (903, _text(rng, "de", 20_000), None, "x"), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, host string").repartition(3)
    model = languages.fit_trigrams(docs.where("doc_id % 4 > 0"))
    found = languages.identify_languages(docs, model, F.col("text"), host=F.col("host")).collect()
    assert len(found) == len(rows) + len(odd)
    for r in found:
        if r.document.doc_id < 900:
            assert r.accepted and r.language == r.document.lang
        else:
            assert r.accepted == (r.document.doc_id == 903)
    assert languages.identify_languages(docs.where("false"), model, F.col("text")).count() == 0


def test_toxic_documents_are_found(spark):
    """A made-up word stands for toxic language; every fifth document holds it once."""
    rng = random.Random(2)
    rows = [(i, _text(rng, "en", 60) + (" grumblefoul words. " if i % 5 == 0 else " ") + _text(rng, "en", 60), "en") for i in range(500)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", "en"), rows[1]], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 400"), labels.where("doc_id < 400"))
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == 503 and all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if 400 <= r.doc_id < 500]
    right = sum((r.score >= toxicity.THRESHOLD) == (r.doc_id % 5 == 0) for r in held_out)
    assert right >= 97
    assert toxicity.score_toxicity(docs.where("false"), model).count() == 0


def test_every_labelled_document_teaches(spark):
    """Each document is one made-up word that no other has, so only those learned from can be told apart."""
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(12_000)}, key=lambda w: w[::-1])
    docs = spark.createDataFrame([(i, w, "en") for i, w in enumerate(words)], "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS toxic")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    ranked = sorted(scores, key=lambda i: (scores[i], rng.random()))
    assert sum(i % 2 for i in ranked[len(ranked) // 2 :]) > 0.75 * len(ranked) / 2


def test_archives_round_trip(spark, scratch_dir):
    long = "<p>élan</p>" * 30
    html = [None, "", "short", "short", long, long, "x" * 200_000, long + "\r\n\r\n", long]
    urls = ["https://a.org/1", "https://B.a.org/?q=\n", None, "", "https://a.org/1", "no scheme", "https://z.com/é", "https://a.org/2", None]
    rows = [(i, u, h, "a clashing name") for i, (u, h) in enumerate(zip(urls, html))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string").repartition(3)
    index = warc.write_index(warc.write_archives(pages, scratch_dir), scratch_dir)
    found = {r.id: r for r in warc.read_records(warc.find_captures(pages, index, scratch_dir), scratch_dir).collect()}
    assert found.keys() == set(range(9))
    for i, url, text, _ in rows:
        r, payload = found[i], (text or "").encode()
        first = html.index(text) if len(payload) >= 100 else i
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.payload is None if first != i else bytes(r.payload) == payload
    none = os.path.join(scratch_dir, "none")
    index = warc.write_index(warc.write_archives(pages.where("false"), none), none)
    assert warc.find_captures(pages, index, none).count() == 0


def test_many_tasks_read_the_records_of_one_archive(spark, scratch_dir):
    pages = spark.range(200).selectExpr("id AS page_id", "concat('http://a.example/', id) AS url", "repeat(cast(id AS string), 100) AS html").coalesce(1)
    index = warc.write_index(warc.write_archives(pages, scratch_dir), scratch_dir)
    records = warc.read_records(warc.find_captures(pages, index, scratch_dir), scratch_dir)
    tasks = records.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(task["count"] for task in tasks) == 200
