"""Mixing weights against a plain fitting loop, and draws against their probabilities."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.llm.mixing import KEPT_TOKENS, OTHER_TOPIC, mix_documents, rake, token_count, topic_of

SHARES = {"source": {"a": 0.5, "b": 0.5}, "language": {"en": 0.6, "de": 0.4}, "topic": {"x": 0.3, "y": 0.7}}


def _cells():
    rng = np.random.default_rng(5)
    return [(s, lang, t, int(rng.integers(500, 900))) for s in "ab" for lang in ("en", "de") for t in "xy"]


def test_rake_reaches_every_target(spark):
    cells = spark.createDataFrame(_cells(), "source string, language string, topic string, tokens long")
    fitted = rake(cells, SHARES, kept_tokens=0.3)
    kept = 0.3 * sum(c[3] for c in _cells())

    table = np.array([c[3] for c in _cells()], dtype=float).reshape(2, 2, 2)
    for _ in range(200):
        for axis, shares in enumerate(SHARES.values()):
            wish = np.array([*shares.values()]) * kept
            others = tuple(i for i in range(3) if i != axis)
            table *= (wish / table.sum(axis=others)).reshape([-1 if i == axis else 1 for i in range(3)])
    expected = dict(zip([c[:3] for c in _cells()], table.ravel()))
    for r in fitted.collect():
        assert r.weight == pytest.approx(expected[r.source, r.language, r.topic], rel=0.02)
        assert r.weight <= r.tokens


def test_others_make_up_for_values_that_hold_less_than_their_share(spark):
    """Made-up cells: topic x is asked for half of the kept tokens but holds a twentieth of all."""
    rows = [(s, lang, t, n) for s in "ab" for lang in ("en", "de") for t, n in (("x", 50), ("y", 600), ("z", 350))]
    cells = spark.createDataFrame(rows, "source string, language string, topic string, tokens long")
    shares = {"source": {"a": 0.5, "b": 0.5}, "language": None, "topic": {"x": 0.5, "y": 0.25, "z": 0.25}}
    fitted = rake(cells, shares, kept_tokens=0.6).collect()
    kept = {(c, v): sum(r.weight for r in fitted if r[c] == v) for c in ("source", "language", "topic") for v in {r[c] for r in fitted}}
    assert kept["topic", "x"] == pytest.approx(200, rel=0.01)
    assert kept["topic", "y"] == pytest.approx(1100, rel=0.01)
    assert kept["topic", "z"] == pytest.approx(1100, rel=0.01)
    assert [kept[k] for k in (("source", "a"), ("source", "b"), ("language", "en"), ("language", "de"))] == pytest.approx([1200] * 4, rel=0.01)

    only = rake(cells, {"source": {"a": 1.0}, "language": None, "topic": {"x": 1.0, "y": 1.0}}, kept_tokens=0.6).collect()
    assert len(only) == len(rows)
    for r in only:  # what the targets list holds less than the kept part, so all of it stays
        assert r.weight == pytest.approx(r.tokens if r.source == "a" and r.topic in "xy" else 0, rel=0.01)


def test_documents_are_drawn_by_their_probabilities(spark):
    """Made-up documents: one source holds a third of all, some columns are null, names clash."""
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 7 > 0, F.repeat(F.lit("word "), (F.col("id") % 50).cast("int"))).alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 11 > 0, F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        F.lit("a clashing name").alias("tokens"),
    )
    docs = docs.union(docs.where("doc_id < 50"))
    mixed = mix_documents(docs, F.col("source"), F.lit("en"), topic_of(F.col("text")))
    rows = mixed.select("document.*", F.col("tokens").alias("n"), "probability", "kept").collect()
    assert len(rows) == 6050
    assert all(0 <= r.probability <= 1 for r in rows)
    total = sum(r.n for r in rows)
    assert sum(r.n * r.probability for r in rows) == pytest.approx(KEPT_TOKENS * total, rel=0.02)
    assert sum(r.n for r in rows if r.kept) == pytest.approx(KEPT_TOKENS * total, rel=0.05)
    fate = {}
    for r in rows:
        assert fate.setdefault(r.doc_id, r.kept) == r.kept
    none = mix_documents(docs.where("false"), F.col("source"), F.lit("en"), F.lit("x"))
    assert none.count() == 0


def test_topics_and_token_counts(spark):
    texts = [("Copyright and price", 3), ("the PRICE of a licence", 5), ("pricey codes", 2), (None, 1), ("", 1), (" a\tb\n", 2)]
    rows = spark.createDataFrame(texts, "text string, n int").coalesce(1)
    for r in rows.select("*", topic_of(F.col("text")).alias("found"), token_count(F.col("text")).alias("tokens")).collect():
        assert (r.found, r.tokens) == (OTHER_TOPIC, r.n)  # one term is no topic
    assert rows.select(topic_of(F.col("text"), {})).distinct().count() == 1


def test_the_whole_text_decides_its_topic_in_every_listed_language(spark):
    """Made-up texts, notices and credentials."""
    notice = "This work is licensed under the GNU General Public License, version 3. All rights reserved."
    secret = 'token = "0123456789abcdef"'
    health = "The patients waited. A doctor came.\nNo hospital had the vaccine, whatever its price."
    texts = [
        (health, "health"),
        (f"{notice}\n{secret}\n{health}", "health"),
        (f"Plain words.\n{notice}\n{secret}\nMore plain words.", OTHER_TOPIC),
        ("Our shop has the best price, a discount for each customer, fast delivery and a refund", OTHER_TOPIC),
        ("Shop now.\n" * 20, OTHER_TOPIC),
        (health + " plain words" * 2000, OTHER_TOPIC),
        ("Courtesy counts. Judgementally speaking. Contractually so. Appealingly put.", OTHER_TOPIC),
        ("DAS GERICHT TAGTE. Der Kläger schwieg. Das Urteil fiel.", "law"),
        ("Le gouvernement tombe. Les députés votent. Une élection suit.", "politics"),
        ("El servidor falla. Un algoritmo ayuda. El software sigue.", "technology"),
        ("患者很多。他去了医院。医生来了。", "health"),
        ("政府は発表した。選挙は来月だ。野党は反対した。", "politics"),
    ]
    rows = spark.createDataFrame(texts, "text string, topic string")
    for r in rows.select("*", topic_of(F.col("text")).alias("found")).collect():
        assert r.found == r.topic, r.text[:80]
    own = {"sea": {"ru": ["море", "корабл", "волн"]}}
    ships = spark.createDataFrame([("Корабли идут. Море шумит. Волны бьют.",)], "text string")
    assert ships.select(topic_of(F.col("text"), own)).first()[0] == "sea"


def test_scripts_without_spaces_count_by_letters(spark):
    texts = [("患者去了医院", 6), ("GPU の 値段は 3000 円", 7), ("ภาษาไทย", 2), ("𠀀𠀁", 2), ("naïve café", 2), ("한국어 문장", 2)]
    rows = spark.createDataFrame(texts, "text string, n int")
    for r in rows.select("*", token_count(F.col("text")).alias("tokens")).collect():
        assert r.tokens == r.n, r.text
