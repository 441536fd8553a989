"""The filter audit beside a plain count, on small made-up rows."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from tidings.llm import filter_audit, queries

FILTERS = "ABC"


def test_positional_counts():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 10, 1000):
        words = rng.integers(0, 1 << 32, size, dtype=np.uint32)
        expected = [int(((words >> np.uint32(bit)) & 1).sum()) for bit in range(32)]
        assert filter_audit.positional_counts(words).tolist() == expected


def audited(rows, filters):
    """Plain audit of (part, set of failed filters, set of marks)."""
    found = {}
    for part in {row[0] for row in rows}:
        own = [row for row in rows if row[0] == part]
        removed_by = dict.fromkeys(filters, 0)
        for order in map("".join, permutations(filters)):
            alive = own
            for step, letter in enumerate(order, 1):
                lost = [row for row in alive if letter in row[1]]
                alive = [row for row in alive if letter not in row[1]]
                removed_by[letter] += len(lost)
                fails = sum(letter in row[1] for row in own)
                only = sum(row[1] == {letter} for row in own)
                marks = [sum(mark in row[2] for row in lost) for mark in ("good", "toxic")]
                found[part, order, step] = [len(alive), len(lost), fails - len(lost), only, *marks]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    return found


def by_key(df):
    return {tuple(row[:3]): list(row[3:]) for row in df.collect()}


def test_audit_against_plain_count(spark):
    draw = random.Random(2)
    subsets = [set(), {"A"}, {"B"}, {"A", "B"}, {"A", "B", "C"}, {"C"}]
    rows = [(draw.choice(["x", "y", ""]), draw.choice(subsets), set(draw.sample(["good", "toxic"], draw.randrange(3)))) for _ in range(300)]
    table = [(part or draw.choice([None, ""]), *(letter in failed or None for letter in FILTERS), "good" in marks, "toxic" in marks) for part, failed, marks in rows]
    df = spark.createDataFrame(table, "part string, A boolean, B boolean, C boolean, good boolean, toxic boolean").repartition(3)
    report = filter_audit.audit_filters(df, {f: F.col(f) for f in FILTERS}, F.col("part"), {m: F.col(m) for m in ("good", "toxic")})
    assert by_key(report) == audited(rows, FILTERS)


def test_no_rows_give_no_parts(spark):
    df = spark.createDataFrame([], "part string, A boolean")
    assert filter_audit.audit_filters(df, {"A": F.col("A")}, F.col("part")).count() == 0


def failed_filters(text, earlier):
    # str.split() would also split at other Unicode spaces.
    words = text.translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    capitals = sum("A" <= c <= "Z" for c in text)
    found = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * capitals > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": earlier,
    }
    return {letter for letter, failed in found.items() if failed}


def test_documents_with_odd_rows(spark, scratch_dir):
    long_text = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", long_text, long_text, "A a" * 20, "a b " * 60, long_text + " #", "\x0b".join(map(str, range(70))), long_text.upper(), "w " * 200_000]
    docs = [(i, text, ["s", None, "", "t"][i % 4], "en") for i, text in enumerate(texts)] + [(2, long_text, "s", "xx")]
    labels = [(2, 1, 0), (2, 1, 1), (3, 0, 1), (4, None, None), (8, 1, 1)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, part string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    rows = []
    for doc_id, text, source, _ in docs:
        earlier = any((other[1] or "") == (text or "") and other[0] < doc_id for other in docs)
        marks = {name for name, at in (("good", 1), ("toxic", 2)) if any(label[0] == doc_id and label[at] == 1 for label in labels)}
        rows.append((source or "", failed_filters(text or "", earlier), marks))
    assert by_key(queries.filter_interactions(spark, scratch_dir)) == audited(rows, "ABCDE")
