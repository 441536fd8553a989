"""Vector codes beside a plain Lloyd search that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tidings.llm import queries, vector_codes


def squares(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def plain_codes(rows, parts=8, entries=16, rounds=6, scale=4096):
    """{position in rows: (code, error)} and the codebooks."""
    kept = []
    for place, (vec_id, vector, *_) in enumerate(rows):
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, [math.floor(scale * x) for x in vector], place))
    width = len(kept[0][1]) // parts

    def cut(vector, part):
        return vector[part * width : (part + 1) * width]

    starts = sorted(kept)[:entries]
    books = [[cut(vector, part) for _, vector, _ in starts] for part in range(parts)]
    for turn in range(rounds + 1):
        chosen = [[min(range(len(book)), key=lambda e: (squares(cut(v, part), book[e]), e)) for part, book in enumerate(books)] for _, v, _ in kept]
        if turn == rounds:
            break
        for part, book in enumerate(books):
            for entry in range(len(book)):
                own = [cut(v, part) for (_, v, _), codes in zip(kept, chosen) if codes[part] == entry]
                if own:
                    book[entry] = [sum(column) // len(own) for column in zip(*own)]
    found = {}
    for (_, vector, place), codes in zip(kept, chosen):
        error = sum(squares(cut(vector, part), books[part][code]) for part, code in enumerate(codes))
        found[place] = ("".join(f"{code:02x}" for code in codes), error)
    return found, books


def random_rows(n, seed, width=16):
    """Made-up vectors around a few centres, with repeated rows and unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (5, width))
    labels = rng.integers(0, 5, n)
    vectors = np.float32(centres[labels] + rng.normal(0, 0.03, (n, width))).tolist()
    rows = [(i * 3, v, int(label) if label else None) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(-1, None, 1), (-2, [None] * width, 1), (-3, [math.nan] + [0.0] * (width - 1), 2), (-4, [math.inf] * width, 2)]
    return rows + rows[:10] + rows[20:24]


@pytest.mark.parametrize("n, block", [(12, 8192), (700, 8192), (700, 64)])
def test_codes_against_plain_search(spark, scratch_dir, monkeypatch, n, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    rows = random_rows(n, n)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    expected, books = plain_codes(rows)
    by_label = Counter()
    for place, (_, error) in expected.items():
        by_label[rows[place][2]] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    wanted = Counter((rows[place][0], code, error, by_label[rows[place][2]], digest) for place, (code, error) in expected.items())
    assert Counter(map(tuple, queries.compressed_vectors(spark, scratch_dir).collect())) == wanted


def test_tree_covers_its_points_and_decides_most_at_once():
    rng = np.random.default_rng(4)
    points = np.rint(rng.normal(0, 2000, (6, 4))[rng.integers(0, 6, 3000)] + rng.normal(0, 20, (3000, 4))).astype(np.int64)
    tree = vector_codes.build_tree(points)
    ordered = points[tree.order]
    for node in range(len(tree.first)):
        inside = ordered[tree.first[node] : tree.last[node]]
        assert np.sqrt(((inside - tree.centre[node]) ** 2).sum(axis=1).max()) <= tree.radius[node] + 1e-9
    first, last, nearest = vector_codes.assign_runs(tree, ordered, points[:6])
    assert (last - first).sum() == len(points)
    assert len(first) < len(points) / 2


def test_equal_entries_and_no_vectors(spark):
    rows = [(i, [1.0, 2.0] * 4, "a") for i in range(40)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    coded, _ = vector_codes.compress_vectors(df)
    assert {(bytes(r.codes), r.error) for r in coded.collect()} == {(bytes(8), 0)}
    coded, codebooks = vector_codes.compress_vectors(df.where("vec_id < 0"))
    assert coded.count() == 0 and codebooks.size == 0
