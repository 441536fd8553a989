"""Near copies by MinHash beside a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np

from tidings.llm import minhash, queries


def shingles(text, words):
    split = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
    split = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in split]
    width = min(words, len(split))
    return {tuple(split[i : i + width]) for i in range(len(split) - width + 1)} if split else set()


def plain_groups(rows, words, percent):
    """[(id, set size, smallest id reachable)] by comparing all pairs."""
    sets = [shingles(text, words) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def made_up_texts(seed):
    """Texts with near copies, chains of them, a passage that many share, and odd rows."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = draw.choices(vocabulary, k=40)
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE\x0btwo", "one two", "É x", "é x", "z " * 5000]
    for _ in range(25):
        words = draw.choices(vocabulary, k=draw.randrange(3, 120))
        texts.append(" ".join(words))
        for _ in range(draw.randrange(6)):
            words = list(words)
            for _ in range(draw.randrange(1, 5)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [" ".join(passage + draw.choices(vocabulary, k=draw.choice([2, 4, 5, 40]))) for _ in range(60)]
    texts += draw.sample(texts, 10)
    draw.shuffle(texts)
    return [(3 * i, text) for i, text in enumerate(texts)]


def test_groups_against_all_pairs(spark):
    rows = made_up_texts(16)
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, digest string, node int").repartition(5)
    found = minhash.near_copy_groups(df, shingle_words=2)
    assert sorted(map(tuple, found.collect())) == plain_groups(rows, 2, 80)


def test_nearly_similar_texts_are_not_compared_in_pairs(spark, monkeypatch):
    base = [f"w{i}" for i in range(120)]
    draw, rows, compared = random.Random(4), [(0, " ".join(base))], []
    for i in range(1, 161):  # made-up texts: half are similar to the first, half not quite, and hardly any to each other
        words = list(base)
        for place in range(draw.randrange(10), 120, 24 if i % 2 else 12):
            words[place] = f"own{i}-{place}"
        rows.append((i, " ".join(words)))
    store = minhash.storage.stored

    def stored(df, name):
        found = store(df, name)
        if name == "near_copy_candidates":
            compared.append(found.count())
        return found

    monkeypatch.setattr(minhash.storage, "stored", stored)
    found = minhash.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2)
    assert sorted(map(tuple, found.collect())) == plain_groups(rows, 2, 80)
    assert sum(compared) < 4 * len(rows)


def test_parities_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 1 << 64, 900, dtype=np.uint64)
    for a, b in ((values[:400], values[20:410]), (values[:800], values[100:]), (values[:0], values[:3])):
        differ = len(np.setxor1d(a, b))
        assert 0 < np.bitwise_count((minhash.parities(a) ^ minhash.parities(b)).view(np.uint64)).sum() <= differ


def test_query_marks_one_of_each_group(spark, scratch_dir):
    rows = [(5, "a b c d"), (2, "A b  c d"), (9, None), (7, ""), (1, "e f"), (1, "e f")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = sorted(map(tuple, queries.similar_documents(spark, scratch_dir).collect()))
    assert found == [(1, 1, 1, True), (1, 1, 1, True), (2, 3, 2, True), (5, 3, 2, False), (7, 0, 7, True), (9, 0, 9, True)]


def test_no_documents(spark):
    assert minhash.near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_minhashes_estimate_similarity():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 1 << 64, 1500, dtype=np.uint64)
    a, b = (minhash.min_hashes(part, 2000) for part in (values[:1000], values[500:]))
    assert abs((a == b).mean() - 1 / 3) < 0.05
    assert minhash.half_keys(80) == 10
