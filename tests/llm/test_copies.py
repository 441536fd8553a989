"""Exact and near copies against brute-force versions."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tidings.llm.components import smallest_connected
from tidings.llm.exact_copies import drop_copies, mark_copies
from tidings.llm.simhash import drop_near_copies, link_fingerprints, near_copy_groups, text_fingerprint, trie_links

SCHEMA = "doc_id long, text string, kept string"


def _rows():
    """Made-up texts: copies that differ in white space, a large group, near copies, nulls and repeated rows."""
    rng = random.Random(1)
    words = ["alpha", "Beta", "gamma", "délta", "eps", "zeta", "eta"]
    rows = [None, "", " \n", "a b", "ab", "a\u00a0b", "A b", "one two", "onetwo ", "x" * 70_000, "x" * 70_000 + " "]
    rows += ["the same text" + " " * (i % 3) for i in range(2500)]
    for _ in range(30):
        text = [rng.choice(words) for _ in range(200)]
        rows.append(" ".join(text))
        text[rng.randrange(200)] = "other"
        rows.append(" ".join(text))
    rows = [(i, t, "a clashing name") for i, t in enumerate(rows)]
    rng.shuffle(rows)
    return rows + [rows[0], rows[1], (None, "no id", None), (None, "no id", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5)


def test_exact_copies(docs):
    groups = defaultdict(list)
    for doc_id, text, _ in _rows():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    found = mark_copies(docs).collect()
    assert len(found) == len(_rows())
    kept = defaultdict(int)
    for r in found:
        key = re.sub(r"[\x20\x09-\x0D]", "", r.document.text or "")
        assert r.text_sha256 == hashlib.sha256(key.encode()).hexdigest()
        assert r.keep_id == min(groups[key])[2] and r.group_size == len(groups[key])
        assert not r.kept or r.document.doc_id == r.keep_id
        kept[key] += r.kept
    assert set(kept.values()) == {1}
    assert drop_copies(docs).count() == len(groups)
    assert drop_copies(docs).columns == docs.columns


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(prints, distance):
    """Components by comparing all pairs."""
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    values = sorted(prints)
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= distance:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {p: root(p) for p in values}


def test_near_copies(docs):
    prints = {text: _fingerprint(text) for _, text, _ in _rows()}
    roots = _roots(set(prints.values()), 4)
    least = defaultdict(list)
    for doc_id, text, _ in _rows():
        least[roots[prints[text]]].append((doc_id is None, doc_id))
    expected = sorted((str(i), prints[t], min(least[roots[prints[t]]])[1]) for i, t, _ in _rows())
    found = sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in near_copy_groups(docs).collect())
    assert found == expected
    kept = drop_near_copies(docs).select("doc_id").distinct().count()
    assert kept == len(least)
    assert text_fingerprint(None) == text_fingerprint(" \n") == 0


def test_dense_fingerprints_connect_like_all_pairs(spark):
    """Clusters of close values, enough to fill several chunks of a bucket."""
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**64, 12, dtype=np.uint64)
    values = set()
    for centre in centres:
        for _ in range(60):
            flips = rng.choice(64, rng.integers(0, 5), replace=False)
            values.add(int(centre) ^ sum(1 << int(f) for f in flips))
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = link_fingerprints(spark.createDataFrame(signed, "fingerprint long"), 4).collect()
    reached = {v: v for v in values}
    for a, b in links:
        assert ((a ^ b) % 2**64).bit_count() <= 64

    def root(p):
        while reached[p] != p:
            p = reached[p]
        return p

    for a, b in links:
        x, y = root(a % 2**64), root(b % 2**64)
        reached[max(x, y)] = min(x, y)
    assert {v: root(v) for v in values} == _roots(values, 4)


def test_trie_walk_prunes_to_the_same_links():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**14, 3000, dtype=np.uint64))
    forest = trie_links(keys, np.array([0, len(keys)]), 1, 0)
    expected = _roots({int(k) for k in keys}, 1)
    assert {int(k): int(keys[r]) for k, r in zip(keys, forest.root)} == expected


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1001)], "a long, b long")
    found = dict(smallest_connected(edges).collect())
    assert found == {**{i: 0 for i in range(1, 301)}, 1001: 1000}


def test_empty_tables(docs):
    none = docs.where("false")
    assert mark_copies(none).count() == near_copy_groups(none).count() == drop_near_copies(none).count() == 0


def test_odd_ids_cost_no_unrelated_document(spark):
    """Made-up documents: null ids, and one id with two different texts."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in ("ant", "bee", "cat", "dog"))
    rows = [(1, a), (None, a), (None, b), (2, a), (2, c), (3, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(((r.doc_id or 0, r.text) for r in drop_near_copies(docs).collect()))
    assert left == [(0, b), (0, d), (1, a), (2, c)]
