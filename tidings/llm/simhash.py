"""Near copies by SimHash fingerprints, linked by a self-join of binary tries.

Two fingerprints that differ in at most d bits agree on at least one of d + 1
segments.  For each segment, fingerprints that agree on it are gathered in one
bucket: the subtrie below that segment.  Within a bucket, pairs of trie nodes
are walked down together.  A pair carries the number of bits in which its two
prefixes differ and is dropped when that exceeds the budget.

Links leave a bucket as a spanning forest, not as all pairs, so a large group
of near copies costs as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidings.llm.components import smallest_connected
from tidings.sources import storage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BITS = 64

# A bucket with more fingerprints is dealt into chunks, and each two chunks are joined together.
CHUNK = 8192

# Node pairs with at most so many fingerprint pairs are compared directly.
LEAF_PAIRS = 64

# Fingerprint or node pairs held at once.
PAIRS_AT_ONCE = 1 << 20

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of a whole text; 0 if it has no words."""
    words = (text or "").encode("utf-8").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle_words, len(words)) - 1 :] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    hashes = [digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of each text, as a signed long."""

    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return of(text)


class Forest:
    """Connected parts among the numbers 0 to n - 1."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _all_pairs(lo1: np.ndarray, n1: np.ndarray, lo2: np.ndarray, n2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every member of the first range beside every member of the second, for each pair of ranges."""
    sizes = n1 * n2
    which = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return lo1[which] + at // n2[which], lo2[which] + at % n2[which]


def trie_links(keys: np.ndarray, starts: np.ndarray, budget: int, first_bit: int) -> Forest:
    """Link keys of the same bucket that differ in at most `budget` bits.

    `keys` are distinct within a bucket and sorted there; bucket i spans
    keys[starts[i]:starts[i + 1]], whose first `first_bit` bits are equal.
    """
    forest = Forest(len(keys))
    # Node pairs at one depth: two ranges of keys, and the bits in which their prefixes differ.
    pairs = np.stack([starts[:-1], starts[1:], starts[:-1], starts[1:], np.zeros(len(starts) - 1, dtype=np.int64)])
    stack = [(first_bit, pairs)]
    while stack:
        depth, pairs = stack.pop()
        lo1, hi1, lo2, hi2, errors = pairs
        n1, n2 = hi1 - lo1, hi2 - lo2
        small = (n1 * n2 <= LEAF_PAIRS) | (depth == BITS)
        a, b = _all_pairs(lo1[small], n1[small], lo2[small], n2[small])
        near = (a < b) & (np.bitwise_count(keys[a] ^ keys[b]) <= budget)
        forest.link(a[near], b[near])

        lo1, hi1, lo2, hi2, errors = pairs[:, ~small]
        if not len(lo1):
            continue
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1), dtype=np.int64)])
        mid1, mid2 = hi1 - (ones[hi1] - ones[lo1]), hi2 - (ones[hi2] - ones[lo2])
        same = lo1 == lo2
        below = np.concatenate(
            [
                np.stack([lo1, mid1, lo2, mid2, errors]),
                np.stack([mid1, hi1, mid2, hi2, errors]),
                np.stack([lo1, mid1, mid2, hi2, errors + 1]),
                np.stack([mid1, hi1, lo2, mid2, errors + 1])[:, ~same],
            ],
            axis=1,
        )
        alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
        below = below[:, alive]
        # A bounded part at a time, the deepest first, keeps memory bounded.
        step = PAIRS_AT_ONCE // LEAF_PAIRS
        stack += [(depth + 1, below[:, i : i + step]) for i in range(0, below.shape[1], step)]
    return forest


def _rotate(keys: np.ndarray, by: np.ndarray | int) -> np.ndarray:
    """Rotate 64-bit keys left."""
    by = np.asarray(by, dtype=np.uint64)
    return (keys << by) | (keys >> ((np.uint64(BITS) - by) % np.uint64(BITS)))


def link_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `max_distance` bits.

    `fingerprints` has one column `fingerprint` of distinct longs.  The links
    form a spanning forest of each bucket; together they connect exactly what
    all close pairs would.
    """
    segments = max_distance + 1
    width = BITS // segments
    if width < 1:
        raise ValueError("max_distance must be below 64")

    left, right = F.shiftleft, F.shiftrightunsigned
    turned = [
        F.struct(F.lit(s).alias("segment"), (left("fingerprint", s * width).bitwiseOR(right("fingerprint", BITS - s * width)) if s else F.col("fingerprint")).alias("key"))
        for s in range(segments)
    ]
    placed = fingerprints.select(F.explode(F.array(*turned)).alias("t")).select(
        "t.segment", "t.key", right("t.key", BITS - width).alias("bucket")
    )
    # At most segments * 2^width rows.
    sizes = placed.groupBy("segment", "bucket").agg(F.ceil(F.count("*") / CHUNK).alias("chunks")).where("chunks > 1")
    dealt = placed.join(F.broadcast(sizes), ["segment", "bucket"], "left").withColumn(
        "chunk", F.coalesce(F.pmod(F.xxhash64("key"), F.col("chunks")), F.lit(0))
    )
    partner = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("chunks"), F.lit(1)) - 1))
    units = dealt.select("segment", "bucket", "key", "chunk", partner.alias("other")).select(
        "segment", "bucket", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "key"
    )
    unit = ["segment", "bucket", "low", "high"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            # Signed order within a bucket is bit order, as its members share the leading bits.
            keys = rows[4].view(np.uint64)
            new = np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(axis=0)) + 1
            starts = np.concatenate([[0], new, [len(keys)]])
            forest = trie_links(keys, starts, max_distance, width)
            linked = np.flatnonzero(forest.root != np.arange(len(keys)))
            back = (BITS - rows[0][linked] * width) % BITS
            ends = [_rotate(keys[i], back).view(np.int64) for i in (linked, forest.root[linked])]
            return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

        waiting = np.zeros((5, 0), dtype=np.int64)
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            waiting = np.concatenate([waiting, rows], axis=1)
            whole = np.flatnonzero((waiting[:4] != waiting[:4, -1:]).any(axis=0))
            if len(whole):
                yield links(waiting[:, : whole[-1] + 1])
                waiting = waiting[:, whole[-1] + 1 :]
        if waiting.shape[1]:
            yield links(waiting)

    return units.repartition(*unit).sortWithinPartitions(*unit, "key").mapInArrow(join, "a long, b long")


def _with_roots(distinct: DataFrame, max_distance: int) -> DataFrame:
    """`distinct`, one row per `fingerprint`, with `root`: the smallest fingerprint that each is connected to."""
    roots = smallest_connected(link_fingerprints(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left")
    return rooted.select(*(distinct[c] for c in distinct.columns), F.coalesce("root", "fingerprint").alias("root"))


def near_copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: its id, `fingerprint` (long) and `component_id`.

    `component_id` is the smallest id reachable over fingerprints that differ
    in at most `max_distance` bits.  Null and empty texts have fingerprint
    zero and are linked like others.  Rows that repeat an id keep one row
    each; null ids never name a component unless it has no other.
    """
    spark = docs.sparkSession
    printed = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"))
    printed = storage.write_and_read(printed, storage.fresh_path(spark, "fingerprints"))
    distinct = printed.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    distinct = storage.write_and_read(distinct, storage.fresh_path(spark, "distinct_fingerprints"))

    rooted = _with_roots(distinct, max_distance)
    components = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """`docs` with exactly one row of each group of near copies, the one with the smallest id.

    Null ids come last.  Of rows that also repeat the id, or of a group without
    ids, one stays.
    """
    rows = docs.select(
        F.struct("*").alias("document"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"), F.monotonically_increasing_id().alias("row")
    )
    rows = storage.stored(rows, "fingerprinted_documents")  # row numbers hold only once they are written
    doc_id = F.col("document")[id_col]
    first = F.min(F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), "row")).alias("first")
    distinct = storage.stored(rows.groupBy("fingerprint").agg(first), "distinct_fingerprints")
    kept = _with_roots(distinct, max_distance).groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")
