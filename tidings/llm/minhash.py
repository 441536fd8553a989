"""Near copies by MinHash with tensored banding, every link confirmed on whole shingle sets.

Two similar sets agree on a key of a few minhashes with a fair chance, so many
keys find them almost surely.  Here the keys are not hashed one by one: a small
left and a small right collection of half keys are combined, each left half with
each right half.  Ten and ten halves of two minhashes each give a hundred keys
of four, for 40 minhashes instead of 400.

Documents that share a key may be similar.  Equal sets are one node from the
start.  Then nodes are linked in two steps, so that a large group of near copies
costs about as many comparisons as it has members:

1. Each node is compared with the smallest nodes of its keys.  That joins nearly
   all of each group.
2. Nodes of keys that still hold several groups are settled completely, by their
   rarest shingles.  Two similar sets share one of those, while sets that are
   not quite similar mostly differ in them, however many keys they share.  Under
   each shingle, only nodes outside its largest group look for partners.

A comparison starts with what is known without the texts: set sizes, a byte of
each minhash, and parities, which tell in how many shingles two sets differ at
least.  What is left is decided on the whole texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidings.llm.components import smallest_connected
from tidings.sources import storage

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent of the shingles of both sets that they share

# Minhashes in half a key, and the greatest chance to miss a pair that is just similar enough.
HALF = 2
MISSED = 1e-4

# A set's shingles are dealt over so many places, and each place tells whether it got an odd number.  A multiple of 64.
PARITIES = 1024

# Documents fetched by broadcasting their keys; more are fetched by a shuffle.
BROADCAST_ROWS = 1_000_000

_BLOCK = 4096  # shingles hashed at once
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, with well spread bits
_TOP_BYTE = np.uint64(56)


def half_keys(similarity: int) -> int:
    """Half keys on each side, so that similar sets agree on a left and on a right one but for the chance MISSED."""
    agree = (similarity / 100) ** HALF
    return max(1, math.ceil(math.log(MISSED / 2) / math.log(1 - agree))) if agree < 1 else 1


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; of all its words if they are fewer; none without words."""
    words = (text or "").encode("utf-8").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    found = hashes[:n]
    for i in range(1, width):
        found = found * _MIX + hashes[i : i + n]
    return np.unique(found ^ (found >> np.uint64(32)))


def min_hashes(shingles: np.ndarray, functions: int) -> np.ndarray:
    """The smallest value of the shingles under each hash function."""
    draws = np.random.default_rng(0).integers(0, 1 << 64, (2, functions), dtype=np.uint64)
    flips, factors = draws[0], draws[1] | np.uint64(1)
    least = np.full(functions, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), _BLOCK):
        least = np.minimum(least, ((shingles[i : i + _BLOCK, None] ^ flips) * factors).min(axis=0))
    return least


def parities(shingles: np.ndarray) -> np.ndarray:
    """A bit for each of PARITIES places, set if an odd number of the shingles falls there."""
    places = (shingles % np.uint64(PARITIES)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=PARITIES) & 1).astype(np.uint8)).view(np.int64)


def _lists(rows: np.ndarray) -> pa.ListArray:
    """Each row of a table of 64-bit numbers as a list of longs."""
    starts = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(starts, np.ascontiguousarray(rows).view(np.int64).ravel())


def signature(text: Column, shingle_words: int, halves: int) -> Column:
    """Struct of a text's set size and digest, its parities, a byte of each minhash, and its left and right half keys."""

    @arrow_udf("struct<n_shingles: int, digest: binary, parities: array<long>, sketch: binary, left: array<long>, right: array<long>>")
    def of(texts: pa.Array) -> pa.Array:
        sizes, digests, hashes = [], [], np.zeros((len(texts), 2 * halves * HALF), dtype=np.uint64)
        odd = np.zeros((len(texts), PARITIES // 64), dtype=np.int64)
        for i, text in enumerate(texts):
            shingles = shingle_set(text.as_py(), shingle_words)
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            hashes[i], odd[i] = min_hashes(shingles, hashes.shape[1]), parities(shingles)
        sketches = [row.tobytes() for row in ((hashes * _MIX) >> _TOP_BYTE).astype(np.uint8)]
        keys = np.zeros((len(texts), 2 * halves), dtype=np.uint64) + np.arange(2 * halves, dtype=np.uint64)
        for i in range(HALF):
            keys = keys * _MIX + hashes[:, i::HALF]
        columns = [pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), _lists(odd), pa.array(sketches, pa.binary())]
        columns += [_lists(keys[:, :halves]), _lists(keys[:, halves:])]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "parities", "sketch", "left", "right"])

    return of(text)


def tensored_keys(nodes: DataFrame, halves: int) -> DataFrame:
    """(key, node): each left half key of a node combined with each right one."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(i).flatten().to_numpy().view(np.uint64).reshape(-1, halves) for i in (1, 2))
            keys = (left[:, :, None] * _MIX + right[:, None, :]) * _MIX
            whose = np.repeat(batch.column(0).to_numpy(), halves * halves)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(whose)], ["key", "node"])

    return nodes.select("node", "left", "right").mapInArrow(combine, "key long, node long")


def _agreeing(a: Column, b: Column) -> Column:
    """How many bytes of two sketches are equal."""

    @arrow_udf("int")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        both = [np.frombuffer(b"".join(side.to_pylist()), dtype=np.uint8).reshape(len(side), -1) for side in (left, right)]
        return pa.array((both[0] == both[1]).sum(axis=1, dtype=np.int32)) if len(left) else pa.array([], pa.int32())

    return of(a, b)


def _may_be_similar(a: str, b: str, similarity: int) -> Column:
    """Whether two sets can be similar enough, by the sizes and parities in the structs `a` and `b`.

    Sets differ in a shingle at least for each place whose parities differ, and
    for each shingle that one has more than the other.
    """
    sizes = [F.col(f"{side}.n_shingles").cast("long") for side in (a, b)]
    odd = [F.bit_count(F.get(f"{a}.parities", i).bitwiseXOR(F.get(f"{b}.parities", i))) for i in range(PARITIES // 64)]
    differ = F.greatest(reduce(add, odd), F.abs(sizes[0] - sizes[1]))
    return 100 * (sizes[0] + sizes[1] - differ) >= similarity * (sizes[0] + sizes[1] + differ)


def _shingles(text: Column, shingle_words: int) -> Column:
    """A text's distinct shingles, hashed."""

    @arrow_udf("array<long>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(text.as_py(), shingle_words).view(np.int64) for text in texts], pa.list_(pa.int64()))

    return of(text)


def _similar(a: Column, b: Column, shingle_words: int, similarity: int) -> Column:
    """Whether the whole shingle sets of two texts are similar enough."""

    @arrow_udf("boolean")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        found, last, own = [], None, None
        for x, y in zip(left, right):
            if x.as_py() != last or own is None:  # rows come sorted by their left text
                last = x.as_py()
                own = shingle_set(last, shingle_words)
            other = shingle_set(y.as_py(), shingle_words)
            shared = len(np.intersect1d(own, other, assume_unique=True))
            found.append(100 * shared >= similarity * (len(own) + len(other) - shared))
        return pa.array(found, pa.bool_())

    return of(a, b)


class _Comparison:
    """Compares nodes, each a distinct shingle set with one document that has it."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, shingle_words: int, similarity: int):
        self.docs, self.nodes, self.shingle_words, self.similarity = docs, nodes, shingle_words, similarity

    def promising(self, pairs: DataFrame) -> DataFrame:
        """The distinct `pairs` of nodes a and b that sizes, parities and sketches don't rule out."""
        about = [self.nodes.select(F.col("node").alias(side), F.struct("n_shingles", "parities", "sketch").alias(f"of_{side}")) for side in "ab"]
        known = pairs.distinct().join(about[0], "a").join(about[1], "b")
        near = known.where(_may_be_similar("of_a", "of_b", self.similarity))
        # Similar sets agree on most minhashes; half of what is expected leaves out one pair in 10^8.
        agreeing = _agreeing(F.col("of_a.sketch"), F.col("of_b.sketch"))
        return near.where(200 * agreeing >= self.similarity * F.length("of_a.sketch")).select(pairs.columns)

    def texts(self, nodes: DataFrame) -> DataFrame:
        """(node, text) of each of the distinct `nodes`."""
        wanted = storage.stored(nodes.join(self.nodes.select("node", "id", "text_hash"), "node"), "near_copy_rows")
        few = wanted.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
        same = self.docs["id"].eqNullSafe(wanted["id"]) & (self.docs["text_hash"] == wanted["text_hash"])
        return self.docs.join(F.broadcast(wanted) if few else wanted, same).groupBy("node").agg(F.first("text").alias("text"))

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose whole sets are similar."""
        pairs = storage.stored(pairs, "near_copy_candidates")
        texts = self.texts(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        a, b = (texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
        read = pairs.join(b, "b").join(a, "a")
        similar = _similar(F.col("text_a"), F.col("text_b"), self.shingle_words, self.similarity)
        return storage.stored(read.where(similar).select("a", "b"), "near_copy_links")

    def rarest_shingles(self, rooted: DataFrame) -> DataFrame:
        """(shingle, root, of): the rarest shingles of each node of `rooted` (node, root), one of which it shares with any similar node.

        `of` has the node, its size and parities, and in `rest` how many of its
        shingles some other node holds and are not rarer than this one.
        """
        shingles = self.texts(rooted.select("node")).select("node", F.explode(_shingles(F.col("text"), self.shingle_words)).alias("shingle"))
        shingles = storage.stored(shingles, "open_shingles")
        held = shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1"), "shingle")
        ordered = held.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("held"))
        known = ordered.join(rooted, "node").join(self.nodes.select("node", "n_shingles", "parities"), "node")
        rows = known.select("*", F.posexplode("held").alias("place", "one")).withColumn("rest", F.size("held") - F.col("place"))
        # If this is the rarest one that two sets share, they share no more than the rest.
        rows = rows.where(100 * F.col("rest").cast("long") >= self.similarity * F.col("n_shingles").cast("long"))
        return rows.select("one.shingle", "root", F.struct("node", "n_shingles", "parities", "rest").alias("of"))

    def apart(self, rooted: DataFrame) -> DataFrame:
        """The distinct pairs (a, b) of nodes with different roots that may be similar."""
        rare = storage.stored(self.rarest_shingles(rooted), "rarest_shingles")
        groups = rare.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle")
        largest = groups.agg(F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("groups")).where("groups > 1")
        largest = largest.select("shingle", F.col("most.root").alias("largest"))
        seekers = rare.join(largest, "shingle").where("root <> largest").select("shingle", "largest", F.col("root").alias("own"), F.col("of").alias("seeker"))
        once = (F.col("root") == F.col("largest")) | (F.col("seeker.node") < F.col("of.node"))
        shared = F.least("seeker.rest", "of.rest").cast("long")
        enough = (100 + self.similarity) * shared >= self.similarity * (F.col("seeker.n_shingles").cast("long") + F.col("of.n_shingles"))
        near = (F.col("root") != F.col("own")) & once & enough & _may_be_similar("seeker", "of", self.similarity)
        found = seekers.join(rare, "shingle").where(near)
        return found.select(F.least("seeker.node", "of.node").alias("a"), F.greatest("seeker.node", "of.node").alias("b")).distinct()


def _node_groups(comparison: _Comparison, keyed: DataFrame) -> DataFrame:
    """(node, root) of all nodes linked to a smaller one, from the rows (key, node) of keys that several nodes share."""
    first = keyed.groupBy("key").agg(F.min("node").alias("a"))
    pairs = keyed.join(first, "key").where("a < node").select("a", F.col("node").alias("b"))
    links = comparison.links(comparison.promising(pairs))
    rooted = keyed.select("key", "node").join(smallest_connected(links), "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    several = rooted.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    still_open = storage.stored(rooted.join(several, "key", "left_semi").select("node", "root").distinct(), "open_nodes")
    return smallest_connected(links.union(comparison.links(comparison.apart(still_open))))


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY
) -> DataFrame:
    """One row per document: its id, `n_shingles` and `component_id`.

    Words are parted by ASCII white space and compared without the case of A-Z.
    Documents are linked if they share `similarity` percent of the distinct
    shingles that either has.  `component_id` is the smallest id reachable over
    links, the document's own included.  A text with fewer words than a shingle
    is one shingle; null texts and those without words are linked to nothing.
    Rows that repeat an id keep one row each; null ids never name a component
    unless it has no other.
    """
    halves = half_keys(similarity)
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    rows = read.select("id", "text_hash", signature(F.col("text"), shingle_words, halves).alias("s")).select("id", "text_hash", "s.*")
    rows = storage.stored(rows, "shingle_signatures")

    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash", "n_shingles", "parities", "sketch", "left", "right")).alias("first")
    nodes = rows.where("n_shingles > 0").groupBy("digest").agg(first).select(F.monotonically_increasing_id().alias("node"), "digest", "first.*")
    nodes = storage.stored(nodes, "shingle_sets")  # node numbers hold only once they are written

    keyed = tensored_keys(nodes, halves)
    shared = keyed.groupBy("key").agg(F.count("*").alias("nodes")).where("nodes > 1")
    keyed = storage.stored(keyed.join(shared, "key", "left_semi"), "shared_keys")

    groups = _node_groups(_Comparison(read, nodes, shingle_words, similarity), keyed)
    rooted = nodes.join(groups, "node", "left").select("digest", "id", F.coalesce("root", "node").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("digest", "component_id")
    found = rows.select("id", "n_shingles", "digest").join(named, "digest", "left")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
