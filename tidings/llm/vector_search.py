"""Exact top-k inner products over a bit-sliced index.

Vectors hold integers.  An index block stores, for some thousand vectors, one
bitmap per dimension and binary digit.  A query's scores over a block come from
adding those bitmaps with carry-save adders: 64 rows at a time in each machine
word.  The sum is again a set of bitmaps, most significant first, and walking
down from the first one finds the k-th best score.

The sum uses only the leading digits of each component.  What the omitted
digits can add is bounded, so every row that could still belong to the top k is
known; those few are scored exactly from all digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors per index block, on average; a block of 64 dimensions takes about 1 MB.
BLOCK_ROWS = 8192

# Parts into which the queries of a block are dealt, each with its copy of the block.
QUERY_PARTS = 4

# Leading digits of a component that take part in the bitmap sum.
LEADING_DIGITS = 7

INDEX_SCHEMA = "block int, ids binary, dims int, digits int, slices binary"
HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantise(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or has null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), dtype=bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _unpack(words: np.ndarray, rows: int) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little")[:rows].astype(bool)


class Block:
    """One index block: `slices[digit, dimension]` is a bitmap over its rows, in two's complement."""

    def __init__(self, ids: np.ndarray, slices: np.ndarray):
        self.ids, self.slices = ids, slices
        digits, self.dims, self.words = slices.shape
        self.omitted = max(0, digits - LEADING_DIGITS)
        leading = slices[self.omitted :].reshape(-1, self.words)
        # Complements follow the bitmaps: a negative weight is a positive one of the complement, less a constant.
        self.leading = np.concatenate([leading, ~leading])
        self.everyone = _pack(np.ones(len(ids), dtype=bool))

    @classmethod
    def build(cls, ids: list[int], vectors: list[list[int]]) -> Block:
        """Index vectors; shorter ones are filled with zeros."""
        dims = max(map(len, vectors))
        matrix = np.zeros((len(vectors), dims), dtype=np.int64)
        for row, vector in zip(matrix, vectors):
            row[: len(vector)] = vector
        digits = 1 + max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)) - 1, 0).bit_length()
        slices = np.stack([_pack(((matrix >> d) & 1).T.astype(bool)) for d in range(digits)])
        return cls(np.array(ids, dtype=np.int64), slices)

    def _bitmaps_by_weight(self, query: np.ndarray) -> dict[int, np.ndarray]:
        """For each power of two, the leading bitmaps to add with that weight."""
        digits, by_weight = len(self.slices) - self.omitted, {}
        size, negative = np.abs(query), query < 0
        for place in range(int(size.max(initial=0)).bit_length()):
            dims = np.flatnonzero((size >> place) & 1)
            for d in range(digits):
                inverted = negative[dims] != (d == digits - 1)
                chosen = dims + d * self.dims + inverted * digits * self.dims
                by_weight.setdefault(place + d, []).append(chosen)
        return {w: np.concatenate(parts) for w, parts in by_weight.items()}

    def _sum(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of the sum over leading digits, least significant first, and its greatest possible error."""
        waiting = {w: self.leading[rows] for w, rows in self._bitmaps_by_weight(query).items()}
        total, weight = [], 0
        while waiting:
            rows = waiting.pop(weight, np.zeros((0, self.words), dtype=np.uint64))
            carried = [waiting.pop(weight + 1)] if weight + 1 in waiting else []
            while len(rows) > 1:
                n = len(rows) // 3
                if n:
                    a, b, c, rest = rows[:n], rows[n : 2 * n], rows[2 * n : 3 * n], rows[3 * n :]
                    either = a ^ b
                    carried.append((a & b) | (either & c))
                    rows = np.concatenate([either ^ c, rest])
                else:
                    carried.append(rows[:1] & rows[1:])
                    rows = rows[:1] ^ rows[1:]
            total.append(rows[0] if len(rows) else np.zeros(self.words, dtype=np.uint64))
            if carried:
                waiting[weight + 1] = np.concatenate(carried)
            weight += 1
        return total, int(np.abs(query).sum())

    def _at_least_kth(self, total: list[np.ndarray], among: np.ndarray, k: int, slack: int) -> np.ndarray:
        """Bitmap of the rows whose sum is at least the k-th largest less `slack`."""
        above, level, kth = np.zeros_like(among), among, 0
        for place in range(len(total) - 1, -1, -1):
            found = above | (level & total[place])
            if int(np.bitwise_count(found).sum()) >= k:
                level, kth = level & total[place], kth | (1 << place)
            else:
                above, level = found, level & ~total[place]
        least = max(0, kth - slack)
        above, level = np.zeros_like(among), among
        for place in range(len(total) - 1, -1, -1):
            if (least >> place) & 1:
                level = level & total[place]
            else:
                above, level = above | (level & total[place]), level & ~total[place]
        return above | level

    def _exact(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Scores of some rows from all digits."""
        bits = (self.slices[:, :, rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)
        weights = np.int64(1) << np.arange(len(self.slices), dtype=np.int64)
        weights[-1] = -weights[-1]
        return query @ np.tensordot(weights, bits.astype(np.int64), axes=1)

    def top(self, query_id: int, query: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than the query's own; ties go to smaller ids."""
        vector = np.zeros(self.dims, dtype=np.int64)
        known = min(len(query), self.dims)
        vector[:known] = query[:known]
        among = self.everyone & ~_pack(self.ids == query_id)
        chosen = among
        if int(np.bitwise_count(among).sum()) > k:
            # In units of the leading digits, omitted ones add less than 1 for each unit of the query's weights.
            total, slack = self._sum(vector)
            chosen = self._at_least_kth(total, among, k, slack if self.omitted else 0) if total else among
        rows = np.flatnonzero(_unpack(chosen, len(self.ids)))
        scores = self._exact(rows, vector)
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][order], scores[order]


def build_index(vectors: DataFrame, blocks: int) -> DataFrame:
    """Index blocks of (id, vector) rows; an id that occurs twice counts once, with its smallest vector."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, rows = None, [], []

        def index() -> pa.RecordBatch:
            built = Block.build(ids, rows)
            values = [block, built.ids.tobytes(), built.dims, len(built.slices), built.slices.tobytes()]
            types = [pa.int32(), pa.binary(), pa.int32(), pa.int32(), pa.binary()]
            names = ["block", "ids", "dims", "digits", "slices"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            for b, i, v in zip(*(column.to_pylist() for column in batch.columns)):
                if b != block and ids:
                    yield index()
                    ids, rows = [], []
                block = b
                if not ids or i != ids[-1]:
                    ids.append(i)
                    rows.append(v)
        if ids:
            yield index()

    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "vector")
    return dealt.repartition("block").sortWithinPartitions("block", "id", "vector").mapInArrow(build, INDEX_SCHEMA)


def top_inner_products(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    scale: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The k best rows for each query row, by exact integer inner product of quantised vectors.

    Columns: query_id, rank (from 1), vec_id, score.  Ties go to smaller ids; a
    row never answers its own id; fewer than k rows are all returned.  Vectors
    that are null or hold null or non-finite components, and null ids, take no
    part.  Missing trailing components count as zero.  Scores must fit 64 bits.
    """
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"),
        quantise(F.col(vector_col), scale).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).where("id IS NOT NULL AND vector IS NOT NULL")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))

    parts = F.explode(F.sequence(F.lit(0), F.lit(QUERY_PARTS - 1)))
    index = build_index(rows, blocks).select(
        "*", parts.alias("part"), F.lit(None).cast("long").alias("query_id"), F.lit(None).cast("array<long>").alias("query")
    )
    queries = (
        rows.where("is_query")
        .groupBy("id")
        .agg(F.min("vector").alias("query"))
        .select(
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
            F.pmod(F.xxhash64("id"), F.lit(QUERY_PARTS)).cast("int").alias("part"),
            F.col("id").alias("query_id"),
            "query",
        )
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block comes before its queries and stays until the next block."""
        at, block = None, None
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            number, part, query_id, query, ids, dims, digits, slices = batch.columns
            for i in range(batch.num_rows):
                if not query_id[i].is_valid:
                    at = number[i].as_py(), part[i].as_py()
                    bitmaps = np.frombuffer(slices[i].as_py(), dtype=np.uint64)
                    row_ids = np.frombuffer(ids[i].as_py(), dtype=np.int64)
                    words = -(-len(row_ids) // 64)
                    block = Block(row_ids, bitmaps.reshape(digits[i].as_py(), dims[i].as_py(), words))
                elif at == (number[i].as_py(), part[i].as_py()):
                    own = query_id[i].as_py()
                    hits, scores = block.top(own, query[i].as_py(), k)
                    found.append((np.full(len(hits), own), hits, scores))
            if found:
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    columns = ["block", "part", "query_id", "query", "ids", "dims", "digits", "slices"]
    work = index.unionByName(queries, allowMissingColumns=True).select(*columns)
    hits = (
        work.repartition("block", "part")
        .sortWithinPartitions("block", "part", F.col("query_id").asc_nulls_first())
        .mapInArrow(search, HIT_SCHEMA)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
