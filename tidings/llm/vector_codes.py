"""Vector compression by product quantisation, its codebooks learned over cover trees.

Vectors are cut into parts, and each part is stored as the number of the nearest
entry of a small codebook.  The codebooks come from Lloyd's rounds: assign every
part to its nearest entry, then move each entry to the mean of its parts.

Each block of vectors keeps one cover tree for each part position, built once.
A node covers a run of neighbouring points within its radius.  If the node's
centre is nearer to one entry than to any other by more than twice the radius,
the triangle inequality gives the whole run to that entry, and cumulative sums
give the run's sum without touching its points.  Other nodes hand the question
to their children; only undecided leaves compare their points one by one.  The
result is the same as comparing everything with everything, in whole numbers.

What leaves a block in a round is one sum for each entry, so a round shuffles
next to nothing however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.sources import storage

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

# Vectors that share their trees.
BLOCK = 8192

# A node with no more points than this has no children.
LEAF = 16

# Scaled components are stored in 32 bits, and sums of their squares must fit 64.
LARGEST = 1 << 26


@dataclass
class CoverTree:
    """Points in tree order; node i covers points[first[i]:last[i]] within radius[i] of centre[i].

    The children of node i are the nodes child[i] to child[i + 1] - 1.
    """

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    child: np.ndarray


def _squares(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each of `to`."""
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in to], axis=1)


def build_tree(points: np.ndarray) -> CoverTree:
    """A cover tree over the rows of an integer array, its radius at least halved at every level.

    Children of a node are centred on points more than half the node's radius
    apart, and together cover it.
    """
    order = np.arange(len(points))
    first, last, centre, radius, child = [0], [len(points)], [0], [0.0], []
    radius[0] = float(np.sqrt(((points - points[0]) ** 2).sum(axis=1).max()))
    node = 0
    while node < len(first):  # breadth first, so siblings are neighbours
        child.append(len(first))
        lo, hi = first[node], last[node]
        if hi - lo > LEAF and radius[node] > 0:
            own = order[lo:hi]
            inside = points[own]
            limit = radius[node] ** 2 / 4
            centres, nearest = [centre[node]], np.zeros(len(own), dtype=np.int64)
            gaps = ((inside - points[centre[node]]) ** 2).sum(axis=1)
            while gaps.max() > limit:
                farthest = int(gaps.argmax())
                squares = ((inside - inside[farthest]) ** 2).sum(axis=1)
                closer = squares < gaps
                nearest[closer], gaps = len(centres), np.minimum(gaps, squares)
                centres.append(int(own[farthest]))
            by_centre = np.argsort(nearest, kind="stable")
            order[lo:hi] = own[by_centre]
            sizes = np.bincount(nearest, minlength=len(centres))
            ends = np.cumsum(sizes)
            reach = np.sqrt(np.maximum.reduceat(gaps[by_centre], ends - sizes))
            first += (lo + ends - sizes).tolist()
            last += (lo + ends).tolist()
            centre += centres
            radius += reach.tolist()
        node += 1
    child.append(len(first))
    return CoverTree(order, np.array(first), np.array(last), points[centre], np.array(radius), np.array(child))


def assign_runs(tree: CoverTree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (first, last, entry) that cover all points, in tree order, each with its nearest entry; ties to the lower."""
    runs, nodes = [], np.array([0])
    while len(nodes):
        distances = np.sqrt(_squares(tree.centre[nodes], entries))
        nearest = distances.argmin(axis=1)
        best = distances[np.arange(len(nodes)), nearest]
        distances[np.arange(len(nodes)), nearest] = np.inf
        # The margin keeps rounded roots from deciding a tie.
        sure = distances.min(axis=1) - best > 2 * tree.radius[nodes] + 1e-6 * (1 + best)
        runs.append((tree.first[nodes[sure]], tree.last[nodes[sure]], nearest[sure]))
        open_nodes = nodes[~sure]
        children = tree.child[open_nodes + 1] - tree.child[open_nodes]
        leaves = open_nodes[children == 0]
        sizes = tree.last[leaves] - tree.first[leaves]
        at = np.repeat(tree.first[leaves] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        if len(at):
            runs.append((at, at + 1, _squares(points[at], entries).argmin(axis=1)))
        begin, n = tree.child[open_nodes], children
        nodes = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())
    return tuple(np.concatenate(column) for column in zip(*runs))


def _blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors (id, label, components) with the cover tree of each part position, as stored rows."""
    arrays = ["order", "first", "last", "centre", "radius", "child"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: pa.Table) -> pa.RecordBatch:
            components = rows["components"].combine_chunks()
            points = components.flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, parts, -1)
            trees = []
            for part in range(parts):
                own = np.ascontiguousarray(points[:, part])
                tree = build_tree(own)
                trees.append({"points": own[tree.order].astype(np.int32).tobytes()} | {name: getattr(tree, name).tobytes() for name in arrays})
            kinds = pa.struct([(name, pa.binary()) for name in ["points", *arrays]])
            columns = [pa.array([rows[name].to_pylist()], pa.list_(kind)) for name, kind in (("id", pa.int64()), ("label", pa.string()))]
            return pa.RecordBatch.from_arrays([*columns, pa.array([trees], pa.list_(kinds))], ["ids", "labels", "trees"])

        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            while n >= BLOCK:
                rows = pa.Table.from_batches(waiting)
                yield block(rows.slice(0, BLOCK))
                waiting, n = rows.slice(BLOCK).to_batches(), n - BLOCK
        if n:
            yield block(pa.Table.from_batches(waiting))

    fields = ", ".join(f"{name}: binary" for name in ["points", *arrays])
    return storage.stored(vectors.mapInArrow(build, f"ids array<long>, labels array<string>, trees array<struct<{fields}>>"), "vector_trees")


def _read_tree(stored: dict, width: int) -> tuple[CoverTree, np.ndarray]:
    whole = {name: np.frombuffer(stored[name], dtype=np.int64) for name in ("order", "first", "last", "child")}
    points = np.frombuffer(stored["points"], dtype=np.int32).astype(np.int64).reshape(-1, width)
    centre = np.frombuffer(stored["centre"], dtype=np.int64).reshape(-1, width)
    return CoverTree(centre=centre, radius=np.frombuffer(stored["radius"]), **whole), points


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the rounded-down mean of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, stored in enumerate(trees.as_py()):
                    tree, points = _read_tree(stored, width)
                    first, last, nearest = assign_runs(tree, points, codebooks[part])
                    counted = np.column_stack([points, np.ones(len(points), dtype=np.int64)])
                    upto = np.concatenate([np.zeros((1, width + 1), dtype=np.int64), counted.cumsum(axis=0)])
                    np.add.at(total[part], nearest, upto[last] - upto[first])
        at = np.indices(total.shape).reshape(3, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*map(pa.array, at), pa.array(total.ravel())], ["part", "entry", "place", "total"])

    totals = blocks.select("trees").mapInArrow(sums, "part int, entry int, place int, total long")
    moved = np.zeros((parts, entries, width + 1), dtype=np.int64)
    for row in totals.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():  # one row for each number of the codebooks
        moved[row.part, row.entry, row.place] = row.total
    counts = moved[:, :, -1:]
    return np.where(counts > 0, moved[:, :, :-1] // np.maximum(counts, 1), codebooks)


def _coded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(id, label, codes, error) of every vector."""
    parts, _, width = codebooks.shape

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, trees in zip(*batch.columns):
                codes, errors = np.zeros((len(ids), parts), dtype=np.uint8), np.zeros(len(ids), dtype=np.int64)
                for part, stored in enumerate(trees.as_py()):
                    tree, points = _read_tree(stored, width)
                    first, last, nearest = assign_runs(tree, points, codebooks[part])
                    by_place = np.argsort(first)
                    own = np.repeat(nearest[by_place], (last - first)[by_place])
                    codes[tree.order, part] = own
                    errors[tree.order] += ((points - codebooks[part][own]) ** 2).sum(axis=1)
                packed = pa.array([row.tobytes() for row in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, packed, pa.array(errors)], ["id", "label", "codes", "error"])

    return blocks.mapInArrow(code, "id long, label string, codes binary, error long")


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector's codes, and the codebooks (part, entry, component) that decode them.

    Components are scaled and rounded down to whole numbers.  Columns: `id`,
    `label` (as text), `codes` (one byte for each part), `error` (squared
    distance to the decoded vector) and `label_error` (summed over equal
    labels, nulls together).

    The first entries are the parts of the vectors with the smallest ids; of
    equal ids, the smaller vector comes first.  Fewer vectors make fewer
    entries.  Repeated rows count each.  A vector is left out if it is null,
    holds a null, a non-finite component or one that passes LARGEST when
    scaled, or is not as long as the vector with the smallest id.  Without
    usable vectors the result is empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code is one byte, so a codebook has between 1 and 256 entries")
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * F.lit(scale)))
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) * F.lit(scale) < LARGEST, F.lit(False)))
    rows = vectors.where(usable & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), scaled.alias("components")
    )
    starts = rows.orderBy(F.col("id").asc_nulls_last(), "components").limit(entries).select("components").collect()
    length = len(starts[0].components) if starts else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    alike = rows.where(F.size("components") == length)
    if any(len(start.components) != length for start in starts):
        starts = alike.orderBy(F.col("id").asc_nulls_last(), "components").limit(entries).select("components").collect()

    codebooks = np.array([start.components for start in starts], dtype=np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2)
    blocks = _blocks(alike, parts)
    for _ in range(rounds if starts else 0):
        codebooks = _moved(blocks, codebooks)
    coded = storage.stored(_coded(blocks, codebooks), "vector_codes")
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return coded.join(sums, coded.label.eqNullSafe(sums.of_label)).drop("of_label"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
