"""Connected components of a large graph, by alternating star operations.

Every round hangs neighbours from the smallest node they can see, first those
larger than a node, then those smaller.  Rounds grow with the logarithm of the
graph's diameter at most in practice, and edges never become more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.sources import storage


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or other) neighbours from the smallest node around it."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    hung = edges.join(least, "a")
    if larger:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    own = least.select("a", F.col("root").alias("b"))
    return hung.select(F.col("b").alias("a"), F.col("root").alias("b")).union(own)


def smallest_connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b): the smallest node it is connected to.

    Roots are not listed themselves.  Repeated edges and loops do no harm; no
    edges give no rows.  Each round is written to the shared folder, so a lost
    executor costs no earlier round.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return storage.write_and_read(df.where("a <> b").distinct(), storage.fresh_path(spark, "components"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = stored(edges.select("a", "b"))
    before, now = None, state(current)
    while now != before:
        both = current.union(current.select("b", "a"))
        hung = _stars(both, larger=True)
        down = hung.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        current = stored(_stars(down, larger=False))
        before, now = now, state(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
