"""How document filters interact: what each removes alone, after others, and in any order.

Each document becomes a word with one bit for every subset of the filters, set
if the document survives that subset.  Counting the words' set bits by position
gives the survivors of all subsets at once.  The counts run through carry-save
adders: three words of equal weight become a sum and a carry of twice that
weight, so a batch is counted with a few bitwise operations on whole arrays.
Every order of the filters is then read off the counts, without another look at
the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType, StructField, StructType

MOST_FILTERS = 5  # their subsets fill a 32-bit word
WORD_BITS = 1 << MOST_FILTERS

_BITS = np.arange(WORD_BITS, dtype=np.uint32)

#: The survival word of each set of failed filters: bit s is set if the set shares no filter with subset s.
SURVIVAL_WORDS = ((_BITS[:, None] & _BITS == 0) << _BITS.astype(np.uint64)).sum(axis=1).astype(np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts, weight = np.zeros(WORD_BITS, dtype=np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) >= 3:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        counts += weight * ((words[:, None] >> _BITS) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


@arrow_udf(StructType([StructField("words", IntegerType()), StructField("distinct", IntegerType())]))
def word_counts(texts: pa.Array) -> pa.Array:
    """Words of each text, parted by ASCII white space, and how many of them differ; null counts as empty."""
    counts = []
    for text in texts:
        words = (text.as_py() or "").encode("utf-8").split()  # bytes: only ASCII white space parts words
        counts.append({"words": len(words), "distinct": len(set(words))})
    return pa.array(counts, pa.struct([("words", pa.int32()), ("distinct", pa.int32())]))


def later_copies(rows: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """`rows` with `later_copy`: another row with a smaller id has the same content.

    Pass a short content column, such as a digest, as it is shuffled.  Counting
    combines copies before the shuffle, and only contents that repeat are
    joined back.  Null ids are never later copies, nor do they make others so.
    """
    first = rows.groupBy(content_col).agg(F.min(id_col).alias("first_id"), F.count("*").alias("copies"))
    found = rows.join(first.where("copies > 1").drop("copies"), content_col, "left")
    return found.withColumn("later_copy", F.coalesce(F.col(id_col) > F.col("first_id"), F.lit(False))).drop("first_id")


def subset_survivors(rows: DataFrame, failures: Mapping[str, Column], part: Column, marks: Mapping[str, Column]) -> DataFrame:
    """(part, subset, documents, *marks): documents that survive each subset of the filters.

    Bit i of `subset` stands for the i-th filter.  The other columns count the
    documents for which a condition of `marks` holds.
    """
    if not 0 < len(failures) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited together")

    def bits(conditions: Mapping[str, Column]) -> Column:
        return sum((F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conditions.values())), F.lit(0))

    marked = rows.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), bits(failures).alias("failed"), bits(marks).alias("marked"))
    counted, n_marks, n_subsets = ["documents", *marks], len(marks), 1 << len(failures)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            place, failed, marked = parts.indices.to_numpy(), *(batch.column(i).to_numpy() for i in (1, 2))
            order = np.argsort(place, kind="stable")
            words, marked = SURVIVAL_WORDS[failed[order]], marked[order]
            ends = np.cumsum(np.bincount(place, minlength=len(parts.dictionary)))
            counts = []
            for own, mark in zip(np.split(words, ends[:-1]), np.split(marked, ends[:-1])):
                counts.append([positional_counts(own), *(positional_counts(own[mark >> i & 1 == 1]) for i in range(n_marks))])
            table = np.array(counts, dtype=np.int64).reshape(-1, len(counted), WORD_BITS)[:, :, :n_subsets]
            subsets = np.tile(np.arange(n_subsets, dtype=np.int32), len(table))
            names = parts.dictionary.take(pa.array(np.repeat(np.arange(len(table)), n_subsets)))
            columns = [pa.array(table[:, i].ravel()) for i in range(len(counted))]
            yield pa.RecordBatch.from_arrays([names, pa.array(subsets), *columns], ["part", "subset", *counted])

    schema = ", ".join(["part string", "subset int", *(f"`{name}` long" for name in counted)])
    return marked.mapInArrow(count, schema).groupBy("part", "subset").agg(*(F.sum(name).alias(name) for name in counted))


def audit_filters(rows: DataFrame, failures: Mapping[str, Column], part: Column, marks: Mapping[str, Column] | None = None) -> DataFrame:
    """What each filter does at each place of every order, by part of the corpus.

    `failures` names up to five filters by one letter each, with the condition
    under which a document fails; a null condition counts as passed.  `marks`
    names further conditions whose documents are counted where they are lost.
    One row for each part, `filter_order` and `step` (from 1), with counts of
    documents: `kept` after the step, `removed` by it, `redundant` (fail this
    filter, but an earlier one had removed them), `unique_fails` (fail no other
    filter), `<mark>_lost` for each mark, and `shapley`, the filter's removals
    summed over all orders.  Parts are texts, null and empty ones together.
    Every row of the input counts; no rows give no parts.
    """
    marks = marks or {}
    letters = "".join(failures)
    counts = F.struct("documents", *marks)
    survivors = subset_survivors(rows, failures, part, marks).groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("subset", counts))).alias("survivors")  # 32 entries at most
    )
    everything = (1 << len(letters)) - 1
    orders = F.explode(F.array(*(F.lit("".join(p)) for p in permutations(letters)))).alias("filter_order")
    steps = survivors.select("part", "survivors", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))

    def subset(upto: Column) -> Column:
        """The filters at the first places of the order, as a subset."""
        places = [F.when(F.instr("filter_order", letter).between(F.lit(1), upto), F.lit(1 << i)).otherwise(0) for i, letter in enumerate(letters)]
        return sum(places, F.lit(0))

    steps = steps.select("*", subset(F.col("step") - 1).alias("before"), subset(F.col("step")).alias("after"))

    def left(which: Column, name: str = "documents") -> Column:
        return F.col("survivors")[which][name]

    own = F.col("after") - F.col("before")
    report = steps.select(
        "part",
        "filter_order",
        "step",
        own.alias("filter"),
        left(F.col("after")).alias("kept"),
        (left(F.col("before")) - left(F.col("after"))).alias("removed"),
        (left(F.lit(0)) - left(own)).alias("fails"),
        (left(F.lit(everything) - own) - left(F.lit(everything))).alias("unique_fails"),
        *((left(F.col("before"), name) - left(F.col("after"), name)).alias(f"{name}_lost") for name in marks),
    )
    in_all_orders = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return report.select(
        "part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails",
        *(f"{name}_lost" for name in marks), in_all_orders.alias("shapley"),
    )
