"""Exact copies by content sort.

Texts are range-partitioned by their normalised content, with splitters that
Spark samples, and sorted on disk where memory is short.  Ranges follow the
first characters and, where many texts start alike, a digest of the rest, so
splitters stay small however long the texts are.  Equal texts are then
neighbours, and a full comparison with the neighbour tells where a group ends.
Only built-in functions are used.

A text with very many copies would fill one task.  Such texts are found first
by counting digests, which combines copies before the shuffle.  Their rows are
spread over several sorted runs, and the counted group supplies what a single
run cannot see: the size and the best row of all runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.sources import storage

# Characters that do not count when texts are compared: space, tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# A text is spread over several runs if its copies exceed this part of all rows,
# so at most this many texts are; small tables keep whole groups of LEAST_RUN rows.
MOST_SPREAD_TEXTS = 2_000
LEAST_RUN = 1_000

# First characters of the content that order the ranges.
LEADING_CHARACTERS = 32


def normalised(text: Column) -> Column:
    """`text` without white space; null counts as empty."""
    content = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        content = F.replace(content, F.lit(character), F.lit(""))
    return content


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of `docs` with its group of equal texts.

    Columns: `document` (a struct of all columns of `docs`, so no name can
    clash), `keep_id` (id of the row that stays), `group_size`, `kept` and
    `text_sha256` of the normalised text.  The row with the most characters
    stays; ties go to the smallest id, null ids last.  Of rows that also repeat
    the id, one stays.  Null texts count as empty, and empty texts are copies
    of each other.
    """
    content = normalised(docs[text_col])
    rows = docs.select(
        F.struct("*").alias("document"),
        F.coalesce(F.length(docs[text_col]), F.lit(0)).alias("characters"),
        F.substring(content, 1, LEADING_CHARACTERS).alias("leading"),
        F.sha2(content.cast("binary"), 256).alias("text_sha256"),
    )
    rows = storage.stored(rows, "digests")  # counting and sampling then read only the short columns
    run_rows = max(LEAST_RUN, rows.count() // MOST_SPREAD_TEXTS)
    doc_id = F.col("document")[id_col]

    best = F.min(F.struct((-F.col("characters")).alias("shorter"), doc_id.isNull().alias("no_id"), doc_id.alias("id")))
    frequent = rows.groupBy("text_sha256").agg(F.count("*").alias("copies"), best.alias("best")).where(F.col("copies") > run_rows)
    runs = F.ceil(F.col("copies") / run_rows)
    spread = rows.join(F.broadcast(frequent), "text_sha256", "left").withColumn(
        "run", F.coalesce(F.pmod(F.xxhash64(doc_id), runs), F.lit(0))
    )

    ranges = ["leading", "text_sha256", "run"]
    group = Window.partitionBy(*ranges, normalised(F.col("document")[text_col]))
    ranked = group.orderBy(F.desc("characters"), doc_id.asc_nulls_last())
    marked = spread.repartitionByRange(*ranges).select(
        "document",
        "text_sha256",
        F.row_number().over(ranked).alias("position"),
        F.when(F.col("copies").isNotNull(), F.col("best.id")).otherwise(F.first(doc_id).over(ranked)).alias("keep_id"),
        F.coalesce("copies", F.count("*").over(group)).alias("group_size"),
    )
    kept = (F.col("position") == 1) & doc_id.eqNullSafe(F.col("keep_id"))
    return marked.select("document", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of each group of equal texts, by the rule of `mark_copies`."""
    return mark_copies(docs, id_col, text_col).where("kept").select("document.*")
