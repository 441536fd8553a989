"""Token ids of a corpus as Parquet files, in id order, for selective reads.

Ids are dictionary-encoded lists; document ids, lengths and positions are
delta-encoded.  Row groups and pages are small and pages are indexed, so a read
of some documents, or of the lengths alone, touches little else.  Each file
covers one range of document ids and holds positions within its part; the
parts' sizes turn them into positions in the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from tidings.llm.tokens import encode_column, tokenizer_path

END_ID = 2

# Documents encoded before their rows go back to Spark.
DOCS_PER_BATCH = 512

# Delta encoding needs the second page format and no dictionary for the column.
PARQUET_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#part_start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "snappy",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> None:
    """Encode every text and write the ids to a new folder `path`, in ascending id order.

    A null or empty text is `end_id` alone.  Null ids come first; rows that
    repeat an id are all written, next to each other.  Other columns are
    ignored.
    """
    model = tokenizer_path(tokenizer)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_PER_BATCH):
                piece = batch.slice(at, DOCS_PER_BATCH)
                encoded = encode_column(piece.column(1), model, end_id)
                lengths = np.array([len(ids) // 4 for ids in encoded], dtype=np.int64)
                ends = np.cumsum(lengths)
                ids = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                    pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")),
                )
                parts = pa.array(np.full(len(encoded), part, dtype=np.int32))
                starts = pa.array(before + ends - lengths)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), parts, starts, pa.array(lengths), ids],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                before += int(ends[-1])

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = f"doc_id {id_type}, part int, part_start long, n_tokens long, ids array<int>"
    ordered.mapInArrow(encode, schema).write.options(**PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of every document.

    Filters on doc_id skip row groups and pages, and columns that a query does
    not use are not read.  The joined table has one row per written part.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_offset"))
    start = (F.col("part_offset") + F.col("part_start")).alias("start")
    return files.join(F.broadcast(offsets), "part").select("doc_id", start, "n_tokens", "ids")


@arrow_udf(LongType())
def _crc32(ids: pa.Array) -> pa.Array:
    values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of a list of ids as little-endian unsigned 32-bit integers."""
    return _crc32(ids)
