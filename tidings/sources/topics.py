"""Topics kept as folders of messages, and JSON Lines files read with line numbers.

A folder topic holds messages as Parquet rows (key STRING, value STRING).
Publishing writes a batch of messages into a new folder in one job, so a
retried publish either commits all of its files or none; a stream appends to
a folder topic through a file sink, whose commit log writes each micro-batch
once.  With a Kafka connector on the cluster, the same (key, value) columns
go to `df.write.format("kafka")` unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["key", "value"]

# Timestamps in published JSON: ISO-8601, microseconds, zone offset (Z for UTC).
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Largest per-block offset table joined to the lines by broadcast.
BROADCAST_BLOCK_ROWS = 1_000_000


def table_messages(rows: DataFrame) -> DataFrame:
    """(key, value): one keyless message per row, the row as a JSON object.

    Keys are the column names in table order; null columns are left out and
    timestamps are written as ISO-8601 UTC text.
    """
    value = F.to_json(
        F.struct(*[F.col(c) for c in rows.columns]),
        {"timestampFormat": MESSAGE_TIME_FORMAT, "timeZone": "UTC"},
    )
    return rows.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def keyless(values: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """(*keep, key, value) messages with a null key and the given text value, unchanged."""
    keep = keep or []
    return values.select(*keep, F.lit(None).cast("string").alias("key"), F.col(value_col).cast("string").alias("value"))


def publish(messages: DataFrame, path: str) -> None:
    """Write a batch of messages to a new folder topic at `path`; fails if it exists."""
    messages.write.mode("errorifexists").parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The messages of a folder topic."""
    return spark.read.parquet(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line): every line of the text files at `path`, numbered from 1 in file order.

    Lines end at newline characters only; blank lines are kept.  Files are
    numbered one after another in path order.  Each file split is read by one
    task in order, so a line's number is the lines of all earlier splits plus
    its place in its own split.  Only one row per split is aggregated and
    ranked; the lines themselves are never sorted or shuffled.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    blocks = lines.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    small = blocks.limit(BROADCAST_BLOCK_ROWS + 1).count() <= BROADCAST_BLOCK_ROWS
    offsets = F.broadcast(offsets) if small else offsets
    joined = lines.join(offsets, ["_file", "_block"])
    line_no = F.col("_offset") + (F.col("_row") - F.col("_first")) + F.lit(1)
    return joined.select(line_no.cast("long").alias("line_no"), "line")
