"""Shared storage for tables a job writes and reads back.

Jobs that materialise a table (to cut lineage, or to keep an index for later
reads) write it under the cluster's shared checkpoint folder, named by the
session setting spark.checkpoint.dir.  Each write gets a fresh sub-folder, so
concurrent runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: spark.checkpoint.dir of this session.

    A session on one machine gets a temporary folder if none is set.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tidings-"))
        path = context.getCheckpointDir()
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for table `name` under the shared folder."""
    return f"{shared_dir(spark)}/tidings/{name}-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet to `path` and return a DataFrame reading it back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder and read back, which cuts its lineage and survives lost executors."""
    return write_and_read(df, fresh_path(df.sparkSession, name))


def write_version(df: DataFrame, path: str, version: int, partition_by: list[str] | None = None) -> None:
    """Write a full new version of the table at `path`; `version` is 0 or more and rises by one.

    Versions take turns in two folders, so the one before stays whole while
    the new one is written, and the table never holds more than two.  Writing
    a version again after a failure replaces it.  The number of the newest one
    is kept beside the table, so that an empty version counts too.
    """
    writer = df.withColumn("version", F.lit(version).cast("long")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/turn={version % 2}")
    number = df.sparkSession.range(1).select(F.lit(version).cast("long").alias("version")).coalesce(1)
    number.write.mode("overwrite").parquet(f"{path}-versions/turn={version % 2}")


def newest_version(spark: SparkSession, path: str) -> int:
    """The number of the newest version written to `path` by `write_version`."""
    return spark.read.schema("version BIGINT, turn INT").parquet(f"{path}-versions").agg(F.max("version")).first()[0]


def read_newest(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The newest version written to `path` by `write_version`.

    Only its own folder is read, so the next version can be made from it.
    """
    reader = spark.read.schema(f"{schema}, version BIGINT, turn INT") if schema else spark.read
    newest = newest_version(spark, path)
    own = (F.col("turn") == F.lit(newest % 2)) & (F.col("version") == F.lit(newest))
    return reader.parquet(path).where(own).drop("version", "turn")
