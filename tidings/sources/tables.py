"""Reading the project's Parquet tables from a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TOPIC_TABLES = ("post_messages", "clean_messages", "scored_messages")


def table_path(base: str, name: str) -> str:
    """Path of table `name` under `base` (a `<name>.parquet` file or folder)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; filters and column selections reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))
