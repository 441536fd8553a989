"""Approximate aggregates with stated error bounds and bounded memory.

* Distinct tags per day: HyperLogLog++ (approx_count_distinct) at a relative
  standard deviation of DISTINCT_RSD, far inside a 5% bound.
* Polarity quantiles per day: Spark's mergeable quantile summary
  (percentile_approx) with accuracy QUANTILE_ACCURACY, i.e. a rank error of at
  most n / QUANTILE_ACCURACY.
* Heavy-hitter tags: a Misra-Gries summary of HEAVY_HITTER_COUNTERS counters
  per task (Misra and Gries 1982), built with mapInPandas.  Each task's counts
  undercount by at most n_task / (k + 1); summing the per-task summaries (at
  most k rows per task) keeps the total error at most N / (k + 1), so memory is
  bounded by k per task and k times the task count for the merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_COUNTERS = 1_000


def distinct_per_group(items: DataFrame, group: str, item: str, out: str = "est_distinct") -> DataFrame:
    """Estimated distinct `item` values per `group`."""
    return items.groupBy(group).agg(F.approx_count_distinct(item, DISTINCT_RSD).alias(out))


def quantiles_per_group(rows: DataFrame, group: str, value: str, probs: list[float], names: list[str]) -> DataFrame:
    """Exact row count and approximate quantiles of `value` per `group`."""
    q = F.percentile_approx(value, probs, QUANTILE_ACCURACY)
    return rows.groupBy(group).agg(F.count("*").alias("n_posts"), q.alias("_q")).select(
        group, "n_posts", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        for batch in batches:
            for item in batch["item"]:
                if item in counters:
                    counters[item] += 1
                elif len(counters) < k:
                    counters[item] = 1
                else:
                    for key in list(counters):
                        counters[key] -= 1
                        if counters[key] == 0:
                            del counters[key]
        yield pd.DataFrame({"item": list(counters.keys()), "est": list(counters.values())}, columns=["item", "est"])

    return summarise


def heavy_hitters(items: DataFrame, item: str, k: int = 20, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """(rank, item, est) for the k items with the largest estimated counts.

    Estimates undercount the true counts by at most N / (counters + 1).
    """
    summaries = items.select(F.col(item).alias("item")).mapInPandas(
        _misra_gries(counters), "item string, est long"
    )
    merged = summaries.groupBy("item").agg(F.sum("est").alias("est"))
    top = merged.orderBy(F.desc("est"), F.asc("item")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("est"), F.asc("item"))).cast("int").alias("rank"),
        F.col("item").alias(item),
        "est",
    )
