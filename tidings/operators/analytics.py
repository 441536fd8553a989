"""Aggregations over cleaned and scored posts: hashtags, time, place and sentiment.

Every aggregation here is a hash aggregate with a map-side partial step, so a
hot key (one hashtag in a seventh of all posts, one account writing a tenth of
all records) is combined inside each task before the shuffle and never lands
whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions import parse as P
from tidings.functions import text as T
from tidings.sources import storage

# Mean Earth radius used for great-circle distances, in km.
EARTH_RADIUS_KM = 6371.0088


def post_tags(posts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (post, distinct countable tag)."""
    extra = extra or []
    return posts.select(
        "msg_id", *extra, F.explode(T.countable_tags(F.col("hashtags"))).alias("hashtag")
    )


def rank_by_count(df: DataFrame, count_col: str, key_col: str, rank_col: str = "rank") -> DataFrame:
    """Rank every row by count descending, then key ascending, from 1 (distributed)."""
    return global_rank(df, [F.desc(count_col), F.asc(key_col)], rank_col)


def global_rank(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """1-based position of each row in a total order, without one-task windows.

    The rows are range-partitioned and sorted by `order`, then stored with the
    number of their partition: counting and numbering must see the same
    partitions, and two sorts could draw different boundaries.  Each partition
    numbers its own rows, and a table with one row per partition (its row
    count, so its size is bounded by the partition count) gives the offset to
    add.
    """
    sorted_df = storage.stored(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()), "ranked")
    local = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    )
    offsets = (
        local.groupBy("_pid")
        .agg(F.count("*").alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_pid", "_offset")
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_pid", "_local", "_offset")
    )


def top_by_count(df: DataFrame, count_col: str, key_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest count (ties by key ascending), ranked from 1.

    orderBy + limit plans as TakeOrderedAndProject: each task keeps its own top
    k and only those reach the final merge.
    """
    top = df.orderBy(F.desc(count_col), F.asc(key_col)).limit(k)
    w = Window.orderBy(F.desc(count_col), F.asc(key_col))
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def hashtag_sentiment(scored_posts: DataFrame) -> DataFrame:
    """Per tag: posts carrying it and their mean polarity and subjectivity, all tags ranked."""
    agg = (
        post_tags(scored_posts, ["polarity", "subjectivity"])
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("n_posts"),
            F.avg("polarity").alias("avg_polarity"),
            F.avg("subjectivity").alias("avg_subjectivity"),
        )
    )
    return rank_by_count(agg, "n_posts", "hashtag").select(
        "rank", "hashtag", "n_posts", "avg_polarity", "avg_subjectivity"
    )


def hashtag_counts(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k tags carried by the most posts."""
    counts = post_tags(posts).groupBy("hashtag").agg(F.count("*").alias("n_posts"))
    return top_by_count(counts, "n_posts", "hashtag", k).select("rank", "hashtag", "n_posts")


def hashtag_daily_trend(posts: DataFrame) -> DataFrame:
    """Posts per (day, tag) beside the same tag's count on the previous day."""
    daily = (
        post_tags(posts.where(F.col("created_at").isNotNull()), ["created_at"])
        .withColumn("day", P.utc_date(F.col("created_at")))
        .groupBy("day", "hashtag")
        .agg(F.count("*").alias("n_posts"))
    )
    prev = daily.select(
        F.date_add("day", 1).alias("day"), "hashtag", F.col("n_posts").alias("prev_n_posts")
    )
    return daily.join(prev, ["day", "hashtag"], "left").select(
        "day", "hashtag", "n_posts", F.coalesce("prev_n_posts", F.lit(0)).cast("bigint").alias("prev_n_posts")
    )


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Unordered pairs of distinct tags used in the same post, with the posts carrying both.

    Pairs are formed inside each post's own tag list (a bounded per-row array),
    then counted with a partial aggregate.
    """
    tags = T.countable_tags(F.col("hashtags"))
    sorted_tags = F.array_sort(tags)
    n = F.size(sorted_tags)
    idx = F.when(n > 1, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))
    pairs = F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.slice(sorted_tags, i + 2, n),
                lambda b: F.struct(F.get(sorted_tags, i).alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    return (
        posts.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count("*").alias("n_posts"))
    )


def time_histogram(posts: DataFrame, start: str, end: str) -> DataFrame:
    """Posts per UTC hour of creation within [start, end)."""
    ts = F.col("created_at")
    return (
        posts.where((ts >= F.to_timestamp(F.lit(start))) & (ts < F.to_timestamp(F.lit(end))))
        .groupBy(P.utc_hour(ts).alias("bucket"))
        .agg(F.count("*").alias("n_posts"))
    )


def sentiment_by_hour(scored_posts: DataFrame) -> DataFrame:
    """Hourly volume and mean sentiment of posts."""
    return (
        scored_posts.where(F.col("created_at").isNotNull())
        .groupBy(P.utc_hour(F.col("created_at")).alias("hour"))
        .agg(
            F.count("*").alias("n_posts"),
            F.avg("polarity").alias("avg_polarity"),
            F.avg("subjectivity").alias("avg_subjectivity"),
        )
    )


def sentiment_stats(scored_posts: DataFrame) -> DataFrame:
    """Count, means and extremes of the scores per polarity sign band."""
    band = (
        F.when(F.col("polarity") < 0, "negative")
        .when(F.col("polarity") == 0, "neutral")
        .otherwise("positive")
    )
    return scored_posts.groupBy(band.alias("band")).agg(
        F.count("*").alias("n_posts"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
        F.min("polarity").alias("min_polarity"),
        F.max("polarity").alias("max_polarity"),
        F.min("subjectivity").alias("min_subjectivity"),
        F.max("subjectivity").alias("max_subjectivity"),
    )


def located(posts: DataFrame) -> DataFrame:
    """Posts with a usable location (both values present and on the globe)."""
    return posts.where(P.in_range_location(F.col("lat"), F.col("lon")))


def geo_grid_counts(scored_posts: DataFrame) -> DataFrame:
    """Located posts and their mean polarity per one-degree cell."""
    cell_lat = F.least(F.floor("lat"), F.lit(89)).cast("int")
    cell_lon = F.least(F.floor("lon"), F.lit(179)).cast("int")
    return (
        located(scored_posts)
        .groupBy(cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon"))
        .agg(F.count("*").alias("n_posts"), F.avg("polarity").alias("avg_polarity"))
    )


def late_arrival_report(posts: DataFrame) -> DataFrame:
    """Per creation day: posts, late ones (delay over an hour), early ones and the worst delay."""
    delay = (F.unix_micros("arrived_at") - F.unix_micros("created_at")) / F.lit(1e6)
    return (
        posts.where(F.col("created_at").isNotNull())
        .select(P.utc_date(F.col("created_at")).alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count("*").alias("n_posts"),
            F.count(F.when(F.col("delay") > 3600, 1)).alias("n_late"),
            F.count(F.when(F.col("delay") < 0, 1)).alias("n_early"),
            F.max("delay").cast("double").alias("max_delay_s"),
        )
    )
