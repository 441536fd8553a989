"""Words that are typical of a group of posts compared with all posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores that agree to so many decimals are ties.
TIE_DECIMALS = 9


def distinct_words(tokens: Column) -> Column:
    """The distinct tokens of two or more letters."""
    return F.array_distinct(F.filter(tokens, lambda t: F.length(F.regexp_replace(t, "[^a-zA-Z]", "")) >= 2))


def typical_words(posts: DataFrame, group: str, words: int) -> DataFrame:
    """(group, rank, word, n_posts, score): the words that are most typical of each group.

    posts is a stored table with `group`, never null, and `words`, each post's
    distinct words.  With N posts, n of them in the group, and K posts with the
    word, k of them in the group, a word is typical if k * N > n * K.  Its score
    k * ln(k * N / (n * K)) is high for words that are both frequent in the
    group and rare elsewhere.  Ties go by word.  Groups without typical words
    have no rows.
    """
    sizes = posts.groupBy(group).agg(F.count("*").cast("double").alias("in_group"))
    total = float(posts.count())
    used = posts.select(group, F.explode("words").alias("word")).groupBy(group, "word").agg(F.count("*").alias("n_posts"))
    # A word has one row for each group by now, so no word fills a task.
    everywhere = F.sum("n_posts").over(Window.partitionBy("word"))
    counted = used.withColumn("everywhere", everywhere).join(sizes, group)
    lift = F.col("n_posts") * F.lit(total) / (F.col("in_group") * F.col("everywhere"))
    typical = F.col("n_posts") * F.lit(total) > F.col("in_group") * F.col("everywhere")
    scored = counted.where(typical).withColumn("score", F.col("n_posts") * F.log(lift))
    best = Window.partitionBy(group).orderBy(F.round("score", TIE_DECIMALS).desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= words)
    return ranked.select(group, "rank", "word", "n_posts", "score")
