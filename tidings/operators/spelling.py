"""Hashtags that a misspelled one may have meant, up to two typing errors away.

Distances are worked out only for spellings that share a key:

* Short tags are keyed by what is left after deleting up to two characters.
  Two spellings within two errors of each other have such a remainder in common.
* Deletions grow with the square of the length, so longer tags are cut into
  three segments instead.  Two errors leave one segment whole, and it lies at
  most two characters from its place.

The tag's length decides which keys it has, and a query looks for both kinds
where its own length allows either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ERRORS = 2
# Longest tag keyed by deletions: 20 characters have 211 remainders.
MAX_DELETIONS_LENGTH = 20

_SEGMENTS = MAX_ERRORS + 1


def spelling(text: Column) -> Column:
    """The lower-cased text's Unicode letters, Unicode numbers and _; null stays null."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}_]+", "")


def _remainders(word: Column) -> Column:
    """The word itself and what is left of it without any one or two characters."""
    n = F.length(word)

    def without(i: Column, j: Column) -> Column:
        between = F.substring(word, i + 1, F.greatest(j - i - 1, F.lit(0)))
        return F.concat(F.substring(word, F.lit(1), i - 1), between, F.substring(word, j + 1, n))

    shorter = F.flatten(F.transform(F.sequence(F.lit(1), n), lambda i: F.transform(F.sequence(i, n), lambda j: without(i, j))))
    return F.concat(F.array(word), shorter)


def _segment(word: Column, tag_length: Column, number: int, shift: int) -> Column:
    """Key of the part of `word` where a tag of `tag_length` has its segment, `shift` characters off."""
    size = F.floor(tag_length / F.lit(_SEGMENTS)).cast("int")
    length = tag_length - size * (_SEGMENTS - 1) if number == _SEGMENTS - 1 else size
    start = F.greatest(size * number + 1 + shift, F.lit(1))
    return F.concat_ws(":", tag_length, F.lit(number), F.substring(word, start, length))


def _tag_keys(tag: Column) -> Column:
    segments = F.array(*[_segment(tag, F.length(tag), number, 0) for number in range(_SEGMENTS)])
    return F.when(F.length(tag) <= MAX_DELETIONS_LENGTH, _remainders(tag)).otherwise(segments)


def _query_keys(word: Column) -> Column:
    """Keys of every tag that can be within MAX_ERRORS of the word."""
    none = F.array().cast("array<string>")
    deletions = F.when(F.length(word) <= MAX_DELETIONS_LENGTH + MAX_ERRORS, _remainders(word)).otherwise(none)
    shifts = range(-MAX_ERRORS, MAX_ERRORS + 1)
    segments = F.array(*[_segment(word, F.length(word) + more, number, shift) for more in shifts for number in range(_SEGMENTS) for shift in shifts])
    return F.concat(deletions, F.when(F.length(word) > MAX_DELETIONS_LENGTH - MAX_ERRORS, segments).otherwise(none))


def spelling_counts(posts: DataFrame) -> DataFrame:
    """(spelling, n_posts): posts with at least one hashtag of each spelling; empty spellings are left out."""
    used = posts.select(F.explode(F.array_distinct(F.transform("hashtags", spelling))).alias("spelling"))
    return used.where("spelling <> ''").groupBy("spelling").agg(F.count("*").alias("n_posts"))


def similar_tags(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """(query_id, spelling, distance, n_posts): the tags within MAX_ERRORS insertions, deletions or replacements of each query.

    Equal queries are compared once.  Null queries and those without a letter, number or _ find nothing.
    """
    asked = requests.select("query_id", spelling(F.col("query")).alias("asked")).where("asked <> ''")
    queries = asked.select("asked").distinct().select("asked", F.explode(_query_keys(F.col("asked"))).alias("key"))
    tags = counts.select("spelling", F.explode(_tag_keys(F.col("spelling"))).alias("key"))
    pairs = queries.join(tags, "key").select("asked", "spelling").distinct()
    near = pairs.withColumn("distance", F.levenshtein("asked", "spelling", MAX_ERRORS)).where("distance >= 0")
    return asked.join(near.join(counts, "spelling"), "asked").select("query_id", "spelling", "distance", "n_posts")
