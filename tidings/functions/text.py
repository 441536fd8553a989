"""Token and term expressions shared by search, features and sentiment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search analysis: maximal runs of Unicode letters, Unicode numbers and _.
SEARCH_TOKEN = r"[\p{L}\p{N}_]+"
# Prefix lengths stored for search as you type.
MIN_PREFIX = 3
MAX_PREFIX = 20
# Hashtags longer than this are not indexed as exact keywords.
MAX_TAG_LENGTH = 256


def search_tokens(value: Column) -> Column:
    """Lower-cased search tokens of a string; null or empty gives []."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(value), F.lit(SEARCH_TOKEN), 0),
        F.array().cast("array<string>"),
    )


def hashtag_search_tokens(hashtags: Column) -> Column:
    """Search tokens of every tag, concatenated in tag order; null gives []."""
    return F.coalesce(
        F.flatten(F.transform(hashtags, search_tokens)),
        F.array().cast("array<string>"),
    )


def prefixes(token: Column) -> Column:
    """Prefixes of lengths 3 to min(len, 20); a token shorter than 3 gives []."""
    n = F.least(F.length(token), F.lit(MAX_PREFIX))
    return F.when(
        n >= MIN_PREFIX,
        F.transform(F.sequence(F.lit(MIN_PREFIX), n), lambda k: F.substring(token, 1, k)),
    ).otherwise(F.array().cast("array<string>"))


def word_tokens(text: Column) -> Column:
    """Split cleaned text at single spaces; empty text gives []."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), " "), lambda t: t != "")


def countable_tags(hashtags: Column) -> Column:
    """Distinct tags of a post, ignoring tags over 256 characters."""
    return F.filter(
        F.array_distinct(hashtags), lambda t: F.length(t) <= MAX_TAG_LENGTH
    )
