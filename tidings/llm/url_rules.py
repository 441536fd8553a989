"""URL rules answered by a cascade of Bloom filters.

The first filter holds the listed keys.  Some keys of the corpus that are not
listed pass it by chance; the second filter holds those, the third holds listed
keys that pass the second by chance, and so on until no key is left.  The first
filter that a key fails decides: for every key of the corpus the answer is
exact, and asking needs neither a join nor a table.  Only built-in functions
are used.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits per key; about one key in a hundred passes by chance.
BITS_PER_KEY = 10
HASHES = 7

# Largest size of one filter; the cascade travels with the query's plan.
MAX_FILTER_BYTES = 64 << 20


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    """The bits of a key in the filter of one level."""
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(bits)) for i in range(HASHES)]


@dataclass
class Level:
    number: int
    bits: int
    words: bytes

    def passes(self, key: Column) -> Column:
        """Whether all bits of the key are set."""
        held = F.lit(self.words)
        found = F.lit(True)
        for position in _positions(key, self.number, self.bits):
            octet = held.substr((F.shiftright(position, 3) + 1).cast("int"), F.lit(1))
            value = F.conv(F.hex(octet), 16, 10).cast("int")
            found &= F.getbit(value, position.bitwiseAND(F.lit(7)).cast("int")) == 1
        return found


@dataclass
class Cascade:
    """Exact membership for every key of the universe that it was built over."""

    levels: list[Level] = field(default_factory=list)

    def contains(self, key: Column) -> Column:
        """Whether the key is listed; null keys are not."""
        # A key that passes every filter is on the side that the last one holds.
        answer = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            answer = F.when(level.passes(key), answer).otherwise(F.lit(i % 2 == 1))
        return F.coalesce(key.isNotNull() & answer, F.lit(False))


def _filter(keys: DataFrame, number: int) -> Level | None:
    """A Bloom filter of `keys`, or None if there are none."""
    n = keys.count()
    if not n:
        return None
    bits = -(-n * BITS_PER_KEY // 64) * 64
    if bits // 8 > MAX_FILTER_BYTES:
        raise ValueError(f"a filter of {n} keys exceeds {MAX_FILTER_BYTES} bytes")
    octets = (
        keys.select(F.explode(F.array(*_positions(F.col("key"), number, bits))).alias("position"))
        .groupBy(F.shiftright("position", 3).alias("octet"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(position & 7 AS int))")).alias("value"))
    )
    words = bytearray(bits // 8)
    for row in octets.toLocalIterator():
        words[row.octet] = row.value
    return Level(number, bits, bytes(words))


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """A cascade for `listed` over `universe`, both with one column `key`.

    Repeated and null keys do no harm.  Listed keys outside the universe are
    held too.  The universe is scanned once for each filter but the first.
    """
    listed = listed.where("key IS NOT NULL").distinct()
    others = universe.where("key IS NOT NULL").join(listed, "key", "left_anti")
    sides, cascade = [listed, others], Cascade()
    while level := _filter(sides[0], len(cascade.levels)):
        cascade.levels.append(level)
        passing = sides[1].where(level.passes(F.col("key"))).distinct()
        sides = [passing, sides[0]]
    return cascade


@dataclass(frozen=True)
class Rule:
    """Holds for a host and its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _candidates(host: Column, path: Column, rules: list[Rule]) -> list[tuple[int, int, Column]]:
    """Keys that a rule for this URL could have, by the rules' label counts and path lengths."""
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    keys = []
    for labels, length in shapes:
        fits = F.size(F.split(host, r"\.")) >= labels
        fits &= F.length(path) >= length
        key = F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length))
        keys.append((labels, length, F.when(fits, key)))
    return keys


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """Every row of `pages` with the rule that fits its URL best and the verdict.

    Columns: `page` (a struct of all columns of `pages`, so no name can clash),
    `host`, `path`, `rule` (host and path of the longest fitting rule, or null)
    and `verdict`, which is `default` where no rule fits.  Null URLs and URLs
    without `://` have an empty host and path.  Each verdict has its own
    cascade over all keys that the pages' URLs give.
    """
    rows = pages.select(F.struct("*").alias("page")).select(
        "page", host_of(F.col("page")[url_col]).alias("host"), path_of(F.col("page")[url_col]).alias("path")
    )
    keys = [key for _, _, key in _candidates(F.col("host"), F.col("path"), rules)]
    if not keys:
        return rows.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    universe = rows.select("host", "path").select(F.explode(F.array(*keys)).alias("key"))
    spark = pages.sparkSession
    found = []
    for verdict in sorted({r.verdict for r in rules}):
        listed = spark.createDataFrame([(r.key,) for r in rules if r.verdict == verdict], "key string")
        cascade = build_cascade(universe, listed)
        found += [
            F.when(cascade.contains(key), F.struct(F.length(key).alias("length"), key.alias("rule"), F.lit(verdict).alias("verdict")))
            for key in keys
        ]
    best = F.array_max(F.array(*found))
    return rows.withColumn("best", best).select(
        "page", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
