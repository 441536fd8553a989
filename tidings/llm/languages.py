"""Language identification that fuses the text with what surrounds it.

By Bayes' rule, a language's weight is the likelihood of the text times that of
the declared markup language times the prior of the host.  The text likelihood
comes from letter trigrams.  Priors and the declaration's reliability come from
the corpus itself: languages found by text alone are counted by host, address
suffix and declaration.  A host's counts are smoothed by those of its suffix,
and these by those of the whole corpus, so a host with few pages leans on them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidings.llm.url_rules import host_of
from tidings.sources import storage

# Labelled documents for each language, on average, that the trigram model is fitted to.
DOCS_PER_LANGUAGE = 2_000

# Trigrams are hashed to this many numbers.
CODES = 1 << 14

# Neighbouring trigrams are not independent: a long text counts as at most so many.
INDEPENDENT_TRIGRAMS = 100

# Rows that the next wider group counts for when a group's languages are smoothed.
SMOOTHING_ROWS = 20.0

# Least probability for a language to be accepted.
LEAST_CONFIDENCE = 0.5

# Stands for texts in none of the known languages.
UNKNOWN = "und"

# Everything in ASCII but a-z becomes a space.
_LETTERS = bytes(i if i >= 128 or chr(i).islower() else 32 for i in range(256))


def trigram_codes(text: str | None) -> np.ndarray:
    """Hashed trigrams of the text's letters; none for a text without letters."""
    words = b" ".join((text or "").lower().encode("utf-8").translate(_LETTERS).split())
    if not words:
        return np.zeros(0, dtype=np.int64)
    b = np.frombuffer(b" " + words + b" ", dtype=np.uint8).astype(np.uint32)
    mixed = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(18)).astype(np.int64)


@dataclass
class TrigramModel:
    """`table[code, i]` is the log-likelihood of a trigram in language i; the last language is UNKNOWN."""

    languages: list[str]
    table: np.ndarray

    def scores(self, text: str | None) -> np.ndarray:
        """Log-likelihood of the text in each language, up to a constant; zeros if it has no letters."""
        codes = trigram_codes(text)
        independent = INDEPENDENT_TRIGRAMS / (len(codes) + INDEPENDENT_TRIGRAMS)
        found = self.table[codes].sum(axis=0, dtype=np.float64) * independent
        return found - found.max()

    def best(self, text: str | None) -> str:
        """The language in which the text is likeliest."""
        return self.languages[int(self.scores(text).argmax())]


def fit_trigrams(docs: DataFrame, label_col: str = "lang", text_col: str = "text", id_col: str = "doc_id") -> TrigramModel:
    """Fit to whole texts of about `DOCS_PER_LANGUAGE` labelled documents of each language.

    Rows without a label or text are left out.  Without any labelled text the
    model knows no language but UNKNOWN.
    """
    labelled = docs.select(F.col(label_col).alias("label"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    labelled = labelled.where("label IS NOT NULL AND text IS NOT NULL")
    rows = {r.label: r["count"] for r in labelled.groupBy("label").count().toLocalIterator()}
    chosen = F.lit(False)
    for label, n in rows.items():
        draw = F.pmod(F.xxhash64("id"), F.lit(n))
        chosen = F.when(F.col("label") == label, draw < DOCS_PER_LANGUAGE).otherwise(chosen)
    languages = [*sorted(rows), UNKNOWN]

    def count(batches):
        counts = np.zeros((len(languages), CODES), dtype=np.int64)
        for batch in batches:
            for label, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts[languages.index(label)] += np.bincount(trigram_codes(text), minlength=CODES)
        language, code = np.nonzero(counts)
        found = [pa.array(language), pa.array(code), pa.array(counts[language, code])]
        yield pa.RecordBatch.from_arrays(found, ["language", "code", "n"])

    # A few tasks hold the whole sample, so that few partial counts are shuffled.
    sample = labelled.where(chosen).select("label", "text").repartition(8)
    counted = sample.mapInArrow(count, "language long, code long, n long").groupBy("language", "code").agg(F.sum("n").alias("n"))
    table = np.full((CODES, len(languages)), 0.5)
    found = counted.toPandas()  # at most languages * CODES rows
    table[found["code"], found["language"]] += found["n"]
    return TrigramModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def suffix_of(host: Column) -> Column:
    """The last label of a host name."""
    return F.substring_index(host, ".", -1)


def declared_language(html: Column) -> Column:
    """Language that the markup declares, without region, lower-cased; null if it declares none."""
    found = F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)
    return F.lower(F.when(found != "", found))


def visible_text(html: Column) -> Column:
    """Markup without comments, scripts, styles and tags."""
    return F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")


def _smoothed(counts: DataFrame, key: str, wider: Column, languages: int) -> DataFrame:
    """(key, shares): each group's share of every language, smoothed by `wider`."""
    found = F.array(*[F.sum(F.when(F.col("guess") == i, F.col("n")).otherwise(0)) for i in range(languages)])
    groups = counts.groupBy(key).agg(F.sum("n").alias("rows"), found.alias("found"), F.first(wider).alias("wider"))
    shares = F.zip_with("found", "wider", lambda n, w: (n + w * SMOOTHING_ROWS) / (F.col("rows") + SMOOTHING_ROWS))
    return groups.select(key, shares.alias(f"{key}_shares"))


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    text: Column,
    host: Column | None = None,
    declared: Column | None = None,
    suffix: Column | None = None,
) -> DataFrame:
    """Every row of `docs` with its language.

    Columns: `document` (a struct of all columns of `docs`, so no name can
    clash), `language`, `confidence` (its probability) and `accepted`.  Rows
    are rejected if their text has no letters, fits no known language, or
    leaves the best language below `LEAST_CONFIDENCE`.  Null evidence counts as
    a value of its own; ties go to the first language by name.
    """
    size = len(model.languages)

    @arrow_udf("array<double>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        found = [model.scores(t.as_py()) for t in texts]
        return pa.array(found, pa.list_(pa.float64()))

    nothing = F.lit(None).cast("string")
    evidence = {"host": host, "suffix": suffix, "declared": declared}
    columns = [F.coalesce(nothing if c is None else c, F.lit("")).alias(name) for name, c in evidence.items()]
    rows = docs.select(F.struct("*").alias("document"), *columns, text.alias("text"))
    rows = rows.withColumn("likelihoods", likelihoods("text"))

    guess = F.array_position("likelihoods", F.lit(0.0)).cast("int") - 1
    counts = rows.groupBy("host", "suffix", "declared", guess.alias("guess")).agg(F.count("*").alias("n"))
    counts = storage.write_and_read(counts, storage.fresh_path(docs.sparkSession, "language_counts"))

    totals = dict(counts.groupBy("guess").agg(F.sum("n")).collect())  # one row for each language
    everywhere = (np.array([totals.get(i, 0) for i in range(size)]) + 1.0) / (sum(totals.values()) + size)
    corpus = F.array(*map(F.lit, everywhere.tolist()))
    suffixes = _smoothed(counts, "suffix", corpus, size)
    hosts = _smoothed(counts.join(suffixes, "suffix"), "host", F.col("suffix_shares"), size)
    # P(declared | language) is P(language | declared) / P(language), up to a constant.
    declarations = _smoothed(counts, "declared", corpus, size)

    def logs(shares: str) -> Column:
        return F.transform(shares, lambda p: F.log(p))

    def add(a: Column, b: Column) -> Column:
        return a + b

    reliability = F.zip_with(logs("declared_shares"), F.transform(corpus, lambda p: F.log(p)), lambda a, b: a - b)
    fused = F.zip_with(F.zip_with("likelihoods", logs("host_shares"), add), reliability, add)
    judged = rows.join(hosts, "host").join(declarations, "declared").select("document", "text", fused.alias("fused"))
    best = F.array_max("fused")
    language = F.element_at(F.array(*map(F.lit, model.languages)), F.array_position("fused", best).cast("int"))
    confidence = 1 / F.aggregate("fused", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    judged = judged.select("document", language.alias("language"), confidence.alias("confidence"), F.rlike("text", F.lit(r"\p{L}")).alias("lettered"))
    accepted = (F.col("language") != UNKNOWN) & (F.col("confidence") >= LEAST_CONFIDENCE) & F.coalesce("lettered", F.lit(False))
    return judged.select("document", "language", "confidence", accepted.alias("accepted"))


def identify_page_languages(pages: DataFrame, model: TrigramModel, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`identify_languages` for web pages, with the evidence of their addresses and markup."""
    host = host_of(F.col(url_col))
    html = F.col(html_col)
    return identify_languages(pages, model, visible_text(html), host, declared_language(html), suffix_of(host))
