"""Lexicon sentiment scoring of cleaned text, as one projection over the rows.

Scoring rule, per text:

1. Tokens are the maximal runs of a-z in the lower-cased text, minus
   one-letter tokens.
2. A token found in the lexicon is a hit, unless it is a modifier directly
   followed by another lexicon word.
3. A hit's phrase is the hit plus the modifier directly before it, if any; the
   phrase is negated when the token before it is no, not or never.
4. k is the modifier's intensity (1 without one), 1/k when negated.  Both
   scores are multiplied by k and clamped to [-1, 1] and [0, 1]; a negated
   polarity is then multiplied by -0.5.
5. The scores are the means over the hits; no hits gives 0.0 and 0.0.

The lexicon is a reference table.  When it is small (checked against
LITERAL_LEXICON_LIMIT) it is folded into the plan as a literal map, so scoring
is a pure projection with no join and no shuffle.  A larger lexicon is joined
instead: the distinct tokens of each row are looked up with an ordinary join
and regrouped into a per-row map, which the same expression then reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Negation words that flip the phrase after them.
NEGATIONS = ["no", "not", "never"]

# Largest lexicon folded into the plan as a literal.
LITERAL_LEXICON_LIMIT = 20_000

_INFO = "struct<polarity: double, subjectivity: double, intensity: double, is_modifier: boolean>"


def sentiment_tokens(text: Column) -> Column:
    """Runs of a-z in the lower-cased text, without one-letter tokens."""
    return F.filter(
        F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit("[a-z]+"), 0),
        lambda t: F.length(t) > 1,
    )


def _clamp(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def _token_scores(tokens: Column, info: Column) -> Column:
    """Per-token (hit, polarity, subjectivity) structs; `tokens` and `info` must be columns.

    Each element looks only at its neighbours (i - 2 to i + 1) by index, so the
    work per row is linear in its token count.
    """

    def per_token(cur: Column, i: Column) -> Column:
        nxt = F.get(info, i + 1)
        prv = F.get(info, i - 1)
        is_hit = cur.isNotNull() & ~(cur["is_modifier"] & nxt.isNotNull())
        has_mod = F.coalesce(prv["is_modifier"], F.lit(False))
        start = F.when(has_mod, i - 1).otherwise(i)
        negated = F.coalesce(F.get(tokens, start - 1).isin(NEGATIONS), F.lit(False))
        k0 = F.when(has_mod, prv["intensity"]).otherwise(F.lit(1.0))
        k = F.when(negated, F.try_divide(F.lit(1.0), k0)).otherwise(k0)
        pol = _clamp(cur["polarity"] * k, -1.0, 1.0)
        pol = F.when(negated, pol * F.lit(-0.5)).otherwise(pol)
        subj = _clamp(cur["subjectivity"] * k, 0.0, 1.0)
        return F.struct(is_hit.alias("hit"), pol.alias("p"), subj.alias("s"))

    return F.filter(F.transform(info, per_token), lambda h: h["hit"])


def _mean_scores(hits: Column) -> Column:
    """Struct(polarity, subjectivity): means over the hits, (0.0, 0.0) without any."""
    m = F.size(hits)

    def mean(field: str) -> Column:
        total = F.aggregate(hits, F.lit(0.0), lambda acc, h: acc + h[field])
        return F.when(m > 0, total / m).otherwise(F.lit(0.0))

    return F.struct(mean("p").alias("polarity"), mean("s").alias("subjectivity"))


def _score_stages(df: DataFrame, text_col: str, lookup: Column) -> DataFrame:
    """Add `_sentiment` in three projections, so no array is recomputed per reference.

    Catalyst keeps a projection separate when collapsing it would copy a
    non-trivial expression into several places, so each stage's array is
    computed once per row and read by attribute afterwards.  A filter on the
    scores is still pushed through these projections (and would inline them),
    so filter scored rows only after storing them (checkpoint or a table).
    """
    staged = df.withColumn("_tokens", sentiment_tokens(F.col(text_col)))
    staged = staged.withColumn("_info", F.transform("_tokens", lambda t: F.try_element_at(lookup, t)))
    staged = staged.withColumn("_hits", _token_scores(F.col("_tokens"), F.col("_info")))
    return staged.withColumn("_sentiment", _mean_scores(F.col("_hits"))).drop(
        "_tokens", "_info", "_hits"
    )


def lexicon_literal(lexicon: DataFrame) -> Column | None:
    """The lexicon as a literal map column, or None when it is too large to inline."""
    if lexicon.limit(LITERAL_LEXICON_LIMIT + 1).count() > LITERAL_LEXICON_LIMIT:
        return None
    rows = lexicon.select("word", "polarity", "subjectivity", "intensity", "is_modifier").collect()
    if not rows:
        return F.create_map().cast(f"map<string, {_INFO}>")
    args: list[Column] = []
    for r in rows:
        args.append(F.lit(r["word"].lower()))
        args.append(
            F.struct(
                F.lit(float(r["polarity"])).alias("polarity"),
                F.lit(float(r["subjectivity"])).alias("subjectivity"),
                F.lit(float(r["intensity"])).alias("intensity"),
                F.lit(bool(r["is_modifier"])).alias("is_modifier"),
            )
        )
    return F.create_map(*args)


def _joined_lookup(df: DataFrame, id_cols: list[str], tokens_col: str, lexicon: DataFrame) -> DataFrame:
    """Per-row word -> info maps built with a join, for lexicons too large to inline."""
    words = df.select(*id_cols, F.explode(F.array_distinct(tokens_col)).alias("word"))
    lex = lexicon.select(
        F.lower("word").alias("word"),
        F.struct(
            F.col("polarity").cast("double").alias("polarity"),
            F.col("subjectivity").cast("double").alias("subjectivity"),
            F.col("intensity").cast("double").alias("intensity"),
            F.col("is_modifier").cast("boolean").alias("is_modifier"),
        ).alias("info"),
    )
    per_row = (
        words.join(lex, "word")
        .groupBy(*id_cols)
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "info"))).alias("_lookup"))
    )
    return df.join(per_row, id_cols, "left").withColumn(
        "_lookup", F.coalesce("_lookup", F.create_map().cast(f"map<string, {_INFO}>"))
    )


def add_sentiment(
    df: DataFrame,
    lexicon: DataFrame,
    text_col: str = "text",
    id_cols: list[str] | None = None,
    polarity: str = "polarity",
    subjectivity: str = "subjectivity",
) -> DataFrame:
    """Add polarity and subjectivity columns scored from `text_col`.

    id_cols must identify rows uniquely; they are needed only when the lexicon
    is too large to inline.
    """
    literal = lexicon_literal(lexicon)
    if literal is not None:
        scored = _score_stages(df, text_col, literal)
    else:
        if not id_cols:
            raise ValueError("a large lexicon needs id_cols to regroup token lookups")
        with_tokens = df.withColumn("_lex_tokens", sentiment_tokens(F.col(text_col)))
        joined = _joined_lookup(with_tokens, id_cols, "_lex_tokens", lexicon)
        scored = _score_stages(joined.drop("_lex_tokens"), text_col, F.col("_lookup")).drop("_lookup")
    return scored.withColumn(polarity, F.col("_sentiment.polarity")).withColumn(
        subjectivity, F.col("_sentiment.subjectivity")
    ).drop("_sentiment")
