"""The post text cleaner: seventeen ordered rewrite rules, as one Column expression.

Rules are applied in order, each to the whole string.  A *whole word* is a
match with no word character (a Unicode letter, a decimal digit or _) directly
before or after it; the lookarounds spell that out instead of relying on the
JDK's version-dependent \\b.

Rule c14 and the emoticon step of c16 cannot change the final text, because
c16 blanks every punctuation mark first; clean_text() therefore leaves them
out, while clean_steps() keeps them so each intermediate column is exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_W = r"[\p{L}\p{Nd}_]"
_START = rf"(?<!{_W})"
_END = rf"(?!{_W})"


def _word(pattern: str) -> str:
    return f"{_START}(?:{pattern}){_END}"


def _sub(pattern: str, replacement: str) -> Callable[[Column], Column]:
    return lambda c: F.regexp_replace(c, pattern, replacement)


def _chain(*steps: Callable[[Column], Column]) -> Callable[[Column], Column]:
    def apply(c: Column) -> Column:
        for step in steps:
            c = step(c)
        return c

    return apply


# Negated auxiliaries whose n't becomes " not" (c6).
NEGATED_AUXILIARIES = (
    "do does did are is was were would should might must have has had could"
).split()
# Pronouns that keep 'll and get " will" appended (c8).
WILL_PRONOUNS = "we you he she it they".split()
# Pronouns that keep 're and get " are" appended (c8).
ARE_PRONOUNS = "you they we".split()
# Words that keep 's and get " is" appended (c8).
IS_WORDS = "he she it that how where what".split()

_ASCII_SPACE = r" \t\n\x0B\f\r"


def _c1(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


_c2 = _sub(_word("RT"), "")
_c3 = F.lower
_c4 = _sub(r"@[A-Za-z0-9_]+", "")
_c5 = _sub(rf"(?:http|www\.)[^{_ASCII_SPACE}]+", "")
_c6 = _chain(
    _sub(_word("can't"), "can not"),
    _sub(_word("won't"), "will not"),
    _sub(rf"{_START}({'|'.join(NEGATED_AUXILIARIES)})n't{_END}", "$1 not"),
)
_c7 = _chain(
    _sub(_word("i'd"), "i would"),
    _sub(_word("i'm"), "i am"),
)
_c8 = _chain(
    _sub(rf"{_START}((?:{'|'.join(WILL_PRONOUNS)})'ll){_END}", "$1 will"),
    _sub(rf"{_START}((?:{'|'.join(ARE_PRONOUNS)})'re){_END}", "$1 are"),
    _sub(rf"{_START}((?:{'|'.join(IS_WORDS)})'s){_END}", "$1 is"),
)
_c9 = _sub(rf"{_START}([A-Za-z0-9_]+)'s{_END}", "$1s")
_c10 = _sub(_word("ll|s|re"), "")
_c11 = _sub(_word("ain't"), "is not")
_c12 = _sub(rf"[{_ASCII_SPACE}]?[0-9]+", "")


def _c13(c: Column) -> Column:
    c = F.replace(c, F.lit("&gt;"), F.lit("greater than"))
    c = F.replace(c, F.lit("&lt;"), F.lit("less than"))
    return F.replace(c, F.lit("&eq;"), F.lit("equal"))


_c14 = _sub(r"(\p{Punct})\1+", "$1")
_c15 = _sub(r"[\p{So}\p{Cn}]", "")
_c16_blank = _sub(rf"[^A-Za-z0-9{_ASCII_SPACE}]|_", " ")
_c16_emoticons = _sub(r"[<>:;~][-']?[(DP]", "")
_c16 = _chain(_c16_blank, _c16_emoticons)


def _c17(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, rf"[{_ASCII_SPACE}]+", " "))


# Ordered rules: name -> rewrite.
RULES: list[tuple[str, Callable[[Column], Column]]] = [
    ("c1", _c1),
    ("c2", _c2),
    ("c3", _c3),
    ("c4", _c4),
    ("c5", _c5),
    ("c6", _c6),
    ("c7", _c7),
    ("c8", _c8),
    ("c9", _c9),
    ("c10", _c10),
    ("c11", _c11),
    ("c12", _c12),
    ("c13", _c13),
    ("c14", _c14),
    ("c15", _c15),
    ("c16", _c16),
    ("c17", _c17),
]

# Rule groups as the per-rule reports show them.
RULE_GROUPS = {
    "markup": ["c1", "c2", "c3", "c4", "c5"],
    "contractions": ["c6", "c7", "c8", "c9", "c10", "c11"],
    "digits_entities": ["c12", "c13"],
    "symbols": ["c14", "c15", "c16", "c17"],
}


def clean_text(text: Column) -> Column:
    """The cleaned text: empty or lower-case ASCII words separated by single spaces."""
    c = text
    for name, rule in RULES:
        if name == "c14":
            continue
        c = _c16_blank(c) if name == "c16" else rule(c)
    return c


def clean_steps(df, text_col: str, upto: str = "c17"):
    """Add one column per rule, c1 to `upto`, each the previous one after its rule.

    Intermediate columns are materialised as a chain of projections, so each
    rule runs once per row.
    """
    prev = F.col(text_col)
    for name, rule in RULES:
        df = df.withColumn(name, rule(prev))
        prev = F.col(name)
        if name == upto:
            break
    return df
