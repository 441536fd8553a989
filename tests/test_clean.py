"""The text cleaner: traced examples for every rule, and its laws over real posts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tidings.functions import clean as C
from tidings.plans import batch

EXAMPLES = [
    ("RT @user_7: I can't believe it's so good!!! https://t.co/Ab1 #Spark", "i can not believe its is so good spark"),
    ("I'll go", "i go"),
    ("don’t", "don t"),
    ("the 2nd time", "thend time"),
    ("café naïve", "caf na ve"),
    ("très", "tr s"),
    ("a&lt;b &amp; c", "aless thanb amp c"),
    ("we'll see", "we will see"),
    ("good\U0001F600day", "goodday"),
    ("5s", "s"),
    ("ART and rt stay but RT goes", "art and rt stay but goes"),
    ("mail bob@mail.example now", "mail bob example now"),
    ("see www.example.com/x and xhttp://a.b", "see and x"),
    ("they're here, you're there", "they are here you are there"),
    ("john's car", "johns car"),
    ("I ain't sure", "i is not sure"),
    ("x &gt; y &eq; z", "x greater than y equal z"),
    ("  tabs\tand\nnewlines  ", "tabs and newlines"),
    (None, ""),
    ("", ""),
]


@pytest.mark.parametrize("raw,expected", EXAMPLES)
def test_clean_examples(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(C.clean_text(F.col("t"))).first()[0] == expected


def test_rule_columns_trace_one_text(spark):
    df = spark.createDataFrame([("RT @ann: It's 2 GOOD!! &gt;",)], "t string")
    row = C.clean_steps(df, "t").first()
    assert row["c1"] == "RT @ann: It's 2 GOOD!! &gt;"
    assert row["c2"] == " @ann: It's 2 GOOD!! &gt;"
    assert row["c3"] == " @ann: it's 2 good!! &gt;"
    assert row["c4"] == " : it's 2 good!! &gt;"
    assert row["c8"] == " : it's is 2 good!! &gt;"
    assert row["c9"] == " : its is 2 good!! &gt;"
    assert row["c12"] == " : its is good!! &gt;"
    assert row["c13"] == " : its is good!! greater than"
    assert row["c14"] == " : its is good! greater than"
    assert row["c17"] == "its is good greater than"


def test_cleaning_is_not_idempotent(spark):
    df = spark.createDataFrame([("5s",)], "t string")
    once = df.select(C.clean_text(F.col("t")).alias("t"))
    assert once.first()[0] == "s"
    assert once.select(C.clean_text(F.col("t"))).first()[0] == ""


def test_clean_laws_on_posts(spark, sf001):
    texts = batch.clean_text_report(spark, sf001)
    shape = re.compile(r"^(?:[a-z]+(?: [a-z]+)*)?$")
    rows = texts.collect()
    assert rows
    assert all(r["text"] is not None and shape.match(r["text"]) for r in rows)


def test_full_cleaner_equals_last_rule_column(spark, sf001):
    full = batch.clean_text_report(spark, sf001)
    steps = batch.clean_symbols(spark, sf001).select("msg_id", "c17")
    diff = full.join(steps, "msg_id").where(F.col("text") != F.col("c17")).count()
    assert diff == 0
    assert full.count() == steps.count()
