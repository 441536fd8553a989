"""Payload validity, raw field parsing, post times and hashtags."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidings.functions import parse as P
from tidings.operators import posts as PO
from tidings.plans import batch

UTC = dt.timezone.utc

PAYLOADS = [
    ('{"text": "hi"}', True),
    ('  {"text": "hi"}  ', True),
    ("{}", True),
    ('{"text": 5, "geo": "x"}', True),
    ("", False),
    ("   ", False),
    ("null", False),
    ("42", False),
    ("[]", False),
    ('[{"text": "a"}]', False),
    ('"just a string"', False),
    ('{"text": "cut', False),
    ('﻿{"text": "bom"}', False),
    ("not json", False),
    ('{"text": "a\\"}, {"}', True),
    ('{"a": 1} {"b": 2}', False),
    ('{"a": 1}, {"b": 2}', False),
    ('{"a": 1}}', False),
    ('{"a": 1} trailing', False),
    ('{"a":1},"end of payload"]', False),
    ('{"a":1},"end of payload"] and more', False),
    ("{'a': 1}", False),
    ('{"a": NaN}', False),
]


@pytest.mark.parametrize("value,valid", PAYLOADS)
def test_json_object_validity(spark, value, valid):
    df = spark.createDataFrame([(value,)], "value string")
    row = df.select(P.is_json_object(F.col("value")).alias("v"), P.reject_reason(F.col("value")).alias("r")).first()
    assert bool(row["v"]) is valid
    assert (row["r"] is None) is valid
    if not valid:
        assert row["r"]


TIMES = [
    ("Tue Mar 05 10:11:12 +0200 2024\n", None),
    ("Tue Mar 05 10:11:12 +0200 2024", dt.datetime(2024, 3, 5, 8, 11, 12, tzinfo=UTC)),
    ("Mon Mar 05 10:11:12 +0000 2024", dt.datetime(2024, 3, 5, 10, 11, 12, tzinfo=UTC)),
    ("Fri Mar 01 23:30:00 -0500 2024", dt.datetime(2024, 3, 2, 4, 30, 0, tzinfo=UTC)),
    ("Fri Feb 30 10:00:00 +0000 2024", None),
    ("Fri Mar 35 10:00:00 +0000 2024", None),
    ("2024-03-05T10:11:12Z", None),
    ("not a date", None),
    ("Tue Mar 05 10:11:12 +0200 2024 extra", None),
    ("Tue Mar 5 10:11:12 +0200 2024", None),
    (None, None),
]


@pytest.mark.parametrize("raw,expected", TIMES)
def test_parse_post_time(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "t string")
    got = df.select(P.parse_post_time(F.col("t"))).first()[0]
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=UTC) == expected


ISO = [
    ("2024-03-05T10:11:12.123Z\n", None),
    ("2024-03-05T10:11:12.123Z", dt.datetime(2024, 3, 5, 10, 11, 12, 123000, tzinfo=UTC)),
    ("2024-03-05T10:11:12.5+02:00", dt.datetime(2024, 3, 5, 8, 11, 12, 500000, tzinfo=UTC)),
    ("2024-03-05T10:11:12.000-0500", dt.datetime(2024, 3, 5, 15, 11, 12, tzinfo=UTC)),
    ("2024-03-05T10:11:12Z", None),
    ("2024-03-05 10:11:12.000Z", None),
    ("not a date", None),
]


@pytest.mark.parametrize("raw,expected", ISO)
def test_parse_iso_time(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "t string")
    got = df.select(P.parse_iso_time(F.col("t"))).first()[0]
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=UTC) == expected


HASHTAGS = [
    ("I love #Spark and #spark #Spark", ["#Spark", "#spark"]),
    ("#BigData, rocks", ["#BigData,"]),
    ("# a#b (#c)", ["#"]),
    ("x #a\n#b y", ["#a\n#b"]),
    ("no tags", []),
    ("", []),
    (None, None),
]


@pytest.mark.parametrize("text,expected", HASHTAGS)
def test_extract_hashtags(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(P.extract_hashtags(F.col("t"))).first()[0] == expected


GEO = [
    ('{"geo": {"coordinates": [1.5, 2.5]}}', (1.5, 2.5)),
    ('{"geo": {"coordinates": [1.5]}}', (1.5, None)),
    ('{"geo": {"coordinates": [1, 2, 3]}}', (1.0, 2.0)),
    ('{"geo": {"coordinates": ["1", 2]}}', (None, 2.0)),
    ('{"geo": {"coordinates": []}}', (None, None)),
    ('{"geo": {"coordinates": null}}', (None, None)),
    ('{"geo": null}', (None, None)),
    ('{"text": "x"}', (None, None)),
    ('{"geo": {"coordinates": [95.0, 200.0]}}', (95.0, 200.0)),
]


@pytest.mark.parametrize("value,expected", GEO)
def test_geo_struct(spark, value, expected):
    df = spark.createDataFrame([(value,)], "value string")
    coords = P.geo_coordinates_array(P.parse_fields(F.col("value"))["geo"])
    row = df.select(P.geo_struct(coords).alias("g")).first()["g"]
    assert row is not None
    assert (row["lat"], row["lon"]) == expected


def test_accepted_plus_rejected_is_every_record(spark, sf001):
    messages = batch._messages(spark, sf001)
    n_all = messages.select("msg_id").distinct().count()
    n_bad = batch.reject_records(spark, sf001).count()
    n_ok = PO.raw_posts(messages).count()
    assert n_ok + n_bad == n_all
    assert n_bad > 0


def test_rejects_are_read_from_a_written_table(spark, sf001):
    rejected = batch.reject_records(spark, sf001)
    assert all("/rejects-" in path for path in rejected.inputFiles())
    expected = PO.rejects(batch._messages(spark, sf001))
    assert sorted(map(tuple, rejected.collect())) == sorted(map(tuple, expected.collect()))


def test_parse_json_keeps_every_record(spark, sf001):
    parsed = batch.parse_json_report(spark, sf001)
    rejected = batch.reject_records(spark, sf001).select("msg_id")
    assert parsed.count() == batch._messages(spark, sf001).select("msg_id").distinct().count()
    blank = parsed.join(rejected, "msg_id").where(
        F.col("text").isNotNull() | F.col("created_at").isNotNull() | F.col("geo").isNotNull()
    )
    assert blank.count() == 0
