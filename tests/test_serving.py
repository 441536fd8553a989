"""Field types of scored posts, and the serving table's life cycle."""

from __future__ import annotations

import json
import os

import pytest

from tidings.operators import wire as W
from tidings.plans import batch
from tidings.sources import storage

TOPIC = "msg_id long, value string"

# Made-up payloads with values of every JSON type where another is expected.
PAYLOADS = [
    {"text": 5, "created_at": True, "hashtags": "#a", "geo_coordinates": {"lat": "NaN", "lon": "1"}, "sentiment": 1},
    {"text": "5", "hashtags": ["#a", 1, None], "geo_coordinates": {"lat": 1, "lon": -2.5}, "sentiment": {"polarity": "0.5", "subjectivity": 1}},
    {"text": None, "geo_coordinates": [1, 2], "sentiment": None},
]


def test_values_of_the_wrong_type_are_null(spark):
    records = spark.createDataFrame([(i, json.dumps(p)) for i, p in enumerate(PAYLOADS)], TOPIC)
    found = [tuple(r) for r in W.unwrapped_posts(records).orderBy("msg_id").collect()]
    assert found == [
        (0, 0, None, None, None, None, None, None, None),
        (1, 0, "5", None, ["#a", None, None], 1.0, -2.5, None, 1.0),
        (2, 0, None, None, None, None, None, None, None),
    ]


@pytest.mark.parametrize("values", [[], ["not json", "[1]"], ['{"text": "undated"}', "[{}, {}]"]])
def test_serving_table_reads_back_with_its_types(spark, scratch_dir, values):
    records = spark.createDataFrame(list(enumerate(values)), TOPIC)
    table, rejects = os.path.join(scratch_dir, "serving"), os.path.join(scratch_dir, "rejects")
    for build in range(3):
        rows = batch.build_serving(records, table, rejects, build)
        assert rows.count() == W.unwrap(records).count()
    want = W.serving_rows(W.unwrap(records))
    assert dict(rows.dtypes) == dict(want.dtypes)
    batch.append_rows(want, os.path.join(scratch_dir, "appended"))
    assert dict(W.read_serving(spark, os.path.join(scratch_dir, "appended")).dtypes) == dict(want.dtypes)


def test_rebuilt_table_holds_only_the_last_build(spark, sf001):
    found = batch.rebuild_serving_table(spark, sf001)
    want = batch.serving_projection(spark, sf001)
    cols = ["msg_id", "pos", "text", "created_at", "created_date", "location", "sentiment"]
    assert found.select(cols).orderBy("msg_id", "pos").collect() == want.select(cols).orderBy("msg_id", "pos").collect()


def test_empty_build_leaves_no_old_rows(spark, scratch_dir):
    table, rejects = os.path.join(scratch_dir, "serving"), os.path.join(scratch_dir, "rejects")
    full = spark.createDataFrame([(1, '{"text": "a"}'), (2, "not json")], TOPIC)
    assert batch.build_serving(full, table, rejects, 0).count() == 1
    assert batch.build_serving(full.where("msg_id > 2"), table, rejects, 1).count() == 0
    assert storage.read_newest(spark, rejects).count() == 0
    assert batch.build_serving(full, table, rejects, 2).count() == 1
