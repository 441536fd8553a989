"""Parts of a topic worked through side by side in micro-batches of a few records."""

from __future__ import annotations

import datetime as dt
import json
import os

from tidings.streaming import jobs as J


def test_parts_share_a_table_without_sharing_batches(spark, scratch_dir):
    # Records made up for the test; every seventh has a broken payload, and every fifth comes twice.
    at = dt.datetime(2024, 3, 1)
    records = [(i, 0, i, at, "{broken" if i % 7 == 0 else json.dumps({"text": f"Post {i}"})) for i in range(60)]
    streams = []
    for part in range(2):
        own = [r for r in records if r[0] % 2 == part]
        path = os.path.join(scratch_dir, f"part{part}")
        for first in range(0, len(own), 10):
            rows = own[first : first + 10]
            spark.createDataFrame(rows + [r for r in rows if r[0] % 5 == 0], J.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        streams.append(J.topic_stream(spark, path, max_files_per_trigger=1))
    out, rejects = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "rejects")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")

    J.run_to_end(J.start_small_batches(lambda s, ck, i: J.start_index_batches(s, out, rejects, ck, {"availableNow": True}, i), streams, os.path.join(scratch_dir, "ck")))

    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
    found = spark.read.parquet(out).select("msg_id", "batch_id").collect()
    assert sorted(r.msg_id for r in found) == [r[0] for r in records if r[0] % 7]
    assert len({r.batch_id for r in found}) == 6 and all(r.batch_id % 2 == r.msg_id % 2 for r in found)
    assert sorted(r.msg_id for r in spark.read.parquet(rejects).collect()) == [r[0] for r in records if r[0] % 7 == 0]


def test_cleaning_in_parts_shares_a_table(spark, scratch_dir):
    streams = []
    for part in range(2):  # records made up for the test
        path = os.path.join(scratch_dir, f"part{part}")
        rows = [(i, 0, i, dt.datetime(2024, 3, 1), json.dumps({"text": f"Post {i}"})) for i in range(part, 20, 2)]
        spark.createDataFrame(rows, J.TOPIC_SCHEMA).coalesce(1).write.option("maxRecordsPerFile", 5).parquet(path)
        streams.append(J.topic_stream(spark, path, max_files_per_trigger=1))
    out, rejects = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "rejects")
    J.run_to_end(J.start_small_batches(lambda s, ck, i: J.start_clean_batches(s, out, rejects, ck, {"availableNow": True}, i), streams, os.path.join(scratch_dir, "ck")))
    found = spark.read.parquet(out).select("msg_id", "batch_id").collect()
    assert sorted(r.msg_id for r in found) == list(range(20))
    assert len({r.batch_id for r in found}) == 4 and all(r.batch_id % 2 == r.msg_id % 2 for r in found)
