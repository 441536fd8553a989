"""Folder topics, JSON Lines files and bounded micro-batches, checked against plain Python."""

from __future__ import annotations

import datetime
import json
import os

from pyspark.sql import functions as F

from tidings.plans import batch, streams
from tidings.sources import topics as TP
from tidings.streaming import jobs as J

DRAIN = {"availableNow": True}

# Broker time at which the tests cut a topic into what is there and what arrives.
CUT = "2024-03-10 00:00:00"

# Made-up JSON Lines content for the tests: valid objects, a blank line, a
# leading byte-order mark, cut-off JSON, non-object JSON and odd coordinates.
LINES = [
    '{"text": "hello #x", "created_at": "Fri Mar 01 10:39:59 +0000 2024", "geo": {"coordinates": [1.5, 2]}}',
    "",
    "﻿{\"text\": \"bom\"}",
    '{"text": "cut off',
    "null",
    "[1, 2]",
    "42",
    '{"text": null, "geo": {"coordinates": [1, "a", null]}}',
    '{"text": "same"}',
    '{"text": "same"}',
    '{"geo": null, "created_at": "x"}  ',
] * 40


def _write_lines(folder: str, lines: list[str]) -> str:
    path = os.path.join(folder, "posts.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def _is_object(line: str) -> bool:
    if line.startswith("﻿"):
        return False
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def test_lines_are_numbered_in_file_order_across_splits(spark, scratch_dir):
    path = _write_lines(scratch_dir, LINES)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 4
        got = sorted((r["line_no"], r["line"]) for r in TP.numbered_lines(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(LINES, start=1))


def test_jsonl_scan_flags_every_line_that_is_not_one_object(spark, scratch_dir):
    path = _write_lines(scratch_dir, LINES)
    got = {r["line_no"]: r for r in batch.scan_jsonl(spark, path).collect()}
    assert sorted(got) == list(range(1, len(LINES) + 1))
    for no, line in enumerate(LINES, start=1):
        row = got[no]
        assert row["line"] == line
        assert row["corrupt"] == (not _is_object(line))
        if row["corrupt"]:
            assert (row["text"], row["created_at"], row["coordinates"]) == (None, None, None)
        else:
            obj = json.loads(line)
            assert row["text"] == obj.get("text")
            assert row["created_at"] == obj.get("created_at")
            coords = ((obj.get("geo") or {}).get("coordinates"))
            want = None if coords is None else [float(c) if isinstance(c, (int, float)) else None for c in coords]
            assert row["coordinates"] == want


def test_publish_jsonl_sends_each_valid_line_once_and_rejects_the_rest(spark, scratch_dir):
    path = _write_lines(scratch_dir, LINES)
    topic, rejects = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "rejects")
    published = {r["line_no"]: r["value"] for r in batch.publish_jsonl(spark, path, topic, rejects).collect()}
    assert published == {no: line for no, line in enumerate(LINES, start=1) if _is_object(line)}
    assert spark.read.parquet(topic).where(F.col("key").isNotNull()).count() == 0
    rejected = spark.read.parquet(rejects).collect()
    assert sorted(r["line_no"] for r in rejected) == [no for no, line in enumerate(LINES, start=1) if not _is_object(line)]
    assert all(r["reason"] for r in rejected)


def test_table_messages_keep_every_column_and_instant(spark, sf001):
    rows = {r["query_id"]: r for r in spark.read.parquet(os.path.join(sf001, "search_requests.parquet")).collect()}
    messages = batch.topic_publish(spark, sf001).collect()
    assert len(messages) == len(rows) and all(m["key"] is None for m in messages)
    stamps = spark.createDataFrame([(m["value"],) for m in messages], "value STRING").select(
        F.get_json_object("value", "$.query_id").cast("long").alias("query_id"),
        F.to_timestamp(F.get_json_object("value", "$.asked_at")).alias("asked_at"),
    ).collect()
    for m, s in zip(messages, stamps):
        obj = json.loads(m["value"])
        want = rows[obj["query_id"]]
        assert list(obj) == [c for c in ("query_id", "asked_at", "field", "query") if want[c] is not None]
        assert obj["field"] == want["field"] and obj.get("query") == want["query"]
        assert s["asked_at"] == want["asked_at"]


def _distinct_records(spark, sf001):
    records = spark.read.parquet(os.path.join(sf001, "post_messages.parquet")).distinct()
    return sorted(tuple(r) for r in records.collect())


def test_backfill_reads_all_history_then_only_new_records(spark, sf001, scratch_dir):
    # The topic is written as two files arriving one after the other, cut by
    # broker time (made for the test).
    records = spark.read.parquet(os.path.join(sf001, "post_messages.parquet"))
    landing, out, ck = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ck"))
    records.where(F.col("arrived_at") < F.to_timestamp(F.lit(CUT))).write.parquet(os.path.join(landing, "a"))
    J.run_to_end([J.start_record_copy(J.topic_stream(spark, landing + "/*"), out, ck, DRAIN)])
    first = spark.read.parquet(out).count()
    records.where(F.col("arrived_at") >= F.to_timestamp(F.lit(CUT))).write.parquet(os.path.join(landing, "b"))
    J.run_to_end([J.start_record_copy(J.topic_stream(spark, landing + "/*"), out, ck, DRAIN)])
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*streams.RECORD_COLUMNS).collect())
    assert 0 < first < len(got)
    assert got == _distinct_records(spark, sf001)


def test_latest_start_skips_records_already_on_the_topic(spark, sf001, scratch_dir):
    records = spark.read.parquet(os.path.join(sf001, "post_messages.parquet"))
    landing, out, ck = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ck"))
    records.where(F.col("arrived_at") < F.to_timestamp(F.lit(CUT))).write.parquet(os.path.join(landing, "a"))
    J.start_at_latest(lambda s: J.start_record_copy(s, out, ck, DRAIN), J.topic_stream(spark, landing + "/*"))
    records.where(F.col("arrived_at") >= F.to_timestamp(F.lit(CUT))).write.parquet(os.path.join(landing, "b"))
    J.run_to_end([J.start_record_copy(J.topic_stream(spark, landing + "/*"), out, ck, DRAIN)])
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*streams.RECORD_COLUMNS).collect())
    assert got == [r for r in _distinct_records(spark, sf001) if r[3] >= datetime.datetime(2024, 3, 10)]


def test_stream_sink_appends_each_record_payload_once(spark, sf001):
    got = sorted(r["value"] for r in streams.topic_stream_sink(spark, sf001).collect())
    assert got == sorted(r[4] for r in _distinct_records(spark, sf001))


def test_bounded_clean_batches_hold_at_most_150_records(spark, sf001, scratch_dir):
    # The topic is rewritten as files of at most 150 records (made for the test).
    small = os.path.join(scratch_dir, "small")
    spark.read.parquet(os.path.join(sf001, "post_messages.parquet")).orderBy("arrived_at").write.option(
        "maxRecordsPerFile", 150
    ).parquet(small)
    out, rejects, ck = (os.path.join(scratch_dir, n) for n in ("out", "rejects", "ck"))
    stream = J.topic_stream(spark, small, max_files_per_trigger=1)
    J.run_to_end([J.start_clean_batches(stream, out, rejects, ck, DRAIN)])
    rows = spark.read.parquet(out).select("msg_id", "batch_id", "text").collect()
    sizes: dict = {}
    for r in rows:
        sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
    assert len(sizes) > 1 and max(sizes.values()) <= 150
    got = sorted((r["msg_id"], r["text"]) for r in rows)
    want = sorted((r["msg_id"], r["text"]) for r in batch.cleaned_posts(spark, sf001).collect())
    assert got == want
