"""Streams give the batch results, and a restart on the same checkpoint loses or repeats nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidings.operators import posts as PO
from tidings.plans import batch, streams
from tidings.sources import storage
from tidings.streaming import jobs as J

DRAIN = {"availableNow": True}


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_clean_stream_equals_batch(spark, sf001):
    cols = ["msg_id", "text", "created_at", "lat", "lon", "hashtags"]
    got = streams.clean_posts_stream(spark, sf001)
    want = batch.cleaned_posts(spark, sf001)
    assert _rows(got, cols) == _rows(want, cols)


def test_index_stream_equals_batch_projection(spark, sf001):
    cols = ["msg_id", "pos", "text", "created_at", "created_date", "location", "sentiment"]
    assert _rows(streams.index_posts_stream(spark, sf001), cols) == _rows(batch.serving_projection(spark, sf001), cols)


def test_score_stream_equals_batch(spark, sf001):
    got = _rows(streams.score_posts_stream(spark, sf001), ["msg_id", "pos", "polarity", "subjectivity"])
    want = _rows(batch._enriched(spark, sf001), ["msg_id", "pos", "polarity", "subjectivity"])
    assert got == want


def test_stream_tag_counts_equal_batch(spark, sf001):
    got = {r["hashtag"]: r["n_posts"] for r in streams.stream_hashtag_counts(spark, sf001).collect()}
    want = {
        r["hashtag"]: r["n"]
        for r in batch.A.post_tags(batch.cleaned_posts(spark, sf001)).groupBy("hashtag").agg(F.count("*").alias("n")).collect()
    }
    assert got == want


def test_stream_dedupe_emits_each_post_id_once(spark, sf001):
    got = streams.stream_dedupe_posts(spark, sf001).collect()
    ids = [r["post_id"] for r in got]
    assert len(ids) == len(set(ids))
    want = {r["post_id"] for r in batch.dedupe_replayed_posts(spark, sf001).collect()}
    assert set(ids) == want


def _split_topic(spark, sf001, folder):
    """Write the raw topic as two files that arrive one after the other (made for the test).

    The cut is by broker time, the order records arrive in; copies share it.
    """
    records = spark.read.parquet(os.path.join(sf001, "post_messages.parquet"))
    records = records.withColumn("arrived_us", F.unix_micros("arrived_at"))
    cut = records.approxQuantile("arrived_us", [0.5], 0.0)[0]
    first = os.path.join(folder, "part1")
    second = os.path.join(folder, "part2")
    records.where(F.col("arrived_us") <= cut).drop("arrived_us").coalesce(1).write.parquet(first)
    records.where(F.col("arrived_us") > cut).drop("arrived_us").coalesce(1).write.parquet(second)
    return first, second


def test_clean_stream_restart_neither_loses_nor_repeats(spark, sf001, scratch_dir):
    first, second = _split_topic(spark, sf001, os.path.join(scratch_dir, "staged"))
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, rejects, ck = (os.path.join(scratch_dir, n) for n in ("out", "rejects", "ck"))

    def arrive(part):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(landing, f"{os.path.basename(part)}-{name}"))

    arrive(first)
    J.run_to_end(J.start_clean_posts(J.topic_stream(spark, landing), out, rejects, ck, DRAIN))
    arrive(second)
    J.run_to_end(J.start_clean_posts(J.topic_stream(spark, landing), out, rejects, ck, DRAIN))
    J.run_to_end(J.start_clean_posts(J.topic_stream(spark, landing), out, rejects, ck, DRAIN))
    got = spark.read.parquet(out)
    assert got.count() == got.select("msg_id").distinct().count()
    want = batch.cleaned_posts(spark, sf001)
    cols = ["msg_id", "text", "created_at", "hashtags"]
    assert _rows(got, cols) == _rows(want, cols)
    n_rejects = spark.read.parquet(rejects).select("msg_id").distinct().count()
    assert n_rejects == PO.rejects(batch._messages(spark, sf001)).count()


def test_raw_to_serving_stream_equals_batch_job(spark, sf001):
    got = streams.stream_raw_to_serving(spark, sf001)
    want = batch.posts_to_serving_batch(spark, sf001)
    cols = ["msg_id", "pos", "text", "hashtags", "created_at", "created_date", "location", "sentiment"]
    rows = _rows(got, cols)
    assert len({r[:2] for r in rows}) == len(rows)
    assert rows == _rows(want, cols)


def test_search_request_stream_is_independent_of_batch_size(spark, sf001, scratch_dir):
    # The request table is written as several small files (made for the test)
    # and read one file per micro-batch.
    requests = spark.read.parquet(os.path.join(sf001, "search_requests.parquet"))
    landing = os.path.join(scratch_dir, "requests")
    requests.repartition(5, "query_id").write.parquet(landing)
    terms = streams.stored_prefix_terms(spark, sf001)
    stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    out = os.path.join(scratch_dir, "hits")
    J.run_to_end([J.start_search_requests(stream, terms, out, os.path.join(scratch_dir, "ck"), DRAIN)])
    got = _rows(spark.read.parquet(out), ["query_id", "msg_id"])
    assert len(got) == len(set(got))
    want = batch.search_text(spark, sf001).unionByName(batch.search_hashtags(spark, sf001))
    assert got == _rows(want, ["query_id", "msg_id"])
    assert got == _rows(streams.stream_search_requests(spark, sf001), ["query_id", "msg_id"])


def test_area_stream_equals_batch_matches(spark, sf001):
    got = _rows(streams.stream_area_matches(spark, sf001), ["area_id", "msg_id"])
    boxes = batch.geo_within_box(spark, sf001)
    circles = batch.geo_within_km(spark, sf001).select("area_id", "msg_id")
    assert got == _rows(boxes.unionByName(circles), ["area_id", "msg_id"])
    assert len(got) == len(set(got))


def test_applied_features_use_the_fitted_vocabulary(spark, sf001):
    got = streams.fit_apply_features(spark, sf001).collect()
    keys = [(r["msg_id"], r["pos"], r["term"]) for r in got]
    assert keys and len(keys) == len(set(keys))
    model = {r["term"]: r["idf"] for r in batch.tfidf_fit(spark, sf001).collect()}
    per_post: dict = {}
    for r in got:
        assert r["term"] in model and r["tf"] >= 1
        per_post.setdefault((r["msg_id"], r["pos"]), []).append(r)
    for rows in per_post.values():
        raw = [r["tf"] * model[r["term"]] for r in rows]
        norm = sum(x * x for x in raw) ** 0.5
        for r, x in zip(rows, raw):
            assert abs(r["weight"] - x / norm) < 1e-9


def test_records_out_of_time_order_are_kept(spark, sf001, scratch_dir):
    """The topic as one file for each of its partitions, newest first, one file per micro-batch (made for the test)."""
    landing = os.path.join(scratch_dir, "topic")
    records = spark.read.parquet(os.path.join(sf001, "post_messages.parquet"))
    for part in (records.where("kafka_partition >= 6"), records.where("kafka_partition < 6")):
        for half in (part.where("arrived_at >= '2024-03-15'"), part.where("arrived_at < '2024-03-15'")):
            half.coalesce(1).write.mode("append").parquet(landing)
    stream = J.topic_stream(spark, landing, max_files_per_trigger=1)
    out = [os.path.join(scratch_dir, n) for n in ("records", "ids", "counts")]
    J.run_to_end(
        [
            J.start_record_copy(stream, out[0], f"{out[0]}-checkpoint", DRAIN),
            J.start_post_dedupe(stream, out[1], f"{out[1]}-checkpoint", DRAIN),
            J.start_hashtag_counts(stream, out[2], f"{out[2]}-checkpoint", DRAIN),
        ]
    )
    assert _rows(spark.read.parquet(out[0]), ["msg_id"]) == _rows(records.distinct(), ["msg_id"])
    ids = _rows(spark.read.parquet(out[1]), ["post_id"])
    assert ids == _rows(batch.dedupe_replayed_posts(spark, sf001), ["post_id"])
    counts = batch.A.post_tags(batch.cleaned_posts(spark, sf001)).groupBy("hashtag").agg(F.count("*").alias("n_posts"))
    assert _rows(storage.read_newest(spark, out[2]), ["hashtag", "n_posts"]) == _rows(counts, ["hashtag", "n_posts"])
