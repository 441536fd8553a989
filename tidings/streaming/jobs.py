"""Structured Streaming jobs over topic streams: clean, score, index and running reports.

A topic stream has the columns of a topic table (msg_id, kafka_partition,
kafka_offset, arrived_at, value).  It comes from a Kafka topic
(kafka_topic_stream) or from Parquet files arriving in a folder
(topic_stream); everything downstream is the same.

Records delivered twice share a msg_id and are identical rows, including
arrived_at.  Streams remember every msg_id and post id they have passed on, so
no record is lost however late it arrives and no copy comes through.  This
state grows with the topic; it lies in RocksDB on the executors' disks, spread
over the shuffle partitions, and not in their memory.

Delivery guarantees:

* File sinks (clean_posts, index_posts) commit each micro-batch in the sink's
  own log, so a restart on the same checkpoint neither loses nor repeats rows.
* foreachBatch sinks overwrite a folder named by the batch id, so a batch
  replayed after a failure rewrites the same files instead of adding to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.functions import clean as C
from tidings.functions import parse as P
from tidings.operators import analytics as A
from tidings.operators import features as FE
from tidings.operators import geo as G
from tidings.operators import posts as PO
from tidings.operators import search as S
from tidings.operators import sessions as SE
from tidings.operators import wire as W
from tidings.operators.sentiment import add_sentiment
from tidings.sources import storage as ST

TOPIC_SCHEMA = "msg_id BIGINT, kafka_partition INT, kafka_offset BIGINT, arrived_at TIMESTAMP, value STRING"

# Session setting of the state store, and the store that keeps state on disk.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# How late (in creation time) a post may arrive and still count in its hour.
WINDOW_DELAY = "2 hours"
# A post dated further than this after its arrival has a wrong clock and would
# close every window too early; it is left out.
CLOCK_SKEW = "1 hour"

# msg_id of a Kafka record: partition * 2^44 + offset.
_PARTITION_SHIFT = 1 << 44


def stream_folder(path: str) -> str:
    """A folder path as is; a single local file as a glob that matches only it."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"{name[:-1]}[{name[-1]}]")
    return path


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records arriving as Parquet files under `path`."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_folder(path))


def kafka_topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Topic records from a Kafka topic, as the same columns as topic_stream().

    `options` go to the connector as they are, security settings for example.

    starting_offsets "latest" gives a first run only new records; "earliest"
    reads the whole history.  Later runs resume from their checkpoint either way.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**(options or {}))
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(_PARTITION_SHIFT) + F.col("offset")).alias("msg_id"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("value"),
    )


def _first_of_each(stream: DataFrame, key: str) -> DataFrame:
    """The first row of each key, remembered for as long as the checkpoint lives."""
    stream.sparkSession.conf.set(STATE_STORE_KEY, DISK_STATE_STORE)
    return stream.dropDuplicates([key])


def distinct_stream_records(stream: DataFrame) -> DataFrame:
    """Each record once, whenever it and its redelivered copies arrive."""
    return _first_of_each(stream, "msg_id")


def cleaned_stream(records: DataFrame) -> DataFrame:
    """Cleaned posts of de-duplicated raw records, with the JSON value sent to the cleaned topic."""
    posts = PO.clean_fields(PO.parse_valid(records))
    value = W.encode_clean_post(F.col("text"), F.col("created_at"), F.col("lat"), F.col("lon"), F.col("hashtags"))
    return posts.withColumn("value", value)


def rejected_stream(records: DataFrame, reason) -> DataFrame:
    """(msg_id, value, reason) for records whose payload is rejected by `reason`."""
    return records.select("msg_id", "value", reason(F.col("value")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, partition_by: list[str] | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**trigger).start(path)


def start_clean_posts(
    stream: DataFrame, out_path: str, reject_path: str, checkpoint_dir: str, trigger: dict
) -> list[StreamingQuery]:
    """Raw topic to cleaned posts (with their encoded value) and to the reject table."""
    records = distinct_stream_records(stream)
    return [
        _file_sink(cleaned_stream(records), out_path, f"{checkpoint_dir}/posts", trigger),
        _file_sink(rejected_stream(records, P.reject_reason), reject_path, f"{checkpoint_dir}/rejects", trigger),
    ]


def _write_batch(df: DataFrame, path: str, batch_id: int, name: str = "batch") -> None:
    df.write.mode("overwrite").parquet(f"{path}/{name}={batch_id}")


def start_small_batches(start, streams: list[DataFrame], checkpoint_dir: str) -> list[StreamingQuery]:
    """Run `start(stream, checkpoint_dir, numbering)` for each part of a topic at once.

    All copies of a record must be in the same part.  Micro-batches of a few
    records cost the same time each, so they are worked through side by side.
    Each query keeps its state in one partition, written as changes: a small
    batch would spend its time on opening and saving many.
    """
    conf = streams[0].sparkSession.conf
    wanted = {"spark.sql.shuffle.partitions": "1", "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}
    before = {key: conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        conf.set(key, value)
    try:  # a query copies the settings when it starts
        return [start(stream, f"{checkpoint_dir}/part{i}", (i, len(streams))) for i, stream in enumerate(streams)]
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def start_score_posts(
    stream: DataFrame, lexicon: DataFrame, out_path: str, reject_path: str, checkpoint_dir: str, trigger: dict
) -> StreamingQuery:
    """Cleaned topic to scored posts and one JSON array message per record.

    Per micro-batch: rows (msg_id, pos, text, polarity, subjectivity) go to
    out_path/posts, messages (msg_id, value) to out_path/messages, and
    rejected records to reject_path.
    """
    records = distinct_stream_records(stream).select("msg_id", "value")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid = batch.where(W.is_post_record(F.col("value")))
        posts = valid.select(
            "msg_id", F.posexplode(W.post_objects(F.col("value"))).alias("pos", "post")
        ).withColumn("pos", F.col("pos").cast("int"))
        posts = posts.withColumn("text", W.post_string(F.col("post"), "text"))
        scored = add_sentiment(posts, lexicon, id_cols=["msg_id", "pos"]).persist()
        _write_batch(scored.select("msg_id", "pos", "text", "polarity", "subjectivity"), f"{out_path}/posts", batch_id)
        enriched = scored.withColumn("post", W.with_sentiment(F.col("post"), F.col("polarity"), F.col("subjectivity")))
        messages = valid.select("msg_id").join(W.encode_record(enriched), "msg_id", "left").select(
            "msg_id", F.coalesce("value", F.lit("[]")).alias("value")
        )
        _write_batch(messages, f"{out_path}/messages", batch_id)
        _write_batch(rejected_stream(batch, W.record_reject_reason), reject_path, batch_id)
        scored.unpersist()
        batch.unpersist()

    return (
        records.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/score")
        .trigger(**trigger)
        .start()
    )


def start_index_posts(
    stream: DataFrame, table_path: str, reject_path: str, checkpoint_dir: str, trigger: dict
) -> list[StreamingQuery]:
    """Scored topic to the serving table (appended, partitioned by created_date) and rejects."""
    records = distinct_stream_records(stream)
    posts = records.where(W.is_post_record(F.col("value"))).select(
        "msg_id", F.posexplode(W.post_objects(F.col("value"))).alias("pos", "post")
    ).withColumn("pos", F.col("pos").cast("int"))
    return [
        _file_sink(W.serving_rows(posts), table_path, f"{checkpoint_dir}/serving", trigger, ["created_date"]),
        _file_sink(
            rejected_stream(records, W.record_reject_reason), reject_path, f"{checkpoint_dir}/rejects", trigger
        ),
    ]


def _overwrite_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, mode: str) -> StreamingQuery:
    """Each micro-batch writes the whole table anew; read it with storage.read_newest."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ST.write_version(batch, path, batch_id)

    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_hashtag_counts(stream: DataFrame, out_path: str, checkpoint_dir: str, trigger: dict) -> StreamingQuery:
    """Running posts per exact hashtag; each micro-batch rewrites the full table at out_path."""
    posts = cleaned_stream(distinct_stream_records(stream))
    counts = A.post_tags(posts).groupBy("hashtag").agg(F.count("*").alias("n_posts"))
    return _overwrite_sink(counts, out_path, f"{checkpoint_dir}/tags", trigger, "complete")


def start_hashtag_sentiment(
    stream: DataFrame, lexicon: DataFrame, out_path: str, checkpoint_dir: str, trigger: dict
) -> StreamingQuery:
    """Running posts and mean sentiment per hashtag, rewritten at out_path each micro-batch.

    The lexicon must be small enough to inline (a streaming plan cannot
    regroup token lookups by row).
    """
    posts = cleaned_stream(distinct_stream_records(stream))
    scored = add_sentiment(posts, lexicon)
    stats = (
        A.post_tags(scored, ["polarity", "subjectivity"])
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("n_posts"),
            F.avg("polarity").alias("avg_polarity"),
            F.avg("subjectivity").alias("avg_subjectivity"),
        )
    )
    return _overwrite_sink(stats, out_path, f"{checkpoint_dir}/tag_sentiment", trigger, "complete")


def start_post_dedupe(stream: DataFrame, out_path: str, checkpoint_dir: str, trigger: dict) -> StreamingQuery:
    """Each integer post id once: (post_id, msg_id)."""
    records = stream.where(P.is_json_object(F.col("value")))
    ids = records.select(
        "msg_id", P.json_integer(F.col("value"), "id BIGINT", "id").alias("post_id")
    ).where(F.col("post_id").isNotNull())
    # Redelivered copies carry the same id, so one dedupe on the id covers them too.
    first = _first_of_each(ids, "post_id")
    return _file_sink(first.select("post_id", "msg_id"), out_path, f"{checkpoint_dir}/post_ids", trigger)


def start_arrival_log(stream: DataFrame, out_path: str, checkpoint_dir: str, trigger: dict) -> StreamingQuery:
    """(msg_id, post_id, arrived_at) of each distinct record with an integer post id, appended once.

    Which record of a post came first is decided when the log is read, so a
    record that is read late corrects what an earlier one seemed to be.
    """
    records = distinct_stream_records(stream).where(P.is_json_object(F.col("value")))
    ids = records.select("msg_id", P.json_integer(F.col("value"), "id BIGINT", "id").alias("post_id"), "arrived_at")
    return _file_sink(ids.where(F.col("post_id").isNotNull()), out_path, f"{checkpoint_dir}/arrivals", trigger)


def start_account_log(stream: DataFrame, out_path: str, checkpoint_dir: str, trigger: dict) -> StreamingQuery:
    """(msg_id, user_id, created_at, post_id) of each distinct record of an account, appended once.

    Sessions are worked out when the log is read, so a late record can extend
    a session or join two, however long ago they ended.
    """
    return _file_sink(SE.account_records(distinct_stream_records(stream)), out_path, f"{checkpoint_dir}/accounts", trigger)


def start_hourly_windows(stream: DataFrame, out_path: str, checkpoint_dir: str, trigger: dict, delay: str = WINDOW_DELAY) -> StreamingQuery:
    """Posts per one-hour window of creation time, emitted once the watermark closes the window.

    Posts whose creation time is behind the watermark when they arrive are
    dropped; posts with no creation time, or one well after their arrival, never count.
    """
    posts = PO.clean_fields(PO.parse_valid(stream, ["arrived_at"]), ["arrived_at"])
    posts = posts.where(F.col("created_at") <= F.col("arrived_at") + F.expr(f"INTERVAL {CLOCK_SKEW}"))
    # One watermark, on creation time, serves both stateful steps: copies of a
    # record share created_at, so they are dropped within the same delay.
    counts = (
        posts.withWatermark("created_at", delay)
        .dropDuplicatesWithinWatermark(["msg_id"])
        .groupBy(F.window("created_at", "1 hour"))
        .agg(F.count("*").alias("n_posts"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "n_posts",
        )
    )
    return _file_sink(counts, out_path, f"{checkpoint_dir}/hourly", trigger)


def start_raw_to_serving(
    stream: DataFrame, lexicon: DataFrame, table_path: str, reject_path: str, checkpoint_dir: str, trigger: dict
) -> list[StreamingQuery]:
    """Raw topic straight to the serving table: parse, clean, score and append in one job.

    The serving table is a file sink partitioned by created_date, so each
    micro-batch is committed once in the sink's log.  The lexicon must be
    small enough to inline (a streaming plan cannot regroup token lookups).
    """
    records = distinct_stream_records(stream)
    posts = PO.clean_fields(PO.parse_valid(records))
    rows = W.serving_from_posts(add_sentiment(posts, lexicon))
    return [
        _file_sink(rows, table_path, f"{checkpoint_dir}/serving", trigger, ["created_date"]),
        _file_sink(rejected_stream(records, P.reject_reason), reject_path, f"{checkpoint_dir}/rejects", trigger),
    ]


def start_search_requests(
    requests: DataFrame, terms: DataFrame, out_path: str, checkpoint_dir: str, trigger: dict
) -> StreamingQuery:
    """Answer each micro-batch of search requests against a stored prefix term table.

    A request's matches are de-duplicated inside its own micro-batch (one
    request is one row), so no state is kept across batches.  Each batch
    overwrites its own folder, so a batch replayed after a restart rewrites
    the same rows instead of adding to them.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(S.prefix_search(batch, terms), out_path, batch_id)

    return (
        requests.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/requests")
        .trigger(**trigger)
        .start()
    )


def start_area_matches(
    stream: DataFrame, areas: DataFrame, out_path: str, checkpoint_dir: str, trigger: dict
) -> StreamingQuery:
    """(area_id, msg_id) for arriving posts inside each box or circle area.

    The area-cell table is static; every micro-batch meets it in a
    stream-static equi-join on grid cells, then the exact test.
    """
    posts = PO.clean_fields(PO.parse_valid(distinct_stream_records(stream)))
    boxes = G.within_boxes(posts, areas)
    circles = G.within_circles(posts, areas).select("area_id", "msg_id")
    return _file_sink(boxes.unionByName(circles), out_path, f"{checkpoint_dir}/areas", trigger)


def start_apply_features(
    stream: DataFrame, vocabulary: DataFrame, stop_words: list[str], out_path: str, checkpoint_dir: str, trigger: dict
) -> StreamingQuery:
    """Weight the terms of each arriving cleaned-topic post with a fitted, saved vocabulary.

    The vocabulary (term, df, idf) is read from storage and never refitted;
    terms outside it are ignored.  Rows are (msg_id, pos, term, tf, weight),
    the weight L2-normalised over the post's known terms; each batch
    overwrites its own folder.
    """
    records = distinct_stream_records(stream).select("msg_id", "value")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        posts = batch.where(W.is_post_record(F.col("value"))).select(
            "msg_id", F.posexplode(W.post_objects(F.col("value"))).alias("pos", "post")
        )
        text = F.coalesce(W.post_string(F.col("post"), "text"), F.lit(""))
        terms = FE.document_terms(FE.preprocess(C.clean_text(text), stop_words))
        docs = posts.select("msg_id", F.col("pos").cast("int").alias("pos"), terms.alias("terms"))
        weights = FE.apply_idf(docs, vocabulary, ["msg_id", "pos"])
        _write_batch(weights.select("msg_id", "pos", "term", "tf", "weight"), out_path, batch_id)

    return (
        records.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/features")
        .trigger(**trigger)
        .start()
    )


def start_at_latest(start, stream: DataFrame) -> None:
    """Give a folder topic the "latest" starting position on a new checkpoint.

    A Kafka source does this with startingOffsets=latest.  For a folder, the
    query `start(stream)` (same sink, same checkpoint) runs once over the
    files present now with a filter no topic record passes (offsets are never
    negative): the files are logged as read and the query's state is created
    empty, while the filter, pushed to the Parquet scan, skips every row
    group.  Later starts of the query read only files that arrive afterwards.
    """
    nothing = stream.where(F.col("kafka_offset") < F.lit(0))
    run_to_end(as_list(start(nothing)))


def as_list(queries) -> list[StreamingQuery]:
    """One started query or a list of them, as a list."""
    return list(queries) if isinstance(queries, (list, tuple)) else [queries]


def start_record_copy(stream: DataFrame, out_path: str, checkpoint_dir: str, trigger: dict) -> StreamingQuery:
    """Each distinct topic record once, payload as text, appended to out_path.

    The source's position is saved in the checkpoint: a new checkpoint reads
    from where the source starts (the earliest record of a folder topic, or
    startingOffsets of a Kafka topic), a later run only what arrived since.
    """
    records = distinct_stream_records(stream).select(
        "msg_id", "kafka_partition", "kafka_offset", "arrived_at", F.col("value").cast("string").alias("value")
    )
    return _file_sink(records, out_path, f"{checkpoint_dir}/records", trigger)


def start_message_sink(stream: DataFrame, topic_path: str, checkpoint_dir: str, trigger: dict) -> StreamingQuery:
    """Append each distinct record's payload, unchanged and keyless, to a folder topic.

    The file sink's commit log makes the append exactly-once across restarts.
    """
    records = distinct_stream_records(stream)
    messages = records.select(F.lit(None).cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    return _file_sink(messages, topic_path, f"{checkpoint_dir}/messages", trigger)


def start_kafka_sink(
    stream: DataFrame, servers: str, topic: str, checkpoint_dir: str, trigger: dict, options: dict[str, str] | None = None
) -> StreamingQuery:
    """Send each distinct record's payload, keyless, to a Kafka topic.

    Kafka takes a record again if a micro-batch is repeated after a failure;
    readers drop such replays by post id.
    """
    messages = distinct_stream_records(stream).select(F.col("value").cast("string").alias("value"))
    writer = messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    return writer.options(**(options or {})).option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()


def start_clean_batches(
    stream: DataFrame, out_path: str, reject_path: str, checkpoint_dir: str, trigger: dict, numbering: tuple[int, int] = (0, 1)
) -> StreamingQuery:
    """Cleaned posts (msg_id, batch_id, text) tagged with the micro-batch that wrote them.

    Bound the records per micro-batch at the source (maxOffsetsPerTrigger on
    Kafka, maxFilesPerTrigger over small files).  The last, partial batch is
    written like any other; each batch overwrites its own folder, so a batch
    replayed after a restart is not written twice.
    The number of a batch is the name of its folder, so that all batches run the same compiled code.
    With `numbering` (i, n), batches get every n-th number from i on, so that n queries can share a table.
    """
    records = distinct_stream_records(stream)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch, number = batch.persist(), batch_id * numbering[1] + numbering[0]
        posts = PO.clean_fields(PO.parse_valid(batch))
        _write_batch(posts.select("msg_id", "text"), out_path, number, "batch_id")
        _write_batch(rejected_stream(batch, P.reject_reason), reject_path, number)
        batch.unpersist()

    return (
        records.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/clean")
        .trigger(**trigger)
        .start()
    )


def _write_small_batches(
    rows: DataFrame, columns: list[str], path: str, reject_path: str, checkpoint: str, trigger: dict, numbering: tuple[int, int]
) -> StreamingQuery:
    """Write `columns` of the rows without a reject `reason` to `path`, and the others to `reject_path`.

    All columns are worked out in the stream's own plan, which is built once and not for every batch.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch, number = batch.persist(), batch_id * numbering[1] + numbering[0]
        _write_batch(batch.where("reason IS NULL").select(*columns), path, number, "batch_id")
        _write_batch(batch.where("reason IS NOT NULL").select("msg_id", "value", "reason"), reject_path, number)
        batch.unpersist()

    return rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_index_batches(
    stream: DataFrame, table_path: str, reject_path: str, checkpoint_dir: str, trigger: dict, numbering: tuple[int, int] = (0, 1)
) -> StreamingQuery:
    """Scored records to the serving table in write batches, each row tagged with its batch_id.

    Bound the records per write batch at the source.  A bad field in one
    post gives a null column, never a dropped batch; each batch overwrites its
    own partition folder, so a replayed batch is stored once.
    The number of a batch is the name of its folder, so that all batches run the same compiled code.
    With `numbering` (i, n), batches get every n-th number from i on, so that n queries can share a table.
    """
    records = distinct_stream_records(stream).withColumn("reason", W.record_reject_reason(F.col("value")))
    posts = records.select("msg_id", "value", "reason", F.posexplode_outer(W.post_objects(F.col("value"))).alias("pos", "post"))
    posts = posts.where("reason IS NOT NULL OR pos IS NOT NULL").withColumn("pos", F.col("pos").cast("int"))
    rows = W.serving_rows(posts, ["value", "reason"])
    columns = [c for c in rows.columns if c not in ("value", "reason")]
    return _write_small_batches(rows, columns, table_path, reject_path, f"{checkpoint_dir}/index", trigger, numbering)


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with trigger availableNow to drain their input."""
    for q in queries:
        q.awaitTermination()
