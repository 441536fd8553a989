"""Stream jobs run over a topic table until its records are drained, read back as tables.

Each job starts its streaming queries with trigger availableNow on fresh
output and checkpoint folders under the shared folder, waits for them to
finish, and returns what the sink holds.  Run with a processing-time trigger
and a long-lived checkpoint folder, the same functions serve live topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import analytics as A
from tidings.operators import features as FE
from tidings.operators import posts as PO
from tidings.operators import quality as Q
from tidings.operators import search as S
from tidings.operators import sessions as SE
from tidings.operators import wire as W
from tidings.sources import storage as ST
from tidings.sources.tables import read_table, table_path
from tidings.streaming import jobs as J

DRAIN = {"availableNow": True}

RECORD_COLUMNS = ["msg_id", "kafka_partition", "kafka_offset", "arrived_at", "value"]


def _stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    return J.topic_stream(spark, table_path(base, name))


def clean_posts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Raw topic stream to cleaned posts; rejects go to their own table."""
    root = ST.fresh_path(spark, "clean_posts_stream")
    J.run_to_end(
        J.start_clean_posts(_stream(spark, base, "post_messages"), f"{root}/posts", f"{root}/rejects", f"{root}/_checkpoint", DRAIN)
    )
    return spark.read.parquet(f"{root}/posts").select("msg_id", "text", "created_at", "lat", "lon", "hashtags")


def score_posts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned topic stream to scored posts and one JSON array message per record."""
    root = ST.fresh_path(spark, "score_posts_stream")
    query = J.start_score_posts(
        _stream(spark, base, "clean_messages"),
        read_table(spark, base, "lexicon"),
        f"{root}/out",
        f"{root}/rejects",
        f"{root}/_checkpoint",
        DRAIN,
    )
    J.run_to_end([query])
    return spark.read.parquet(f"{root}/out/posts").select("msg_id", "pos", "text", "polarity", "subjectivity")


def index_posts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Scored topic stream appended to the serving table, partitioned by created_date."""
    root = ST.fresh_path(spark, "index_posts_stream")
    J.run_to_end(
        J.start_index_posts(_stream(spark, base, "scored_messages"), f"{root}/serving", f"{root}/rejects", f"{root}/_checkpoint", DRAIN)
    )
    return W.read_serving(spark, f"{root}/serving")


def stream_hashtag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running posts per exact hashtag over the raw topic stream, after the last micro-batch."""
    root = ST.fresh_path(spark, "stream_hashtag_counts")
    J.run_to_end([J.start_hashtag_counts(_stream(spark, base, "post_messages"), f"{root}/counts", f"{root}/_checkpoint", DRAIN)])
    return ST.read_newest(spark, f"{root}/counts").select("hashtag", "n_posts")


def stream_top_hashtags_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Running posts and mean sentiment per hashtag over the raw topic stream, ranked."""
    root = ST.fresh_path(spark, "stream_top_hashtags_sentiment")
    J.run_to_end(
        [
            J.start_hashtag_sentiment(
                _stream(spark, base, "post_messages"), read_table(spark, base, "lexicon"), f"{root}/stats", f"{root}/_checkpoint", DRAIN
            )
        ]
    )
    stats = ST.read_newest(spark, f"{root}/stats")
    return A.rank_by_count(stats, "n_posts", "hashtag").select(
        "rank", "hashtag", "n_posts", "avg_polarity", "avg_subjectivity"
    )


def stream_dedupe_posts(spark: SparkSession, base: str) -> DataFrame:
    """Each integer post id once from the raw topic stream."""
    root = ST.fresh_path(spark, "stream_dedupe_posts")
    J.run_to_end([J.start_post_dedupe(_stream(spark, base, "post_messages"), f"{root}/ids", f"{root}/_checkpoint", DRAIN)])
    return spark.read.parquet(f"{root}/ids").select("post_id", "msg_id")


def stream_late_replay(spark: SparkSession, base: str) -> DataFrame:
    """New posts, replays and late replays per arrival day, from the raw topic stream."""
    root = ST.fresh_path(spark, "arrivals")
    J.run_to_end([J.start_arrival_log(_stream(spark, base, "post_messages"), f"{root}/log", f"{root}/_checkpoint", DRAIN)])
    return Q.replay_days(spark.read.parquet(f"{root}/log"))


def account_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each account's sessions of activity, from the raw topic stream."""
    root = ST.fresh_path(spark, "account_sessions")
    J.run_to_end([J.start_account_log(_stream(spark, base, "post_messages"), f"{root}/log", f"{root}/_checkpoint", DRAIN)])
    return SE.account_sessions(spark.read.parquet(f"{root}/log"))


def stream_hourly_windows(spark: SparkSession, base: str) -> DataFrame:
    """Hourly creation-time windows closed by a watermark, over the raw topic stream."""
    root = ST.fresh_path(spark, "stream_hourly_windows")
    J.run_to_end([J.start_hourly_windows(_stream(spark, base, "post_messages"), f"{root}/hours", f"{root}/_checkpoint", DRAIN)])
    return spark.read.parquet(f"{root}/hours").select("window_start", "window_end", "n_posts")


def stream_raw_to_serving(spark: SparkSession, base: str) -> DataFrame:
    """Raw topic stream cleaned, scored and appended to the serving table in one job."""
    root = ST.fresh_path(spark, "stream_raw_to_serving")
    J.run_to_end(
        J.start_raw_to_serving(
            _stream(spark, base, "post_messages"),
            read_table(spark, base, "lexicon"),
            f"{root}/serving",
            f"{root}/rejects",
            f"{root}/_checkpoint",
            DRAIN,
        )
    )
    return W.read_serving(spark, f"{root}/serving")


def request_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Search requests arriving as Parquet files, with the request table's columns."""
    schema = read_table(spark, base, "search_requests").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(J.stream_folder(table_path(base, "search_requests")))


def stored_prefix_terms(spark: SparkSession, base: str) -> DataFrame:
    """The prefix term table of the raw topic's posts, written once and read back."""
    terms = S.prefix_terms(S.post_search_tokens(PO.clean_posts(read_table(spark, base, "post_messages"))))
    return ST.write_and_read(terms, ST.fresh_path(spark, "prefix_terms"), ["field"])


def stream_search_requests(spark: SparkSession, base: str) -> DataFrame:
    """Search requests answered as a stream against the stored prefix term table."""
    root = ST.fresh_path(spark, "stream_search_requests")
    terms = stored_prefix_terms(spark, base)
    J.run_to_end([J.start_search_requests(request_stream(spark, base), terms, f"{root}/hits", f"{root}/_checkpoint", DRAIN)])
    return spark.read.parquet(f"{root}/hits").select("query_id", "msg_id")


def stream_area_matches(spark: SparkSession, base: str) -> DataFrame:
    """Posts of the raw topic stream matched to the box and circle areas as they arrive."""
    root = ST.fresh_path(spark, "stream_area_matches")
    J.run_to_end(
        [
            J.start_area_matches(
                _stream(spark, base, "post_messages"), read_table(spark, base, "geo_areas"), f"{root}/matches", f"{root}/_checkpoint", DRAIN
            )
        ]
    )
    return spark.read.parquet(f"{root}/matches").select("area_id", "msg_id")


def fit_apply_features(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF fitted once on the raw posts, saved, and applied to the cleaned topic as a stream."""
    root = ST.fresh_path(spark, "fit_apply_features")
    stop_words = FE.stop_word_list(read_table(spark, base, "stop_words"))
    text = PO.clean_posts(read_table(spark, base, "post_messages"))
    corpus = FE.corpus(text, ["msg_id"], FE.document_terms(FE.preprocess(F.col("text"), stop_words)))
    vocabulary = ST.write_and_read(FE.fit_idf(corpus), f"{root}/model")
    J.run_to_end(
        [
            J.start_apply_features(
                _stream(spark, base, "clean_messages"), vocabulary, stop_words, f"{root}/weights", f"{root}/_checkpoint", DRAIN
            )
        ]
    )
    return spark.read.parquet(f"{root}/weights").select("msg_id", "pos", "term", "tf", "weight")


def topic_backfill(spark: SparkSession, base: str) -> DataFrame:
    """A new consumer's first run over the raw topic: every record once, from the earliest."""
    root = ST.fresh_path(spark, "topic_backfill")
    J.run_to_end([J.start_record_copy(_stream(spark, base, "post_messages"), f"{root}/records", f"{root}/_checkpoint", DRAIN)])
    return spark.read.parquet(f"{root}/records").select(*RECORD_COLUMNS)


def topic_stream_sink(spark: SparkSession, base: str) -> DataFrame:
    """The raw topic stream appended keyless to a sink topic; the sink's values read back."""
    root = ST.fresh_path(spark, "topic_stream_sink")
    J.run_to_end([J.start_message_sink(_stream(spark, base, "post_messages"), f"{root}/topic", f"{root}/_checkpoint", DRAIN)])
    return spark.read.parquet(f"{root}/topic").select("value")
