"""Batch jobs over the project's tables, one function per report.

Each job takes a SparkSession and the folder holding the tables, and returns a
DataFrame; nothing is collected.  Jobs read the topic tables directly: the
records of a topic table are what a backfill of that topic returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import clean as C
from tidings.functions import parse as P
from tidings.operators import analytics as A
from tidings.operators import features as FE
from tidings.operators import fields as FI
from tidings.operators import geo as G
from tidings.operators import influence as I
from tidings.operators import keywords as K
from tidings.operators import quality as Q
from tidings.operators import search as S
from tidings.operators import sketches as SK
from tidings.operators import spelling as SP
from tidings.operators import topics as TO
from tidings.operators import wire as W
from tidings.operators import posts as PO
from tidings.operators.learned_sentiment import learn_sentiment
from tidings.operators.sentiment import add_sentiment
from tidings.sources import storage as ST
from tidings.sources import topics as TP
from tidings.sources.tables import read_table

# Default window of the hourly histogram report.
HISTOGRAM_START = "2024-03-15T00:00:00Z"
HISTOGRAM_END = "2024-03-22T00:00:00Z"


def _messages(spark: SparkSession, base: str, name: str = "post_messages") -> DataFrame:
    return read_table(spark, base, name)


def cleaned_posts(spark: SparkSession, base: str, keep: list[str] | None = None) -> DataFrame:
    """Cleaned posts of the raw topic table, one per distinct msg_id with a valid payload."""
    return PO.clean_posts(_messages(spark, base), keep)


def scored_posts(spark: SparkSession, base: str, keep: list[str] | None = None) -> DataFrame:
    """Cleaned posts with polarity and subjectivity from the lexicon table."""
    return add_sentiment(cleaned_posts(spark, base, keep), read_table(spark, base, "lexicon"), id_cols=["msg_id"])


def top_hashtags_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Every hashtag with its post count and mean sentiment, ranked by count then tag."""
    return A.hashtag_sentiment(scored_posts(spark, base))


def clean_text_report(spark: SparkSession, base: str) -> DataFrame:
    """Each valid post's cleaned text."""
    return cleaned_posts(spark, base).select("msg_id", "text")


def _clean_rule_columns(spark: SparkSession, base: str, group: str) -> DataFrame:
    raw = PO.raw_posts(_messages(spark, base)).select("msg_id", "raw_text")
    upto = C.RULE_GROUPS[group][-1]
    return C.clean_steps(raw, "raw_text", upto).select("msg_id", *C.RULE_GROUPS[group])


def clean_markup(spark: SparkSession, base: str) -> DataFrame:
    """Rules c1 to c5 (null to empty, RT, lower case, mentions, URLs), one column each."""
    return _clean_rule_columns(spark, base, "markup")


def clean_contractions(spark: SparkSession, base: str) -> DataFrame:
    """Rules c6 to c11 (contractions), one column each."""
    return _clean_rule_columns(spark, base, "contractions")


def clean_digits_entities(spark: SparkSession, base: str) -> DataFrame:
    """Rules c12 and c13 (digit runs, three HTML entities), one column each."""
    return _clean_rule_columns(spark, base, "digits_entities")


def clean_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Rules c14 to c17 (punctuation runs, symbols, non-ASCII, white space), one column each."""
    return _clean_rule_columns(spark, base, "symbols")


def parse_json_report(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct record parsed with the raw schema; malformed payloads give nulls."""
    records = PO.distinct_records(_messages(spark, base))
    return records.select("msg_id", PO.raw_schema_fields(F.col("value")).alias("f")).select(
        "msg_id", "f.text", "f.created_at", "f.geo"
    )


def project_fields(spark: SparkSession, base: str) -> DataFrame:
    """Valid posts flattened to text, created_at and the coordinates array."""
    return PO.raw_posts(_messages(spark, base)).select(
        "msg_id", F.col("raw_text").alias("text"), F.col("raw_created_at").alias("created_at"), "coordinates"
    )


def geo_struct_report(spark: SparkSession, base: str) -> DataFrame:
    """Valid posts' coordinates as a (lat, lon) struct, no range check."""
    return PO.raw_posts(_messages(spark, base)).select(
        "msg_id", P.geo_struct(F.col("coordinates")).alias("geo_coordinates")
    )


def parse_post_time_report(spark: SparkSession, base: str) -> DataFrame:
    """Valid posts' raw created_at and its parsed UTC instant."""
    return PO.raw_posts(_messages(spark, base)).select(
        "msg_id",
        F.col("raw_created_at").alias("raw"),
        P.parse_post_time(F.col("raw_created_at")).alias("created_at"),
    )


def extract_hashtags_report(spark: SparkSession, base: str) -> DataFrame:
    """Valid posts' distinct hashtags from the raw text."""
    return PO.raw_posts(_messages(spark, base)).select(
        "msg_id", P.extract_hashtags(F.col("raw_text")).alias("hashtags")
    )


def reject_records(spark: SparkSession, base: str) -> DataFrame:
    """The reject table, as written: distinct records whose payload is not exactly one JSON object, with a reason."""
    return ST.stored(PO.rejects(_messages(spark, base)), "rejects")


def sentiment_scores(spark: SparkSession, base: str) -> DataFrame:
    """Polarity and subjectivity of each valid post's cleaned text."""
    return scored_posts(spark, base).select("msg_id", "polarity", "subjectivity")


def hashtag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 exact hashtags by number of posts."""
    return A.hashtag_counts(cleaned_posts(spark, base), 20)


def hashtag_daily_trend(spark: SparkSession, base: str) -> DataFrame:
    """Posts per hashtag per UTC day beside the previous day's count."""
    return A.hashtag_daily_trend(cleaned_posts(spark, base))


def hashtag_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of hashtags used together, with the number of posts carrying both."""
    return A.hashtag_cooccurrence(cleaned_posts(spark, base))


def time_histogram(
    spark: SparkSession, base: str, start: str = HISTOGRAM_START, end: str = HISTOGRAM_END
) -> DataFrame:
    """Posts per UTC hour of creation within [start, end)."""
    return A.time_histogram(cleaned_posts(spark, base), start, end)


def sentiment_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Hourly volume and mean sentiment over the whole period."""
    return A.sentiment_by_hour(scored_posts(spark, base))


def sentiment_stats(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment aggregates per polarity sign band."""
    return A.sentiment_stats(scored_posts(spark, base))


def geo_grid_counts(spark: SparkSession, base: str) -> DataFrame:
    """Located posts and mean polarity per one-degree cell."""
    return A.geo_grid_counts(scored_posts(spark, base))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per creation day: late and early arrivals and the worst delay."""
    return A.late_arrival_report(cleaned_posts(spark, base, keep=["arrived_at"]))


# Search over stored posts.

# Default filters of the filtered text search.
FILTER_START = "2024-03-10T00:00:00Z"
FILTER_END = "2024-03-17T00:00:00Z"
FILTER_MIN_POLARITY = 0.0


def _requests(spark: SparkSession, base: str, field: str | None = None) -> DataFrame:
    requests = read_table(spark, base, "search_requests")
    return requests if field is None else requests.where(F.col("field") == field)


def search_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Each post's analysed text and hashtags: (msg_id, field, tokens)."""
    return S.post_search_tokens(cleaned_posts(spark, base))


def store_search_index(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Write the prefix term table to `path`, partitioned by field and sorted by term, for searches to read.

    A search then reads the row groups that can hold its terms.  Tokens are
    stored first, as Spark works the rows out twice to find the ranges.
    """
    terms = _terms(spark, base, None).repartitionByRange("field", "term").sortWithinPartitions("field", "term")
    return ST.write_and_read(terms, path, ["field"]).select("msg_id", "field", "term")


def _terms(spark: SparkSession, base: str, index_path: str | None) -> DataFrame:
    """The kept search index at `index_path`, or the terms worked out anew."""
    if index_path:
        return spark.read.parquet(index_path).select("msg_id", "field", "term")
    return S.prefix_terms(ST.stored(search_tokens(spark, base), "search_tokens"))


def prefix_terms(spark: SparkSession, base: str) -> DataFrame:
    """Build the search index in a new folder and read it back."""
    return store_search_index(spark, base, ST.fresh_path(spark, "search_index"))


def search_text(spark: SparkSession, base: str, index_path: str | None = None) -> DataFrame:
    """(query_id, msg_id) for every text request and every post it finds."""
    return S.prefix_search(_requests(spark, base, "text"), _terms(spark, base, index_path))


def search_hashtags(spark: SparkSession, base: str, index_path: str | None = None) -> DataFrame:
    """(query_id, msg_id) for every hashtag request and every post it finds."""
    return S.prefix_search(_requests(spark, base, "hashtags"), _terms(spark, base, index_path))


def search_hits_per_request(spark: SparkSession, base: str, index_path: str | None = None) -> DataFrame:
    """Number of posts each request finds in its field, 0 included."""
    return S.hits_per_request(_requests(spark, base), _terms(spark, base, index_path))


def hashtag_exact_match(spark: SparkSession, base: str) -> DataFrame:
    """(query_id, msg_id) where a hashtag request equals a post's tag exactly."""
    return S.exact_tag_match(_requests(spark, base), A.post_tags(cleaned_posts(spark, base)))


def hashtag_prefix_suggest(spark: SparkSession, base: str) -> DataFrame:
    """The five most used tags each hashtag request's first word begins."""
    counts = A.post_tags(cleaned_posts(spark, base)).groupBy("hashtag").agg(F.count("*").alias("n_posts"))
    return S.tag_suggestions(_requests(spark, base), counts, 5)


def search_ranked_hits(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matching posts per request, by relevance score."""
    return S.ranked_search(_requests(spark, base), search_tokens(spark, base), 10)


def search_phrase(spark: SparkSession, base: str) -> DataFrame:
    """Posts that hold the words of a text request side by side, and how often."""
    texts = search_tokens(spark, base).where(F.col("field") == "text")
    return S.phrase_search(_requests(spark, base, "text"), S.word_positions(ST.stored(texts, "search_tokens")))


def hashtag_fuzzy_match(spark: SparkSession, base: str) -> DataFrame:
    """The hashtags within two typing errors of each hashtag request."""
    counts = ST.stored(SP.spelling_counts(cleaned_posts(spark, base)), "tag_spellings")
    return SP.similar_tags(_requests(spark, base, "hashtags"), counts)


def daily_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The ten words most typical of each UTC day, compared with the whole period."""
    stop_words = FE.stop_word_list(read_table(spark, base, "stop_words"))
    dated = cleaned_posts(spark, base).where(F.col("created_at").isNotNull())
    words = K.distinct_words(FE.remove_stopwords(FE.tokenize(F.col("text")), stop_words))
    posts = dated.select(P.utc_date(F.col("created_at")).alias("day"), words.alias("words"))
    return K.typical_words(ST.stored(posts, "words_by_day"), "day", 10)


def index_all_fields(spark: SparkSession, base: str) -> DataFrame:
    """Every field found in the raw posts, declared or not, from the stored table that keeps them all."""
    return FI.field_catalogue(ST.stored(FI.whole_posts(_messages(spark, base)), "whole_posts"))


def saved_search_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The first new post that answers each request after it was made; a replay of an old post is not new."""
    requests = _requests(spark, base)
    new_posts = dedupe_replayed_posts(spark, base).select(
        F.col("first_msg_id").alias("msg_id"), "post_id", F.col("first_arrived_at").alias("arrived_at")
    )
    terms = S.asked_only(_terms(spark, base, None), requests).join(new_posts, "msg_id")
    return S.first_answers(requests, terms.select("field", "term", "post_id", "arrived_at"))


def filtered_text_search(
    spark: SparkSession,
    base: str,
    start: str = FILTER_START,
    end: str = FILTER_END,
    min_polarity: float = FILTER_MIN_POLARITY,
) -> DataFrame:
    """Text search hits created in [start, end) with polarity at least min_polarity.

    Scores are checkpointed before the filter: a filter on a computed score
    would otherwise be pushed below the scoring projections and inline the
    whole scoring expression into it.
    """
    scored = scored_posts(spark, base).select("msg_id", "created_at", "polarity")
    scored = ST.stored(scored, "scored_posts")
    kept = scored.where(
        (F.col("created_at") >= F.to_timestamp(F.lit(start)))
        & (F.col("created_at") < F.to_timestamp(F.lit(end)))
        & (F.col("polarity") >= F.lit(min_polarity))
    )
    return S.prefix_search(_requests(spark, base, "text"), _terms(spark, base, None), kept)


# Places.


def _areas(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "geo_areas")


def geo_within_box(spark: SparkSession, base: str) -> DataFrame:
    """(area_id, msg_id) for posts inside each box area."""
    return G.within_boxes(cleaned_posts(spark, base), _areas(spark, base))


def geo_within_km(spark: SparkSession, base: str) -> DataFrame:
    """(area_id, msg_id, distance_km) for posts inside each circle area."""
    return G.within_circles(cleaned_posts(spark, base), _areas(spark, base))


def geo_nearest_posts(spark: SparkSession, base: str) -> DataFrame:
    """The ten posts nearest to the centre of each circle area."""
    located = ST.stored(cleaned_posts(spark, base).select("msg_id", "lat", "lon"), "post_places")
    return G.nearest_posts(located, _areas(spark, base), 10)


def area_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Posts and mean sentiment inside every named area."""
    return G.area_sentiment(scored_posts(spark, base), _areas(spark, base))


# Raw topic quality and accounts.


def dedupe_replayed_posts(spark: SparkSession, base: str) -> DataFrame:
    """One row per post id with its first arrival and the number of records carrying it."""
    return Q.replay_groups(_messages(spark, base))


def raw_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """One-row data-quality summary of the raw topic."""
    return Q.quality_summary(_messages(spark, base))


def account_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per posting account: records, posts, latest handle and followers, active period."""
    return Q.account_activity(_messages(spark, base))


def top_mentions(spark: SparkSession, base: str) -> DataFrame:
    """The 20 handles mentioned in the most records."""
    return Q.mention_counts(PO.raw_posts(_messages(spark, base)), 20)


def account_influence(spark: SparkSession, base: str) -> DataFrame:
    """Every account's influence, by who mentions whom in the raw texts."""
    records = PO.distinct_records(_messages(spark, base)).where(P.is_json_object(F.col("value")))
    posts = records.select(
        W.post_string(F.col("value"), "user.screen_name").alias("screen_name"), P.parse_fields(F.col("value"))["text"].alias("raw_text")
    )
    return I.account_influence(I.mention_links(posts))


# Text features.


def _stop_words(spark: SparkSession, base: str) -> list[str]:
    return FE.stop_word_list(read_table(spark, base, "stop_words"))


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Each post's cleaned text split into words."""
    return cleaned_posts(spark, base).select("msg_id", FE.tokenize(F.col("text")).alias("tokens"))


def remove_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Each post's tokens without stop words and punctuation tokens."""
    words = _stop_words(spark, base)
    return tokenize(spark, base).select("msg_id", FE.remove_stopwords(F.col("tokens"), words).alias("tokens"))


def stem_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Each post's remaining tokens replaced by their Porter stems."""
    return remove_stopwords(spark, base).select("msg_id", FE.stem_tokens(F.col("tokens")).alias("stems"))


def preprocess_text(spark: SparkSession, base: str) -> DataFrame:
    """Each post's stems joined by single spaces."""
    words = _stop_words(spark, base)
    return cleaned_posts(spark, base).select("msg_id", FE.preprocess(F.col("text"), words).alias("preprocessed"))


def _post_corpus(spark: SparkSession, base: str) -> DataFrame:
    words = _stop_words(spark, base)
    terms = FE.document_terms(FE.preprocess(F.col("text"), words))
    return FE.corpus(cleaned_posts(spark, base), ["msg_id"], terms)


def tfidf_fit(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary and idf over all preprocessed posts, saved as a table and read back."""
    model = FE.fit_idf(_post_corpus(spark, base))
    return ST.write_and_read(model, ST.fresh_path(spark, "tfidf_model"))


def tfidf_transform(spark: SparkSession, base: str) -> DataFrame:
    """Each post's terms weighted by tf * idf, L2-normalised per post."""
    docs = _post_corpus(spark, base)
    return FE.apply_idf(docs, FE.fit_idf(docs), ["msg_id"]).select("msg_id", "term", "tf", "weight")


def learn_topics(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(msg_id, topic) of every post with terms, and (topic, rank, term, weight): what each topic is about."""
    return TO.learn_topics(_post_corpus(spark, base))


def learn_post_topics(spark: SparkSession, base: str) -> DataFrame:
    """The topic of every post with terms, of 20 learned from all posts."""
    return learn_topics(spark, base)[0].select("msg_id", "topic")


def learn_sentiment_model(spark: SparkSession, base: str) -> DataFrame:
    """How likely each post is positive, learned from the words of the posts that the lexicon scores."""
    terms = FE.document_terms(FE.preprocess(F.col("text"), _stop_words(spark, base)))
    # Scores are stored before stemming, which would otherwise work them out many times over.
    scored = ST.stored(scored_posts(spark, base), "scored_posts")
    posts = ST.stored(scored.select("msg_id", "polarity", terms.alias("terms")), "scored_terms")
    return learn_sentiment(posts)[0].select("msg_id", "p_positive")


def clean_documents(spark: SparkSession, base: str) -> DataFrame:
    """The post text cleaner applied to the shared documents table."""
    return read_table(spark, base, "documents").select("doc_id", C.clean_text(F.col("text")).alias("clean"))


def tfidf_documents(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF over the documents corpus after cleaning and preprocessing."""
    words = _stop_words(spark, base)
    terms = FE.document_terms(FE.preprocess(C.clean_text(F.col("text")), words))
    docs = FE.corpus(read_table(spark, base, "documents"), ["doc_id"], terms)
    return FE.apply_idf(docs, FE.fit_idf(docs), ["doc_id"]).select("doc_id", "term", "df", "tf", "weight")


# Approximate reports.


def approx_distinct_hashtags_daily(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct hashtags per UTC day (HyperLogLog++, 1% standard error)."""
    posts = cleaned_posts(spark, base).where(F.col("created_at").isNotNull())
    tags = A.post_tags(posts, ["created_at"]).select(P.utc_date(F.col("created_at")).alias("day"), "hashtag")
    return SK.distinct_per_group(tags, "day", "hashtag")


def approx_polarity_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: posts and approximate median, 90th and 99th percentile of polarity."""
    scored = scored_posts(spark, base).where(F.col("created_at").isNotNull())
    rows = scored.select(P.utc_date(F.col("created_at")).alias("day"), "polarity")
    return SK.quantiles_per_group(rows, "day", "polarity", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_top_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 20 most used hashtags from bounded per-task summaries."""
    top = SK.heavy_hitters(A.post_tags(cleaned_posts(spark, base)), "hashtag", 20)
    return top.select("rank", "hashtag", F.col("est").alias("est_posts"))


# Topic payloads and the serving table.


def unwrap_messages(spark: SparkSession, base: str) -> DataFrame:
    """One row per post of each scored-topic record, with its typed fields."""
    return W.unwrapped_posts(_messages(spark, base, "scored_messages"))


def parse_iso_time(spark: SparkSession, base: str) -> DataFrame:
    """Each scored post's created_at text and its parsed UTC instant."""
    posts = W.unwrap(_messages(spark, base, "scored_messages"))
    raw = W.post_string(F.col("post"), "created_at")
    return posts.select("msg_id", "pos", raw.alias("raw"), P.parse_iso_time(raw).alias("created_at"))


def serving_projection(spark: SparkSession, base: str) -> DataFrame:
    """Scored posts with the serving table's types."""
    return W.serving_rows(W.unwrap(_messages(spark, base, "scored_messages")))


def encode_json(spark: SparkSession, base: str) -> DataFrame:
    """Each cleaned post as the JSON object sent to the cleaned topic."""
    posts = cleaned_posts(spark, base)
    value = W.encode_clean_post(F.col("text"), F.col("created_at"), F.col("lat"), F.col("lon"), F.col("hashtags"))
    return posts.select("msg_id", value.alias("value"))


def _enriched(spark: SparkSession, base: str) -> DataFrame:
    posts = W.unwrap(_messages(spark, base, "clean_messages"))
    texts = posts.withColumn("text", W.post_string(F.col("post"), "text"))
    scored = add_sentiment(texts, read_table(spark, base, "lexicon"), id_cols=["msg_id", "pos"])
    return scored.withColumn("post", W.with_sentiment(F.col("post"), F.col("polarity"), F.col("subjectivity")))


def enrich_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each cleaned-topic post with sentiment added or replaced, other fields kept."""
    return _enriched(spark, base).select("msg_id", "pos", "post")


def encode_json_batch(spark: SparkSession, base: str) -> DataFrame:
    """One JSON array per valid cleaned-topic record holding its scored posts."""
    records = PO.distinct_records(_messages(spark, base, "clean_messages")).where(W.is_post_record(F.col("value")))
    encoded = W.encode_record(_enriched(spark, base))
    return records.select("msg_id").join(encoded, "msg_id", "left").select(
        "msg_id", F.coalesce("value", F.lit("[]")).alias("value")
    )


def store_posts(spark: SparkSession, base: str, serving_path: str, reject_path: str) -> DataFrame:
    """Parse, clean, score and store every valid raw post; rejects go to their own table.

    Both tables are overwritten, so running the job again leaves the same rows.
    The serving table is partitioned by created_date.
    """
    PO.rejects(_messages(spark, base)).write.mode("overwrite").parquet(reject_path)
    rows = W.serving_from_posts(scored_posts(spark, base))
    rows.write.mode("overwrite").partitionBy("created_date").parquet(serving_path)
    return W.read_serving(spark, serving_path)


def posts_to_serving_batch(spark: SparkSession, base: str) -> DataFrame:
    """The batch raw-to-serving job, writing to fresh folders under the shared folder."""
    return store_posts(spark, base, ST.fresh_path(spark, "serving"), ST.fresh_path(spark, "rejects"))


def append_rows(rows: DataFrame, table_path: str) -> None:
    """Append serving rows to the table at table_path, partitioned by created_date; no merge."""
    rows.write.mode("append").partitionBy("created_date").parquet(table_path)


def build_serving(records: DataFrame, table_path: str, reject_path: str, build: int) -> DataFrame:
    """Fill the serving table anew from all scored records; returns the new table.

    Every build is complete in itself and replaces the one before, which stays
    readable until the new one is written.  Rejected payloads replace the
    rejects of the build before in the same way.
    """
    spark = records.sparkSession
    bad = PO.distinct_records(records).withColumn("reason", W.record_reject_reason(F.col("value")))
    ST.write_version(bad.where("reason IS NOT NULL"), reject_path, build)
    ST.write_version(W.serving_rows(W.unwrap(records)), table_path, build, ["created_date"])
    return ST.read_newest(spark, table_path, W.SERVING_SCHEMA).select(*W.SERVING_COLUMNS)


def rebuild_serving_table(spark: SparkSession, base: str) -> DataFrame:
    """The serving table after it was built twice from the whole scored topic."""
    root = ST.fresh_path(spark, "serving_builds")
    records = _messages(spark, base, "scored_messages")
    build_serving(records, f"{root}/serving", f"{root}/rejects", 1)
    return build_serving(records, f"{root}/serving", f"{root}/rejects", 2)


def rescore_table(table_path: str, lexicon: DataFrame) -> DataFrame:
    """Give every row of the serving table at table_path the scores of the present lexicon; returns the new table.

    The texts are scored as stored.  All else stays as it was, and the old
    version stays readable until the new one is written.
    """
    spark = lexicon.sparkSession
    rows = ST.read_newest(spark, table_path, W.SERVING_SCHEMA)
    scores = [F.col(name).cast("float").alias(name) for name in ("polarity", "subjectivity")]
    scored = add_sentiment(rows, lexicon, id_cols=["msg_id", "pos"]).withColumn("sentiment", F.struct(*scores))
    ST.write_version(scored.select(*W.SERVING_COLUMNS), table_path, ST.newest_version(spark, table_path) + 1, ["created_date"])
    return ST.read_newest(spark, table_path, W.SERVING_SCHEMA).select(*W.SERVING_COLUMNS)


def rescore_serving_table(spark: SparkSession, base: str) -> DataFrame:
    """The serving table of the scored topic, with its scores replaced by those of the lexicon table."""
    root = ST.fresh_path(spark, "rescored")
    build_serving(_messages(spark, base, "scored_messages"), f"{root}/serving", f"{root}/rejects", 0)
    return rescore_table(f"{root}/serving", read_table(spark, base, "lexicon"))


def repair_serving(records: DataFrame, table_path: str) -> DataFrame:
    """Make the serving table at table_path hold each row of the scored records once; returns what was mended.

    One row per created_date of the mended table: n_posts, n_missing (rows
    added) and n_extra (rows removed: further copies, and rows that the records
    don't give).  A row that was altered counts as one of each.  Undated posts
    share a row.  A table without damage is not written again.
    """
    spark = records.sparkSession
    wanted = ST.stored(W.serving_rows(W.unwrap(records)).select(*W.SERVING_COLUMNS), "wanted_rows")
    held = ST.read_newest(spark, table_path, W.SERVING_SCHEMA)
    rest = [name for name in W.SERVING_COLUMNS if name not in ("msg_id", "pos", "created_date")]

    def marked(rows: DataFrame, is_wanted: int) -> DataFrame:
        mark = F.lit(is_wanted).cast("long")
        return rows.select("msg_id", "pos", "created_date", F.xxhash64(*rest).alias("content"), mark.alias("wanted"), (1 - mark).alias("held"))

    rows = marked(wanted, 1).union(marked(held, 0)).groupBy("msg_id", "pos", "created_date", "content")
    rows = rows.agg(F.sum("wanted").alias("wanted"), F.sum("held").alias("held"))
    surplus = F.col("held") - F.col("wanted")
    days = rows.groupBy("created_date").agg(
        F.sum("wanted").alias("n_posts"),
        F.sum(F.greatest(-surplus, F.lit(0))).alias("n_missing"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("n_extra"),
    )
    days = ST.stored(days, "repairs")
    if not days.where("n_missing + n_extra > 0").isEmpty():
        ST.write_version(wanted, table_path, ST.newest_version(spark, table_path) + 1, ["created_date"])
    return days.where("n_posts > 0")


def table_append(spark: SparkSession, base: str) -> DataFrame:
    """Append the scored-topic serving rows twice to an empty table and read it back."""
    path = ST.fresh_path(spark, "serving_append")
    rows = serving_projection(spark, base)
    append_rows(rows, path)
    append_rows(rows, path)
    return W.read_serving(spark, path)


# Topics and JSON Lines files.


def topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """Every search request published once as a keyless JSON message, read back from the topic."""
    path = ST.fresh_path(spark, "requests_topic")
    TP.publish(TP.table_messages(read_table(spark, base, "search_requests")), path)
    return TP.read_messages(spark, path).select("key", "value")


def scan_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Each line of a JSON Lines file of raw posts, parsed with the raw schema.

    Columns: line_no, line, text, created_at, coordinates, corrupt; a line
    that is not exactly one JSON object is corrupt and has null fields.
    """
    lines = TP.numbered_lines(spark, path)
    fields = PO.raw_schema_fields(F.col("line"))
    return lines.select(
        "line_no",
        "line",
        fields["text"].alias("text"),
        fields["created_at"].alias("created_at"),
        fields["geo"]["coordinates"].alias("coordinates"),
        (~P.is_json_object(F.col("line"))).alias("corrupt"),
    )


def publish_jsonl(spark: SparkSession, path: str, topic_path: str, reject_path: str) -> DataFrame:
    """Publish each valid line of a JSON Lines file once to the raw topic; bad lines go to rejects.

    The whole file is published in one write, so there is no partial last
    batch to lose and no batch to resend; a bad line only moves to the reject
    table (line_no, value, reason).  Returns the published (line_no, value).
    """
    lines = TP.numbered_lines(spark, path).withColumn("reason", P.reject_reason(F.col("line")))
    lines = ST.stored(lines, "lines")
    lines.where(F.col("reason").isNotNull()).select(
        "line_no", F.col("line").alias("value"), "reason"
    ).write.mode("errorifexists").parquet(reject_path)
    TP.publish(TP.keyless(lines.where(F.col("reason").isNull()), "line", ["line_no"]), topic_path)
    return TP.read_messages(spark, topic_path).select("line_no", "value")
