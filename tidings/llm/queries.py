"""Jobs over a folder of tables that prepare a training corpus; each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import exact_copies, filter_audit, languages, minhash, mixing, packing, simhash, token_files, toxicity, url_rules, vector_codes, vector_search, warc
from tidings.sources import storage
from tidings.sources.tables import read_table

URL_RULES = [
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
]


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, among all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=10, scale=1024)


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy that stays of all texts equal to it but for white space."""
    marked = exact_copies.mark_copies(read_table(spark, sf_dir, "documents"))
    return marked.select(F.col("document.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability in a mix balanced by source, language and topic, and whether it is drawn."""
    docs = read_table(spark, sf_dir, "documents")
    mixed = mixing.mix_documents(docs, F.col("source"), F.col("lang"), mixing.topic_of(F.col("text")))
    return mixed.select(F.col("document.doc_id").alias("doc_id"), "source", "language", "topic", "tokens", "probability", "kept")


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents encoded to token files, as read back from them."""
    path = storage.fresh_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path)
    docs = token_files.read_token_files(spark, path)
    return docs.select("doc_id", "start", "n_tokens", token_files.ids_crc32(F.col("ids")).alias("ids_crc32"))


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies that it belongs to."""
    groups = simhash.near_copy_groups(read_table(spark, sf_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def text_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document and every web page.

    The text model is fitted to labelled documents.  A document's source takes
    the place of a host; pages add their suffix and declared language.
    """
    docs, pages = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "pages")
    model = languages.fit_trigrams(docs)
    found = languages.identify_languages(docs, model, F.col("text"), host=F.col("source"))
    result = ["language", "confidence", "accepted"]
    of_docs = found.select(F.col("document.doc_id").alias("doc_id"), F.lit(None).cast("long").alias("page_id"), *result)
    found = languages.identify_page_languages(pages, model)
    return of_docs.union(found.select(F.lit(None).cast("long"), "document.page_id", *result))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host and path with the rule that decides whether its address is allowed."""
    judged = url_rules.judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)
    return judged.select(F.col("page.page_id").alias("page_id"), "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that a quarter of the documents is held out of."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    training = docs.where(~held_out)
    model = toxicity.fit_toxicity(training, labels.where(~held_out))
    scores = toxicity.score_toxicity(docs, model, languages.fit_trigrams(training))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to web archives and read back through the capture index."""
    pages, folder = read_table(spark, sf_dir, "pages"), storage.fresh_path(spark, "archive")
    index = warc.write_index(warc.write_archives(pages, folder), folder)
    records = warc.read_records(warc.find_captures(pages, index, folder), folder)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five quality filters remove from each source, alone and in every order.

    The filters: A too few words, B too repetitive, C too many capitals, D
    symbols of markup or code, E a copy of a document with a smaller id.
    """
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", "source", text.alias("text"), filter_audit.word_counts(text).alias("count"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    judged = read.select(
        "doc_id",
        "source",
        (F.col("count.words") < 50).alias("short"),
        (100 * F.col("count.distinct") < 65 * F.col("count.words")).alias("repetitive"),
        (100 * capitals > 5 * F.length("text")).alias("shouting"),
        F.col("text").rlike(r"[#$%&*|]").alias("symbols"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    judged = storage.stored(judged, "judged_documents")  # texts are read once; all else uses the short columns
    good, toxic = (F.max(F.coalesce(F.col(name) == 1, F.lit(False))).alias(name) for name in ("quality", "toxic"))
    labelled = filter_audit.later_copies(judged, "doc_id", "digest").join(labels.groupBy("doc_id").agg(good, toxic), "doc_id", "left")
    failures = {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("shouting"), "D": F.col("symbols"), "E": F.col("later_copy")}
    return filter_audit.audit_filters(labelled, failures, F.col("source"), {"good": F.col("quality"), "toxic": F.col("toxic")})


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector as eight codes of four bits, with its error and that of its label."""
    coded, codebooks = vector_codes.compress_vectors(read_table(spark, sf_dir, "embeddings"))
    digest = F.lit(vector_codes.codebook_digest(codebooks))
    return coded.select(F.col("id").alias("vec_id"), F.lower(F.hex("codes")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their word pairs, and whether it stays for its group."""
    groups = minhash.near_copy_groups(read_table(spark, sf_dir, "documents"), shingle_words=2)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return groups.select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id", kept.alias("kept"))
