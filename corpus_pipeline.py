"""From documents to packed training sequences, stage by stage.

Each stage takes a session, the documents that the stage before kept, and the
folder of the tables.  Its result is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import exact_copies, languages, mixing, packing, simhash
from tidings.sources import storage
from tidings.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that their labels teach; `lang` becomes the language found."""
    found = languages.identify_languages(docs, languages.fit_trigrams(docs), F.col("text"), host=F.col("source"))
    return found.where("accepted").select(F.col("document").withField("lang", F.col("language")).alias("document")).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics reach their target weights."""
    mixed = mixing.mix_documents(docs, F.col("source"), F.col("lang"), mixing.topic_of(F.col("text")))
    return mixed.where("kept").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' tokens, packed into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`; the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.write_and_read(stage(spark, docs, sf_dir), storage.fresh_path(spark, name.replace(" ", "_")))
    return docs
