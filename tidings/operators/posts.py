"""Raw topic records to posts: validity, rejects, parsing and cleaning.

A record is one row of a topic table (msg_id, kafka_partition, kafka_offset,
arrived_at, value).  Redelivered copies share a msg_id and are identical rows,
so a post is one distinct msg_id with a valid payload.

Copies are removed first, by a hash aggregate over the raw columns a job uses
(map-side partial aggregation drops copies inside each task before the
shuffle).  The expensive per-row work, JSON parsing and the seventeen-rule
cleaner, then runs after that shuffle: once per record rather than once per
copy, and spread over the shuffle partitions however the input files are laid
out.  msg_id is unique per record, so no key of that shuffle is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions import clean as C
from tidings.functions import parse as P

REJECT_COLUMNS = ["msg_id", "value", "reason"]
CLEAN_COLUMNS = ["msg_id", "text", "created_at", "lat", "lon", "hashtags"]


def distinct_records(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per msg_id, keeping `columns` (default msg_id and value).

    Copies are identical rows, so a distinct over any of their columns leaves
    one row per msg_id; unlike dropDuplicates it plans as a hash aggregate.
    """
    columns = columns or ["msg_id", "value"]
    return messages.select(*columns).distinct()


def with_validity(messages: DataFrame) -> DataFrame:
    """Add `valid`: the payload is exactly one JSON object."""
    return messages.withColumn("valid", P.is_json_object(F.col("value")))


def rejects(messages: DataFrame) -> DataFrame:
    """The reject table: distinct records whose payload is not one JSON object."""
    bad = distinct_records(messages).where(~P.is_json_object(F.col("value")))
    return bad.select("msg_id", "value", P.reject_reason(F.col("value")).alias("reason"))


def parsed_fields(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Distinct valid records with raw text, raw created_at and the coordinates array.

    Columns: msg_id, *keep, raw_text, raw_created_at, coordinates.
    """
    keep = keep or []
    return parse_valid(distinct_records(messages, ["msg_id", "value", *keep]), keep)


def parse_valid(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """parsed_fields() of records that are already one per msg_id (streams dedupe with state)."""
    keep = keep or []
    valid = records.where(P.is_json_object(F.col("value")))
    parsed = valid.select(
        "msg_id", *keep, P.parse_fields(F.col("value")).alias("_p")
    )
    return parsed.select(
        "msg_id",
        *keep,
        F.col("_p.text").alias("raw_text"),
        F.col("_p.created_at").alias("raw_created_at"),
        P.geo_coordinates_array(F.col("_p.geo")).alias("coordinates"),
    )


def clean_fields(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The cleaning job's columns from parsed_fields(): text, created_at, lat, lon, hashtags."""
    keep = keep or []
    return parsed.select(
        "msg_id",
        *keep,
        C.clean_text(F.col("raw_text")).alias("text"),
        P.parse_post_time(F.col("raw_created_at")).alias("created_at"),
        F.get(F.col("coordinates"), 0).alias("lat"),
        F.get(F.col("coordinates"), 1).alias("lon"),
        P.extract_hashtags(F.col("raw_text")).alias("hashtags"),
    )


def clean_posts(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned posts, one per distinct msg_id with a valid payload.

    Columns: msg_id, *keep, text, created_at, lat, lon, hashtags.
    """
    return clean_fields(parsed_fields(messages, keep), keep)


def raw_posts(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed but uncleaned posts, one per distinct msg_id with a valid payload."""
    return parsed_fields(messages, keep)


def raw_schema_fields(value: Column) -> Column:
    """struct(text, created_at, geo struct(coordinates)) of a payload read with the raw schema.

    All three are null unless the payload is exactly one JSON object; a
    coordinate that is not a JSON number is null, the array keeping its length.
    """
    valid = P.is_json_object(value)
    fields = P.parse_fields(value)
    geo_raw = fields["geo"]
    geo_obj = F.from_json(geo_raw, "coordinates STRING")
    geo = F.when(
        geo_obj.isNotNull() & geo_raw.startswith("{"),
        F.struct(P.geo_coordinates_array(geo_raw).alias("coordinates")),
    )
    return F.struct(
        F.when(valid, fields["text"]).alias("text"),
        F.when(valid, fields["created_at"]).alias("created_at"),
        F.when(valid, geo).alias("geo"),
    )
