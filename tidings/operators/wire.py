"""Message formats between pipeline stages: cleaned and scored topic payloads.

A cleaned-topic or scored-topic payload holds one post object, or a JSON array
of post objects.  unwrap() gives one row per post with its 0-based place in
the record (pos); every step after that is an ordinary projection, and
re-encoding a record's posts as one array regroups them by msg_id (a group is
one record's posts, a few dozen at most).

Posts are re-encoded from a map of top-level keys to variants, which keeps
the keys, their order and null values exactly as received.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import parse as P
from tidings.operators import posts as PO

# created_at as written to the cleaned topic: UTC, milliseconds and Z.
ENCODED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# The serving table, declared here rather than derived from its rows.
SERVING_SCHEMA = (
    "msg_id BIGINT, pos INT, text STRING, hashtags ARRAY<STRING>, created_at TIMESTAMP, created_date DATE, "
    "location STRUCT<lat: DOUBLE, lon: DOUBLE>, sentiment STRUCT<polarity: FLOAT, subjectivity: FLOAT>"
)
SERVING_COLUMNS = [
    "msg_id", "pos", "text", "hashtags", "created_at", "created_date", "location", "sentiment",
]

_OPTS = {"mode": "PERMISSIVE"}


def _variant(value: Column) -> Column:
    return F.call_function("try_parse_json", value)


def _kind(variant: Column, path: str) -> Column:
    """Type name of the value at `path`; null where there is none."""
    return F.call_function("schema_of_variant", F.call_function("try_variant_get", variant, F.lit(path), F.lit("variant")))


def _typed(variant: Column, path: str, data_type: str) -> Column:
    """The value at `path` if it is a JSON string (for string) or number (for double), else null."""
    fits = _kind(variant, path).rlike(P.NUMERIC_VARIANT if data_type == "double" else "^STRING$")
    return F.when(fits, F.call_function("try_variant_get", variant, F.lit(path), F.lit(data_type)))


def post_string(post: Column, field: str) -> Column:
    """A field of a post object; null unless it is a JSON string."""
    return _typed(_variant(post), f"$.{field}", "string")


def is_object_array(value: Column) -> Column:
    """True when the text is one JSON array whose elements are all objects ([] included)."""
    elements = F.call_function("try_variant_get", _variant(value), F.lit("$"), F.lit("array<variant>"))
    all_objects = F.forall(
        elements, lambda e: F.call_function("schema_of_variant", e).startswith("OBJECT")
    )
    return value.rlike(r"^[ \t\r\n]*\[") & P.is_one_json_value(value) & F.coalesce(all_objects, F.lit(False))


def is_post_record(value: Column) -> Column:
    """A valid cleaned or scored topic payload: one object, or an array of objects."""
    return P.is_json_object(value) | is_object_array(value)


def record_reject_reason(value: Column) -> Column:
    """Why a cleaned or scored topic payload is rejected, or null when it is valid."""
    trimmed = F.regexp_replace(value, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.when(is_post_record(value), F.lit(None).cast("string")).when(
        trimmed.startswith("["), F.lit("JSON array holding something other than objects, or malformed")
    ).otherwise(P.reject_reason(value))


def post_objects(value: Column) -> Column:
    """The raw JSON text of each post object of a valid payload, in order."""
    return F.when(P.is_json_object(value), F.array(value)).when(
        is_object_array(value), F.from_json(value, "array<string>", _OPTS)
    )


def unwrap(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(msg_id, *keep, pos, post): one row per post object of each distinct valid record."""
    keep = keep or []
    distinct = PO.distinct_records(records, ["msg_id", "value", *keep])
    return distinct.select(
        "msg_id", *keep, F.posexplode(post_objects(F.col("value"))).alias("pos", "post")
    ).withColumn("pos", F.col("pos").cast("int"))


def post_fields(post: Column) -> Column:
    """Struct of a post's typed fields: text, created_at, hashtags, lat, lon, polarity, subjectivity.

    A missing value, or one of another JSON type, is null.  Sentiment is null
    unless it is an object.
    """
    v = _variant(post)
    hashtags = F.transform(
        F.call_function("try_variant_get", v, F.lit("$.hashtags"), F.lit("array<variant>")),
        lambda e: _typed(e, "$", "string"),
    )
    sentiment = F.when(
        _kind(v, "$.sentiment").startswith("OBJECT"),
        F.struct(
            _typed(v, "$.sentiment.polarity", "double").alias("polarity"),
            _typed(v, "$.sentiment.subjectivity", "double").alias("subjectivity"),
        ),
    )
    return F.struct(
        _typed(v, "$.text", "string").alias("text"),
        _typed(v, "$.created_at", "string").alias("created_at"),
        hashtags.alias("hashtags"),
        _typed(v, "$.geo_coordinates.lat", "double").alias("lat"),
        _typed(v, "$.geo_coordinates.lon", "double").alias("lon"),
        sentiment.alias("sentiment"),
    )


def unwrapped_posts(records: DataFrame) -> DataFrame:
    """(msg_id, pos, text, created_at, hashtags, lat, lon, polarity, subjectivity)."""
    rows = unwrap(records).select("msg_id", "pos", post_fields(F.col("post")).alias("f"))
    return rows.select(
        "msg_id", "pos", "f.text", "f.created_at", "f.hashtags", "f.lat", "f.lon",
        F.col("f.sentiment.polarity").alias("polarity"),
        F.col("f.sentiment.subjectivity").alias("subjectivity"),
    )


def serving_rows(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The serving table's typed columns from unwrapped scored posts, then those of `keep`; no row is dropped."""
    rows = posts.select("msg_id", "pos", *keep, post_fields(F.col("post")).alias("f"))
    created = P.parse_iso_time(F.col("f.created_at"))
    lat, lon = F.col("f.lat"), F.col("f.lon")
    location = F.when(P.in_range_location(lat, lon), F.struct(lat.alias("lat"), lon.alias("lon")))
    senti = F.col("f.sentiment")
    sentiment = F.when(
        senti.isNotNull(),
        F.struct(
            senti["polarity"].cast("float").alias("polarity"),
            senti["subjectivity"].cast("float").alias("subjectivity"),
        ),
    )
    return rows.select(
        "msg_id",
        "pos",
        F.col("f.text").alias("text"),
        F.col("f.hashtags").alias("hashtags"),
        created.alias("created_at"),
        P.utc_date(created).alias("created_date"),
        location.alias("location"),
        sentiment.alias("sentiment"),
        *keep,
    )


def serving_from_posts(scored: DataFrame) -> DataFrame:
    """Serving rows of scored raw-topic posts: pos 0, checked location, 32-bit scores."""
    lat, lon = F.col("lat"), F.col("lon")
    return scored.select(
        "msg_id",
        F.lit(0).alias("pos"),
        "text",
        "hashtags",
        "created_at",
        P.utc_date(F.col("created_at")).alias("created_date"),
        F.when(P.in_range_location(lat, lon), F.struct(lat.alias("lat"), lon.alias("lon"))).alias("location"),
        F.struct(
            F.col("polarity").cast("float").alias("polarity"),
            F.col("subjectivity").cast("float").alias("subjectivity"),
        ).alias("sentiment"),
    )


def encode_clean_post(text: Column, created_at: Column, lat: Column, lon: Column, hashtags: Column) -> Column:
    """One JSON object: text, created_at (UTC, ms, Z), geo_coordinates {lat, lon}, hashtags; nulls left out."""
    return F.to_json(
        F.struct(
            text.alias("text"),
            created_at.alias("created_at"),
            F.struct(lat.alias("lat"), lon.alias("lon")).alias("geo_coordinates"),
            hashtags.alias("hashtags"),
        ),
        {"timestampFormat": ENCODED_TIME_FORMAT, "timeZone": "UTC"},
    )


def with_sentiment(post: Column, polarity: Column, subjectivity: Column) -> Column:
    """The post object's JSON with sentiment replaced in place, or appended last when absent."""
    fields = F.from_json(post, "map<string, variant>", _OPTS)
    score = _variant(
        F.to_json(F.struct(polarity.alias("polarity"), subjectivity.alias("subjectivity")))
    )
    replaced = F.transform_values(fields, lambda k, v: F.when(k == "sentiment", score).otherwise(v))
    appended = F.map_concat(fields, F.create_map(F.lit("sentiment"), score))
    return F.to_json(
        F.when(F.map_contains_key(fields, "sentiment"), replaced).otherwise(appended)
    )


def encode_record(posts: DataFrame, post_col: str = "post") -> DataFrame:
    """(msg_id, value): each record's posts as one JSON array in pos order.

    A record without posts (payload []) has no rows here; join the valid
    records to this and write [] where nothing matched.
    """
    grouped = posts.groupBy("msg_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", post_col))).alias("_posts")
    )
    body = F.array_join(F.transform(F.col("_posts"), lambda p: p[post_col]), ",")
    return grouped.select("msg_id", F.concat(F.lit("["), body, F.lit("]")).alias("value"))


def decode_values(messages: DataFrame) -> DataFrame:
    """(msg_id, value): binary payloads decoded as UTF-8 text; other message columns dropped."""
    return messages.select("msg_id", F.col("value").cast("string").alias("value"))


def read_serving(spark: SparkSession, table_path: str) -> DataFrame:
    """The serving table by its declared schema, so an empty one reads back too."""
    return spark.read.schema(SERVING_SCHEMA).parquet(table_path).select(*SERVING_COLUMNS)
