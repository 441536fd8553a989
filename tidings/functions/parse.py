"""Column functions that read raw post payloads.

Every function here maps columns to columns, so batch and streaming jobs share
them and Catalyst can fuse them into one projection.  Payloads are parsed once
with a narrow schema whose nested fields are kept as raw JSON text; the small
nested texts are typed afterwards, so one badly typed field never blanks the
whole record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields the raw-topic jobs read.  geo and user stay raw JSON text here and are
# typed by geo_coordinates_array() and user_fields().
RAW_FIELDS_SCHEMA = "text STRING, created_at STRING, geo STRING"

# The raw post schema as the cleaning job declares it.
RAW_SCHEMA = "text STRING, created_at STRING, geo STRUCT<coordinates: ARRAY<DOUBLE>>"

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}

# Variant schema names of JSON numbers.
NUMERIC_VARIANT = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"

# Three-letter English weekday, month, two-digit day, 24-hour time, a signed
# four-digit offset and a four-digit year: the layout of raw created_at.
POST_TIME_LAYOUT = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
)
POST_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# Strict JSON.
_STRICT_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# ISO-8601 with a required fraction of 1 to 6 digits and a required zone.
ISO_TIME_LAYOUT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"
)


def is_one_json_value(value: Column) -> Column:
    """True when the text is exactly one JSON value, by the strict grammar (double quotes, no NaN).

    The text is read as the first element of an array that ends with the text's
    own hash, which no text holds but by a chance of one in 2^64.  Anything
    before or after the value spoils the array, shifts the hash, or is taken for
    further elements.
    """
    marker = F.xxhash64(value).cast("string")
    framed = F.concat(F.lit("["), value, F.lit(',"'), marker, F.lit('"]'))
    elements = F.from_json(framed, "array<string>", _STRICT_OPTIONS)
    return F.coalesce((F.size(elements) == 2) & (F.get(elements, 1) == marker), F.lit(False))


def is_json_object(value: Column) -> Column:
    """True when the text is exactly one JSON object (white space around it allowed)."""
    return F.coalesce(value.rlike(r"^[ \t\r\n]*\{"), F.lit(False)) & is_one_json_value(value)


def reject_reason(value: Column) -> Column:
    """Why a payload is not one JSON object, or null when it is one."""
    trimmed = F.regexp_replace(value, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return (
        F.when(is_json_object(value), F.lit(None).cast("string"))
        .when(trimmed == "", F.lit("empty payload"))
        .when(value.startswith("﻿"), F.lit("leading byte-order mark"))
        .when(F.call_function("try_parse_json", value).isNull(), F.lit("not valid JSON"))
        .when(trimmed.startswith("["), F.lit("JSON array, not an object"))
        .when(trimmed == "null", F.lit("JSON null, not an object"))
        .when(trimmed.startswith("{"), F.lit("text after the JSON object"))
        .otherwise(F.lit("JSON scalar, not an object"))
    )


def parse_fields(value: Column, schema: str = RAW_FIELDS_SCHEMA) -> Column:
    """Parse a payload permissively into a struct; malformed input gives nulls."""
    return F.from_json(value, schema, _JSON_OPTIONS)


def json_number_array(raw_array: Column) -> Column:
    """Type the raw JSON text of an array as ARRAY<DOUBLE>.

    Elements that are not JSON numbers become null and the length is kept;
    anything that is not an array gives null.
    """
    elements = F.call_function(
        "try_variant_get",
        F.call_function("try_parse_json", raw_array),
        F.lit("$"),
        F.lit("array<variant>"),
    )
    return F.transform(
        elements,
        lambda e: F.when(
            F.call_function("schema_of_variant", e).rlike(NUMERIC_VARIANT),
            F.call_function("variant_get", e, F.lit("$"), F.lit("double")),
        ),
    )


def geo_coordinates_array(geo_raw: Column) -> Column:
    """geo.coordinates from the raw JSON text of geo, as ARRAY<DOUBLE>."""
    coords_raw = F.from_json(geo_raw, "coordinates STRING", _JSON_OPTIONS)["coordinates"]
    return json_number_array(coords_raw)


def geo_struct(coordinates: Column) -> Column:
    """Element 0 as lat and element 1 as lon; missing elements give null, no range check."""
    return F.struct(
        F.get(coordinates, 0).alias("lat"), F.get(coordinates, 1).alias("lon")
    )


def parse_post_time(raw: Column) -> Column:
    """Parse `Tue Mar 05 10:11:12 +0200 2024` into a UTC instant; other text gives null.

    The weekday is checked for form only, then dropped before parsing, so a
    wrong weekday name is accepted.
    """
    return F.when(
        raw.rlike(POST_TIME_LAYOUT),
        F.try_to_timestamp(F.substring(raw, 5, 1 << 20), F.lit(POST_TIME_FORMAT)),
    )


def parse_iso_time(raw: Column) -> Column:
    """Parse ISO-8601 text with a fraction and a zone into a UTC instant, else null."""
    return F.when(raw.rlike(ISO_TIME_LAYOUT), F.try_to_timestamp(raw))


def extract_hashtags(raw_text: Column) -> Column:
    """Distinct space-separated tokens starting with #, first-seen order; null text gives null."""
    return F.array_distinct(
        F.filter(F.split(raw_text, " "), lambda t: t.startswith("#"))
    )


def json_integer(value: Column, path_schema: str, field: str) -> Column:
    """A field that must be a JSON integer, as BIGINT; any other JSON type gives null."""
    return F.from_json(value, path_schema, _JSON_OPTIONS)[field]


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def in_range_location(lat: Column, lon: Column) -> Column:
    """True when both values are present and lie on the globe."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )
