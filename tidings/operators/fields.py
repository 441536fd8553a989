"""Posts kept with every field they carry, and a catalogue of the fields found."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import parse as P
from tidings.operators import posts as PO

_TYPES = {str: "string", bool: "boolean", float: "number"}


def whole_posts(messages: DataFrame) -> DataFrame:
    """(msg_id, value, post): each valid post's payload as it came, and as a variant whose fields can be queried.

    Read a field with `variant_get(post, '$.user.screen_name', 'string')`.
    `post` is null for the rare payload that repeats a key.
    """
    valid = PO.distinct_records(messages).where(P.is_json_object(F.col("value")))
    return valid.withColumn("post", F.call_function("try_parse_json", F.col("value")))


def field_values(payload: str) -> Counter:
    """How many values of each (field, type) a JSON object holds, at any depth."""
    found: Counter = Counter()
    left = [(None, json.loads(payload, parse_int=float))]
    while left:
        name, value = left.pop()
        if isinstance(value, dict):
            left += [(key if name is None else f"{name}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            left += [(name, inner) for inner in value]
        elif value is not None:
            found[name, _TYPES[type(value)]] += 1
    return found


def field_catalogue(posts: DataFrame) -> DataFrame:
    """(field, type, n_posts, n_values) of every field in the payloads `value`, which are JSON objects.

    A field is named by the keys that lead to it, joined with dots; arrays add
    nothing to the name.  null, {} and [] hold no value.  Every task counts its
    own posts, so only one row for each field and batch is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posts_with, values = Counter(), Counter()
            for payload in batch.column(0).to_pylist():
                found = field_values(payload)
                posts_with.update(found.keys())
                values.update(found)
            # Half a surrogate pair in a key has no UTF-8 form.
            names = [name.encode("utf-8", "replace").decode() for name, _ in values]
            columns = [names, [kind for _, kind in values], [posts_with[key] for key in values], list(values.values())]
            types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(*c) for c in zip(columns, types)], ["field", "type", "n_posts", "n_values"])

    counted = posts.select("value").mapInArrow(count, "field string, type string, n_posts long, n_values long")
    return counted.groupBy("field", "type").agg(F.sum("n_posts").alias("n_posts"), F.sum("n_values").alias("n_values"))
