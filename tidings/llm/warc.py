"""Web archives with a two-level capture index.

Tasks write pages as WARC files, one compressed record after another, so each
record can be read on its own.  A page whose content another page already
brought becomes a revisit record that refers to it.

Captures are sorted by their address with the host reversed, which places a
site's pages together, and written as compressed blocks of lines.  A sparse
directory holds the first key of each block.  A lookup finds the block by
binary search and reads only its range of the file, then only the ranges of the
records.

Files are named anew by every attempt of a task, and only what a finished task
reports is used, so a lost executor leaves nothing half written in use.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.url_rules import host_of
from tidings.sources import storage

# Payloads below this size are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100

# Captures in one compressed index block.
BLOCK_LINES = 1_000

# Uncompressed bytes of one archive file, after which a task starts another.
FILE_BYTES = 1 << 30

# Bytes of records that one task reads, or fewer where tasks are free.
TASK_BYTES = 64 << 20

CAPTURED = "1970-01-01T00:00:00Z"  # pages without a time of capture

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE_SCHEMA = "url_key string, id long, path string, offset long, length long"
RECORD_SCHEMA = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def url_key(url: Column) -> Column:
    """Sort key of an address: its host with the labels reversed, then the rest; empty for null."""
    host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    return F.coalesce(F.concat(host, F.lit(")"), F.regexp_replace(url, r"(?s)^.*?://[^/?#]*", "")), F.lit(""))


def _record(id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record; a revisit has the response's HTTP header but not its content."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if id is None else id}>",
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": json.dumps(url)[1:-1] if url is not None else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if refers_to is not None else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The columns of `RECORD_SCHEMA` from one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = fields["WARC-Record-ID"][len("<urn:page:") : -1]
    url = fields.get("WARC-Target-URI")
    size = int(http.rpartition(b": ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    refers_to = fields.get("WARC-Refers-To")
    if refers_to is None:
        if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"record of page {page} is damaged")
    return (
        int(page) if page else None,
        None if url is None else json.loads(f'"{url}"'),
        fields["WARC-Type"],
        int(refers_to[len("<urn:page:") : -1]) if refers_to else None,
        size,
        digest,
        payload if refers_to is None else None,
    )


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class _Appender:
    """Writes compressed pieces to new files below a folder and tells where each one lies."""

    def __init__(self, folder: str, ending: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.ending, self.out = ending, None

    def add(self, data: bytes) -> tuple[str, int, int]:
        if self.out and self.offset > FILE_BYTES:
            self.close()
        if not self.out:
            self.files.create_dir(self.folder, recursive=True)
            self.path, self.offset = f"{self.folder}/{uuid.uuid4().hex}{self.ending}", 0
            self.out = self.files.open_output_stream(self.path, compression=None)
        packer = zlib.compressobj(wbits=31)  # a gzip member of its own
        packed = packer.compress(data) + packer.flush()
        self.out.write(packed)
        self.offset += len(packed)
        return self.path, self.offset - len(packed), len(packed)

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.out = None


class _RangeReader:
    """Reads compressed pieces; keeps the last file open."""

    def __init__(self, folder: str):
        self.files, self.path, self.file = fs.FileSystem.from_uri(folder)[0], None, None

    def read(self, path: str, offset: int, length: int) -> bytes:
        if path != self.path:
            if self.file:
                self.file.close()
            self.path, self.file = path, self.files.open_input_file(path)
        self.file.seek(offset)
        return zlib.decompress(self.file.read(length), wbits=31)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page as a record below `folder`; returns where each one lies (`CAPTURE_SCHEMA`).

    Of pages with equal content of at least `LEAST_REVISIT_BYTES`, the one with
    the smallest id is a response and the others revisit it.  Rows that repeat
    that id are responses too, as are pages that have only null ids.  Null
    content is empty.  The result is stored, so pages are written once.
    """
    html = F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), url_key(F.col(url_col)).alias("url_key"), html.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (
        rows.where(F.length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first_id")
    )
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to")
    linked = rows.join(first, "digest", "left").select("id", "url", "url_key", "payload", "digest", refers_to)
    schema = pa.schema([("url_key", pa.string()), ("id", pa.int64()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = _Appender(f"{folder}/archives", ".warc.gz")
        for batch in batches:
            written = []
            for id, url, key, payload, digest, refers_to in zip(*(c for c in batch.columns)):
                record = _record(id.as_py(), url.as_py(), payload.as_py(), digest.as_py(), refers_to.as_py())
                written.append((key.as_py(), id.as_py(), *archive.add(record)))
            yield _table(written, schema)
        archive.close()

    return storage.write_and_read(linked.mapInArrow(write, CAPTURE_SCHEMA), f"{folder}/captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write sorted blocks of capture lines below `folder`; returns the parts of the index.

    A part has its first key and the place of its own block directory.  Parts
    follow each other in key order; captures of one key may span blocks and parts.
    """
    schema = pa.schema([("first_key", pa.string()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, directory, lines = _Appender(f"{folder}/index", ".cdx.gz"), [], []

        def block() -> None:
            directory.append((lines[0][0], *index.add("\n".join(map(json.dumps, lines)).encode())))
            lines.clear()

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    block()
        if lines:
            block()
        if directory:
            yield _table([(directory[0][0], *index.add(json.dumps(directory).encode()))], schema)
        index.close()

    ordered = captures.repartitionByRange("url_key", "id").sortWithinPartitions("url_key", "id")
    parts = ordered.mapInArrow(write, "first_key string, path string, offset long, length long")
    return storage.write_and_read(parts, f"{folder}/parts")


def find_captures(urls: DataFrame, parts: DataFrame, folder: str, url_col: str = "url") -> DataFrame:
    """All captures of each distinct address in `urls`, through the index.

    The table of parts has one row for each task that wrote the index.  Every
    request goes to the parts that can hold its key, where requests are sorted,
    so each block is read once.  Addresses that were never captured give no rows.
    """
    starts = parts.orderBy("first_key", "path").collect()
    keys = urls.select(url_key(F.col(url_col)).alias("url_key")).distinct()
    if not starts:
        return keys.limit(0).select(F.from_json("url_key", CAPTURE_SCHEMA).alias("c")).select("c.*")
    # Spark orders strings by their UTF-8 bytes.
    firsts = [row.first_key.encode() for row in starts]
    directories = [(row.path, row.offset, row.length) for row in starts]
    schema = pa.schema([("url_key", pa.string()), ("id", pa.int64()), ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            placed = []
            for key in batch.column(0).to_pylist():
                data = key.encode()
                first, last = max(bisect_left(firsts, data) - 1, 0), bisect_right(firsts, data)
                placed += [(part, key) for part in range(first, last)]
            yield _table(placed, pa.schema([("part", pa.int32()), ("url_key", pa.string())]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, at, directory, block_keys, loaded, captures = _RangeReader(folder), None, [], [], None, {}
        for batch in batches:
            found = []
            for part, key in zip(*(c.to_pylist() for c in batch.columns)):
                if part != at:
                    at, directory = part, json.loads(reader.read(*directories[part]))
                    block_keys = [block[0].encode() for block in directory]
                data = key.encode()
                for i in range(max(bisect_left(block_keys, data) - 1, 0), bisect_right(block_keys, data)):
                    if loaded != (part, i):
                        loaded, captures = (part, i), {}
                        for line in reader.read(*directory[i][1:]).decode().split("\n"):
                            capture = json.loads(line)
                            captures.setdefault(capture[0], []).append(capture)
                    found += captures.get(key, [])
                    if len(found) >= BLOCK_LINES:
                        yield _table(found, schema)
                        found = []
            yield _table(found, schema)

    placed = keys.mapInArrow(place, "part int, url_key string")
    return placed.repartitionByRange("part", "url_key").sortWithinPartitions("part", "url_key").mapInArrow(look_up, CAPTURE_SCHEMA)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records of captures (`RECORD_SCHEMA`), read by their ranges of the archives and checked against their digests."""
    schema = pa.schema(
        [("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _RangeReader(folder)
        for batch in batches:
            records, size = [], 0
            for place in zip(*(c.to_pylist() for c in batch.columns)):
                records.append(parse_record(reader.read(*place)))
                size += records[-1][4]
                if size > 16 << 20:
                    yield _table(records, schema)
                    records, size = [], 0
            yield _table(records, schema)

    # Spark would size the tasks by these few numbers, not by the records behind them.
    places = storage.stored(captures.select("path", "offset", "length"), "record_places")
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(captures.sparkSession.sparkContext.defaultParallelism, math.ceil(size / TASK_BYTES))
    places = places.repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset")
    return places.mapInArrow(read, RECORD_SCHEMA)
