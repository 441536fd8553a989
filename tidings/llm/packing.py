"""Harmonic packing of documents into training sequences of a fixed capacity.

A piece of length n belongs to class k = capacity // n: k such pieces fit in
one sequence.  A sequence of class k always takes exactly k pieces, so filling
needs no search, and every task packs its own documents without a shuffle.
A document whose length would leave a gap is cut: its first piece gets exactly
the length of the next class, and the short rest is treated the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.tokens import encode_column, tokenizer_path

CAPACITY = 2048
END_ID = 1
ID_BYTES = 4

# A piece stays uncut if its sequence wastes at most this part of its capacity.
WASTE = 1 / 64

# Pieces sent back to Spark at once.
PIECES_PER_BATCH = 4096

PIECE_COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def cut_lengths(n: int, capacity: int) -> list[int]:
    """Lengths of the pieces that a document of n tokens is cut into, in order."""
    lengths = []
    while n > 0:
        per_sequence = capacity // n
        if per_sequence and capacity - per_sequence * n <= capacity * WASTE:
            lengths.append(n)
            break
        lengths.append(capacity // (per_sequence + 1))
        n -= lengths[-1]
    return lengths


class HarmonicPacker:
    """Fills the sequences of one task; pieces are (document, start, length)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for document, start, length in pieces:
            yield document, start, length, self.next_sequence, offset
            offset += length
        self.next_sequence += 1

    def add(self, document: tuple, n_tokens: int) -> Iterator[tuple]:
        """Cut a document; yields the pieces of every sequence that this fills."""
        start = 0
        for length in cut_lengths(n_tokens, self.capacity):
            per_sequence = self.capacity // length
            waiting = self.open.setdefault(per_sequence, [])
            waiting.append((document, start, length))
            start += length
            if len(waiting) == per_sequence:
                yield from self._close(self.open.pop(per_sequence))

    def finish(self) -> Iterator[tuple]:
        """Pack what waits in unfilled classes, less than one sequence of each.

        These pieces follow each other and are cut where a sequence is full.
        The last tokens form sequences whose lengths are powers of two, which
        need no padding.
        """
        rest = [piece for k in sorted(self.open) for piece in self.open[k]]
        self.open = {}
        left = sum(length for _, _, length in rest)
        room, pieces = 0, []
        for document, start, length in rest:
            while length:
                room = room or min(self.capacity, 1 << (left.bit_length() - 1))
                taken = min(room, length)
                pieces.append((document, start, taken))
                start, length, room, left = start + taken, length - taken, room - taken, left - taken
                if not room:
                    yield from self._close(pieces)
                    pieces = []


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise and pack every document; one row per piece.

    Columns: the id, `start` (tokens of the document before the piece),
    `length`, `doc_tokens`, `sequence_id`, `offset` in the sequence, and `ids`
    as little-endian unsigned 32-bit integers.  Each document ends with
    `end_id`; a null or empty text is that token alone.  Rows that repeat an id
    are packed like others, a null id stays null, other columns are ignored,
    and an empty table gives no rows.  `capacity` is a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    path = tokenizer_path(tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_field = rows.schema["id"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 33)
        out: list[tuple] = []
        id_type = None

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out))
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        def row(document: tuple, start: int, length: int, sequence: int, offset: int) -> tuple:
            doc_id, ids = document
            part = ids[start * ID_BYTES : (start + length) * ID_BYTES]
            return doc_id, start, length, len(ids) // ID_BYTES, sequence, offset, part

        for incoming in batches:
            id_type = incoming.column(0).type
            encoded = encode_column(incoming.column(1), path, end_id)
            for doc_id, ids in zip(incoming.column(0).to_pylist(), encoded):
                out += [row(*piece) for piece in packer.add((doc_id, ids), len(ids) // ID_BYTES)]
                if len(out) >= PIECES_PER_BATCH:
                    yield batch()
                    out = []
        out += [row(*piece) for piece in packer.finish()]
        if out:
            yield batch()

    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    packed = rows.mapInArrow(pack, f"id {id_field.dataType.simpleString()}, {PIECE_COLUMNS}")
    return packed.withColumnRenamed("id", id_col)
