"""Token ids, packing and token files against the tokenizer itself and an exact round trip."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidings.llm.packing import cut_lengths, pack_documents
from tidings.llm.token_files import ids_crc32, read_token_files, write_token_files
from tidings.llm.tokens import PieceEncoder, tokenizer_path

TEXTS = [
    None,
    "",
    " \n\t",
    "Don't they'll 'quote' it's o'clock; l'eau d'été",
    "Ça été ÀÉÎ, straße ß — dash … “quotes” €5 \x1c odd \x85 space\u00a0here",
    "<|endoftext|> and <|startoftext|> stay special",
    "e\u0301 combining \U0001f600 emoji 漢字 текст",
    "123 4567 a1b2 !!! ... ***word*** under_score",
    "word " * 9000,
    "x" * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "made up") for i, t in enumerate(TEXTS * 3)] + [(3, TEXTS[3], "a repeated id"), (None, "no id", "made up")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(tokenizer_path())

    def of(text, end):
        return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], dtype="<u4")

    return of


def test_pieces_give_the_tokenizers_ids(expected):
    encoder = PieceEncoder(tokenizer_path())
    for text in TEXTS[1:] + TEXTS[1:]:
        assert np.array_equal(np.frombuffer(encoder.encode(text), "<u4"), expected(text, 0)[:-1]), text


def test_cut_lengths_keep_every_token():
    for n in [*range(1, 300), 2047, 2048, 2049, 100_001]:
        assert sum(cut_lengths(n, 2048)) == n


def test_packing_is_gapless_and_whole(docs, expected):
    pieces = pack_documents(docs).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append(p)
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 2048
        padding += 0 if at & (at - 1) == 0 else 2048 - at
    assert padding < 0.05 * sum(p.length for p in pieces)
    texts = dict(enumerate(TEXTS * 3)) | {None: "no id"}
    assert documents.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = expected(text, 1)
        copies = 2 if doc_id == 3 else 1
        found = sorted(documents[doc_id], key=lambda p: p.start)
        assert sum(p.length for p in found) == copies * len(ids)
        for p in found:
            assert p.doc_tokens == len(ids) and bytes(p.ids) == ids[p.start : p.start + p.length].tobytes()


def test_token_files_round_trip(spark, docs, expected, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    write_token_files(docs, path)
    found = read_token_files(spark, path).withColumn("crc", ids_crc32(F.col("ids"))).orderBy("start").collect()
    texts = dict(enumerate(TEXTS * 3)) | {None: "no id"}
    assert [r.doc_id for r in found] == sorted([*texts, 3], key=lambda i: (i is not None, i or 0))
    start = 0
    for r in found:
        ids = expected(texts[r.doc_id], 2)
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids.tolist())
        assert r.crc == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_token_files_read_selectively(spark, docs, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    write_token_files(docs, path)
    plan = read_token_files(spark, path).where("doc_id = 5").select("n_tokens")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,5)" in plan and "ids#" not in plan.split("Physical Plan")[1]


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.where("false")
    assert pack_documents(none).count() == 0
    write_token_files(none, os.path.join(scratch_dir, "tokens"))
    assert read_token_files(spark, os.path.join(scratch_dir, "tokens")).count() == 0
