"""Piece encoding against the SentencePiece library."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitepulse.llm.pieces import PieceEncoder, WordMemory, encode_documents, encoding_digests, read_model


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(read_model())


PARTS = ["a", "e", "th", "ing", "the", " ", "  ", "     ", "\n", "\t", "é", "日", "\x00", "▁", "!!", "==", "1", "😀", "́",
         "<s>", "</s>", "<0x41>", "�", "ﬀ", "\r\n", "."]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=30).map("".join) | st.text(max_size=40))
def test_ids_equal_the_library(encoder, text):
    assert encoder.encode(text) == WordMemory(encoder).ids(text) == encoder.library.encode(text)


def test_long_words_and_long_texts(encoder):
    for text in ("a" * 20_000, "ab" * 9_000, "!" * 5_000, "日本語" * 3_000, "the theatre " * 9_000):
        assert encoder.encode(text) == encoder.library.encode(text)


def test_given_documents(encoder, spark, sf0001):
    words = WordMemory(encoder)
    for row in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect():
        assert words.ids(row.text or "") == encoder.library.encode(row.text or "")


def test_tables(spark, encoder):
    rows = [(1, "the end", 5), (2, None, 6), (3, "", 7), (3, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, piece_ids int")
    digests = encoding_digests(docs, read_model()).collect()
    ids = encoder.library.encode("the end")
    empty = hashlib.sha256(b"").hexdigest()
    assert sorted(map(tuple, digests)) == sorted([
        (1, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
         hashlib.sha256(b"the end").hexdigest()), *[(i, 0, empty, empty) for i in (2, 3, 3)]])
    encoded = encode_documents(docs, read_model()).orderBy("doc_id").collect()
    assert [tuple(r) for r in encoded][:2] == [(1, "the end", ids, "the end"), (2, None, [], "")]
    assert encode_documents(docs.where("false"), read_model()).count() == 0
