"""Encoding is compared with SentencePiece's own: merges, and Viterbi over the same pieces and scores."""

import os

import numpy as np
import pytest
import sentencepiece

from tripgraph.llm.pieces import Pieces, encode_documents, read_model


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        shift, at = shift + 7, at + 1
        if data[at - 1] < 128:
            return value, at


def as_unigram(model: bytes) -> bytes:
    """The same model with its type (field 3 of the trainer's settings, field 2) set to unigram."""
    at, out = 0, bytearray(model)
    while at < len(model):
        tag, at = _varint(model, at)
        size, body = _varint(model, at)
        if tag >> 3 == 2:
            inner = body
            while inner < body + size:
                key, inner = _varint(model, inner)
                if key == 3 << 3:
                    out[inner] = 1
                    return bytes(out)
                value, after = _varint(model, inner)
                inner = {0: after, 1: inner + 8, 2: after + value, 5: inner + 4}[key & 7]
        at = body + size
    raise ValueError("no model type")


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with a model")
    return read_model()


# Made-up texts with spaces at odd places, unknown characters, a literal space mark and a very long word.
TEXTS = [
    "", " ", "Hello world", "  two  spaces ", "line\n\nend\t\n", "über straße", "🙂 smile", "a▁b ▁", "\0zero", "x" * 3000,
    "The quick brown fox, 1234567890!", "日本語のテキスト", "<s> </s> <0x41>",
]


def test_round_trip(model):
    for pieces in (Pieces(model), Pieces(as_unigram(model))):
        for text, ids in zip(TEXTS, pieces.encode(TEXTS)):
            assert pieces.decode(np.frombuffer(ids, np.int32).tolist()) == text


def test_byte_pair_ids_are_those_of_sentencepiece(model, spark, sf0001):
    own, other = Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()
    # A space mark in the text is told from a space here, but not there.
    texts = [t for t in [*TEXTS, *(r.text or "" for r in rows)] if "▁" not in t]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, np.int32).tolist() == other.encode(text), text


def test_best_path_scores_as_high_as_sentencepiece(model, spark, sf0001):
    model = as_unigram(model)
    own, other = Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("text").limit(60).collect()
    texts = [t for t in TEXTS if "▁" not in t and "\0" not in t and "<" not in t] + [r.text or "" for r in rows]
    for text, ids in zip(texts, own.encode(texts)):
        mine, theirs = np.frombuffer(ids, np.int32), np.array(other.encode(text), int)
        assert own.scores[mine].sum() >= own.scores[theirs].sum() or np.isin(mine, own.byte_ids).any(), text


def test_documents_with_odd_rows(model, spark):
    rows = [(1, "same text", 5), (1, "same text", 5), (None, None, 6), (2, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    got = sorted((str(r.doc_id), r.n_tokens > 0, r.restored) for r in encode_documents(docs, model).collect())
    assert got == [("1", True, True), ("1", True, True), ("2", False, True), ("None", False, True)]
    assert encode_documents(docs.limit(0), model).count() == 0
