"""Tests for SentencePiece encoding and decoding against the reference library."""

import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col

from spinledger.llm import pieces, queries
from spinledger.llm.pieces import (
    PieceCodec,
    PieceModel,
    encode_documents,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
)

property_test_settings = settings(
    max_examples=40, deadline=None, database=None, derandomize=True
)
TEXTS = strategies.lists(
    strategies.text() | strategies.text("aeinst ▁\n=-"), max_size=8
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(
        Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()
    )


def build_unigram_model():
    """Build a hand-serialized model with synthetic pieces, random scores and no byte fallback."""

    def serialize_piece(piece, score, piece_type):
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece),
            piece,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    rng = random.Random(0)
    vocab = sorted(
        {"".join(rng.choices("abc▁", k=rng.randint(1, 4))) for _ in range(150)}
    )
    entries = [
        serialize_piece(piece.encode(), -rng.uniform(1, 9), 1) for piece in vocab
    ]
    return PieceModel(serialize_piece(b"<unk>", 0, 2) + b"".join(entries))


@property_test_settings
@given(strategies.text("ab\0🌙", min_size=1, max_size=200), strategies.integers(1, 60))
def test_suffix_array_is_sorted_to_given_depth(text, depth):
    suffix_array = build_suffix_array(
        np.array([ord(character) for character in text]), depth
    )
    assert [text[start : start + depth] for start in suffix_array] == sorted(
        text[start:][:depth] for start in range(len(text))
    )


@property_test_settings
@given(TEXTS)
def test_encoding_arbitrary_text_matches_sentencepiece(model, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [model.processor.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_encoding_is_independent_of_batch_size(model, monkeypatch):
    monkeypatch.setattr(pieces, "_INDEX_CHARACTERS", 300)
    texts = [generate_text(seed, 200) + " " * seed for seed in range(30, 36)]
    assert model.encode(pa.array(texts)).to_pylist() == model.processor.encode(texts)


def test_unigram_segmentation_score_matches_sentencepiece():
    model = build_unigram_model()
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaabbbccc  x", k=40)) for _ in range(200)]
    for ids, text in zip(model.encode(pa.array(texts)).to_pylist(), texts):
        expected = model.processor.encode(text)
        assert model.processor.decode(ids) == model.processor.decode(expected)
        assert model.scores[ids].sum() == pytest.approx(model.scores[expected].sum())


def test_document_token_ids_match_sentencepiece(spark, model, corpus_dir):
    texts = dict(stored(corpus_dir, "documents", "doc_id", "text"))
    actual = queries.piece_ids(spark, str(corpus_dir)).toArrow().to_pylist()
    assert {row["doc_id"]: row["ids"] for row in actual} == {
        doc_id: model.processor.encode(text or "") for doc_id, text in texts.items()
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in actual
    )


def test_column_encoding_round_trips(spark):
    codec = PieceCodec(spark)
    decoded_df = documents(spark, EDGE_CASE_ROWS * 2).select(
        codec.decode(codec.encode(col("text")))
    )
    assert [text for (text,) in decoded_df.collect()] == EDGE_CASE_TEXTS * 2
    assert encode_documents(documents(spark, []), codec).collect() == []


def test_decoding_control_unknown_and_invalid_ids_matches_sentencepiece(model):
    word_ids = model.processor.encode("word")
    lead_byte_id = model.processor.piece_to_id("<0xC3>")
    input_ids = pa.array(
        [
            [1, *word_ids, 2],
            [1],
            [lead_byte_id, *word_ids],
            [*word_ids, None, -1, 10**6],
        ]
    )
    expected = model.processor.decode(
        [[1, *word_ids, 2], [1], [lead_byte_id, *word_ids], [*word_ids, 0, 0, 0]]
    )
    assert model.decode(input_ids).to_pylist() == expected
