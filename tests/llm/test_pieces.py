"""Piece ids against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from touchline.llm.pieces import PieceCodec, piece_ids, piece_text

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with a model")


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    with open(MODEL, "rb") as file:
        return PieceCodec(file.read())


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=MODEL)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(exclude_categories=["Cs"], exclude_characters="▁\0"), max_size=60))
def test_equals_the_library(codec, library, text):
    assert codec.encode(text).tolist() == library.encode(text)
    assert codec.decode(codec.encode(text).tolist()) == text


@pytest.mark.parametrize("text", ["a" * 5000, "under" * 900, "=-" * 3000, " " * 777, "</s><0x0A>"])
def test_long_runs_equal_the_library(codec, library, text):
    assert codec.encode(text).tolist() == library.encode(text)


def test_commits_ids_before_the_text_ends(codec):
    groups = codec.stream(c for c in "abcdefgh" * 200)
    assert len(list(groups)) > 10


def test_columns(spark, documents):
    texts = ["Hello  world\n", "", None, "▁ space mark", "é" * 100_000]
    docs = documents(*texts).select("doc_id", piece_ids(spark, MODEL, F.col("text")).alias("c"))
    rows = docs.select("doc_id", "c.*", piece_text(spark, MODEL, F.col("c.ids")).alias("back")).orderBy("doc_id").collect()
    assert [r.back for r in rows] == texts
    assert [r.intact for r in rows] == [True, True, None, True, True]
