"""Tokenisation against the tokenizer library, and the round trip through Spark."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kiln.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def coders():
    with open(RANKS, "rb") as file:
        ranks = file.read()
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    classes = bpe.character_classes()
    return bpe.Encoder(ranks, classes), bpe.Decoder(ranks, classes), known


def _check(coders, texts):
    encoder, decoder, known = coders
    out = encoder.encode(pa.array(texts, pa.string()))
    ids = [np.frombuffer(r["token_ids"], "<u4").tolist() for r in out.to_pylist()]
    assert ids == [known.encode_ordinary(t or "") for t in texts]
    assert decoder.decode(out.field("token_ids"), out.field("token_ends")).to_pylist() == [(t or "").encode() for t in texts]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab' \n\tstrevlmd19é漢!?.\u00a0\u3000😀"), max_size=40), max_size=8))
def test_same_ids_as_the_library(coders, texts):
    _check(coders, texts)


def test_every_character_and_long_pieces(coders):
    points = np.r_[1:0xD800, 0xE000:0x20000]
    _check(coders, ["".join(map(chr, part)) for part in np.array_split(points, 50)])
    _check(coders, ["a" * 3000 + " " * 2000 + "ab" * 1500, None, "", " ", "'s", "x's't"])


def test_whole_column_comes_back(spark):
    docs = spark.createDataFrame([(1, "It's 12 o'clock.", 7), (2, None, 8), (2, None, 8), (None, "", 9)], "doc_id long, text string, n_tokens int")
    decoded = bpe.decode_tokens(bpe.encode_texts(docs, RANKS), RANKS)
    assert sorted((bytes(r["decoded"]), r["n_tokens"] > 0) for r in decoded.collect()) == [(b"", False)] * 3 + [(b"It's 12 o'clock.", True)]
    assert bpe.encode_texts(docs.limit(0), RANKS).count() == 0
