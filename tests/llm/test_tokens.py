"""Token ids, packing and token files against the plain tokenizer."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.llm import packing, token_files, tokens

# Made-up texts with odd spacing, scripts and a special token's string.
TEXTS = ["", None, " ", "one", "a b  c", " leading", "trailing ", "line\nbreak \n x", "don't stop 12 34!", "café   你好 \U0001f600 x",
         "<|endoftext|> y", "some words before<|endoftext|>and  after <|endoftext|>", "<|endoftext|> ", "\t\ttabs\there", "x" * 3000 + " y" * 5000]


@pytest.fixture(scope="module")
def plain():
    t = Tokenizer.from_file(tokens.tokenizer_file())
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    with open(tokens.tokenizer_file(), encoding="utf-8") as f:
        return tokens.WordEncoder(f.read(), remember=50)


def test_word_encoder_equals_tokenizer(plain, encoder):
    for text in TEXTS * 2:
        assert encoder.encode(text).tolist() == plain(text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(" \n\t ab'st1.,é你"), max_size=40))
def test_word_encoder_on_any_spacing(encoder, text):
    assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_slices_join_to_the_text():
    text = "ab cd, ef gh  ij " * 50
    parts = list(tokens.slices(text, 20))
    assert "".join(parts) == text and len(parts) > 10


def test_assignment_fills_sequences_and_balances_cost():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 150, 500).tolist() + [64, 128, 1000]
    pieces = packing.assign(lengths, 64)
    filled, ids = {}, {}
    for doc, start, n, seq, at in sorted(pieces, key=lambda p: (p[3], p[4])):
        assert at == filled.get(seq, 0) and n > 0
        filled[seq] = at + n
        ids.setdefault(doc, []).append((start, n))
    assert max(filled.values()) <= 64 and len(filled) * 64 - sum(lengths) < 64
    for doc, n in enumerate(lengths):
        at = 0
        for start, length in sorted(ids[doc]):
            assert start == at
            at += length
        assert at == n


def test_pack_and_files_round_trip(spark, tmp_path, plain):
    texts = TEXTS + ["same text here"] * 30
    rows = [(i * 3 if i != 5 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    want = {i: plain(t) for i, t, _ in rows}

    got = {}
    for p in packing.pack(docs, tokens.tokenizer_file(), room=100, block_tokens=5000).collect():
        got.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
    for key, ids in want.items():
        assert sum((part for _, part, _ in sorted(got[key])), []) == ids + [1]

    folder = os.path.join(tmp_path, "files")
    manifest = token_files.write_token_files(docs, folder, tokens.tokenizer_file(), docs_per_shard=10)
    back = token_files.read_token_files(manifest, folder).collect()
    at = 0
    for r in sorted(back, key=lambda r: r.start):
        assert r.start == at and zlib.crc32(r.ids) == zlib.crc32(np.array(want[r.doc_id] + [0], "<u4").tobytes())
        at += len(r.ids) // 4
    in_order = [r.doc_id for r in sorted(back, key=lambda r: r.start)]
    assert in_order == [None] + sorted(k for k in want if k is not None)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, tokens.tokenizer_file()).count() == 0
    manifest = token_files.write_token_files(docs, str(tmp_path / "none"), tokens.tokenizer_file())
    assert token_files.read_token_files(manifest, str(tmp_path / "none")).count() == 0
