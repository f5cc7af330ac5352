"""Packed pieces put together again give every document's tokens, without padding."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pharmgraph.llm import packing
from tests.llm.texts import SCHEMA, odd_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.default_tokenizer())


def test_tokens_are_those_of_the_tokenizer_file(tokenizer):
    rng = random.Random(4)
    parts = ["a", "The", "é", "12", "'s", "don't", "\n", " ", "  ", "\t", "\u00a0", "\u2003", "!?", "<|endoftext|>", "\r\n", "字", "x" * 30]
    ours = packing.load_tokenizer(packing.default_tokenizer())
    for _ in range(3000):
        text = "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(12)))
        assert ours.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_millions_of_blanks_in_a_row(tokenizer):
    text = f"start{' ' * 2_000_000}end"
    ours = packing.token_ids(text, packing.default_tokenizer())
    assert ours.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, tokenizer):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    pieces = packing.pack(docs, packing.default_tokenizer()).collect()
    want = sorted((i, (*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID)) for i, t, *_ in rows)
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length
    for doc_id, ids in want:
        own = sorted((p.start, p.length, tuple(np.frombuffer(p.ids, "<u4").tolist())) for p in parts[doc_id])
        assert all(ids[start : start + length] == found for start, length, found in own)
        copies = sum(i == doc_id for i, _ in want)
        assert sum(length for _, length, _ in own) == copies * len(ids)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        size = sum(p.length for p in own)
        assert size == own[0].sequence_length <= packing.MAX_LENGTH and size & (size - 1) == 0


def test_windows_are_full_until_the_last_rest():
    rng = random.Random(2)
    pieces = [(rng.randint(1, 1023), i, 0) for i in range(500)]
    windows, left = packing.fill_windows(pieces, last=False)
    assert all(sum(p[0] for p in w) in (128, 256, 512, 1024) for w in windows)
    assert sum(p[0] for p in left) < 1024
    assert sum(p[0] for w in [*windows, left] for p in w) == sum(p[0] for p in pieces)
    assert sum(len(w) for w in windows) < 1.7 * len(pieces)  # few documents are cut
    more, none = packing.fill_windows(left, last=True)
    assert not none and all((n := sum(p[0] for p in w)) & (n - 1) == 0 for w in more)


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA), packing.default_tokenizer()).count() == 0
