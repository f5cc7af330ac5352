"""Ranked search against plain Python over all documents and terms."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pharmgraph.llm import words as text_words
from pharmgraph.llm.lexical_search import best_documents
from tests.llm.texts import SCHEMA, lower, odd_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
ITEMS = [
    (1, "the a river stone the1 the1 river7", "other"),
    (2, "Äpfel3 naïve9 über1, THE1 changed", "other"),
    (3, "nothing here occurs", None),
    (4, None, None),
    (5, "", None),
    (6, "one", None),
    (6, "one", None),
    (None, "lamp1 lamp2 green3", None),
]


def _expected(docs, items, top):
    bags = [(doc_id, Counter(TERM.findall(lower(text)))) for doc_id, text in docs]
    bags = [(doc_id, bag) for doc_id, bag in bags if bag]
    n_docs, n_terms = len(bags), sum(sum(bag.values()) for _, bag in bags)
    df = Counter(term for _, bag in bags for term in bag)
    rows = set()
    for item_id, text in items:
        found = []
        for at, (doc_id, bag) in enumerate(bags):
            m = 25 + 75 * sum(bag.values()) * n_docs // n_terms
            score = 0
            for term in TERM.findall(lower(text)):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                score += weight * (10**9 * bag[term] // (1000 * bag[term] + 8 * m))
            if score > 0:
                found.append((-score, doc_id, at))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id, _) in enumerate(sorted(found)[:top], 1)}
    return rows


@pytest.mark.parametrize(("top", "block_terms"), [(10, 1 << 18), (3, 4)])
def test_best_documents_match_a_full_scan(spark, monkeypatch, top, block_terms):
    monkeypatch.setattr("pharmgraph.llm.lexical_search.BLOCK_TERMS", block_terms)
    rows = odd_documents()
    got = best_documents(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(ITEMS, "item_id long, text string, score string"), top
    ).collect()
    want = _expected([r[:2] for r in rows], {i[:2] for i in ITEMS}, top)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > top


def test_nothing_to_search(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    items = spark.createDataFrame(ITEMS, "item_id long, text string, score string")
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0


def test_words_of_long_texts_hash_like_those_of_short_ones(monkeypatch):
    texts = pa.array(["ab cd " * 9 + "a" * 70 + " Zz", "ab", "a" * 70])

    def hashes():
        blocks = text_words.text_blocks(texts)
        return np.concatenate([text_words.words(b, text_words.SPACED).hashes for b in blocks])

    whole = hashes()
    monkeypatch.setattr(text_words, "BLOCK_BYTES", 16)
    assert (hashes() == whole).all() and whole[-1] == whole[18] and len(set(whole.tolist())) == 4
