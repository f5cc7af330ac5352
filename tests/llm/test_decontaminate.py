"""Benchmark passages in documents against a search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from pharmgraph.llm.decontaminate import contamination
from tests.llm.texts import SCHEMA, lower, odd_documents, prose


def _words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))


def test_matches_search_for_every_window(spark):
    rng = random.Random(8)
    passages = [prose(rng, n) for n in (30, 12, 10, 9, 3)]
    items = [(f"q{i}", p) for i, p in enumerate(passages)]
    items += [("a,b", passages[0]), ("none", None), ("signs", "?!"), ("one", "Stone7"), (None, passages[1])]
    docs = odd_documents()
    for i, p in enumerate(passages):
        docs.append((500 + i, f"{prose(rng, 30)} {p.upper()}, {prose(rng, 5)} {p} {p}", "r", None, 1))
        docs.append((600 + i, " ".join(p.split(" ")[1:-1]), "r", None, 1))
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = _words(text)
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(item)
    want = []
    for doc_id, text, *_ in docs:
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= owners - {None}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.append((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    got = contamination(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id string, text string")
    ).collect()
    assert sum(r.contaminated for r in got) >= 7
    assert sorted(map(tuple, got)) == sorted(want)


def test_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in contamination(docs, none).collect()] == [(1, 3, 0, 0)]
    assert contamination(docs.limit(0), none).count() == 0
