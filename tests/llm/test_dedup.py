"""Exact and near duplicates against plain Python over all pairs."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import pytest

from pharmgraph.llm.components import connected_components
from pharmgraph.llm.exact_dedup import exact_duplicates
from pharmgraph.llm.near_dedup import band_shape, near_duplicates
from tests.llm.texts import SCHEMA, lower, odd_documents


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize(("keep", "pick"), [("largest", max), ("smallest", min)])
def test_exact_copies(spark, keep, pick):
    rows = odd_documents()
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), keep=keep, runs=7, fan_in=2).collect()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(lower(text), []).append(doc_id)
    want = sorted(
        (i, pick(ids), len(ids), i == pick(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )
    assert sorted(map(tuple, got)) == want


def test_rows_without_identifier_never_stay_for_others(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert got == {(None, 3, 2, False), (3, 3, 2, True), (None, None, 2, True)}


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_all_pairs(spark):
    rows = odd_documents()
    sets = {doc_id: _shingles(text) for doc_id, text, *_ in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    component = _components(sets, links)
    assert len(set(component.values())) < len(sets) - 10
    want = sorted((i, len(sets[i]), component[i], component[i] == i) for i, *_ in rows)
    assert sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())) == want


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 95])
def test_bands_find_pairs_of_the_similarity_asked_for(percent):
    bands, rows = band_shape(percent)
    assert (1 - (percent / 100) ** rows) ** bands < 2e-5


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("pharmgraph.llm.near_dedup.BLOCK_WEIGHT", 2000)
    test_near_copies_match_all_pairs(spark)


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(empty).count() == near_duplicates(empty).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(200, i) for i in range(100, 160)] + [(5, 5), (None, 7), (61, 70)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    nodes = {n for link in links if None not in link for n in link}
    want = {n: c for n, c in _components(nodes, [x for x in links if None not in x]).items() if n != c}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
