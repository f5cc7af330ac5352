"""Chains and nearness against a plain breadth-first search and a dense solution, on random graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pharmgraph.operators.proximity import dealt_out, links, most_metabolised_drug, moved_on, nearness, organism_chains
from tests.test_plans import _formatted_plan

EDGE = "subject_type string, subject_id string, relation string, object_type string, object_id string"


def _edges(seed):
    """Random links, with a hub, links of a node to itself, repeated links and a part that nothing joins to the drug."""
    rng = random.Random(seed)
    edges = []
    for _ in range(45):
        edges.append(("organism", f"o{rng.randrange(25)}", "organism_compound", "compound", f"c{rng.randrange(30)}"))
        edges.append(("compound", f"c{rng.randrange(30)}", "compound_target_pd", "target", f"{int(rng.expovariate(0.15))}"))
    for _ in range(12):
        edges.append(("compound", f"c{rng.randrange(30)}", "metabolised_to", "compound", f"c{rng.randrange(30)}"))
    edges += [
        ("compound", "c3", "metabolised_to", "compound", "c3"),
        ("compound", "c0", "produced_by", "target", "1"),
        ("compound", "c0", "metabolised_by", "target", "1"),
        ("organism", "far:away", "organism_compound", "compound", "apart"),
        ("compound", "c0", "compound_atc", "atc", "A"),
        ("organism", "by class", "organism_species", "species", "1"),
    ]
    return edges + edges[:5]


def _neighbours(edges):
    found = {}
    for kind, name, relation, other_kind, other in edges:
        a, b = f"{kind}:{name}", f"{other_kind}:{other}"
        if a != b and relation not in ("compound_atc", "organism_species"):
            found.setdefault(a, set()).add(b)
            found.setdefault(b, set()).add(a)
    return found


def _shortest(neighbours, organism, drug, max_length):
    chains = [[organism]]
    for length in range(1, max_length + 1):
        chains = [[*c, n] for c in chains for n in neighbours[c[-1]] if n not in c and not n.startswith("organism:")]
        whole = [c for c in chains if c[-1] == drug]
        if whole:
            return [(organism.split(":", 1)[1], length, " > ".join(c)) for c in whole]
    return []


@pytest.mark.parametrize("seed, max_length", [(1, 4), (2, 3), (3, 1)])
def test_chains_match_a_plain_search(spark, seed, max_length):
    edges = _edges(seed)
    neighbours = _neighbours(edges)
    want = [c for o in neighbours if o.startswith("organism:") for c in _shortest(neighbours, o, "compound:c0", max_length)]
    got = organism_chains(links(spark.createDataFrame(edges, EDGE)), "c0", max_length).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert max_length < 3 or len({length for _, length, _ in want}) > 1


@pytest.mark.parametrize("seed, restart", [(1, 0.7), (2, 0.9)])
def test_nearness_matches_a_dense_solution(spark, seed, restart):
    edges = _edges(seed)
    neighbours = _neighbours(edges)
    names = sorted(neighbours)
    moves = np.zeros((len(names), len(names)))
    for i, name in enumerate(names):
        for other in neighbours[name]:
            moves[names.index(other), i] = 1 / len(neighbours[name])
    start = restart * np.array([name == "compound:c0" for name in names])
    scores = np.linalg.solve(np.eye(len(names)) - (1 - restart) * moves, start)
    want = {name: score for name, score in zip(names, scores) if score > 1e-13}
    got = {f"{r.node_type}:{r.node_id}": r.score for r in nearness(links(spark.createDataFrame(edges, EDGE)), "c0", restart).collect()}
    assert got == pytest.approx(want, rel=1e-4)
    assert "organism:far:away" not in got


def test_moves_leave_links_in_place(spark):
    linked = dealt_out(spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 2)], "id long, to long"))
    moved = moved_on(linked, spark.createDataFrame([(1, 0.5), (2, 0.0), (3, 0.25)], "id long, last double"))
    assert [tuple(r) for r in moved.collect()] == [(2, 0.75)]
    initial = _formatted_plan(moved_on(linked, spark.createDataFrame([(1, 0.5)], "id long, last double"))).split("\n\n")[0]
    joined = initial[initial.index("ShuffledHashJoin") :]
    assert "Exchange" not in joined[: joined.index("InMemoryTableScan")]  # links aren't moved to be joined
    linked.unpersist()


def test_drug_without_links(spark):
    none = links(spark.createDataFrame([], EDGE))
    assert [tuple(r) for r in nearness(none, "c0").collect()] == [("compound", "c0", 1.0)]
    assert nearness(none, None).count() == organism_chains(none, None).count() == organism_chains(none, "c0").count() == 0


def test_default_drug_has_the_most_enzymes(spark):
    schema = "substrate_compound_key string, metabolism_target_key long"
    rows = [("b", 1), ("b", 2), ("B", 1), ("B", 3), ("a", 1), ("a", 1), ("a", None), (None, 1), (None, 2), (None, 3)]
    assert most_metabolised_drug(spark.createDataFrame(rows, schema)) == "B"
    assert most_metabolised_drug(spark.createDataFrame([], schema)) is None
