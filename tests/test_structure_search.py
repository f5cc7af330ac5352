"""Structure search against trying every assignment of atoms, on random molecules."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from pharmgraph.operators import structure_search
from pharmgraph.operators.structure_search import pattern_matches
from tests.molfiles import molfile, renumber
from tests.test_plans import _formatted_plan

MOLECULE = "molregno long, molecule_structures struct<standard_inchi: string, standard_inchi_key: string, molfile: string>"


def _random_structure(rng: random.Random, size: int):
    """Atoms, bonds and charges of an invented structure with rings, parallel bonds and loose parts."""
    atoms = [rng.choice("CCCNO") for _ in range(size)]
    bonds = [(i, rng.randrange(1, i), rng.choice((1, 1, 2, 4))) for i in range(2, size + 1) if rng.random() < 0.9]
    bonds += [(*rng.sample(range(1, size + 1), 2), rng.choice((1, 2))) for _ in range(rng.randrange(3)) if size > 1]
    return atoms, bonds, [(i + 1, rng.choice((1, -1))) for i in range(size) if rng.random() < 0.1]


def _contains(pattern, molecule) -> bool:
    (atoms, bonds, charges), (own, own_bonds, own_charges) = pattern, molecule
    have = {(a, b, o) for a, b, o in own_bonds} | {(b, a, o) for a, b, o in own_bonds}
    charge = dict(own_charges)
    return bool(atoms) and any(
        all(own[p - 1] == e for p, e in zip(chosen, atoms))
        and all(charge.get(chosen[a - 1], 0) == c for a, c in charges)
        and all((chosen[a - 1], chosen[b - 1], o) in have for a, b, o in bonds)
        for chosen in permutations(range(1, len(own) + 1), len(atoms))
    )


def test_matches_every_assignment(spark):
    rng = random.Random(11)
    molecules = {i: _random_structure(rng, rng.randrange(1, 8)) for i in range(60)}
    patterns = {i: _random_structure(rng, rng.randrange(1, 5)) for i in range(60)}
    patterns[60] = ([], [], [])
    patterns[61] = (["Xe"], [], [])
    patterns[62] = (["C", "C"], [(1, 1, 1)], [])  # a bond from an atom to itself
    molecules[60] = (["C", "C"], [(1, 2, 1), (2, 2, 1)], [])
    atoms, bonds, _ = patterns[0]
    patterns[63] = (*renumber(atoms, bonds, rng.sample(range(1, len(atoms) + 1), len(atoms))), [])
    patterns[0] = (atoms, bonds, [])
    rows = [(i, (None, None, molfile(a, b, c))) for i, (a, b, c) in molecules.items()]
    rows += [(900, (None, None, "no molfile")), (901, None), (902, (None, None, None))]
    catalogue = [(i, molfile(a, b, c, crlf=i % 2 == 0)) for i, (a, b, c) in patterns.items()]
    catalogue += [(900, None), (901, molfile(["C"], [], counts_tag="V3000"))]
    got = pattern_matches(spark.createDataFrame(catalogue, "pattern_id long, molfile string"), spark.createDataFrame(rows, MOLECULE))
    want = {(p, m) for p, pattern in patterns.items() for m, molecule in molecules.items() if _contains(pattern, molecule)}
    pairs = [tuple(r) for r in got.collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == want and len({p for p, _ in want}) > 25
    assert {m for p, m in pairs if p == 0} == {m for p, m in pairs if p == 63}


def test_no_molecules(spark):
    catalogue = spark.createDataFrame([(1, molfile(["C"], []))], "pattern_id long, molfile string")
    assert pattern_matches(catalogue, spark.createDataFrame([], MOLECULE)).count() == 0


@pytest.mark.parametrize("small_catalogue", [1000, 0])
def test_rows_hold_one_pattern_each(spark, monkeypatch, small_catalogue):
    monkeypatch.setattr(structure_search, "SMALL_CATALOGUE", small_catalogue)
    catalogue = spark.createDataFrame([(i, molfile(["C"] * (i % 9 + 1), [])) for i in range(50)], "pattern_id long, molfile string")
    molecules = spark.createDataFrame([(i, (None, None, molfile(["C"] * i, []))) for i in range(1, 7)], MOLECULE)
    found = pattern_matches(catalogue, molecules)
    assert sorted(tuple(r) for r in found.collect()) == [(p, m) for p in range(50) for m in range(1, 7) if p % 9 + 1 <= m]
    plan = _formatted_plan(found)
    assert "collect_list(pattern" not in plan and "hashpartitioning(molregno" not in plan
