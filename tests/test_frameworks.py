"""Ring frameworks against trying every pairing of atoms, on random and on very symmetric structures."""

from __future__ import annotations

import random
import time
from itertools import permutations

from pharmgraph.operators.frameworks import framework, framework_label, ring_frameworks
from tests.molfiles import molfile, renumber

MOLECULE = "molregno long, molecule_structures struct<standard_inchi: string, standard_inchi_key: string, molfile: string>"


def _core(atoms, bonds):
    """Elements and bonds after taking end atoms away one by one."""
    pairs = {}
    for a, b, order in bonds:
        if a != b:
            pairs.setdefault(frozenset((a, b)), order)
    left = set(range(1, len(atoms) + 1))
    while ends := [a for a in left if sum(a in pair for pair in pairs) < 2]:
        left.remove(ends[0])
        pairs = {pair: order for pair, order in pairs.items() if ends[0] not in pair}
    return {a: atoms[a - 1] for a in left}, pairs


def _same(one, other):
    (atoms, bonds), (others, other_bonds) = one, other
    if sorted(atoms.values()) != sorted(others.values()) or sorted(bonds.values()) != sorted(other_bonds.values()):
        return False
    return any(
        all(atoms[a] == others[b] for a, b in zip(atoms, chosen))
        and {frozenset(dict(zip(atoms, chosen))[a] for a in pair): order for pair, order in bonds.items()} == other_bonds
        for chosen in permutations(others)
    )


def _label(atoms, bonds):
    return framework_label(atoms, framework(len(atoms), bonds))


def _ring(first, size):
    return [(first + i, first + (i + 1) % size, 1) for i in range(size)]


def test_matches_every_pairing(spark):
    rng = random.Random(5)
    molecules = {}
    for i in range(0, 80, 2):
        size = rng.randrange(3, 9)
        atoms = [rng.choice("CCCCN") for _ in range(size)]
        bonds = [(rng.randrange(1, size + 1), rng.randrange(1, size + 1), rng.choice((1, 1, 1, 2))) for _ in range(size + 1)]
        molecules[i] = atoms, bonds
        molecules[i + 1] = renumber(atoms, bonds, rng.sample(range(1, size + 1), size))
    molecules[80] = [], []
    cores = {i: _core(*molecule) for i, molecule in molecules.items()}
    rows = [(i, (None, None, molfile(*molecule, charges=[(1, 1)] if i == 2 else []))) for i, molecule in molecules.items()]
    rows += [(900, (None, None, "no molfile")), (901, None)]
    got = {r.molregno: r for r in ring_frameworks(spark.createDataFrame(rows, MOLECULE)).collect()}
    assert set(got) == {i for i, (atoms, _) in cores.items() if atoms} and len(got) > 30
    for i, row in got.items():
        same = {j for j in got if _same(cores[i], cores[j])}
        assert {j for j in got if got[j].framework == row.framework} == same
        assert (row.n_atoms, row.n_bonds, row.n_molecules) == (len(cores[i][0]), len(cores[i][1]), len(same))


def test_neighbours_alone_do_not_tell_these_apart():
    fused = _ring(1, 10) + [(1, 6, 1)]
    joined = _ring(1, 5) + _ring(6, 5) + [(1, 6, 1)]
    assert _label(["C"] * 10, fused) != _label(["C"] * 10, joined)
    prism = _ring(1, 3) + _ring(4, 3) + [(i, i + 3, 1) for i in (1, 2, 3)]
    crossed = [(a, b, 1) for a in (1, 2, 3) for b in (4, 5, 6)]
    assert _label(["C"] * 6, prism) != _label(["C"] * 6, crossed)


def test_symmetric_structures_take_little_time():
    """Twelve equal rings around a large one, and a closed cage; trying all orders would never end."""
    rings = _ring(1, 12) + [b for i in range(12) for b in [*_ring(13 + 6 * i, 6), (1 + i, 13 + 6 * i, 1)]]
    cage = _ring(1, 20) + _ring(21, 20) + [(i, i + 20, 1) for i in range(1, 21)]
    started = time.monotonic()
    for size, bonds in ((84, rings), (40, cage)):
        atoms = ["C"] * size
        again = renumber(atoms, bonds, random.Random(1).sample(range(1, size + 1), size))
        assert _label(atoms, bonds) == _label(*again)
    assert time.monotonic() - started < 20
