"""Ring frameworks: what is left of a molecule without its side chains, and which molecules share it.

Atoms with fewer than two bonds are removed until none is left.  The rest gets a label that doesn't
depend on the numbering of the atoms: they are ranked by element and, again and again, by
the ranks of their neighbours.  While some atoms still tie, one of them is put first, and the
smallest of the labels that follow counts.  Ties are mostly due to symmetry; then all choices give the same
label, and only one is followed to its end.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pharmgraph.operators.structures import parse_structures

#: For every atom, its neighbours with the order of the bond.
Neighbours = dict[int, dict[int, int]]


def framework(n_atoms: int, bonds: list[tuple[int, int, int]]) -> Neighbours:
    """Rings and the chains between them; of several bonds between two atoms, the first counts."""
    neighbours: Neighbours = {atom: {} for atom in range(1, n_atoms + 1)}
    for a, b, order in bonds:
        if a != b:
            neighbours[a].setdefault(b, order)
            neighbours[b].setdefault(a, order)
    ends = [atom for atom, near in neighbours.items() if len(near) < 2]
    while ends:
        atom = ends.pop()
        for near in neighbours.pop(atom, {}):
            del neighbours[near][atom]
            if len(neighbours[near]) < 2:
                ends.append(near)
    return neighbours


def _ranked(keys: dict) -> dict[int, int]:
    """The atoms' ranks by their keys; equal keys share one."""
    ranks = {key: rank for rank, key in enumerate(sorted(set(keys.values())))}
    return {atom: ranks[key] for atom, key in keys.items()}


def _refined(part: Neighbours, ranks: dict[int, int]) -> dict[int, int]:
    """Ranks told apart further by the neighbours' ranks, until that tells no more atoms apart."""
    n_ranks = 0
    while n_ranks < len(set(ranks.values())):
        n_ranks = len(set(ranks.values()))
        ranks = _ranked({a: (ranks[a], _near_ranks(part[a], ranks)) for a in part})
    return ranks


def _near_ranks(near: dict[int, int], ranks: dict[int, int]) -> tuple[tuple[int, int], ...]:
    """(rank, bond order) of an atom's neighbours, in order."""
    return tuple(sorted((ranks[atom], order) for atom, order in near.items()))


def _tied(ranks: dict[int, int]) -> list[int]:
    """The atoms of the first rank that several share."""
    counts = Counter(ranks.values())
    first = min((rank for rank, n in counts.items() if n > 1), default=None)
    return [atom for atom, rank in ranks.items() if rank == first]


def _put_first(part: Neighbours, ranks: dict[int, int], chosen: int) -> dict[int, int]:
    return _refined(part, _ranked({atom: (rank, atom != chosen) for atom, rank in ranks.items()}))


def _written(part: Neighbours, elements: list[str], ranks: dict[int, int]) -> str:
    """Elements and bonds of atoms that all have a rank of their own."""
    atoms = ".".join(elements[atom - 1] for atom in sorted(part, key=ranks.__getitem__))
    bonds = sorted((ranks[a], ranks[b], order) for a, near in part.items() for b, order in near.items() if ranks[a] < ranks[b])
    return f"{atoms} {','.join(f'{a}-{b}:{order}' for a, b, order in bonds)}"


def _label(part: Neighbours, elements: list[str], ranks: dict[int, int]) -> str:
    """The smallest label that any order of the tied atoms gives."""
    tied = _tied(ranks)
    if not tied:
        return _written(part, elements, ranks)
    labels, seen = [], set()
    for atom in tied:
        chosen = one = _put_first(part, ranks, atom)
        while further := _tied(one):
            one = _put_first(part, one, further[0])
        example = _written(part, elements, one)
        if example not in seen:  # else a symmetry turns an earlier atom into this one
            seen.add(example)
            labels.append(_label(part, elements, chosen))
    return min(labels)


def framework_label(elements: list[str], neighbours: Neighbours) -> str:
    """A text that two frameworks share exactly if they are the same but for the numbering of their atoms."""
    left, labels = dict(neighbours), []
    while left:
        waiting, part = [next(iter(left))], {}
        while waiting:
            atom = waiting.pop()
            if atom in left:
                part[atom] = left.pop(atom)
                waiting += part[atom]
        labels.append(_label(part, elements, _refined(part, _ranked({atom: elements[atom - 1] for atom in part}))))
    return " | ".join(sorted(labels))


@F.pandas_udf(T.StructType().add("framework", T.StringType()).add("n_atoms", T.IntegerType()).add("n_bonds", T.IntegerType()))
def _frameworks(elements: pd.Series, a: pd.Series, b: pd.Series, orders: pd.Series) -> pd.DataFrame:
    rows = []
    for own, *bonds in zip(elements, a, b, orders):
        neighbours = framework(len(own), list(zip(*(column.tolist() for column in bonds))))
        rows.append((framework_label(own, neighbours), len(neighbours), sum(map(len, neighbours.values())) // 2))
    return pd.DataFrame(rows, columns=["framework", "n_atoms", "n_bonds"])


def ring_frameworks(molecules: DataFrame) -> DataFrame:
    """The framework of every readable molecule that has rings, and how many molecules share it.

    Columns: molregno, framework (a label), n_atoms, n_bonds, n_molecules.  Charges don't matter.
    """
    structure = [F.col(c) for c in ("atoms.element", "bonds.a", "bonds.b", "bonds.order")]
    found = parse_structures(molecules).filter("readable").select("molregno", _frameworks(*structure).alias("found"))
    found = found.checkpoint().select("molregno", "found.*").filter("n_atoms > 0")
    return found.join(found.groupBy("framework").agg(F.count("*").alias("n_molecules")), "framework").select(
        "molregno", "framework", "n_atoms", "n_bonds", "n_molecules"
    )
