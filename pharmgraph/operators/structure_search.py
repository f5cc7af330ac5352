"""Molecules that contain a given structure, for a whole catalogue of patterns.

A molecule can only contain a pattern if it has every kind of atom and bond that the
pattern has.  Each pattern is joined with the molecules that have its rarest kind, so
a pattern with an unusual bond meets few molecules, and no pair is formed that shares
nothing.  The pattern is then laid onto the molecule, starting with its rarest bond
and growing along the next rarest one, until it fits or no place is left to try.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmgraph.functions.columns import let
from pharmgraph.operators.structures import molfile_graph, parse_structures

#: Up to this many patterns are sent to all tasks instead of bringing the molecules to them.
SMALL_CATALOGUE = 1000

Bond = tuple[int, int, int]  # atom, atom, order
#: An atom to place: its number, its element and charge, and its bonds to atoms placed before.
Step = tuple[int, str, int, list[tuple[int, int]]]


def kinds(atoms: Column, bonds: Column) -> Column:
    """The distinct kinds of atoms (``C``) and bonds (``C1N``, elements in order) of a structure."""

    def bond(b: Column) -> Column:
        ends = [F.get(atoms, b[x] - 1)["element"] for x in ("a", "b")]
        return F.concat(F.least(*ends), b["order"].cast("string"), F.greatest(*ends))

    return F.array_distinct(F.concat(F.transform(atoms, lambda a: a["element"]), F.transform(bonds, bond)))


def placing_order(elements: list[str], charges: list[int], bonds: list[Bond], rarity: dict[str, int]) -> list[Step]:
    """Atoms of a pattern so that rare bonds come first and each atom is bound to an earlier one where possible."""

    def rank(bond: Bond) -> tuple[int, Bond]:
        low, high = sorted((elements[bond[0]], elements[bond[1]]))
        return rarity[f"{low}{bond[2]}{high}"], bond

    order: list[int] = []
    left = set(range(len(elements)))
    waiting = sorted(bonds, key=rank)
    while left:
        bond = next((b for b in waiting if (b[0] in left) != (b[1] in left)), None) or next(
            (b for b in waiting if b[0] in left), None
        )
        new = bond[:2] if bond else [min(left, key=lambda a: (rarity[elements[a]], a))]
        for atom in new:
            if atom in left:
                left.remove(atom)
                order.append(atom)
    place = {atom: i for i, atom in enumerate(order)}
    steps = []
    for atom in order:
        own = [(b if a == atom else a, o) for a, b, o in bonds if atom in (a, b)]
        steps.append((atom, elements[atom], charges[atom], [(x, o) for x, o in own if place[x] <= place[atom]]))
    return steps


def bond_orders(n_atoms: int, bonds: list[Bond]) -> list[dict[int, set[int]]]:
    """For each atom its neighbours with the orders of the bonds between them."""
    orders: list[dict[int, set[int]]] = [{} for _ in range(n_atoms)]
    for a, b, order in bonds:
        orders[a].setdefault(b, set()).add(order)
        orders[b].setdefault(a, set()).add(order)
    return orders


def fits(steps: list[Step], elements: list[str], charges: list[int], orders: list[dict[int, set[int]]]) -> bool:
    """Whether all steps can be placed on different atoms of a molecule."""
    placed: dict[int, int] = {}
    used: set[int] = set()

    def places(step: Step) -> Iterator[int]:
        atom, element, charge, bound = step
        near = next((orders[placed[x]] for x, _ in bound if x != atom), range(len(elements)))
        for at in near:
            if at not in used and elements[at] == element and (not charge or charges[at] == charge):
                if all(o in orders[at].get(at if x == atom else placed[x], ()) for x, o in bound):
                    yield at

    trying = [places(steps[0])] if steps else []
    while trying:
        atom = steps[len(trying) - 1][0]
        used.discard(placed.pop(atom, -1))
        at = next(trying[-1], None)
        if at is None:
            trying.pop()
            continue
        if len(trying) == len(steps):
            return True
        placed[atom] = at
        used.add(at)
        trying.append(places(steps[len(trying)]))
    return False


def _packed(atoms: str | Column, bonds: str | Column) -> list[Column]:
    """A structure as three plain arrays: elements, charges, and the two atoms and the order of each bond in turn."""
    return [
        F.transform(atoms, lambda a: a["element"]).alias("elements"),
        F.transform(atoms, lambda a: a["charge"]).alias("charges"),
        F.flatten(F.transform(bonds, lambda b: F.array(b["a"] - 1, b["b"] - 1, b["order"]))).alias("ends"),
    ]


def _bonds(ends: list[int]) -> list[Bond]:
    return list(zip(ends[::3], ends[1::3], ends[2::3]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose pattern fits their molecule.

    Rows of one molecule mostly follow each other, so it is unpacked once.  The placing
    orders of some patterns are kept.
    """
    steps: dict[int, list[Step]] = {}
    last, molecule = None, None
    for batch in batches:
        rows, molregnos, elements, charges, ends, pattern_ids, patterns = batch.columns
        found = []
        for i, (row, molregno, pattern_id) in enumerate(zip(*(c.to_pylist() for c in (rows, molregnos, pattern_ids)))):
            if row != last:
                own = elements[i].as_py()
                last, molecule = row, (own, charges[i].as_py(), bond_orders(len(own), _bonds(ends[i].as_py())))
            if pattern_id not in steps:
                if len(steps) == SMALL_CATALOGUE:
                    steps.clear()
                p = patterns[i].as_py()
                rarity = {r["kind"]: r["n"] for r in p["rarity"]}
                steps[pattern_id] = placing_order(p["elements"], p["charges"], _bonds(p["ends"]), rarity)
            if fits(steps[pattern_id], *molecule):
                found.append((pattern_id, molregno))
        columns = list(zip(*found)) or [(), ()]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["pattern_id", "molregno"])


def pattern_matches(patterns: DataFrame, molecules: DataFrame) -> DataFrame:
    """(pattern_id, molregno) of every pattern and each molecule that contains it.

    ``patterns`` has ``pattern_id, molfile``.  Elements and bond orders have to agree; a
    charged atom of the pattern needs the same charge, an uncharged one meets any.  The
    molecule may have more atoms and bonds.  Parts of a pattern without a bond between
    them need different atoms.  Unreadable molfiles and patterns without atoms match nothing.

    A row never holds more than one molecule and one pattern, however many patterns a
    molecule may contain.  A small catalogue is sent to the molecules, which then stay
    where they are.
    """
    structures = parse_structures(molecules).filter("readable").select(
        "molregno", *_packed("atoms", "bonds"), let(F.col("atoms"), lambda a: kinds(a, F.col("bonds"))).alias("kinds")
    )
    structures = structures.checkpoint()
    counts = structures.select(F.explode("kinds").alias("kind")).groupBy("kind").agg(F.count("*").alias("n"))

    parsed = patterns.select("pattern_id", F.inline(F.array(molfile_graph(F.col("molfile"))))).filter("readable")
    parsed = parsed.select("pattern_id", *_packed("atoms", "bonds"), kinds(F.col("atoms"), F.col("bonds")).alias("needed")).checkpoint()
    rarity = (
        parsed.select("pattern_id", F.explode("needed").alias("kind"))
        .join(counts, "kind")
        .groupBy("pattern_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "kind"))).alias("rarity"))
    )
    wanted = parsed.join(rarity, "pattern_id").filter(F.size("rarity") == F.size("needed"))  # else no molecule has a kind
    wanted = wanted.select(
        F.get("rarity", F.lit(0))["kind"].alias("kind"),
        "needed",
        "pattern_id",
        F.struct("elements", "charges", "ends", "rarity").alias("pattern"),
    ).checkpoint()
    if wanted.count() <= SMALL_CATALOGUE:
        wanted = F.broadcast(wanted)
    candidates = (
        structures.withColumn("row", F.monotonically_increasing_id())
        .withColumn("kind", F.explode("kinds"))
        .join(wanted, "kind")
        .filter(F.size(F.array_except("needed", "kinds")) == 0)
        .select("row", "molregno", "elements", "charges", "ends", "pattern_id", "pattern")
    )
    return candidates.mapInArrow(_search, "pattern_id long, molregno long")
