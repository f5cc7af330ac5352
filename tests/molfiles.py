"""Builders of small V2000 molfiles for tests (structures invented for the tests)."""

from __future__ import annotations


def molfile(atoms, bonds, charges=(), crlf=False, first_line="", counts_tag="V2000", end=True):
    """A V2000 block: ``atoms`` is a list of element symbols, ``bonds`` (a, b, order)."""
    lines = [first_line, "  TEST    0000000000 2D", ""]
    lines.append(f"{len(atoms):3d}{len(bonds):3d}  0  0  0  0  0  0  0  0999 {counts_tag}")
    for i, el in enumerate(atoms):
        lines.append(f"{i * 1.0:10.4f}{0.0:10.4f}{0.0:10.4f} {el:<3} 0  0  0  0  0  0  0  0  0  0  0  0")
    for a, b, order in bonds:
        lines.append(f"{a:3d}{b:3d}{order:3d}  0")
    if charges:
        body = "".join(f" {a:3d} {c:3d}" for a, c in charges)
        lines.append(f"M  CHG{len(charges):3d}{body}")
    if end:
        lines.append("M  END")
    sep = "\r\n" if crlf else "\n"
    return sep.join(lines) + sep


def renumber(atoms, bonds, order):
    """The same molecule with atoms listed in ``order`` (a permutation of 1..n)."""
    new_index = {old: new + 1 for new, old in enumerate(order)}
    new_atoms = [atoms[old - 1] for old in order]
    new_bonds = [(new_index[a], new_index[b], o) for a, b, o in bonds]
    return new_atoms, new_bonds
