"""Words and word shingles of many texts at once, as numpy arrays of 64-bit hashes.

The functions work on the UTF-8 bytes of an Arrow string column, so no
Python string is made per word.  Texts are taken whole, in blocks of about
``BLOCK_BYTES``; a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

#: Every byte with A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.default_rng(20)
_BYTE_VALUE = _rng.integers(0, 2**64, 256, dtype=np.uint64)[LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_class(outside: str) -> np.ndarray:
    """A table of the bytes that belong to words: all but the ASCII characters in ``outside``."""
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in outside]] = False
    return table


#: Words that white space separates: punctuation and symbols belong to them.
SPACED = byte_class(" \t\n\v\f\r")
#: Words of letters and digits; every ASCII sign and control character separates them.
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(pow(self.base, len(self.values), 2**64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


class Block(NamedTuple):
    """Some consecutive texts of a column: their bytes, and where each text starts and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array) -> Iterator[Block]:
    """The texts of an Arrow column in blocks of whole texts; a null text has no bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1, first + 1)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Words of a block in text order: hash, first byte and end; words of text i are at bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words(block: Block, inside: np.ndarray) -> Words:
    """The words of each text of a block, with A-Z read as a-z."""
    data, bounds = block.data, block.bounds
    n = len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True
    member = np.zeros(n + 2, dtype=bool)
    member[1:-1] = inside[LOWER[data]]
    starts = np.flatnonzero(member[1:-1] & (edge[:-1] | ~member[:-2]))
    ends = np.flatnonzero(member[1:-1] & (edge[1:] | ~member[2:])) + 1
    return Words(_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, bounds))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, taking the bytes in pieces so that a long text needs little more than itself."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = int(starts[first])
        last = int(np.searchsorted(ends, begin + BLOCK_BYTES, "right"))
        if last > first:
            piece = data[begin : ends[last - 1]]
            sums = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUE[piece] * _UP(len(piece)), out=sums[1:])
            own = sums[ends[first:last] - begin] - sums[starts[first:last] - begin]
            hashes[first:last] = own * _DOWN(len(piece) + 1)[starts[first:last] - begin]
        else:  # a single word longer than a piece
            last = first + 1
            total = 0
            for at in range(begin, int(ends[first]), BLOCK_BYTES):
                piece = data[at : min(at + BLOCK_BYTES, int(ends[first]))]
                total += int((_BYTE_VALUE[piece] * _UP(len(piece))).sum()) * pow(_BASE, at - begin, 2**64)
            hashes[first] = total % 2**64
        first = last
    return mix(hashes)


def sequences(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; none where fewer are left."""
    n = max(0, len(hashes) - size + 1)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * _PLACE[k]
    return mix(total)


def shingle_sets(found: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; a text with fewer words has its whole sequence as one."""
    runs = sequences(found.hashes, size)
    sets = []
    for begin, end in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        if end - begin >= size:
            own = np.sort(runs[begin : end - size + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(sequences(found.hashes[begin:end], end - begin)[: end > begin])
    return sets
