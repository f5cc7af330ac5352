"""Repaired conversations against a search through all lists of edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from pharmgraph.llm.conversation_repair import repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def _conversations() -> list[tuple]:
    """Short conversations made up for the test, with every fault, odd roles, nulls and repeated rows."""
    rng = random.Random(8)
    rows = []
    for conv in range(60):
        roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
        for turn in range(rng.randrange(1, 5)):
            role = rng.choice(roles) if conv % 3 else roles[(turn + conv) % 5]
            text = rng.choice(["Well.", "No!\n", "cut off", "  \n", "", None, "Ünd so?", "a. b", f"{turn}."])
            rows.append((conv, rng.choice([turn, turn, turn + 3, None]), role, text, "x"))
    return rows + [rows[5], rows[5], (None, None, None, None, None), (None, 4, "user", "Hello.", None)]


def _fault(row, earlier):
    text = (row[3] or "").strip(" \t\n\v\f\r")
    if not text:
        return "blank"
    if (row[2] or "", row[3]) in [(r[2] or "", r[3]) for r in earlier]:
        return "duplicate"
    return "" if text[-1] in ".!?" else "truncated"


def _cheapest(rows, faults):
    """Cost, edits and repaired turns, by trying all edits with up to three insertions at each place."""
    best = None
    choices = []
    for row, fault in zip(rows, faults):
        extra = 3 * (fault == "truncated")
        options = [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            options += [(extra, "K", [(row[2] or "", row[3])])]
            options += [(3 + extra, "R", [(role, row[3])]) for role in ("user", "assistant")]
        choices.append(options)
    inserted = [(3 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in product(("user", "assistant"), repeat=n)]
    spans = [(0, "", [])]
    for options in [inserted, *(x for c in choices for x in (c, inserted))]:
        cheapest = {}  # of lists with the same roles so far, a dearer one can't win
        for (c, e, t), (d, f, u) in product(spans, options):
            key = "".join(r[:1] or " " for r, _ in t + u)
            if re.fullmatch("s?(ua)*u?", key) and (key not in cheapest or (c + d, e + f) < cheapest[key][:2]):
                cheapest[key] = (c + d, e + f, t + u)
        spans = list(cheapest.values())
    for cost, edits, turns in spans:
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in turns)) and (best is None or (cost, edits) < best[:2]):
            best = (cost, edits, turns)
    return best


@pytest.mark.parametrize("block_bits", [12, 1])
def test_repairs_are_the_cheapest(spark, monkeypatch, block_bits):
    monkeypatch.setattr("pharmgraph.llm.conversation_repair.BLOCK_BITS", block_bits)
    rows = _conversations()
    turns, report = repair(spark.createDataFrame(rows, SCHEMA))
    repaired = {}
    for r in sorted(turns.collect(), key=lambda r: r.place):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    report = {r.conv_id: r for r in report.collect()}
    conversations = {}
    for row in rows:
        conversations.setdefault(row[0], []).append(row)
    assert set(report) == set(conversations)
    for conv_id, own in conversations.items():
        numbers = [r[1] for r in own if r[1] is not None]
        got = report[conv_id]
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        lines = "\n".join(f"{role}:{text}" for role, text in repaired.get(conv_id, []))
        assert got.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        if len(set(numbers)) + (len(numbers) < len(own)) < len({r[1:4] for r in own}):
            continue  # different rows share a turn: any order of them is right
        own.sort(key=lambda r: (r[1] is not None, r[1] or 0))
        faults = [_fault(r, own[:i]) for i, r in enumerate(own)]
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [(r[2] or " ")[0] for r in own]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, edits, turns = _cheapest(own, faults)
        assert (got.cost, got.audit, repaired.get(conv_id, [])) == (cost, edits, turns)


def test_no_conversations(spark):
    turns, report = repair(spark.createDataFrame([], SCHEMA))
    assert turns.count() == report.count() == 0


def test_a_long_conversation_is_parsed_in_blocks(spark):
    roles = ["user", "assistant"]
    rows = [(1, i, roles[i % 2], f"{i}.", None) for i in range(20_000)]
    del rows[9_000]
    (got,) = repair(spark.createDataFrame(rows, SCHEMA))[1].collect()
    assert (got.gaps, got.illegal, got.cost) == (1, 1, 3) and got.audit == "K" * 9_000 + "I" + "K" * 10_999
