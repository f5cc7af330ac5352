"""Conversations repaired into alternating turns with the cheapest edits.

A repaired conversation may open with a system turn, and then user and assistant
turns alternate, an assistant's being the last.  Every turn is kept, given another
role or deleted, and empty turns may be inserted.

The edits come from weighted interval parsing.  A nonterminal of the grammar stands
for a stretch of roles between two states of the conversation (see ``MOVES``), and
every rule has the normal form "from p to q is from p to r, then from r to q".
A span of turns has a cell for each nonterminal: the least cost and, among equal
ones, the first list of edits in ASCII order.  Cells are closed under insertions and
combined bottom-up, spans of one turn into spans of two, four and so on.  Each
nonterminal can be split at any turn, so one split of a span gives the same cell as
all of them, and a long conversation is parsed in blocks by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmgraph.llm.staging import stored

#: States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FINAL = (0, 3)
CHANGE_ROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns of a block, as a power of two.
BLOCK_BITS = 12

SPACE = " \t\n\v\f\r"
Cells = dict[tuple[int, int], tuple[int, str]]


def _least(cells: Cells, span: tuple[int, int], cost: int, edits: str) -> None:
    if span not in cells or (cost, edits) < cells[span]:
        cells[span] = cost, edits


def combined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans as one."""
    cells: Cells = {}
    for (p, r), (cost, edits) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, after = right[r, q]
                if (p, q) not in cells or cost + more <= cells[p, q][0]:
                    _least(cells, (p, q), cost + more, edits + after)
    return cells


@cache
def _insertions() -> Cells:
    """What insertions alone can do."""
    single: Cells = {(p, p): (0, "") for p in range(4)}
    for (p, role), q in MOVES.items():
        if role != "s":
            _least(single, (p, q), INSERT, "I")
    return combined(single, single)


@cache
def turn_cells(initial: str, fault: str) -> Cells:
    """The cells of a single turn with the first letter of its role and its fault."""
    cells: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for (p, role), q in MOVES.items():
            if role == initial:
                _least(cells, (p, q), extra, "K")
            elif role != "s":
                _least(cells, (p, q), CHANGE_ROLE + extra, "R")
    return combined(combined(_insertions(), cells), _insertions())


def span_cells(spans: list[Cells]) -> Cells:
    """Combine the cells of consecutive spans, neighbours first."""
    while len(spans) > 1:
        pairs = [combined(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2 :]
    return spans[0]


_FAULTS = {".": "", "b": "blank", "d": "duplicate", "t": "truncated"}
_CELLS = "cells array<struct<p: int, q: int, cost: long, edits: string>>"


def _parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of each block of turns, which comes as pairs of a role's first letter and a fault's."""
    kind = pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
    for batch in batches:
        parsed = []
        for letters in batch["letters"].to_pylist():
            turns = [turn_cells(i, _FAULTS[f]) for i, f in zip(letters[::2], letters[1::2])]
            parsed.append([{"p": p, "q": q, "cost": c, "edits": e} for (p, q), (c, e) in span_cells(turns).items()])
        columns = {name: batch[name] for name in batch.schema.names}
        yield pa.RecordBatch.from_pydict(columns | {"cells": pa.array(parsed, pa.list_(kind))})


_COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]


def _parse_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the faults of each conversation and choose its edits from the cells of its blocks."""
    for batch in batches:
        rows = []
        for blocks in batch["blocks"].to_pylist():
            letters = "".join(b["letters"] for b in blocks)
            roles, faults = letters[::2], letters[1::2]
            cells = span_cells([{(c["p"], c["q"]): (c["cost"], c["edits"]) for c in b["cells"]} for b in blocks])
            cost, audit = min(cells[0, q] for q in FINAL if (0, q) in cells)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            rows.append([faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit])
        counts = list(zip(*rows)) or [()] * 6
        yield pa.record_batch(
            [batch["conv_id"], *(pa.array(c, pa.int64()) for c in counts[:5]), pa.array(counts[5], pa.string()), batch["starts"]],
            names=["conv_id", *_COUNTS, "audit", "starts"],
        )


_EDIT = "place long, edit string, new_role string, at long"


def _list_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn of the repaired conversations: its edit, its role if that is new, and the row it was."""
    for batch in batches:
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.int64()]

        def made(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            return pa.record_batch(columns, names=["conv_id", *(c.split()[0] for c in _EDIT.split(", "))])

        rows: list[tuple] = []
        for conv_id, audit, starts in zip(*(batch[n].to_pylist() for n in ("conv_id", "audit", "starts"))):
            at = (s["first"] + i for s in starts for i in range(s["n"]))
            place, system = 0, (len(audit) - audit.count("D")) % 2  # only a system turn makes their number odd
            for edit in audit:
                row = None if edit == "I" else next(at)
                if edit != "D":
                    role = None if edit == "K" else ("user", "assistant")[(place - system) % 2]
                    rows.append((conv_id, place, edit, role, row))
                    place += 1
                if len(rows) == 8192:
                    yield made(rows)
                    rows = []
        if rows:
            yield made(rows)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which come in order; only one line is held at a time."""
    kind, open_id, digest = None, None, None
    for batch in batches:
        kind, ids, found = batch.schema.field("conv_id").type, [], []
        for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"]):
            if digest is None or conv_id != open_id:
                if digest is not None:
                    ids.append(open_id)
                    found.append(digest.hexdigest())
                open_id, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_buffer())
        yield pa.record_batch([pa.array(ids, kind), pa.array(found, pa.string())], names=["conv_id", "repaired_sha256"])
    if digest is not None:
        yield pa.record_batch([pa.array([open_id], kind), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])


def _judged_turns(conversations: DataFrame) -> DataFrame:
    """The rows numbered in the order of their conversations (``at``), each with its first fault's letter."""
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("digest", F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256))
    ordered = rows.orderBy("conv_id", "turn", "digest").withColumn("at", F.monotonically_increasing_id())
    ordered = stored(ordered, "turns")
    copies = ordered.groupBy("digest").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (
        F.when(end == "", "b").when(F.col("at") > F.col("first"), "d").when(~end.isin(".", "!", "?"), "t").otherwise(".")
    )
    return ordered.join(copies.drop("n"), "digest", "left").select("conv_id", "turn", "role", "text", "at", fault.alias("fault"))


def parse_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation of judged turns."""
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    letters = F.array_sort(F.collect_list(F.struct("at", F.concat(initial, "fault").alias("letters"))))
    blocks = (
        turns.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block"))
        .agg(F.min("at").alias("first"), F.count("*").alias("n"), letters.alias("turns"))
        .select("conv_id", "first", "n", F.array_join("turns.letters", "").alias("letters"))
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    parsed = blocks.mapInArrow(_parse_blocks, f"conv_id {kind}, first long, n long, letters string, {_CELLS}")
    whole = parsed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("first", "n"))).alias("starts"),
        F.sort_array(F.collect_list(F.struct("first", "letters", "cells"))).alias("blocks"),
    )
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return whole.mapInArrow(
        _parse_conversations, f"conv_id {kind}, {counts}, audit string, starts array<struct<first: long, n: long>>"
    )


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and what was wrong with each conversation.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are ignored.  Rows
    are taken by ``turn``, null first, and equal turns in an order that depends on
    their contents only.  A row's first fault counts: ``blank`` (nothing but ASCII white
    space), ``duplicate`` (role and text seen earlier in the conversation) or
    ``truncated`` (the last character other than white space is not ``.``, ``!`` or ``?``).

    Keeping a turn is free.  A new role costs 3, deletion 4 and an inserted empty turn
    3; a truncated turn that stays adds 3.  Blank and duplicate turns are deleted.  Of
    equally cheap repairs, the one whose edits (K, R, D, I) come first as text is taken.
    Null roles and texts count as empty, and rows without ``conv_id`` are one
    conversation.  A role is known by its first letter: s, u or a; others are changed.

    Turns: ``conv_id, place, edit, turn, role, text``, places counting from 0.
    Conversations: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``, where ``gaps`` counts missing turn numbers, ``illegal`` neighbouring
    roles that may not follow each other, ``audit`` lists the edits, and the digest is of
    the lines ``role:text``.
    """
    turns = stored(_judged_turns(conversations), "judged-turns")
    parsed = stored(parse_conversations(turns), "parsed-conversations")
    kind = turns.schema["conv_id"].dataType.simpleString()
    edits = parsed.select("conv_id", "audit", "starts").mapInArrow(_list_edits, f"conv_id {kind}, {_EDIT}")
    repaired = edits.join(turns.select("at", "turn", "role", "text"), "at", "left").select(
        "conv_id",
        "place",
        "edit",
        "turn",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    lines = repaired.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
    digests = ordered.mapInArrow(_digests, f"conv_id {kind}, repaired_sha256 string").withColumnRenamed("conv_id", "of")
    gaps = turns.groupBy(F.col("conv_id").alias("with")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    report = (
        parsed.join(gaps, F.col("conv_id").eqNullSafe(F.col("with")))
        .join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left")
        .select("conv_id", "gaps", *_COUNTS, "audit", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
    )
    return repaired, report
