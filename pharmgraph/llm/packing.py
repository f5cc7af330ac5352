"""Documents packed into training sequences of several lengths.

Each task packs the documents that it reads, a buffer at a time:

1. Whole windows of ``MAX_LENGTH`` tokens are cut off long documents.
2. What is left of a document is routed to the tier of the shortest context
   length that holds it.
3. Tiers are packed from the longest down.  A window starts with the longest
   piece left, and its gap is filled from shorter tiers, the best fit first;
   where nothing fits, the gap takes the beginning of a longer piece.
4. Sequences are dealt to step groups of about ``STEP_TOKENS`` tokens, the
   longest first to the group with fewest tokens.

So every sequence is full.  Documents aren't moved between tasks.
"""

from __future__ import annotations

import heapq
import json
import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAX_LENGTH, MIN_LENGTH = 1024, 128
STEP_TOKENS = 64 * MAX_LENGTH
#: Tokens that a task gathers before it packs them.
BUFFER_TOKENS = 1 << 20
#: A document ends with this token.
END_ID = 0
#: How a byte-level BPE tokenizer splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a ``tokenizers`` file, read once in each process.

    tiktoken gives the same ids several times faster, if a longer token's id is
    its merge's rank; other files are refused.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
    ids = [vocabulary[left + right] for left, right in pairs]
    if content["pre_tokenizer"]["type"] != "ByteLevel" or ids != sorted(ids):
        raise ValueError(f"{path} is no byte-level BPE file with ids in the order of merges")
    # Bytes that are no visible characters are written as characters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in byte_of.values())}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def _reference_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """The tokens of a text by the tokenizer file at ``path``."""
    try:
        return load_tokenizer(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # it gives up on a million blanks in a row
        return np.array(_reference_tokenizer(path).encode(text, add_special_tokens=False).ids)


def tier(length: int) -> int:
    """The shortest context length that holds so many tokens."""
    return max(MIN_LENGTH, 1 << (length - 1).bit_length())


Piece = tuple[int, int, int]  # length, document, start


def fill_windows(pieces: list[Piece], last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Pack pieces of at most ``MAX_LENGTH`` tokens into full windows; also returns what is left over.

    With ``last``, nothing is: the rest goes to ever shorter powers of two.
    """
    pieces = sorted(pieces)
    tokens = sum(p[0] for p in pieces)
    windows = []
    while pieces:
        size = tier(pieces[-1][0])
        if tokens < size:
            if not last:
                break
            size = 1 << (tokens.bit_length() - 1)
        window, gap = [], size
        while gap:
            at = bisect_right(pieces, (gap, float("inf"), 0)) - 1
            length, doc, start = pieces.pop(max(at, 0))
            if length > gap:  # nothing fits: the shortest piece is cut
                insort(pieces, (length - gap, doc, start + gap))
                length = gap
            window.append((length, doc, start))
            gap -= length
        tokens -= size
        windows.append(window)
    return windows, pieces


def step_groups(lengths: list[int]) -> list[int]:
    """A group for each sequence, so that groups have about ``STEP_TOKENS`` tokens and differ little."""
    loads = [(0, g) for g in range(max(1, round(sum(lengths) / STEP_TOKENS)))]
    groups = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        load, groups[i] = loads[0]
        heapq.heapreplace(loads, (load + lengths[i], groups[i]))
    return groups


_PIECES = (
    "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
    "sequence_length int, step_group long"
)


def _pack(tokenizer_path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sequence = group = TaskContext.get().partitionId() << 33
    docs: dict[int, tuple[object, np.ndarray]] = {}
    pieces: list[Piece] = []
    kind = pa.int64()

    def flush(whole: list[list[Piece]], last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal sequence, group, docs, pieces
        packed, pieces = fill_windows(pieces, last)
        windows = whole + packed
        sizes = [sum(p[0] for p in w) for w in windows]
        rows = []
        for window, size, own in zip(windows, sizes, step_groups(sizes)):
            offset = 0
            for length, doc, start in window:
                doc_id, ids = docs[doc]
                rows.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids), sequence, offset, size, group + own))
                offset += length
            sequence += 1
        group += max(1, round(sum(sizes) / STEP_TOKENS))
        docs = {doc: docs[doc] for _, doc, _ in pieces}
        types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        names = ["doc_id", *(c.split()[0] for c in _PIECES.split(", "))]
        for i in range(0, len(rows), 4096):
            columns = zip(*rows[i : i + 4096])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    seen = waiting = 0
    whole: list[list[Piece]] = []
    for batch in batches:
        kind = batch.schema.field(0).type
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.append(token_ids(text.as_py() or "", tokenizer_path), END_ID).astype("<u4")
            docs[seen] = doc_id, ids
            rest = len(ids) % MAX_LENGTH
            whole += [[(MAX_LENGTH, seen, s)] for s in range(0, len(ids) - rest, MAX_LENGTH)]
            if rest:
                pieces.append((rest, seen, len(ids) - rest))
            seen, waiting = seen + 1, waiting + len(ids)
            if waiting >= BUFFER_TOKENS:
                yield from flush(whole, last=False)
                whole, waiting = [], 0
    yield from flush(whole, last=True)


def pack(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per piece of a document: which tokens it has and where they go.

    ``start`` and ``length`` count tokens of the document, which has ``doc_tokens``
    with the closing one; ``ids`` are the piece's tokens as little-endian 32-bit
    integers.  ``offset`` is its place in sequence ``sequence_id``, whose
    ``sequence_length`` is a power of two up to ``MAX_LENGTH``; ``step_group`` names
    sequences for one training step.  A null or empty text has the closing token
    only.  Repeated rows and rows without identifier are packed one by one.
    ``tokenizer_path`` must lead to a byte-level BPE file on every executor.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_PIECES}"
    return rows.mapInArrow(partial(_pack, tokenizer_path), schema)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences, with a checksum of each piece's tokens."""
    packed = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
