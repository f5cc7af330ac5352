"""The best documents for each query text by weighted term frequencies, scoring equal documents once.

Only terms that a query has can add to a score, so each document is reduced to a
bag: how often it has each query term, and the length norm ``m``.  Documents
with equal bags are one class.  A class is scored once for all queries, and only
the classes that reach a query's best ranks are expanded into their documents.

1. Queries are taken in blocks with a bounded number of terms; a block's terms
   and weights are what every task needs to know.
2. One pass over all texts gives the bags.  Grouping by the whole bag hashes and
   verifies equality in one step, and copies are combined before the shuffle.
3. Each task scores its classes and keeps the best of each query.  These few are
   ranked together; their documents follow by ascending identifier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmgraph.llm.staging import stored
from pharmgraph.llm.words import ALPHANUMERIC, text_blocks, words

#: Terms of the queries that are searched for in one pass; a single longer query has a pass of its own.
BLOCK_TERMS = 1 << 18
#: Numbers of a task's table of classes by terms.
TABLE_CELLS = 1 << 21


class Queries(NamedTuple):
    """A block of queries: sorted hashes of all their terms, and for each query which of them it has how often."""

    numbers: np.ndarray
    terms: np.ndarray
    places: list[np.ndarray]
    repeats: list[np.ndarray]


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            found = words(block, ALPHANUMERIC)
            bags = [
                np.unique(found.hashes[b:e], return_counts=True) for b, e in zip(found.bounds[:-1], found.bounds[1:])
            ]
            yield pa.record_batch(
                [
                    batch.column(0)[block.first : block.first + len(bags)],
                    pa.array([t.tobytes() for t, _ in bags], pa.binary()),
                    pa.array([n.astype(np.int64).tobytes() for _, n in bags], pa.binary()),
                ],
                names=["query", "terms", "repeats"],
            )


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """Queries with terms in blocks of at most ``BLOCK_TERMS`` terms, read one partition at a time."""

    def block(rows: list) -> Queries:
        each = [np.frombuffer(r["terms"], dtype=np.uint64) for r in rows]
        terms = np.unique(np.concatenate(each))
        return Queries(
            np.array([r["query"] for r in rows]),
            terms,
            [np.searchsorted(terms, t) for t in each],
            [np.frombuffer(r["repeats"], dtype=np.int64) for r in rows],
        )

    rows, size = [], 0
    for row in queries.toLocalIterator():
        n = len(row["terms"]) // 8
        if rows and size + n > BLOCK_TERMS:
            yield block(rows)
            rows, size = [], 0
        if n:
            rows.append(row)
            size += n
    if rows:
        yield block(rows)


_BAG = "n_terms long, bag binary"


def _bags(terms, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document its number of terms, and (place, occurrences) of each query term that it has."""
    terms = terms.value
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            found = words(block, ALPHANUMERIC)
            n_terms = np.diff(found.bounds)
            at = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
            known = np.flatnonzero(terms[at] == found.hashes)
            doc = np.searchsorted(found.bounds, known, "right") - 1
            keys, n = np.unique(doc * len(terms) + at[known], return_counts=True)
            pairs = np.stack([keys % len(terms), n], axis=1).astype("<u4")
            cuts = np.searchsorted(keys, np.arange(len(n_terms) + 1) * len(terms))
            yield pa.record_batch(
                [
                    batch.column(0)[block.first : block.first + len(n_terms)],
                    pa.array(n_terms, pa.int64()),
                    pa.array([pairs[b:e].tobytes() for b, e in zip(cuts[:-1], cuts[1:])], pa.binary()),
                ],
                names=["doc_id", "n_terms", "bag"],
            )


def _document_counts(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a task each query term occurs."""
    counts = np.zeros(size, dtype=np.int64)
    for batch in batches:
        bags = b"".join(batch.column(0).to_pylist())
        counts += np.bincount(np.frombuffer(bags, dtype="<u4")[::2], minlength=size)
    some = np.flatnonzero(counts)
    yield pa.record_batch([some, counts[some]], names=["place", "df"])


class _Best:
    """The best classes of one query so far: highest score first, then the smallest document."""

    def __init__(self, top: int):
        self.top, self.least, self.rows = top, 1, []

    def add(self, found: list[tuple]) -> None:
        self.rows = sorted(self.rows + found)[: self.top]
        if len(self.rows) == self.top:
            self.least = -self.rows[-1][0]


def _score(shared, top: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best classes of a task for each query, with exact 64-bit scores."""
    queries, weights = shared.value
    best = [_Best(top) for _ in queries.numbers]
    factors = [weights[p] * r for p, r in zip(queries.places, queries.repeats)]
    step = max(1, TABLE_CELLS // len(queries.terms))
    for batch in batches:
        for low in range(0, batch.num_rows, step):
            part = batch.slice(low, step)
            m, bags, first = (part.column(c).to_pylist() for c in range(3))
            pairs = np.frombuffer(b"".join(bags), dtype="<u4").reshape(-1, 2).astype(np.int64)
            owner = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
            table = np.zeros((len(queries.terms), len(bags)), dtype=np.int64)
            tf = pairs[:, 1]
            table[pairs[:, 0], owner] = 1_000_000_000 * tf // (1000 * tf + 8 * np.array(m)[owner])
            for own, places, factor in zip(best, queries.places, factors):
                scores = factor @ table[places]
                good = np.flatnonzero(scores >= own.least)
                if len(good):
                    own.add([(-int(scores[i]), first[i] is None, first[i], m[i], bags[i]) for i in good.tolist()])
    rows = [(int(q), -s, first, m, bag) for q, own in zip(queries.numbers, best) for s, _, first, m, bag in own.rows]
    columns = list(zip(*rows)) or [()] * 5
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["query", "score", "first_id", "m", "bag"]
    yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _search(texts: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``query, rank, doc_id, score`` for one block of queries."""
    spark = texts.sparkSession
    terms = spark.sparkContext.broadcast(queries.terms)
    bags = stored(texts.mapInArrow(partial(_bags, terms), f"doc_id long, {_BAG}"), "bags")
    total = bags.where("n_terms > 0").agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = total["docs"], total["terms"] or 1
    counts = bags.select("bag").mapInArrow(partial(_document_counts, len(queries.terms)), "place long, df long")
    df = dict(counts.groupBy("place").agg(F.sum("df")).collect())  # at most one row for each term of the block
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(i, 0) + 1))) for i in range(len(queries.terms))]
    )
    bags = bags.where("length(bag) > 0").withColumn("m", F.expr(f"25 + (75 * n_terms * {n_docs}L) div {n_terms}L"))
    classes = bags.groupBy("m", "bag").agg(F.min("doc_id").alias("first_id"))
    shared = spark.sparkContext.broadcast((queries, weights))
    scored = classes.select("m", "bag", "first_id").mapInArrow(
        partial(_score, shared, top), "query long, score long, first_id long, m long, bag binary"
    )

    order = [F.desc("score"), F.asc_nulls_last("first_id")]
    nth = F.row_number().over(Window.partitionBy("query").orderBy(*order, "m", "bag"))
    chosen = stored(scored.withColumn("nth", nth).where(F.col("nth") <= top), "best-classes")
    wanted = chosen.select("m", "bag").distinct()
    by_id = Window.partitionBy("m", "bag").orderBy(F.asc_nulls_last("doc_id"))
    members = (
        bags.join(wanted, ["m", "bag"], "left_semi")
        .select("m", "bag", "doc_id", F.row_number().over(by_id).alias("member"))
        .where(F.col("member") <= top)
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return (
        chosen.join(members, ["m", "bag"])
        .select("query", "doc_id", "score", rank.alias("rank"))
        .where(F.col("rank") <= top)
    )


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The ``top`` documents for each item: ``item_id, rank, doc_id, score``, fewer if fewer score above 0.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z read
    as a-z, told apart by 64-bit hashes.  With N documents that have terms, L terms in
    all of them, n in the document and df documents with a term, a term weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and adds that times
    ``10^9 tf div (1000 tf + 8m)`` for every time the item has it, where ``m`` is
    ``25 + 75nN div L``.  Equal scores are ranked by ascending ``doc_id``, null last.

    Null and empty texts have no terms: such documents are never found and such
    items have no rows.  Documents that repeat an identifier are ranked one by one;
    repeated items with the same identifier and text are one item.  Other columns
    are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    asked = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")).distinct()
    asked = stored(asked.withColumn("query", F.monotonically_increasing_id()), "queries")
    terms = asked.select("query", "text").mapInArrow(_query_terms, "query long, terms binary, repeats binary")
    found = [_search(texts, block, top) for block in _query_blocks(terms)]
    if not found:
        empty = texts.select(F.lit(0).alias("query"), F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
        found = [empty.where("false")]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.union(more)
    return ranked.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
