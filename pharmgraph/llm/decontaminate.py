"""Benchmark passages in training documents, found by a prefix-filtered set join.

An item's windows are its runs of ten words (a shorter item is one window).
A window occurs in a document only if all its shingles do, so its rarest one
is a sufficient prefix to join on.

1. Count in the corpus the shingles that windows have.  A window with one that
   no document has can't occur and is dropped.
2. Join documents with each remaining window on its rarest shingle.  Documents
   send only shingles that pass a filter of bounded size, each with the words
   around it.
3. The shingle's place in the window and the length of both texts bound where
   the window may start; the words there are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmgraph.llm.staging import key_filter, may_contain, stored
from pharmgraph.llm.words import ALPHANUMERIC, Block, Words, sequences, text_blocks, words

WINDOW_WORDS = 10
SHINGLE_WORDS = 5


def _spelled(block: Block, found: Words, first: int, last: int) -> list[str]:
    """Words first to last of a block, with A-Z as a-z."""
    data = block.data
    spelled = (bytes(data[s:e]) for s, e in zip(found.starts[first:last], found.ends[first:last]))
    return [w.lower().decode("utf-8", "replace") for w in spelled]  # bytes.lower() changes A-Z only


_WINDOW = "item_id string, window array<string>, shingles array<long>"


def _windows(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each item, with the hashes of their shingles in order."""
    schema = pa.schema(
        [("item_id", pa.string()), ("window", pa.list_(pa.string())), ("shingles", pa.list_(pa.int64()))]
    )
    for batch in batches:
        items = batch.column(0).to_pylist()
        for block in text_blocks(batch.column(1)):
            found = words(block, ALPHANUMERIC)
            rows = []
            for i, (begin, end) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist())):
                spelled = _spelled(block, found, begin, end)
                length = min(size, end - begin)
                for at in range(end - begin - length + 1 if length else 0):
                    hashes = found.hashes[begin + at : begin + at + length]
                    rows.append(
                        {
                            "item_id": items[block.first + i],
                            "window": spelled[at : at + length],
                            "shingles": sequences(hashes, min(SHINGLE_WORDS, length)).view(np.int64).tolist(),
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _counts(bits, sizes: list[int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the shingles that pass the filter occur in a batch."""
    bits = bits.value
    for batch in batches:
        passed = [np.zeros(0, dtype=np.uint64)]
        for block in text_blocks(batch.column(0)):
            hashes = words(block, ALPHANUMERIC).hashes
            for size in sizes:  # runs across two documents only make a rare shingle look less rare
                runs = sequences(hashes, size)
                passed.append(runs[may_contain(bits, runs)])
        keys, n = np.unique(np.concatenate(passed), return_counts=True)
        yield pa.record_batch([keys.view(np.int64), n], names=["shingle", "n"])


_PROBES = "n_words long, probes array<struct<shingle: long, at: int, first: int, words: array<string>>>"


def _probes(bits, sizes: list[int], reach: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document its number of words, and the shingles that pass the filter with the words around them."""
    bits = bits.value
    probe = pa.struct(
        [("shingle", pa.int64()), ("at", pa.int32()), ("first", pa.int32()), ("words", pa.list_(pa.string()))]
    )
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            found = words(block, ALPHANUMERIC)
            n_words = np.diff(found.bounds)
            probes: list[list[dict]] = [[] for _ in n_words]
            for size in sizes:
                runs = sequences(found.hashes, size)
                for at in np.flatnonzero(may_contain(bits, runs)).tolist():
                    doc = int(np.searchsorted(found.bounds, at, "right")) - 1
                    begin, end = int(found.bounds[doc]), int(found.bounds[doc + 1])
                    if at + size <= end:
                        first, last = max(begin, at - reach), min(end, at + reach + size)
                        probes[doc].append(
                            {
                                "shingle": int(runs[at].view(np.int64)),
                                "at": at - begin,
                                "first": first - begin,
                                "words": _spelled(block, found, first, last),
                            }
                        )
            yield pa.record_batch(
                [
                    batch.column(0)[block.first : block.first + len(n_words)],
                    pa.array(n_words, pa.int64()),
                    pa.array(probes, pa.list_(probe)),
                ],
                names=["doc_id", "n_words", "probes"],
            )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z read as
    a-z.  A word is hit when it lies in any occurrence of any item's window;
    ``n_items`` counts the items with an occurring window and ``items_sha256`` is
    the digest of their sorted, comma-joined identifiers.  Null and empty
    documents have no words; null and empty items have no windows, and items
    without identifier hit words but aren't counted.  Repeated rows are
    judged one by one.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    questions = items.select(F.col(item_column).cast("string").alias("item_id"), F.col(item_text_column).alias("text"))
    owners = stored(questions.mapInArrow(partial(_windows, window_words), _WINDOW).distinct(), "windows")
    windows = owners.select("window", "shingles").distinct()
    shingles = windows.select("window", F.size("window").alias("length"), F.posexplode("shingles").alias("place", "shingle"))
    sizes = sorted(r[0] for r in shingles.select(F.least("length", F.lit(SHINGLE_WORDS))).distinct().collect())

    bits = spark.sparkContext.broadcast(key_filter(shingles, "shingle"))
    counts = texts.select("text").mapInArrow(partial(_counts, bits, sizes), "shingle long, n long")
    counts = stored(counts.groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts")
    rarest = (
        shingles.join(counts, "shingle", "left")
        .groupBy("window", "length")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("rarest"))
        .where("rarest.n > 0")
        .select("window", "length", "rarest.shingle", "rarest.place")
    )
    rarest = stored(rarest, "prefixes")

    bits = spark.sparkContext.broadcast(key_filter(rarest, "shingle"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_PROBES}"
    found = texts.mapInArrow(partial(_probes, bits, sizes, window_words), schema)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "probes")

    start = F.col("at") - F.col("place")
    hits = stored(
        found.select("row", "n_words", F.inline("probes"))
        .join(rarest, "shingle")
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .where(F.slice("words", start - F.col("first") + 1, F.col("length")) == F.col("window"))
        .select("row", start.alias("start"), (start + F.col("length")).alias("end"), "window"),
        "hits",
    )
    n_hit = (
        hits.groupBy("row", "start")
        .agg(F.max("end").alias("end"))
        .withColumn(
            "covered",
            F.expr("max(end) OVER (PARTITION BY row ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"),
        )
        .groupBy("row")
        .agg(F.sum(F.expr("greatest(0, end - greatest(start, coalesce(covered, 0)))")).alias("n_hit"))
    )
    hit_items = (
        hits.select("row", "window")
        .distinct()
        .join(owners.select("window", "item_id"), "window")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return (
        found.select("row", "doc_id", "n_words")
        .join(n_hit, "row", "left")
        .join(hit_items, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark."""
    return contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
