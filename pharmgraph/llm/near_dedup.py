"""Near duplicates among documents: MinHash bands, verified links, connected components.

1. Each text becomes its set of word shingles.  Texts with the same set are
   one class, represented by its smallest identifier.
2. A set's signature holds the minimum of many universal hash functions.
   Texts that agree on a whole band of it become candidates.  A band's
   bucket links its members to its smallest one only, so a bucket of any
   size costs one row a member; connected components of these links are the
   clusters outside which no similar pair lies.
3. Inside a cluster, signatures rule out dissimilar pairs and the full
   shingle sets decide on the rest.  Large clusters are split into blocks of
   bounded size and each pair of blocks is one task.  Two members that are
   already connected aren't compared again, and a task returns the links
   that connect its members, not all similar pairs.
4. The connected components of the verified links are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmgraph.llm.components import connected_components
from pharmgraph.llm.staging import key_filter, may_contain, stored
from pharmgraph.llm.words import SPACED, mix, shingle_sets, text_blocks, words

SHINGLE_WORDS = 5
#: Probability with which a pair of just the similarity asked for may share no band.
MISSED = 1.2e-5
#: Bands that a signature has at least, and at most while bands can be made shorter; minima of the longest band.
LEAST_BANDS, MOST_BANDS, BAND_ROWS = 24, 48, 6
#: Signatures rule a pair out when they agree on so many standard deviations less than the similarity asked for.
DEVIATIONS = 5
#: Shingles of a block, each document counting for DOCUMENT_WEIGHT more.
BLOCK_WEIGHT, DOCUMENT_WEIGHT = 1 << 20, 512


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands, and of minima in each, that find a pair of this similarity but for ``MISSED``."""
    for rows in range(BAND_ROWS, 0, -1):
        differs = 1 - (percent / 100) ** rows
        bands = max(LEAST_BANDS, math.ceil(math.log(MISSED) / math.log(differs)) if differs else 1)
        if bands <= MOST_BANDS:
            break
    return bands, rows


@cache
def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of ``n`` universal hash functions."""
    rng = np.random.default_rng(41)
    factor = (rng.integers(0, 2**63, (n, 1), dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
    return factor, rng.integers(0, 2**64, (n, 1), dtype=np.uint64)


def signature(shingles: np.ndarray, n: int) -> np.ndarray:
    """The upper halves of the minima of ``n`` hash functions over a set of shingles."""
    factor, shift = _hash_functions(n)
    least = np.full(n, 2**64 - 1, dtype=np.uint64)
    for i in range(0, len(shingles), 512):
        hashed = factor * shingles[i : i + 512]
        hashed += shift
        np.minimum(least, hashed.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of each signature; keys of different bands differ."""
    rows = signatures.reshape(len(signatures), bands, -1).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), rows.shape[:2])
    for k in range(rows.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return keys.astype(np.int64)


_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _sketches(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document its shingle set's size, 128-bit fingerprint and band keys."""
    bands, rows = band_shape(percent)
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            sets = shingle_sets(words(block, SPACED), SHINGLE_WORDS)
            marks = np.array([[s.sum(), mix(s).sum()] for s in sets], dtype=np.uint64).view(np.int64)
            keys = _band_keys(np.stack([signature(s, bands * rows) for s in sets]), bands)
            bounds = np.arange(0, keys.size + 1, bands, dtype=np.int32)
            yield pa.record_batch(
                [
                    batch.column(0)[block.first : block.first + len(sets)],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(marks[:, 0]),
                    pa.array(marks[:, 1]),
                    pa.ListArray.from_arrays(bounds, keys.ravel()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


def _in_buckets(bits, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document and band whose bucket may have other documents."""
    bits = bits.value
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        keys = batch.column(1).flatten().to_numpy()
        chosen = may_contain(bits, keys)
        owner = np.repeat(np.arange(len(ids)), len(keys) // max(1, len(ids)))[chosen]
        yield pa.record_batch([batch.column(0).take(pa.array(owner)), pa.array(keys[chosen])], names=["doc_id", "band"])


def _texts_of(bits, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop documents that are in no cluster before their texts are moved; the last column has hashed identifiers."""
    bits = bits.value
    for batch in batches:
        yield batch.filter(pa.array(may_contain(bits, batch.column(2).to_numpy()))).select(["doc_id", "text"])


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least ``percent`` of their union in common."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < percent * len(b):
        return False
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def _links(percent: int, group: pa.Table) -> pa.Table:
    """Links that connect the similar documents of one block, or those across two blocks."""
    group = group.sort_by("doc_id").combine_chunks()
    ids, side = group["doc_id"].to_numpy(), group["block"].to_numpy()
    sets = [s for c in group["text"].chunks for b in text_blocks(c) for s in shingle_sets(words(b, SPACED), SHINGLE_WORDS)]
    n, share = math.prod(band_shape(percent)), percent / 100
    signatures = np.stack([signature(s, n) for s in sets])
    across = side.min() != side.max()
    agree = n * share - DEVIATIONS * math.sqrt(n * share * (1 - share))
    root = np.arange(len(ids))
    links = []
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        rest = rest[(root[rest] != root[i]) & ((side[rest] != side[i]) | (not across))]
        shared = (signatures[rest] == signatures[i]).sum(axis=1)
        likely = np.argsort(-shared, kind="stable")[: int((shared >= agree).sum())]
        for j in rest[likely].tolist():
            if root[j] != root[i] and _similar(sets[i], sets[j], percent):
                root[root == root[j]] = root[i]
                links.append((ids[i], ids[j]))
    found = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Words are what ASCII white space separates, with A-Z read as a-z.  A text's
    shingles are its distinct runs of five words; a shorter text has its
    whole sequence as one, a null or empty text has none and no links.  Two
    texts are linked when ``percent`` of the union of their shingles is common to
    both.  ``component_id`` is the smallest identifier that links reach, and
    ``kept`` marks that document.  Rows that repeat an identifier share the
    result; a row without one gets the group's ``component_id`` and is kept only
    if the group has no identifier at all.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = stored(texts.mapInArrow(partial(_sketches, percent), _SKETCH), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    some = sketches.where("n_shingles > 0")
    classes = stored(some.groupBy(*same_set).agg(F.min("doc_id").alias("first_id")), "classes")

    # A bucket's smallest document is the first of its class.  Only buckets with several documents are joined.
    bands = some.where("doc_id is not null").select("doc_id", F.explode("bands").alias("band"))
    centres = bands.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
    centres = stored(centres.where("centre < last").drop("last"), "centres")
    shared = spark.sparkContext.broadcast(key_filter(centres, "band"))
    candidates = (
        some.select("doc_id", "bands")
        .mapInArrow(partial(_in_buckets, shared), "doc_id long, band long")
        .join(centres, "band")
        .where("doc_id > centre")
        .select("doc_id", "centre")
        .distinct()
        .join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    )
    clusters = connected_components(candidates, "doc_id", "centre")

    members = clusters.union(clusters.select("component", "component").distinct()).toDF("first_id", "cluster")
    members = stored(members.join(classes.select("first_id", "n_shingles"), "first_id"), "members")
    blocks = members.groupBy("cluster").agg(
        F.ceil(F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT) / BLOCK_WEIGHT).alias("blocks")
    )
    placed = (
        members.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("first_id"), F.col("blocks")))
        .select(F.col("first_id").alias("doc_id"), "cluster", "block", F.expr("explode(sequence(0, blocks - 1))").alias("other"))
    )
    bits = spark.sparkContext.broadcast(key_filter(members.select(F.xxhash64("first_id").alias("mark")), "mark"))
    clustered = texts.withColumn("mark", F.xxhash64("doc_id")).mapInArrow(partial(_texts_of, bits), texts.schema)

    def linked(group: pa.Table) -> pa.Table:
        return _links(percent, group)

    links = (
        placed.join(clustered, "doc_id")
        .groupBy("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .applyInArrow(linked, "a long, b long")
    )
    groups = connected_components(links, "a", "b")

    named = classes.join(groups, classes["first_id"] == groups["node"], "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component")
    )
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return sketches.join(named, same_set, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents, linked at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
