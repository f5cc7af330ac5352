"""Exact duplicates by merging sorted digest runs in a tree.

Every document has a 64-bit digest, by which runs are sorted, and a SHA-256
that verifies a match, so texts whose short digests collide stay apart.
Documents are dealt over many runs; within a run, copies are reduced to one
entry.  Rounds then merge ``fan_in`` neighbouring runs into one, each time
keeping the surviving identifier and the number of copies, until one run is
left.  A run is spread over partitions by digest, so no task ever holds a whole
one, and is stored, so no round is repeated when an executor is lost.

The way back goes over the first runs, so even a text that a third of all
documents share is joined in as many pieces as there are runs.  Only digests and
identifiers cross the network, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmgraph.llm.staging import lower_ascii, stored

_TEXT = ["digest", "sha"]


def _sorted_runs(entries: DataFrame) -> DataFrame:
    return stored(entries.sortWithinPartitions("run", *_TEXT), "runs")


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "largest",
    runs: int = 256,
    fan_in: int = 16,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after reading A-Z as a-z.  ``keep`` says
    whether the row with the largest or the smallest identifier of equal
    texts stays.  A null text counts as empty.  Rows that repeat an
    identifier and text are counted one by one and share the decision.  A
    row without identifier never stays for others; where a text has only
    such rows, ``keep_id`` is null and they all stay.  Other columns are
    ignored; an empty table gives an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    survivor = F.max if keep == "largest" else F.min
    text = lower_ascii(F.coalesce(F.col(text_column), F.lit("")))
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).select(
        "doc_id",
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"),
        F.xxhash64("text").alias("digest"),
        F.unhex(F.sha2("text", 256)).alias("sha"),
    )
    rows = stored(rows, "digests")
    first = _sorted_runs(rows.groupBy("run", *_TEXT).agg(survivor("doc_id").alias("keep_id"), F.count("*").alias("n")))
    merged, left = first, runs
    while left > 1:
        left = -(-left // fan_in)
        merged = _sorted_runs(
            merged.withColumn("run", F.expr(f"run div {fan_in}"))
            .groupBy("run", *_TEXT)
            .agg(survivor("keep_id").alias("keep_id"), F.sum("n").alias("n"))
        )
    copied = merged.where("n > 1").select(*_TEXT, "keep_id", "n")
    by_run = first.select("run", *_TEXT).join(copied, _TEXT)
    keep_id = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(by_run, ["run", *_TEXT], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; of equal texts the largest doc_id stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
