"""From raw documents to training sequences, in five stages.

Each stage gets all documents that the one before it kept, and is stored before the
next begins, so a stopped run repeats no finished work::

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, "/data/inputs")

``/data/inputs`` holds ``documents.parquet`` (``doc_id``, ``text``, ``lang`` and any other
columns) and ``benchmark.parquet`` (``item_id``, ``text``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmgraph.llm.decontaminate import contamination
from pharmgraph.llm.exact_dedup import exact_duplicates
from pharmgraph.llm.language_id import in_known_language, train
from pharmgraph.llm.near_dedup import near_duplicates
from pharmgraph.llm.packing import default_tokenizer, pack
from pharmgraph.llm.staging import stored

#: Rows of a file that can be told apart, as a power of two.
ROW_BITS = 36


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for every row, and the name of its column.

    ``doc_id`` may be null or repeated, so it can't say which row to drop.  The number
    is made of the row's file and its place there, so it is the same in every pass and
    no copy of the texts is needed; documents that come from no file are stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        docs.select(place["row_index"])
    except AnalysisException:
        docs = stored(docs, "documents")
        place = docs.metadataColumn("_metadata")
    row = f"{max(docs.columns, key=len)}_row"  # a longer name can't clash
    file, number = f"{row}_file", f"{row}_file_number"
    files = docs.select(place["file_path"].alias(file)).distinct().coalesce(1)
    files = stored(files.withColumn(number, F.monotonically_increasing_id()), "files")
    placed = docs.select("*", place["file_path"].alias(file), place["row_index"].alias(row))
    placed = placed.join(F.broadcast(files), file)  # no larger than the list of files that the driver has anyway
    return placed.select(*docs.columns, (F.shiftleft(number, ROW_BITS) + F.col(row)).alias(row)), row


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """Documents whose row isn't among the dropped ones, without the rows' numbers."""
    return docs.join(stored(dropped.select(row), "dropped"), row, "left_anti").drop(row)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts in none of the languages that ``lang`` names."""
    return in_known_language(docs, train(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents with the same text: the largest ``doc_id``, null being the smallest."""
    docs, row = _numbered(docs)
    keyed = docs.select(F.struct("doc_id", row).alias("key"), "text")
    copies = exact_duplicates(keyed, id_column="key").where("not kept")
    return _without(docs, row, copies.select(f"doc_id.{row}"))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent or more of its five-word runs: the smallest ``doc_id``."""
    docs, row = _numbered(docs)
    groups = near_duplicates(docs, id_column=row, percent=80).select(F.col("doc_id").alias(row), "component_id")
    groups = stored(groups.join(docs.select(row, "doc_id"), row), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first")
    kept = groups.groupBy("component_id").agg(first).select(f"first.{row}")
    return _without(docs, row, groups.join(kept, row, "left_anti"))


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a passage of the benchmark."""
    docs, row = _numbered(docs)
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = contamination(docs, items, id_column=row).where("contaminated")
    return _without(docs, row, leaks.select(F.col("doc_id").alias(row)))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into full sequences."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("language identification", known_languages),
    ("exact duplicates", exact_copies),
    ("near duplicates", near_copies),
    ("benchmark decontamination", benchmark_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
