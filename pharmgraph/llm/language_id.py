"""Language of texts by prediction by partial matching over bytes.

For each language a context tree holds how often every byte, with A-Z read as
a-z, followed the up to ``ORDER`` bytes before it.  Coding a byte takes the
longest context that the language has seen; where the byte never followed it,
an escape is paid and the next shorter context is asked, down to a uniform code
of 8 bits.  After training the counts are frozen and all code lengths computed,
so scoring a text is a sum of looked-up lengths.  The language that codes the
whole text in the fewest bits is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmgraph.llm.staging import stored
from pharmgraph.llm.words import LOWER, text_blocks

ORDER = 3
#: About as many characters of whole texts are learned for each language.
TRAINING_CHARS = 3_000_000
#: Steps in which texts are drawn while their number doubles; whole steps are taken.
STEPS = 16
UNDETERMINED = "und"
#: Bits that a byte takes when nothing is known of a text.
UNIFORM_BITS = 8.0


class Level(NamedTuple):
    """Code lengths of one context length: grams are a context's bytes and the coded byte, packed into an integer."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


class LanguageModel(NamedTuple):
    """Frozen code lengths, from no context to the longest; columns of ``bits`` are in the order of ``languages``."""

    languages: list[str]
    levels: list[Level]


def _grams(data: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Every byte packed behind the ``order`` bytes before it; bytes before a text's start are left out."""
    data, n = LOWER[data], max(0, len(data) - order)
    grams = np.zeros(n, dtype=np.uint32)
    for k in range(order + 1):
        grams = (grams << np.uint32(8)) | data[k : k + n]
    whole = np.ones(n, dtype=bool)
    for k in range(order):  # a gram that ends k bytes into a text has bytes of the text before
        ends = bounds[1:-1] + k - order
        whole[ends[(ends >= 0) & (ends < n)]] = False
    return grams[whole]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of grams of every order for each language of a batch."""
    for batch in batches:
        langs = batch.column(0).to_numpy(zero_copy_only=False)
        for lang in set(langs):
            own = batch.column(1).filter(pa.array(langs == lang))
            for order in range(ORDER + 1):
                found = [_grams(b.data, b.bounds, order) for b in text_blocks(own)]
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch(
                    [pa.array([lang] * len(grams)), pa.array([order] * len(grams), pa.int32()), grams.astype(np.int64), n],
                    names=["lang", "order", "gram", "n"],
                )


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted keys hold the wanted ones, and whether they do."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted


def _code_lengths(level: int, grams: np.ndarray, levels: list[Level], width: int) -> np.ndarray:
    """Bits that every language needs for grams that levels from ``level`` down describe."""
    if level < 0:
        return np.full((len(grams), width), UNIFORM_BITS, dtype=np.float32)
    at, known = _look_up(levels[level].grams, grams)
    bits = levels[level].bits[at]
    rest = grams[~known]
    if len(rest):
        context, seen = _look_up(levels[level].contexts, rest >> np.uint32(8))
        escapes = np.where(seen[:, None], levels[level].escapes[context], np.float32(0))
        shorter = rest & np.uint32((1 << 8 * level) - 1)
        bits[~known] = escapes + _code_lengths(level - 1, shorter, levels, width)
    return bits


def train(labelled: DataFrame, lang_column: str = "lang", text_column: str = "text") -> LanguageModel:
    """Learn a model from texts with a language; rows without either are left out.

    Each language gives distinct whole texts in the order of a hash until they
    have about ``TRAINING_CHARS`` characters together, so the model's size
    doesn't grow with the table, copies weigh nothing and every language has at
    least one text.  No usable row gives a model without languages.
    """
    texts = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where(
        "lang is not null and text is not null"
    )
    texts = texts.withColumn("place", F.pmod(F.xxhash64("text"), F.lit(1 << 62)))
    step = F.floor(F.log2(F.col("place") + 1) * STEPS)
    distinct = texts.groupBy("lang", "place").agg(F.max(F.length("text")).alias("chars"))
    steps = distinct.groupBy("lang", step.alias("step")).agg(F.sum("chars").alias("chars"))
    before = Window.partitionBy("lang").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)  # at most 62 * STEPS rows
    last = (
        steps.withColumn("before", F.coalesce(F.sum("chars").over(before), F.lit(0)))
        .where(F.col("before") < TRAINING_CHARS)
        .groupBy("lang")
        .agg(F.max("step").alias("last"))
    )
    last = stored(last, "language-steps")  # once its size is known, Spark broadcasts it if it is small
    counts = (
        texts.join(last, "lang")
        .where(step <= F.col("last"))
        .select("lang", "text")
        .distinct()
        .mapInArrow(_count, "lang string, order int, gram long, n long")
        .groupBy("lang", "order", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    levels: list[Level] = []
    for order in range(ORDER + 1 if languages else 0):
        own = counts[counts["order"] == order]
        grams, row = np.unique(own["gram"].to_numpy(np.uint32), return_inverse=True)
        n = np.zeros((len(grams), len(languages)))
        n[row, np.searchsorted(languages, own["lang"])] = own["n"]
        contexts, context = np.unique(grams >> np.uint32(8) if order else grams * 0, return_inverse=True)
        seen, distinct = np.zeros((2, len(contexts), len(languages)))
        np.add.at(seen, context, n)
        np.add.at(distinct, context, n > 0)
        total = np.maximum(seen + distinct, 1)
        escapes = np.where(seen > 0, np.log2(total / np.maximum(distinct, 1)), 0).astype(np.float32)
        shorter = _code_lengths(order - 1, grams & np.uint32((1 << 8 * order) - 1), levels, len(languages))
        bits = np.where(n > 0, np.log2(total[context] / np.maximum(n, 1)), escapes[context] + shorter)
        levels.append(Level(grams, bits.astype(np.float32), contexts, escapes))
    return LanguageModel(languages, levels)


def text_bits(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits that each language needs for each of the texts of a block; rows are texts."""
    data, width, n = LOWER[data], len(model.languages), len(data)
    bits = np.zeros((n + 1, width))
    place = np.arange(n) - np.repeat(bounds[:-1], np.diff(bounds))
    packed = np.zeros(n, dtype=np.uint32)
    for k in range(ORDER, -1, -1):
        packed[k:] |= data[: n - k].astype(np.uint32) << np.uint32(8 * k)
    for order in range(ORDER + 1):
        own = place == order if order < ORDER else place >= ORDER
        grams = packed[own] & np.uint32((1 << 8 * (order + 1)) - 1)
        bits[1:][own] = _code_lengths(order, grams, model.levels, width)
    np.cumsum(bits, axis=0, out=bits)
    return bits[bounds[1:]] - bits[bounds[:-1]]


def _predict(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = model.value
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    for batch in batches:
        letters = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column(1)):
            last = block.first + len(block.bounds) - 1
            judged = letters[block.first : last] & bool(model.languages)
            best, score = np.full(len(judged), -1), np.zeros(len(judged))
            spent = np.zeros(len(judged))
            if judged.any():
                bits = text_bits(model, block.data, block.bounds)
                least = bits.min(axis=1)
                best = np.where(judged, bits.argmin(axis=1), -1)
                score = np.where(judged, 1 / np.exp2(least[:, None] - bits).sum(axis=1), 0)
                spent = np.where(judged, least / np.maximum(np.diff(block.bounds), 1), 0)
            yield pa.record_batch(
                [batch.column(0)[block.first : last], pa.array(names[best], pa.string()), score, spent],
                names=["doc_id", "lang_pred", "score", "bits_per_byte"],
            )


def predict_language(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, bits_per_byte``.

    ``score`` is the predicted language's share of the probability that all
    languages give the text.  A text that is null or has no letter, and any text
    when the model has no language, is ``und`` with score 0.  Of languages that
    code a text equally well the first by name is taken.  Text that no language
    codes better than a uniform code takes 8 bits a byte or more.  Repeated
    rows are judged one by one; other columns are ignored.
    """
    text = F.col(text_column)
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), text.rlike(r"\p{L}").alias("letters"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, bits_per_byte double"
    return rows.mapInArrow(partial(_predict, shared), schema)


def _written(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = model.value
    for batch in batches:
        keep = batch.column(batch.num_columns - 1).fill_null(False).to_numpy(zero_copy_only=False).copy()
        if model.languages:
            for block in text_blocks(batch.column(batch.num_columns - 2)):
                last = block.first + len(block.bounds) - 1
                bits = text_bits(model, block.data, block.bounds).min(axis=1)
                keep[block.first : last] &= bits < UNIFORM_BITS * np.diff(block.bounds)
        yield pa.RecordBatch.from_arrays(batch.columns[:-2], names=batch.schema.names[:-2]).filter(pa.array(keep))


def in_known_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, that have letters and that some language codes better than a uniform code.

    A model without languages only asks for letters.  Rows stay where they are: nothing is shuffled.
    """
    text, spare = F.col(text_column), max(docs.columns, key=len)  # longer names can't clash
    rows = docs.select("*", text.alias(f"{spare}_text"), text.rlike(r"\p{L}").alias(f"{spare}_letters"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(partial(_written, shared), docs.schema)


def _fold(parts: int):
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; the model never sees the fold marked ``held_out``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs.where(_fold(5) != 0))
    return predict_language(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "bits_per_byte")
