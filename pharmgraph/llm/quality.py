"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label.  Every passage
of the whole text is encoded; gated attention, learned from the documents' labels,
says how much each passage matters, and the weighted sum of the encoded
passages is scored.  One odd passage in a long text can thus decide, without
anyone having labelled passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmgraph.llm.words import SPACED, Block, text_blocks, words

PASSAGE_WORDS = 96
#: At most so many labelled documents are learned from.
TRAINING_DOCUMENTS = 5000
ENCODED, GATES = 16, 8
STEPS, RATE, DECAY = 400, 0.02, 1e-4

#: Kinds of bytes that are counted in a passage: white space, digits, capitals, small letters, non-ASCII, each sign.
_KIND = np.zeros(256, dtype=np.int64)
_KIND[ord("0") : ord("9") + 1] = 1
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("a") : ord("z") + 1] = 3
_KIND[128:] = 4
_SIGNS = [c for c in range(33, 127) if not chr(c).isalnum()]
_KIND[_SIGNS] = np.arange(5, 5 + len(_SIGNS))
KINDS = 5 + len(_SIGNS)
FEATURES = KINDS + 4


def passages(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage of a block's texts, and where each text's passages start.

    A text without words has one passage, without words.
    """
    found = words(block, SPACED)
    n_words = np.diff(found.bounds)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    starts = np.concatenate([[0], np.cumsum(n_passages)])
    text = np.repeat(np.arange(len(n_words)), n_passages)
    nth = np.arange(starts[-1]) - starts[text]
    first_word = found.bounds[text] + nth * PASSAGE_WORDS
    begin = block.bounds[text].copy()
    begin[nth > 0] = found.starts[first_word[nth > 0]]
    sizes = np.diff(np.append(begin, len(block.data)))
    owner = np.repeat(np.arange(len(begin)), sizes)
    kinds = np.bincount(owner * KINDS + _KIND[block.data], minlength=len(begin) * KINDS).reshape(-1, KINDS)

    count = np.minimum(found.bounds[text + 1] - first_word, PASSAGE_WORDS)
    of_word = np.repeat(np.arange(len(begin)), count)
    again = np.zeros(len(of_word), dtype=bool)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (of_word[1:] == of_word[:-1])
    order = np.lexsort((found.hashes, of_word))
    copies = np.zeros(len(of_word), dtype=bool)
    copies[1:] = (found.hashes[order][1:] == found.hashes[order][:-1]) & (of_word[order][1:] == of_word[order][:-1])
    some = np.maximum(count, 1)
    features = np.empty((len(begin), FEATURES), dtype=np.float32)
    features[:, :KINDS] = np.sqrt(kinds / np.maximum(sizes, 1)[:, None])
    features[:, KINDS] = np.log1p(count)
    features[:, KINDS + 1] = np.log1p(sizes / some)
    features[:, KINDS + 2] = np.bincount(of_word[again], minlength=len(begin)) / some
    features[:, KINDS + 3] = np.bincount(of_word[order][copies], minlength=len(begin)) / some
    return features, starts[:-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over encoded passages; parameters are learned by gradient descent (Adam)."""

    def __init__(self, features: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-2
        shapes = {
            "encode": (FEATURES, ENCODED), "shift": (ENCODED,), "gate": (ENCODED, GATES), "open": (ENCODED, GATES),
            "weigh": (GATES,), "score": (ENCODED,), "offset": (1,),
        }
        self.at = {k: rng.normal(0, s[0] ** -0.5, s) * (k not in ("shift", "offset")) for k, s in shapes.items()}

    def _forward(self, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        at, bag = self.at, np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(features))))
        x = (features - self.mean) / self.scale
        code = np.tanh(x @ at["encode"] + at["shift"])
        gate, opened = np.tanh(code @ at["gate"]), _sigmoid(code @ at["open"])
        weight = (gate * opened) @ at["weigh"]
        weight = np.exp(weight - np.maximum.reduceat(weight, starts)[bag])
        weight /= np.add.reduceat(weight, starts)[bag]
        whole = np.add.reduceat(weight[:, None] * code, starts)
        score = _sigmoid(whole @ at["score"] + at["offset"])
        return {"x": x, "bag": bag, "code": code, "gate": gate, "open": opened, "weight": weight, "whole": whole, "score": score}

    def scores(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag of passages."""
        return self._forward(features, starts)["score"]

    def gradients(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        at, f = self.at, self._forward(features, starts)
        error = (f["score"] - labels) / len(labels)
        back = (error[:, None] * at["score"])[f["bag"]]
        gain = (back * f["code"]).sum(axis=1)
        pull = f["weight"] * (gain - np.add.reduceat(f["weight"] * gain, starts)[f["bag"]])
        both = pull[:, None] * at["weigh"]
        gate = both * f["open"] * (1 - f["gate"] ** 2)
        opened = both * f["gate"] * f["open"] * (1 - f["open"])
        code = f["weight"][:, None] * back + gate @ at["gate"].T + opened @ at["open"].T
        code *= 1 - f["code"] ** 2
        return {
            "encode": f["x"].T @ code, "shift": code.sum(axis=0),
            "gate": f["code"].T @ gate, "open": f["code"].T @ opened,
            "weigh": (f["gate"] * f["open"]).T @ pull,
            "score": f["whole"].T @ error, "offset": error.sum(keepdims=True),
        }

    def fit(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> AttentionModel:
        mean = {k: np.zeros_like(v) for k, v in self.at.items()}
        square = {k: np.zeros_like(v) for k, v in self.at.items()}
        for step in range(1, STEPS + 1):
            for k, g in self.gradients(features, starts, labels).items():
                g = g + DECAY * self.at[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                self.at[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            features, starts = passages(block)
            ends = np.append(starts[1:], len(features))
            yield pa.record_batch(
                [
                    batch.column(0)[block.first : block.first + len(starts)],
                    pa.array([features[s:e].tobytes() for s, e in zip(starts, ends)]),
                ],
                names=["label", "passages"],
            )


def train(labelled: DataFrame, label_column: str = "label", text_column: str = "text") -> AttentionModel | None:
    """A model learned from whole texts with labels 0 and 1; None if no row has a label."""
    rows = labelled.select(F.col(label_column).cast("int").alias("label"), F.col(text_column).alias("text"))
    bags = rows.where("label in (0, 1)").mapInArrow(_encode, "label int, passages binary").toPandas()
    if bags.empty:
        return None
    bags = bags.sort_values(["label", "passages"])  # the same model whatever the order of rows
    each = [np.frombuffer(b, dtype=np.float32).reshape(-1, FEATURES) for b in bags["passages"]]
    starts = np.concatenate([[0], np.cumsum([len(b) for b in each])])[:-1]
    features = np.concatenate(each)
    return AttentionModel(features).fit(features, starts, bags["label"].to_numpy())


def _score(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = model.value
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            last = block.first + len(block.bounds) - 1
            scores = model.scores(*passages(block)) if model else np.full(last - block.first, 0.5)
            yield pa.record_batch([batch.column(0)[block.first : last], pa.array(scores)], names=["doc_id", "score"])


def score_quality(
    docs: DataFrame, model: AttentionModel | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, score``, from 0 to 1 for how likely its label is 1.

    A null text counts as empty; empty texts are scored like any other.  Without a
    model every score is 0.5.  Repeated rows are scored one by one; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(partial(_score, shared), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that never sees labels of the fold marked ``held_out``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    sample = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .where(~held_out & F.col("quality").isNotNull())
        .select("doc_id", F.col("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
    )
    model = train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
