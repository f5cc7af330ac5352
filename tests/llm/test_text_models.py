"""Language identification and quality scoring: held-out accuracy, odd rows, exact code lengths."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pharmgraph.llm import language_id, quality
from pharmgraph.llm.words import text_blocks
from tests.llm.texts import SCHEMA, odd_documents


def _bits(text: bytes, training: list[bytes]) -> float:
    """Code length by walking down the contexts byte by byte."""
    seen = [Counter() for _ in range(language_id.ORDER + 1)]
    for t in training:
        for i in range(len(t)):
            for order in range(min(i, language_id.ORDER) + 1):
                seen[order][t[i - order : i], t[i]] += 1
    total = 0.0
    for i, byte in enumerate(text):
        for order in range(min(i, language_id.ORDER), -1, -1):
            context = text[i - order : i]
            followers = {b: n for (c, b), n in seen[order].items() if c == context}
            size = sum(followers.values()) + len(followers)
            if byte in followers:
                total += math.log2(size / followers[byte])
                break
            if followers:
                total += math.log2(size / len(followers))
        else:
            total += 8
    return total


def test_code_lengths_are_exact(spark):
    texts = {"aa": ["abracadabra", "cab ab"], "bb": ["été là", "abé"]}
    rows = [(lang, t) for lang, own in texts.items() for t in own]
    model = language_id.train(spark.createDataFrame(rows, "lang string, text string"))
    wanted = ["abra", "é", "", "zab", "là été abracadabra"]
    (block,) = text_blocks(pa.array(wanted))
    got = language_id.text_bits(model, block.data, block.bounds)
    want = [[_bits(w.encode(), [t.encode() for t in texts[lang]]) for lang in model.languages] for w in wanted]
    assert np.allclose(got, want, atol=1e-3)


def test_every_language_is_learned_from_its_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_CHARS", 10)
    texts = {"aa": ["the river " * 9] * 500, "bb": ["été là " * 50], "cc": [f"stone {i}" for i in range(300)]}
    rows = [(lang, t) for lang, own in texts.items() for t in own]
    model = language_id.train(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["aa", "bb", "cc"]
    once = language_id.train(spark.createDataFrame(set(rows), "lang string, text string"))
    assert all(np.array_equal(a.bits, b.bits) for a, b in zip(model.levels, once.levels, strict=True))


def test_languages_of_held_out_documents(spark, sf001):
    rows = language_id.document_languages(spark, sf001).where("held_out")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = [r.lang == r.lang_pred for r in rows.join(docs, "doc_id").collect()]
    assert len(right) > 150 and np.mean(right) > 0.97


def test_odd_texts_have_a_language_or_none(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    model = language_id.train(spark.createDataFrame([("en", "the river"), ("en", None), (None, "x")], "lang string, text string"))
    got = language_id.predict_language(docs, model).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    wordless = {r.doc_id for r in docs.where("text is null or not rlike(text, '\\\\p{L}')").collect()}
    assert {r.doc_id for r in got if r.lang_pred == "und"} == wordless
    kept = language_id.in_known_language(docs, model)
    assert kept.columns == docs.columns and not wordless & {r.doc_id for r in kept.collect()}
    untaught = language_id.train(docs.limit(0).select("text", docs["row"].alias("lang")))
    assert {r.lang_pred for r in language_id.predict_language(docs, untaught).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, sf001):
    rows = quality.document_quality(spark, sf001).where("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    right = [r.quality == r.predicted for r in rows.join(labels, "doc_id").collect()]
    assert len(right) > 60 and np.mean(right) > 0.95


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    labelled = docs.selectExpr("text", "int(length(text) > 300) as label")
    got = quality.score_quality(docs, quality.train(labelled)).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    assert quality.train(labelled.where("label = 5")) is None
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {0.5}


@pytest.mark.parametrize("name", ["encode", "shift", "gate", "open", "weigh", "score", "offset"])
def test_gradients_match_small_differences(name):
    rng = np.random.default_rng(1)
    features, starts = rng.normal(size=(9, quality.FEATURES)), np.array([0, 1, 5])
    labels, model = np.array([1, 0, 1]), quality.AttentionModel(features)

    def loss():
        p = model.scores(features, starts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    gradient, values = model.gradients(features, starts, labels)[name], model.at[name]
    for at in [tuple(rng.integers(0, values.shape)) for _ in range(4)]:
        before = values[at]
        values[at] = before + 1e-5
        up = loss()
        values[at] = before - 1e-5
        down = loss()
        values[at] = before
        assert math.isclose((up - down) / 2e-5, gradient[at], rel_tol=1e-3, abs_tol=1e-6)
