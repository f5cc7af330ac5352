"""The whole pipeline on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from pharmgraph.llm.staging import stored
from tests.llm.texts import prose


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(6)
    clean = [prose(rng, 80) for _ in range(12)]
    passage = prose(rng, 15)
    shouted = "".join(c.upper() if c.isascii() else c for c in clean[0])
    near = clean[2].split(" ")
    near[40] = "changed"
    texts = [*clean, shouted, " ".join(near), f"{prose(rng, 30)} {passage} {prose(rng, 30)}", "123 456", None, ""]
    rows = [(i, t, "en" if i % 3 else None, "s") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert after.columns == docs.columns
        docs = after
        left.append({r.doc_id for r in docs.collect()})
    every = set(range(15))
    assert left == [every, every - {0}, every - {0, 13}, every - {0, 13, 14}]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == left[-1]


def test_copies_from_four_fifths_on_are_near(spark):
    words = prose(random.Random(8), 104).split(" ")  # 100 runs of five words
    changed = [*words]
    changed[20] = changed[60] = "changed"  # 90 runs are left of 110: 0.82
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.near_copies(spark, docs, "").collect()] == [1]


def test_rows_with_repeated_or_no_identifier_are_dropped_one_by_one(spark, tmp_path):
    rng = random.Random(9)
    a, b, c, d, e, f = (prose(rng, 80) for _ in range(6))
    passage = prose(rng, 15)
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    exact = [(1, a), (1, b), (2, a), (3, c), (3, c), (None, d), (None, d), (None, e), (4, e)]
    near = [(5, f), (5, f"{f} more"), (None, f"{f} other"), (None, f"{b} more")]
    leaked = [(6, prose(rng, 30)), (6, f"{passage} {prose(rng, 30)}"), (None, passage), (None, prose(rng, 30))]
    docs = spark.createDataFrame([*exact, *near, *leaked], "doc_id long, text string")
    left = []
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        left.append([(r.doc_id, r.text) for r in docs.collect()])
    unique = {(1, b), (2, a), (3, c), (None, d), (4, e)}
    assert len(left[0]) == 13 and set(left[0]) == unique | {*near, *leaked}
    assert len(left[1]) == 10 and set(left[1]) - {(5, f), (5, f"{f} more")} == unique | {*leaked}
    assert len(left[2]) == 8 and set(left[2]) == set(left[1]) - {leaked[1], leaked[2]}
