"""The incremental extractor gives the batch rows, and a rerun adds nothing."""

from __future__ import annotations

from pharmgraph.operators.drugs import drug_enzyme_actions
from pharmgraph.sources.drug_xml import parse_drugs
from pharmgraph.sources.tables import load_table
from pharmgraph.streaming.enzyme_actions import run_enzyme_action_stream
from tests.conftest import as_multiset


def test_stream_matches_batch_and_is_idempotent(spark, sf001, tmp_path):
    drugs = load_table(spark, sf001, "drug_xml")
    landing, out, chk = (str(tmp_path / p) for p in ("landing", "out", "chk"))
    first, second = drugs.filter("drug_seq % 2 = 0"), drugs.filter("drug_seq % 2 = 1")
    first.write.parquet(f"{landing}/part1")
    q = run_enzyme_action_stream(spark, f"{landing}/*", out, chk)
    q.awaitTermination()
    second.write.parquet(f"{landing}/part2")
    run_enzyme_action_stream(spark, f"{landing}/*", out, chk).awaitTermination()
    run_enzyme_action_stream(spark, f"{landing}/*", out, chk).awaitTermination()
    got = spark.read.parquet(out).collect()
    expected = drug_enzyme_actions(parse_drugs(drugs)).collect()
    assert as_multiset(got) == as_multiset(expected)
