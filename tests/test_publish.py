"""Publication of a graph with planted faults."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pharmgraph.operators.audit import IntegrityError, graph_integrity_audit
from pharmgraph.plans import jobs
from pharmgraph.plans.graph import GRAPH_SPECS
from pharmgraph.plans.publish import publish_graph, published_graph


def test_bad_rows_are_quarantined_with_what_refers_to_them(spark, sf0001, tmp_path):
    out = str(tmp_path)
    built = dict(jobs._built_graph(spark, sf0001))
    assert published_graph(spark, out) is None
    compound = built["compound"]
    key = built["compound_name"].filter("name_type = 'pref_name'").first().compound_key
    built["compound"] = compound.union(compound.filter(F.col("compound_key") == key))  # one compound twice
    counts = {r.table_name: r for r in publish_graph(spark, built, out).collect()}
    assert set(counts) == set(GRAPH_SPECS)
    assert all(r.n_built == r.n_published + r.n_quarantined for r in counts.values())
    assert counts["compound"].n_quarantined == 2
    assert counts["compound_name"].n_quarantined == built["compound_name"].filter(F.col("compound_key") == key).count()
    published = published_graph(spark, out)
    assert graph_integrity_audit(published, GRAPH_SPECS).filter("n_violations > 0").isEmpty()

    before = published.out_dir
    with pytest.raises(IntegrityError, match="compound: 2 rows break key:compound_inchi_key, key:compound_key"):
        publish_graph(spark, built, out, strict=True)
    assert published_graph(spark, out).out_dir == before
    rows = spark.read.parquet(f"{before}/quarantine").filter("table_name = 'compound'").collect()
    assert [r.broken_rules for r in rows] == [["key:compound_inchi_key", "key:compound_key"]] * 2


def test_a_publication_that_stops_at_its_end_changes_nothing(spark, sf0001, tmp_path, monkeypatch):
    graph = dict(jobs._built_graph(spark, sf0001))
    publish_graph(spark, graph, str(tmp_path))
    before = published_graph(spark, str(tmp_path)).out_dir

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr("pharmgraph.plans.publish._newest", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            publish_graph(spark, graph, str(tmp_path))
    assert published_graph(spark, str(tmp_path)).out_dir == before
    assert not [p.name for p in tmp_path.iterdir() if p.name.endswith("-judged")]
