"""Graph build, rebuild, audits with planted faults, and conforming input scans."""

from __future__ import annotations

import shutil

import pandas
import pytest
from pyspark.sql import functions as F

from pharmgraph.operators.audit import IntegrityError, audit_references, graph_integrity_audit
from pharmgraph.plans.graph import (
    GRAPH_SPECS,
    GRAPH_TABLES,
    record_build_state,
    build_graph,
    build_state,
    ensure_graph,
    inputs_state,
    read_graph,
)
from pharmgraph.sources.tables import INPUT_SCHEMAS, Inputs, MissingColumnError, conform, load_inputs
from tests.conftest import as_multiset


@pytest.fixture(scope="module")
def built(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("graph"))
    counts = {r.table_name: r.n_rows for r in build_graph(spark, Inputs(spark, sf0001), out).collect()}
    return out, counts


def _audit(spark, tables):
    return {(r.table_name, r.rule): r.n_violations for r in graph_integrity_audit(tables, GRAPH_SPECS).collect()}


def test_build_writes_every_table(built):
    _, counts = built
    assert set(counts) == set(GRAPH_TABLES) and len(counts) == 28
    assert counts["compound"] == counts["compound_properties"]


def test_rebuild_gives_identical_tables(spark, sf0001, built):
    out, _ = built
    before = {n: as_multiset(df.collect()) for n, df in read_graph(spark, out).items()}
    build_graph(spark, Inputs(spark, sf0001), out)
    after = {n: as_multiset(df.collect()) for n, df in read_graph(spark, out).items()}
    assert before == after


def test_build_records_completion(spark, sf0001, built):
    out, _ = built
    assert build_state(spark, out) == ("complete", sf0001, inputs_state(Inputs(spark, sf0001)))


def _orphans(spark, out):
    rows = audit_references(read_graph(spark, out), GRAPH_SPECS).filter("rule = 'ref:atc5_code->atc'").collect()
    return rows[0].n_violations


def test_ensure_graph_follows_the_input_files(spark, sf0001, tmp_path):
    data, out = tmp_path / "data", tmp_path / "graph"
    shutil.copytree(sf0001, data, copy_function=shutil.copyfile)
    inputs = Inputs(spark, str(data))
    ensure_graph(spark, inputs, str(out))
    built = (out / "compound" / "_SUCCESS").stat().st_mtime_ns
    orphans = _orphans(spark, str(out))
    ensure_graph(spark, inputs, str(out))
    assert (out / "compound" / "_SUCCESS").stat().st_mtime_ns == built  # nothing changed: reused

    atc = pandas.read_parquet(data / "atc_classification.parquet")
    atc.head(len(atc) // 2).to_parquet(data / "atc_classification.parquet")  # replaced in place
    inputs = Inputs(spark, str(data))
    ensure_graph(spark, inputs, str(out))
    assert _orphans(spark, str(out)) > orphans

    # A build that stopped part way, or lost a table, is built again.
    record_build_state(spark, str(out), "building", str(data), inputs_state(inputs))
    ensure_graph(spark, inputs, str(out))
    assert build_state(spark, str(out)) == ("complete", str(data), inputs_state(inputs))
    (out / "atc" / "_SUCCESS").unlink()
    ensure_graph(spark, inputs, str(out))
    assert (out / "atc" / "_SUCCESS").exists()


def test_strict_build_fails_on_a_broken_constraint(spark, data_root, tmp_path):
    inputs = Inputs(spark, f"{data_root}/sf0.01")  # some ATC codes are unknown there
    with pytest.raises(IntegrityError, match="atc5_code"):
        build_graph(spark, inputs, str(tmp_path), strict=True)
    assert build_state(spark, str(tmp_path))[0] == "building"


def test_load_inputs_fails_on_a_value_of_another_type(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/metabolism.parquet")
    rows.withColumn("tax_id", F.when(F.col("met_id") > 3, "abc").otherwise("1")).write.parquet(f"{tmp_path}/metabolism.parquet")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        load_inputs(spark, str(tmp_path), ("metabolism",)).collect()


def test_every_rule_reports_and_keys_are_clean(spark, built):
    out, _ = built
    result = _audit(spark, read_graph(spark, out))
    kinds = {rule.split(":")[0] for _, rule in result}
    assert kinds == {"key", "reference", "check", "column"}
    assert sum(1 for _, r in result if r.startswith("key:")) == 29
    assert sum(1 for _, r in result if r.startswith("reference:")) == 30
    assert sum(1 for _, r in result if r.startswith("check:")) == 4
    bad = {k: v for k, v in result.items() if v and not k[1].startswith("reference:ref:atc5_code")}
    assert bad == {}


def test_planted_faults_raise_their_count_by_one(spark, built):
    out, _ = built
    tables = read_graph(spark, out)
    base = _audit(spark, tables)
    compound = tables["compound"]
    planted = dict(tables)
    planted["compound"] = compound.unionByName(compound.limit(1))
    orphan = tables["compound_name"].limit(1).withColumn("compound_key", F.lit("CMP_NOWHERE")).withColumn("name", F.lit(None).cast("string"))
    planted["compound_name"] = tables["compound_name"].unionByName(orphan.withColumn("name_type", F.lit("nickname")))
    after = _audit(spark, planted)
    diff = {k: after[k] - base[k] for k in base if after[k] != base[k]}
    assert diff == {
        ("compound", "key:key:compound_key"): 1,
        ("compound", "key:key:compound_inchi_key"): 1,
        ("compound_name", "reference:ref:compound_key->compound"): 1,
        ("compound_name", "check:check:name_type"): 1,
        ("compound_name", "column:null:name"): 1,
    }
    with pytest.raises(IntegrityError):
        graph_integrity_audit(planted, GRAPH_SPECS, strict=True)


def test_load_inputs_counts_and_conforms(spark, sf0001):
    rows = {r.table_name: (r.n_rows, r.n_columns) for r in load_inputs(spark, sf0001).collect()}
    assert rows["molecules"][1] == 10 and rows["species_info"][1] == 13 and len(rows) == 12
    raw = spark.read.parquet(f"{sf0001}/targets.parquet").drop("organism")
    with pytest.raises(MissingColumnError):
        conform(raw, INPUT_SCHEMAS["targets"], "targets")


def test_conform_binds_nested_fields_by_name(spark):
    df = spark.createDataFrame([(1, ("x", "key", "mol"))], "molregno int, molecule_structures struct<standard_inchi:string, standard_inchi_key:string, molfile:string>")
    schema = INPUT_SCHEMAS["molecules"]
    sub = type(schema)([schema["molregno"], schema["molecule_structures"]])
    row = conform(df, sub).first()
    assert row.molregno == 1 and row.molecule_structures.molfile == "mol" and row.molecule_structures.standard_inchi == "x"
