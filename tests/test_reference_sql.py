"""Each query with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import os

import duckdb
import pytest

from pharmgraph.plans import jobs
from pharmgraph.plans.oracle import reference_sql
from pharmgraph.sources.tables import INPUT_TABLES
from tests.conftest import as_multiset

SQL = reference_sql()


def _duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols, expected = _duckdb_rows(sf001, SQL[name])
    assert df.columns == cols
    got = df.collect()
    assert as_multiset(got) == as_multiset(expected)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The small table copies full of nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    df = getattr(jobs, name)(spark, odd)
    cols, expected = _duckdb_rows(odd, SQL[name])
    assert df.columns == cols
    assert as_multiset(df.collect()) == as_multiset(expected)


def test_ordered_reports_keep_their_order(spark, sf001):
    records = {}
    for r in spark.read.parquet(f"{sf001}/compound_records.parquet").collect():
        records.setdefault(r.molregno, set()).add(r.record_id)
    several = sorted((-len(found), molregno) for molregno, found in records.items() if len(found) > 1)
    assert [tuple(r)[:2] for r in jobs.multi_record_molecules(spark, sf001).collect()] == [(m, -n) for n, m in several[:20]]
