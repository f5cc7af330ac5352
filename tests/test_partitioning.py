"""Results do not depend on how the data is partitioned.

The jobs that pick one row among several (first row per key, lowest id,
smallest name) or build ordered lists run over the odd-row tables, which
are full of repeated rows and keys, with two different shuffle partition
counts; the rows must be identical.
"""

from __future__ import annotations

import os

import pytest

from pharmgraph.plans import jobs
from tests.conftest import as_multiset

PICKING_JOBS = (
    "compound_registry",
    "compound_mapping",
    "compound_properties",
    "compound_fingerprint",
    "np_fingerprints",
    "mechanism_edges",
    "np_activity_edges",
    "metabolism_chembl",
    "enzyme_effect_edges",
    "atc_nodes",
    "organism_nodes",
    "taxon_nodes",
    "multi_record_molecules",
)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", PICKING_JOBS)
def test_same_rows_under_other_partition_counts(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("2", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(as_multiset(getattr(jobs, name)(spark, odd_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
