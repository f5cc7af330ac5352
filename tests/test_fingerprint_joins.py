"""Joins that bring fingerprints to compounds and natural products."""

from __future__ import annotations

import re

import pytest

from pharmgraph.operators.compounds import compound_fingerprint, fingerprint_agreement
from pharmgraph.operators.natural_products import add_fingerprints
from tests.test_plans import _formatted_plan

VECTOR = "array_repeat(cast(id % 2 as tinyint), 2048) as fingerprint"


@pytest.mark.parametrize(
    "make, n_rows",
    [
        (lambda compound, chembl, np: compound_fingerprint(compound, chembl, np), 9),
        (lambda compound, chembl, np: fingerprint_agreement(compound, chembl, np), 3),
        (lambda compound, chembl, np: add_fingerprints(np.drop("fingerprint"), chembl), 3),
    ],
)
def test_fingerprints_are_not_broadcast(spark, make, n_rows):
    compound = spark.range(9).selectExpr("'CMP_' || id as compound_key", "string(id) as compound_inchi_key")
    chembl = spark.range(6).selectExpr(
        "id as molregno", "string(id) as standard_inchi_key", "'InChI=' || id as standard_inchi", VECTOR
    )
    np = spark.range(3, 9).selectExpr(
        "'NP' || id as np_id", "'' as chembl_id", "'InChI=' || id as np_inchi", "string(id) as np_inchi_key", VECTOR
    )
    found = make(compound, chembl, np)
    assert found.count() == n_rows
    sent = [block for block in _formatted_plan(found).split("\n\n") if re.match(r"\(\d+\) BroadcastExchange", block.strip())]
    assert not [block for block in sent if re.search(r"\b(fingerprint|_c|_n)#", block)]
