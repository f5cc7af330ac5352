"""Agreement of ChEMBL and natural-product vectors, checked by brute force."""

from __future__ import annotations

import pytest

from pharmgraph.operators import compounds as C
from pharmgraph.plans import jobs
from pharmgraph.plans.graph import GraphFrames
from pharmgraph.sources.tables import Inputs

CHEMBL_FP = "source string, molregno long, standard_inchi string, standard_inchi_key string, fingerprint array<tinyint>"
NP_FP = "source string, np_id string, chembl_id string, np_inchi string, np_inchi_key string, fingerprint array<tinyint>"


def test_hand_made_pairs(spark):
    cfp = spark.createDataFrame(
        [("chembl", 5, "I", "K", [1, 1, 0, 0]), ("chembl", 2, "I", "K", [1, 0, 0, 0]), ("chembl", 3, "J", "L", [0, 0, 0, 0])],
        CHEMBL_FP,
    )
    nfp = spark.createDataFrame(
        [("np", "NP9", None, "I", "K", [1, 0, 1, 0]), ("np", "NP1", None, "I", "K", [1, 1, 1, 1]), ("np", "NP2", None, "J", "L", [0, 0, 0, 0])],
        NP_FP,
    )
    reg = C.compound_registry(cfp, nfp)
    got = {r.compound_key: tuple(r)[1:] for r in C.fingerprint_agreement(reg, cfp, nfp).collect()}
    assert got == {
        "CMP_K": (2, "NP1", 1, 4, 1, 0.25, False),
        "CMP_L": (3, "NP2", 0, 0, 0, None, True),
    }


def test_matches_brute_force_on_the_tables(spark, sf001):
    g = GraphFrames(Inputs(spark, sf001))
    chembl, natural = {}, {}
    for r in g.chembl_fp.collect():
        if r.fingerprint is not None and r.standard_inchi_key is not None:
            best = chembl.get(r.standard_inchi_key)
            if best is None or r.molregno < best[0]:
                chembl[r.standard_inchi_key] = (r.molregno, r.fingerprint)
    for r in g.np_fp.collect():
        if r.fingerprint is not None and r.np_inchi_key is not None:
            best = natural.get(r.np_inchi_key)
            if best is None or r.np_id < best[0]:
                natural[r.np_inchi_key] = (r.np_id, r.fingerprint)
    keys = {r.compound_inchi_key: r.compound_key for r in g.compound.collect()}
    expected = {}
    for key in chembl.keys() & natural.keys() & keys.keys():
        (molregno, a), (np_id, b) = chembl[key], natural[key]
        shared = sum(x & y for x, y in zip(a, b))
        union = sum(a) + sum(b) - shared
        expected[keys[key]] = (molregno, np_id, sum(a), sum(b), shared, shared / union if union else None, a == b)
    got = {r.compound_key: tuple(r)[1:] for r in jobs.compound_fingerprint_chembl_np_agreement(spark, sf001).collect()}
    assert expected, "the tables hold compounds with vectors from both sources"
    assert got.keys() == expected.keys()
    for key, row in got.items():
        assert row[:5] == expected[key][:5] and row[6] == expected[key][6]
        assert row[5] == pytest.approx(expected[key][5])
