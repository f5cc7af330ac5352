"""Every enzyme-action extract row is counted once, at the step that drops it."""

from __future__ import annotations

import pytest

from pharmgraph.operators import interactions as E
from pharmgraph.plans import jobs
from pharmgraph.plans.graph import GraphFrames
from pharmgraph.sources.tables import Inputs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_losses_match_brute_force(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    g = GraphFrames(Inputs(spark, data))
    chembl_ids = {r.source_id for r in g.compound_mapping.filter("source = 'chembl'").collect()}
    accessions = {r.uniprot_id for r in g.uniprot_target_keys.collect()}
    routed = set(E.METABOLISM_ACTIONS) | set(E.EFFECT_ACTIONS)
    expected = dict.fromkeys(E.LOSS_STEPS, 0)
    extract = g.enzyme_action_extract.collect()
    for r in extract:
        if r.chembl_id is None:
            step = "no_chembl_id"
        elif r.action not in routed:
            step = "action_not_routed"
        elif r.chembl_id not in chembl_ids:
            step = "no_compound"
        elif r.uniprot_id not in accessions:
            step = "no_protein_target"
        else:
            step = "kept"
        expected[step] += 1
    rows = jobs.enzyme_action_losses(spark, data).orderBy("step_order").collect()
    assert [r.step for r in rows] == list(E.LOSS_STEPS)
    assert {r.step: r.n_rows for r in rows} == expected
    assert sum(expected.values()) == len(extract)
    # Resolved rows reaching a protein target repeat a kept row once per mapping of its ChEMBL id.
    reaching = g.resolved_enzyme_drugs.join(g.uniprot_target_keys.select("uniprot_id").distinct(), "uniprot_id")
    assert 0 < expected["kept"] <= reaching.count()
