"""Hand-made cases for the picks and edge rules of the graph (all values invented)."""

from __future__ import annotations

from decimal import Decimal

from pharmgraph.operators import compounds as C
from pharmgraph.operators import hierarchies as H
from pharmgraph.operators import interactions as E
from pharmgraph.operators import natural_products as N
from pharmgraph.operators import targets as T
from pharmgraph.sources.tables import INPUT_SCHEMAS

CHEMBL_FP = "source string, molregno long, standard_inchi string, standard_inchi_key string, fingerprint array<tinyint>"
NP_FP = "source string, np_id string, chembl_id string, np_inchi string, np_inchi_key string, fingerprint array<tinyint>"


def _mols(spark, rows):
    """rows: (molregno, chembl_id, pref_name, natural_product, synonyms, props)."""
    full = [
        (m, c, p, None, None, n, None, props, [(None, s) for s in syns] if syns is not None else None, [])
        for m, c, p, n, syns, props in rows
    ]
    return spark.createDataFrame(full, INPUT_SCHEMAS["molecules"])


def test_registry_prefers_chembl_inchi_then_smallest(spark):
    cfp = spark.createDataFrame(
        [("chembl", 1, "InChI=B", "K1", [1]), ("chembl", 2, "InChI=C", "K1", [1]), ("chembl", 3, "x", None, [1])], CHEMBL_FP
    )
    nfp = spark.createDataFrame([("np", "NP1", None, "InChI=A", "K1", [0]), ("np", "NP2", None, "InChI=Z", "K2", [0])], NP_FP)
    reg = sorted(tuple(r) for r in C.compound_registry(cfp, nfp).collect())
    assert reg == [("CMP_K1", "InChI=B", "K1"), ("CMP_K2", "InChI=Z", "K2")]


def test_mappings_drop_null_ids_and_pick_smallest_sub_id(spark):
    cfp = spark.createDataFrame([("chembl", 7, "I", "K", [1]), ("chembl", 3, "I", "K", [1]), ("chembl", 5, "I", "K", [1])], CHEMBL_FP)
    mols = _mols(spark, [(7, "CHEMBL7", None, 0, None, None), (3, "CHEMBL3", None, 0, None, None)])
    ids = C.attach_chembl_id(cfp, mols)
    assert ids.count() == 3
    nfp = spark.createDataFrame(
        [("np", "NP1", "CHEMBL2", "I", "K", [0]), ("np", "NP1", "CHEMBL1", "I", "K", [0])], NP_FP
    )
    reg = C.compound_registry(cfp, nfp)
    chembl = sorted(tuple(r) for r in C.mapping_chembl(reg, ids).collect())
    assert chembl == [("CMP_K", "chembl", "CHEMBL3", "3"), ("CMP_K", "chembl", "CHEMBL7", "7")]
    np_rows = [tuple(r) for r in C.mapping_np(reg, nfp).collect()]
    assert np_rows == [("CMP_K", "np", "NP1", "CHEMBL1")]


def test_properties_come_from_lowest_molregno_and_cover_every_compound(spark):
    props3 = (Decimal("1.50"), None, None, 3, None, None, None, None, None, None, None, None)
    props7 = (Decimal("7.50"), None, None, 7, None, None, None, None, None, None, None, None)
    mols = _mols(spark, [(7, "C7", None, 0, None, props7), (3, "C3", None, 0, None, props3)])
    cfp = spark.createDataFrame([("chembl", 7, "I", "K", [1]), ("chembl", 3, "I", "K", [1])], CHEMBL_FP)
    nfp = spark.createDataFrame([("np", "NP9", None, "J", "L", [0])], NP_FP)
    reg = C.compound_registry(cfp, nfp)
    out = {r.compound_key: (r.mw_freebase, r.hba) for r in C.compound_properties(reg, cfp, mols).collect()}
    assert float(out["CMP_K"][0]) == 1.5 and out["CMP_K"][1] == 3
    assert out["CMP_L"] == (None, None)


def test_names_are_exact_and_non_numeric_sub_ids_match_nothing(spark):
    mols = _mols(spark, [(5, "CHEMBL5", " Aspirin", 1, ["aspirin", "Aspirin", "aspirin", None, " Aspirin"], None)])
    mapping = spark.createDataFrame(
        [("CMP_K", "chembl", "CHEMBL5", "5"), ("CMP_K", "np", "NP1", "CHEMBL5"), ("CMP_Q", "chembl", "CHEMBLX", "CHEMBL5")],
        "compound_key string, source string, source_id string, source_sub_id string",
    )
    names = sorted(tuple(r) for r in C.compound_names(mapping, mols).collect())
    assert names == [
        ("CMP_K", "pref_name", " Aspirin", "chembl"),
        ("CMP_K", "synonym", " Aspirin", "chembl"),
        ("CMP_K", "synonym", "Aspirin", "chembl"),
        ("CMP_K", "synonym", "aspirin", "chembl"),
    ]
    tags = sorted(tuple(r) for r in C.natural_product_tags(mapping, mols).collect())
    assert tags == [("CMP_K", "chembl"), ("CMP_K", "external_np")]


def test_fingerprint_pick_chembl_first_then_np(spark):
    cfp = spark.createDataFrame(
        [("chembl", 9, "I", "K", [1, 1]), ("chembl", 4, "I", "K", [1, 0]), ("chembl", 2, "J", "L", None)], CHEMBL_FP
    )
    nfp = spark.createDataFrame([("np", "NP2", None, "I", "K", [0, 0]), ("np", "NP3", None, "J", "L", [0, 1]), ("np", "NP1", None, "J", "L", [1, 1])], NP_FP)
    reg = C.compound_registry(cfp, nfp)
    out = {r.compound_key: (r.fingerprint, r.fp_source, r.fp_type) for r in C.compound_fingerprint(reg, cfp, nfp).collect()}
    assert out == {"CMP_K": ([1, 0], "chembl", "CIRC2"), "CMP_L": ([1, 1], "np", "CIRC2")}


def test_best_structure_and_key_backfill(spark):
    np_rows = spark.createDataFrame(
        [
            ("NP1", "A", "B", None, "KA"),
            ("NP2", "n.a.", "B", None, None),
            ("NP3", "NA", "", None, None),
            ("NP4", "C", None, None, "n.a."),
            ("NP5", "D", None, None, None),
        ],
        "np_id string, standard_inchi string, inchi string, chembl_id string, standard_inchi_key string",
    )
    best = {r.np_id: r.np_inchi for r in N.best_structure(np_rows).collect()}
    assert best == {"NP1": "A", "NP2": "B", "NP4": "C", "NP5": "D"}
    known = spark.createDataFrame([("C", "KC"), ("A", "OTHER")], "inchi string, inchi_key string")
    keys = {r.np_id: r.np_inchi_key for r in N.backfill_inchi_key(N.best_structure(np_rows), known).collect()}
    assert keys == {"NP1": "KA", "NP2": None, "NP4": "KC", "NP5": None}


def test_np_vector_is_the_lowest_molregno_vector_of_its_inchi(spark):
    cfp = spark.createDataFrame(
        [
            ("chembl", 9, "I", "K", [1, 1]),
            ("chembl", 4, "I", "K2", [1, 0]),
            ("chembl", 7, "J", "L", [0, 1]),
            ("chembl", 3, None, "M", [0, 0]),
        ],
        CHEMBL_FP,
    )
    np_rows = spark.createDataFrame(
        [("NP1", "I", None, "CHEMBL1", "KN", ["o1"]), ("NP2", "NA", "J", "n.a.", None, []), ("NP3", "Z", None, "", None, None)],
        INPUT_SCHEMAS["np_compounds"],
    )
    known = spark.createDataFrame([("J", "L")], "inchi string, inchi_key string")
    np_fp, unresolved = N.np_fingerprints(np_rows, cfp, known)
    got = {r.np_id: (r.chembl_id, r.np_inchi, r.np_inchi_key, r.fingerprint) for r in np_fp.collect()}
    assert got == {"NP1": ("CHEMBL1", "I", "KN", [1, 0]), "NP2": ("n.a.", "J", "L", [0, 1])}
    assert [(r.np_id, r.np_inchi) for r in unresolved.collect()] == [("NP3", "Z")]


def _targets(spark, rows):
    full = [(tid, f"CHEMBLT{tid}", f"t{tid}", ttype, "Homo sapiens", 9606, None, comps, rels) for tid, ttype, comps, rels in rows]
    return spark.createDataFrame(full, INPUT_SCHEMAS["targets"])


def test_target_registry_flags_and_subset_edges(spark):
    types = spark.createDataFrame([("SINGLE PROTEIN", "PROTEIN", None), ("DNA", "NUCLEIC-ACID", None)], INPUT_SCHEMAS["target_types"])
    tg = _targets(
        spark,
        [
            (1, "SINGLE PROTEIN", None, [(2, "SUBSET OF"), (3, "OVERLAPS WITH"), (1, "SUBSET OF"), (99, "SUBSET OF")]),
            (2, "single protein", None, [(1, "SUPERSET OF")]),
            (3, None, None, None),
        ],
    )
    reg = T.target_registry(tg, types)
    flags = {r.tid: r.is_protein for r in reg.collect()}
    assert flags == {1: True, 2: False, 3: False}
    keys = {r.tid: r.target_key for r in reg.collect()}
    edges = [tuple(r) for r in T.target_subset_edges(tg, reg).collect()]
    assert edges == [(keys[1], keys[2])]


def test_single_protein_targets_count_protein_components_only(spark):
    prot = lambda cid, acc: (cid, acc, "PROTEIN", None, "Homo sapiens", 9606, [])
    dna = lambda cid: (cid, "D1", "DNA", None, None, None, [])
    tg = _targets(spark, [(1, "X", [prot(10, "P1"), prot(11, "P2")], None), (2, "X", [prot(12, "P3"), dna(13)], None), (3, "X", [prot(10, "P1")], None)])
    single = sorted((r.uniprot_id, r.tid) for r in T.single_protein_targets(tg).collect())
    assert single == [("P1", 3), ("P3", 2)]
    amb = [tuple(r) for r in T.ambiguous_uniprot_ids(T.uniprot_targets(tg)).collect()]
    assert amb == [("P1", 2)]


def test_mechanism_flags_counts_and_ids(spark):
    dm = spark.createDataFrame(
        [(9, 100, 1, None, 5, None, 0, None, None, None), (10, 100, 999, None, 5, None, 1, 0, None, None), (11, 100, 1, None, None, "X", 1, 1, 1, None)],
        INPUT_SCHEMAS["drug_mechanism"],
    )
    cr = spark.createDataFrame([(100, 1, None, None, None, None)], INPUT_SCHEMAS["compound_records"])
    mapping = spark.createDataFrame([("CMP_K", "chembl", "CHEMBL1", "1")], "compound_key string, source string, source_id string, source_sub_id string")
    reg = spark.createDataFrame([(55, "chembl", "T5", 5, "t", None, None, None, True)], "target_key long, source string, source_target_id string, tid int, pref_name string, target_type string, organism string, tax_id int, is_protein boolean")
    rows = E.mechanism_edges(dm, cr, mapping, reg).collect()
    assert [tuple(r) for r in rows] == [("CMP_K", 55, None, True, False, None, "chembl", 2, ["10", "9"])]


def test_np_activity_evidence_counts_repeated_rows(spark):
    acts = spark.createDataFrame(
        [(1, "NP1", "X", None, None, "T5", None, None, None, None, None)] * 2 + [(2, "NP1", "X", None, None, None, None, None, None, None, None)],
        INPUT_SCHEMAS["np_activities"],
    )
    mapping = spark.createDataFrame([("CMP_K", "np", "NP1", None)], "compound_key string, source string, source_id string, source_sub_id string")
    reg = spark.createDataFrame([(55, "chembl", "T5", 5)], "target_key long, source string, source_target_id string, tid int")
    rows = [tuple(r) for r in E.np_activity_edges(acts, mapping, reg).collect()]
    assert rows == [("CMP_K", 55, None, None, None, None, "np", 2, None)]


def test_metabolism_keeps_unmapped_substrates_and_drops_missing_records(spark):
    met = spark.createDataFrame(
        [(1, None, 100, None, None, "e", "Homo sapiens", 9606, None, None), (2, None, 404, 101, 5, "e", "Homo sapiens", 9606, None, None), (3, None, 101, 100, 5, "e", "h", 1, None, None)],
        INPUT_SCHEMAS["metabolism"],
    )
    cr = spark.createDataFrame([(100, 1, None, None, None, None), (101, 2, None, None, None, None)], INPUT_SCHEMAS["compound_records"])
    mapping = spark.createDataFrame([("CMP_A", "chembl", "CHEMBL1", "1")], "compound_key string, source string, source_id string, source_sub_id string")
    reg = spark.createDataFrame([(55, 5)], "target_key long, tid int")
    rows = {tuple(r) for r in E.metabolism_chembl(met, cr, mapping, reg).collect()}
    assert rows == {("CMP_A", None, None, "e", "Homo sapiens", 9606, "chembl"), (None, "CMP_A", 55, "e", "h", 1, "chembl")}


def test_effect_edges_pick_smallest_names_and_organisms_follow_rules(spark):
    cols = "drugbank_id string, drug_name string, chembl_id string, enzyme_name string, uniprot_id string, gene_name string, action string, organism string, tax_id string, source string, route string, compound_key string"
    resolved = spark.createDataFrame(
        [
            ("DB1", "d", "CHEMBL1", "E", "P1", "GB", "inhibitor", "Humans", None, "drugbank", "effect", "CMP_K"),
            ("DB1", "d", "CHEMBL1", "E", "P1", "GA", "inhibitor", "Humans", None, "drugbank", "effect", "CMP_K"),
            ("DB1", "d", "CHEMBL1", "E", "P1", "GA", "substrate", "Humans", None, "drugbank", "metabolism", "CMP_K"),
        ],
        cols,
    )
    keys = spark.createDataFrame([("P1", 55, "T5", "t", "Homo sapiens", 9606)], "uniprot_id string, target_key long, chembl_target_id string, target_name string, organism string, tax_id int")
    eff = [tuple(r) for r in E.enzyme_effect_edges(resolved, keys).collect()]
    assert eff == [("CMP_K", 55, "inhibitor", "E", "GA", "Humans", 9606, "drugbank")]
    sub = [tuple(r) for r in E.metabolism_substrates(resolved, keys).collect()]
    assert sub == [("CMP_K", None, 55, "E", "Homo sapiens", 9606, "drugbank")]


def test_taxonomy_names_and_no_bridging(spark):
    rows = [
        ("O1", "x", "t1", "S1", "apple", "", "g", "F1", "f", "k", "K1", "d", "D1"),
        ("O1", "x", "t1", "S1", "Banana", "n.a.", "g", "F1", "f", "k", "K1", "d", "D1"),
        ("n.a.", "y", "t2", "NA", None, "G2", "g2", "F1", "f", "k", "K1", "d", "D1"),
    ]
    si = spark.createDataFrame(rows, INPUT_SCHEMAS["species_info"])
    nodes = {(r.rank, r.tax_id): r.name for r in H.taxon_nodes(si).collect()}
    assert nodes[("species", "S1")] == "Banana" and nodes[("species", "NA")] is None
    assert ("genus", "") not in nodes and ("genus", "n.a.") not in nodes
    edges = {(r.edge, r.child_id, r.parent_id) for r in H.taxon_edges(si).collect()}
    assert ("species_genus", "S1", "") not in edges and ("genus_family", "G2", "F1") in edges
    assert not any(e[0] == "genus_family" and e[1] in ("", "n.a.") for e in edges)
    assert [r.org_id for r in H.organism_nodes(si).collect()] == ["O1"]
