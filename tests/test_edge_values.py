"""Edge tables and graph questions against plain Python over the collected input rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pharmgraph.operators import interactions as E
from pharmgraph.operators import interplay as Q
from pharmgraph.plans import jobs
from pharmgraph.plans.graph import GraphFrames
from pharmgraph.sources.tables import Inputs
from tests.conftest import as_multiset


class Tables:
    """Rows of one data folder, and the lookups that the edge rules name."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.graph = GraphFrames(Inputs(spark, folder))
        self._rows = {}
        self.by_molregno, self.by_np, self.by_chembl = defaultdict(list), defaultdict(list), defaultdict(list)
        for m in self.graph.compound_mapping.collect():
            if m.source == "np":
                self.by_np[m.source_id].append(m.compound_key)
            else:
                self.by_chembl[m.source_id].append(m.compound_key)
                self.by_molregno[int(m.source_sub_id)].append(m.compound_key)
        self.targets = self.graph.target.collect()
        self.target_of = {t.tid: t.target_key for t in self.targets}
        self.record = {r.record_id: r.molregno for r in self["compound_records"]}
        self.accessions = defaultdict(list)
        for u in self.graph.uniprot_target_keys.collect():
            self.accessions[u.uniprot_id].append(u)

    def __getitem__(self, name):
        if name not in self._rows:
            self._rows[name] = self.graph.inputs[name].collect()
        return self._rows[name]

    def job(self, name):
        return getattr(jobs, name)(self.spark, self.folder).collect()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    return Tables(spark, f"{data_root}/{request.param}")


def _or(values):
    known = [v == 1 for v in values if v is not None]
    return any(known) if known else None


def _mechanisms(t):
    groups = defaultdict(list)
    for m in t["drug_mechanism"]:
        for compound in t.by_molregno.get(t.record.get(m.record_id), []):
            if m.tid in t.target_of:
                groups[compound, t.target_of[m.tid], m.action_type].append(m)
    return [
        (*key, *(_or(getattr(m, flag) for m in own) for flag in ("direct_interaction", "molecular_mechanism", "disease_efficacy")),
         "chembl", len(own), sorted(str(m.mec_id) for m in own))
        for key, own in groups.items()
    ]


def _activities(t):
    by_id = {x.source_target_id: x.target_key for x in t.targets}
    counts = Counter(
        (compound, by_id[a.target_chembl_id])
        for a in t["np_activities"]
        if a.target_chembl_id in by_id
        for compound in t.by_np.get(a.np_id, [])
    )
    return [(*key, None, None, None, None, "np", n, None) for key, n in counts.items()]


def test_compound_target_edges(tables):
    mechanisms, activities = _mechanisms(tables), _activities(tables)
    assert len(mechanisms) > 20 and len(activities) > 20
    assert as_multiset(tables.job("mechanism_edges")) == as_multiset(mechanisms)
    assert as_multiset(tables.job("np_activity_edges")) == as_multiset(activities)
    assert as_multiset(tables.job("compound_target_pd")) == as_multiset(mechanisms + activities)


def _conversions(t):
    rows = set()
    for m in t["metabolism"]:
        if m.substrate_record_id not in t.record:
            continue
        ends = [t.by_molregno.get(t.record.get(r), [None]) for r in (m.substrate_record_id, m.metabolite_record_id)]
        for substrate in ends[0]:
            for metabolite in ends[1]:
                rows.add((substrate, metabolite, t.target_of.get(m.enzyme_tid), m.enzyme_name, m.organism, m.tax_id, "chembl"))
    return rows


def _exported(t, actions, as_substrate):
    rows = set()
    for r in t.job("resolve_enzyme_drugs"):
        if r.action in actions:
            ends = (r.compound_key, None) if as_substrate else (None, r.compound_key)
            for u in t.accessions.get(r.uniprot_id, []):
                rows.add((*ends, u.target_key, r.enzyme_name, u.organism, u.tax_id, "drugbank"))
    return rows


def test_metabolism_edges(tables):
    parts = {
        "metabolism_chembl": _conversions(tables),
        "metabolism_substrates": _exported(tables, {"substrate", "metabolizer"}, True),
        "metabolism_products": _exported(tables, {"product of", "cleavage"}, False),
    }
    for name, want in parts.items():
        assert want and as_multiset(tables.job(name)) == as_multiset(want)
    assert as_multiset(tables.job("compound_metabolism")) == as_multiset([r for part in parts.values() for r in part])


def test_enzyme_drugs_and_action_histogram(tables):
    extract = tables.job("drug_enzyme_actions")
    routes = {a: "metabolism" for a in E.METABOLISM_ACTIONS} | {a: "effect" for a in E.EFFECT_ACTIONS}
    want = [(*r, routes[r.action], c) for r in extract if r.action in routes for c in tables.by_chembl.get(r.chembl_id, [])]
    assert want and as_multiset(tables.job("resolve_enzyme_drugs")) == as_multiset(want)
    rows = tables.job("action_histogram")
    assert {r[0]: r[1] for r in rows} == Counter(r.action for r in extract)
    assert [r[1] for r in rows] == sorted((r[1] for r in rows), reverse=True)


def test_mechanisms_of_one_molecule(tables):
    names = {t.tid: t.pref_name for t in tables["targets"]}
    own = [m for m in tables["drug_mechanism"] if m.molregno == 241]
    want = [(m.record_id, m.molregno, m.mechanism_of_action, m.action_type, names.get(m.tid)) for m in own]
    rows = tables.job("molecule_mechanisms")
    assert as_multiset(rows) == as_multiset(want)
    assert [r.record_id for r in rows] == sorted(r.record_id for r in rows)


def test_questions_to_the_graph(tables):
    metabolism, edges = tables.job("compound_metabolism"), tables.job("compound_target_pd")
    effects = tables.job("enzyme_effect_edges")
    drugs = {(m.substrate_compound_key, m.metabolism_target_key) for m in metabolism} - {(None, None)}
    drugs = {d for d in drugs if None not in d}
    natural = defaultdict(set)
    for e in tables.job("np_activity_edges"):
        natural[e.target_key].add(e.compound_key)
    want = {(drug, enzyme, len(natural[enzyme])) for drug, enzyme in drugs}
    assert as_multiset(tables.job("drug_enzyme_natural_products")) == as_multiset(want)

    pairs = defaultdict(set)
    for e in effects:
        for drug, enzyme in drugs:
            if enzyme == e.enzyme_target_key and drug != e.compound_key:
                pairs[e.compound_key, e.effect_type, drug].add(enzyme)
    want = {(*key, len(enzymes)) for key, enzymes in pairs.items()}
    assert want and as_multiset(tables.job("drug_drug_interactions")) == as_multiset(want)

    acting = {(e.compound_key, e.target_key) for e in edges} | {(e.compound_key, e.enzyme_target_key) for e in effects}
    constituents = Counter(
        (o.org_id, enzyme) for o in tables.job("organism_compound_edges") for c, enzyme in acting if c == o.compound_key
    )
    names = {o.org_id: o.org_name for o in tables.job("organism_nodes")}
    want = {(o, names[o], drug, e, n) for (o, e), n in constituents.items() for drug, enzyme in drugs if enzyme == e}
    assert as_multiset(tables.job("organism_drug_interactions")) == as_multiset(want)

    parent = {c.protein_class_id: c.parent_id for c in tables["protein_classification"]}
    covered = defaultdict(set)
    for start in parent:
        at = start
        while at in parent and start not in covered[at]:
            covered[at].add(start)
            at = parent[at]
    targets, compounds = defaultdict(set), defaultdict(set)
    for c in tables.job("target_protein_classes"):
        targets[c.protein_class_id].add(c.target_key)
    for e in edges:
        compounds[e.target_key].add(e.compound_key)
    tagged = {n.compound_key for n in tables.job("natural_product_tags")}
    want = []
    for c in parent:
        own = set().union(*(targets[x] for x in covered[c]))
        found = set().union(*(compounds[t] for t in own))
        want.append((c, len(own), len(found), len(found & tagged)))
    assert as_multiset(tables.job("protein_class_compounds")) == as_multiset(want)


def test_classes_on_a_loop_cover_each_other(spark):
    rows = [(1, 2), (2, 3), (3, 1), (4, 3), (5, 99), (6, None)] + [(i, i - 1) for i in range(11, 40)]
    classes = spark.createDataFrame(rows, "protein_class_id long, parent_id long")
    got = {(r.protein_class_id, r.covered_id) for r in Q.covered_classes(classes).collect()}
    loop = {(a, b) for a in (1, 2, 3) for b in (1, 2, 3, 4)} | {(4, 4), (5, 5), (6, 6)}
    assert got == loop | {(a, b) for a in range(11, 40) for b in range(a, 40)}


def test_edge_and_node_lists(spark, sf0001):
    edges = jobs.graph_edge_list(spark, sf0001)
    keys = ["subject_type", "subject_id", "relation", "object_type", "object_id"]
    assert edges.columns == keys and edges.count() == edges.distinct().count() == edges.dropna().count()
    graph = jobs._built_graph(spark, sf0001)
    want = {("metabolised_to", m[0], m[1]) for m in graph["compound_metabolism"].collect() if m[0] and m[1]}
    got = edges.filter(F.col("relation") == "metabolised_to").select("relation", "subject_id", "object_id").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {r.relation for r in edges.select("relation").distinct().collect()} >= {"compound_atc", "genus_family", "target_subset"}
    nodes = Q.node_list(graph)
    assert nodes.filter("node_type = 'compound'").count() == graph["compound"].count()
    assert nodes.count() == nodes.distinct().count()


def _nulls_last(values):
    return tuple((v is None, v.encode() if isinstance(v, str) else v or 0) for v in values)


def test_hierarchies(tables):
    levels = [[getattr(a, f"level{i}") for i in range(1, 6)] for a in tables["atc_classification"]]
    names = [[*(getattr(a, f"level{i}_description") for i in range(1, 5)), a.who_name] for a in tables["atc_classification"]]
    nodes = defaultdict(list)
    for codes, own in zip(levels, names):
        for i, (code, name) in enumerate(zip(codes, own), 1):
            nodes[code].append((i, name))
    nodes.pop(None, None)
    want = [(code, *min(found, key=_nulls_last)) for code, found in nodes.items()]
    assert as_multiset(tables.job("atc_nodes")) == as_multiset(want)
    want = {(c[i], c[i - 1]) for c in levels for i in range(1, 5) if c[i] is not None and c[i - 1] is not None}
    assert as_multiset(tables.job("atc_edges")) == as_multiset(want)

    want = {(c, code, "chembl") for m in tables["molecules"] for code in m.atc_classifications or () for c in tables.by_molregno[m.molregno]}
    assert want and as_multiset(tables.job("compound_atc_edges")) == as_multiset(want)
    organisms = {o.org_id for o in tables["species_info"]} - {None, "", "n.a."}
    want = {(o, c) for p in tables["np_compounds"] for o in p.org_ids or () if o in organisms for c in tables.by_np[p.np_id]}
    assert want and as_multiset(tables.job("organism_compound_edges")) == as_multiset(want)


def test_targets_and_their_classes(tables):
    classes = {c.protein_class_id: c for c in tables["protein_classification"]}
    want = {(c.protein_class_id, c.parent_id) for c in classes.values() if c.parent_id is not None}
    assert as_multiset(tables.job("protein_class_edges")) == as_multiset(want)
    want, proteins = set(), set()
    nodes = {t.tid: t for t in tables.targets}
    for t in tables["targets"]:
        components = [c for c in t.components or () if c is not None]
        found = [classes[i] for c in components for i in c.protein_class_ids or () if i in classes]
        want |= {(nodes[t.tid].target_key, c.protein_class_id, c.class_level, c.pref_name) for c in found}
        own = [c for c in components if c.component_type == "PROTEIN"]
        node = nodes[t.tid]
        if len({c.component_id for c in own} - {None}) == 1 and node.is_protein:
            proteins |= {(c.accession, node.target_key, t.chembl_id, t.pref_name, t.organism, t.tax_id) for c in own}
    assert want and as_multiset(tables.job("target_protein_classes")) == as_multiset(want)
    assert proteins and as_multiset(tables.job("uniprot_target_keys")) == as_multiset(proteins)


def test_record_counts(tables):
    records = defaultdict(set)
    for r in tables["compound_records"]:
        records[r.molregno].add(r.record_id)
    want = sorted((-len(own), m) for m, own in records.items() if len(own) > 1)[:20]
    assert [(-r.n_record, r.molregno) for r in tables.job("multi_record_molecules")] == want
    assert tables.job("staging_row_count")[0].n_rows == len(tables["np_activities"])
