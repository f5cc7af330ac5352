"""One job per published query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder of input Parquet tables (``<name>.parquet``, see
``sources.tables``).  Jobs that must leave files behind (staging tables,
CSV exchange folders, the graph) write below the session's shared folder
(``plans.workspace``) and return what they read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmgraph.operators import audit as V
from pharmgraph.operators import compounds as C
from pharmgraph.operators import drugs as X
from pharmgraph.operators import enrichment
from pharmgraph.operators import frameworks
from pharmgraph.operators import hierarchies as H
from pharmgraph.operators import interactions as E
from pharmgraph.operators import interplay as Q
from pharmgraph.operators import name_matching
from pharmgraph.operators import natural_products as N
from pharmgraph.operators import potencies
from pharmgraph.operators import profiling as P
from pharmgraph.operators import proximity
from pharmgraph.operators import similarity as M
from pharmgraph.operators import structure_search
from pharmgraph.operators import structures as S
from pharmgraph.operators import targets as T
from pharmgraph.plans.graph import GRAPH_SPECS, GraphFrames, StoredGraph, build_graph, ensure_graph, read_graph
from pharmgraph.plans.publish import publish_graph
from pharmgraph.plans.update import update_graph
from pharmgraph.plans.workspace import work_path
from pharmgraph.sources import csv_io
from pharmgraph.sources import tables as I
from pharmgraph.sources.changes import load_changes
from pharmgraph.sources.drug_xml import malformed_drugs, parse_drugs
from pharmgraph.streaming.drug_versions import current_enzyme_actions, record_versions, run_version_stream


def _g(spark: SparkSession, data_dir: str) -> GraphFrames:
    return GraphFrames(I.Inputs(spark, data_dir))


def _write_and_read(spark: SparkSession, data_dir: str, df: DataFrame, *parts: str) -> DataFrame:
    path = work_path(spark, data_dir, *parts)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- inputs -----------------------------------------------------------------

def load_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and declared-column counts of every input table, via conforming scans."""
    return I.load_inputs(spark, data_dir)


# --- structures and fingerprints --------------------------------------------

def structure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atom, bond and reject rows of the ChEMBL molfiles."""
    return S.structure_tables(I.load_table(spark, data_dir, "molecules"))


def circular_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circular atom-neighbourhood features at radius 0, 1 and 2."""
    return S.circular_features(I.load_table(spark, data_dir, "molecules"))


def fold_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table folded into 2048-element presence vectors."""
    return S.fold_fingerprint(S.circular_features(I.load_table(spark, data_dir, "molecules")))


def chembl_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chembl_fp staging table and its rejects; return the stored rows."""
    g = _g(spark, data_dir)
    every = S.fingerprinted_molecules(g.inputs["molecules"], g.radius, g.n_bits)
    g.structures = _write_and_read(spark, data_dir, every, "staging", "chembl_fp")
    _write_and_read(spark, data_dir, g.chembl_fp_rejects, "staging", "chembl_fp_rejects")
    return g.chembl_fp


def best_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each natural product's chosen structure string."""
    return N.best_structure(I.load_table(spark, data_dir, "np_compounds"))


def backfill_inchi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-product keys, missing ones filled from ChEMBL keys of the same InChI."""
    g = _g(spark, data_dir)
    return N.backfill_inchi_key(N.best_structure(g.inputs["np_compounds"]), g.known_keys)


def np_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the np_fp staging table and the unresolved products; return the stored rows."""
    g = _g(spark, data_dir)
    _write_and_read(spark, data_dir, g.np_unresolved, "staging", "np_unresolved")
    return _write_and_read(spark, data_dir, g.np_fp, "staging", "np_fp")


def fingerprint_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """ChEMBL fingerprint rows written to CSV (vector as JSON list) and read back."""
    path = work_path(spark, data_dir, "exports", "chembl_fingerprints_csv")
    csv_io.export_fingerprints(_g(spark, data_dir).chembl_fp, path)
    return csv_io.read_fingerprints(spark, path)


def structures_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Molecule structures exported as a header CSV and read back as the fingerprint input."""
    path = work_path(spark, data_dir, "exports", "structures_csv")
    csv_io.export_structures(I.load_table(spark, data_dir, "molecules"), path)
    return csv_io.read_structures_csv(spark, path)


def structure_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All molecules that contain each structure of the pattern catalogue."""
    patterns = spark.read.parquet(f"{data_dir}/structure_patterns.parquet")
    return structure_search.pattern_matches(patterns, I.load_table(spark, data_dir, "molecules"))


def ring_frameworks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rings of every molecule with the chains between them, and how many molecules share them."""
    return frameworks.ring_frameworks(I.load_table(spark, data_dir, "molecules"))


# --- compounds ----------------------------------------------------------------

def compound_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical compounds across ChEMBL and natural products."""
    return _g(spark, data_dir).compound


def attach_chembl_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """ChEMBL fingerprint rows with their ChEMBL id."""
    return _g(spark, data_dir).chembl_fp_ids


def mapping_chembl(spark: SparkSession, data_dir: str) -> DataFrame:
    """ChEMBL crosswalk rows."""
    return _g(spark, data_dir).mapping_chembl


def mapping_np(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-product crosswalk rows."""
    return _g(spark, data_dir).mapping_np


def compound_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crosswalk, written partitioned by source and read back."""
    path = work_path(spark, data_dir, "tables", "compound_mapping")
    _g(spark, data_dir).compound_mapping.write.mode("overwrite").partitionBy("source").parquet(path)
    return spark.read.parquet(path).select("compound_key", "source", "source_id", "source_sub_id")


def compound_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """One descriptor row per compound."""
    return _g(spark, data_dir).compound_properties


def preferred_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred-name rows of ChEMBL-mapped compounds."""
    return _g(spark, data_dir).preferred_names


def synonym_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synonym rows of ChEMBL-mapped compounds."""
    return _g(spark, data_dir).synonym_names


def compound_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """All compound name rows."""
    return _g(spark, data_dir).compound_name


def natural_product_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-product tags of compounds."""
    return _g(spark, data_dir).compound_natural_product


def compound_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fingerprint per compound."""
    return _g(spark, data_dir).compound_fingerprint


def compound_fingerprint_chembl_np_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compound with vectors from both sources: bit counts, Tanimoto and equality."""
    g = _g(spark, data_dir)
    return C.fingerprint_agreement(g.compound, g.chembl_fp, g.np_fp)


# --- targets ------------------------------------------------------------------

def target_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target nodes with stable keys."""
    return _g(spark, data_dir).target


def target_protein_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target → protein class edges."""
    return _g(spark, data_dir).target_protein_class


def protein_class_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protein class hierarchy edges."""
    return _g(spark, data_dir).protein_class_hierarchy


def target_subset_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target subset edges."""
    return _g(spark, data_dir).target_subset


def uniprot_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protein accessions with their targets."""
    return _g(spark, data_dir).uniprot_targets


def single_protein_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accession rows of single-protein targets."""
    return _g(spark, data_dir).single_protein_targets


def uniprot_target_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accessions resolved to protein target keys."""
    return _g(spark, data_dir).uniprot_target_keys


def ambiguous_uniprot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accessions shared by several targets."""
    return T.ambiguous_uniprot_ids(_g(spark, data_dir).uniprot_targets)


# --- drug export ----------------------------------------------------------------

def _drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_drugs(I.load_table(spark, data_dir, "drug_xml"))


def drug_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary id, name and ChEMBL id of each top-level drug."""
    return X.drug_identifiers(_drugs(spark, data_dir))


def malformed_drug_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug records that are no well-formed XML and so give no rows."""
    return malformed_drugs(I.load_table(spark, data_dir, "drug_xml"))


def drug_chembl_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drugs with several exact ChEMBL ids, or only case variants of the resource name."""
    return X.drug_chembl_id_conflicts(_drugs(spark, data_dir))


def drug_name_matches(spark: SparkSession, data_dir: str, max_distance: int = name_matching.MAX_DISTANCE) -> DataFrame:
    """Molecules with a name like that of a drug without a usable ChEMBL id."""
    drugs = X.drug_identifiers(_drugs(spark, data_dir), "drug_seq")
    return name_matching.drug_name_matches(drugs, I.load_table(spark, data_dir, "molecules"), max_distance)


def drug_enzymes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per enzyme with a polypeptide."""
    return X.drug_enzymes(_drugs(spark, data_dir))


def drug_enzyme_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enzyme-action extract, written as a staging table and read back."""
    return _write_and_read(spark, data_dir, X.drug_enzyme_actions(_drugs(spark, data_dir)), "staging", "enzyme_action_extract")


def enzyme_action_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract written as a ten-column CSV folder and read back by header."""
    path = work_path(spark, data_dir, "exports", "enzyme_action_csv")
    csv_io.export_enzyme_actions(X.drug_enzyme_actions(_drugs(spark, data_dir)), path)
    return csv_io.read_enzyme_actions(spark, path)


def enzyme_action_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV extract loaded into the nine-column staging shape by header name."""
    path = work_path(spark, data_dir, "exports", "enzyme_action_load_csv")
    csv_io.export_enzyme_actions(X.drug_enzyme_actions(_drugs(spark, data_dir)), path)
    return csv_io.load_enzyme_action_staging(spark, path)


def enzyme_action_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enzyme-action rows of the newest version of every drug record, from streams of first and later versions."""
    run = work_path(spark, data_dir, "streams", uuid.uuid4().hex[:12])
    # As a pattern, the path may name a single file as well as a folder.
    versions = record_versions(spark, f"{data_dir}/drug_xml.parque[t]", f"{data_dir}/drug_xml_changes.parque[t]")
    run_version_stream(versions, f"{run}/newest", f"{run}/checkpoint").awaitTermination()
    return current_enzyme_actions(spark, f"{run}/newest")


def action_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enzyme-action rows per action value."""
    return P.action_histogram(X.drug_enzyme_actions(_drugs(spark, data_dir)))


def route_enzyme_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enzyme-action rows routed to metabolism or effect use."""
    return _g(spark, data_dir).routed_enzyme_actions


def resolve_enzyme_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed rows with their canonical compound."""
    return _g(spark, data_dir).resolved_enzyme_drugs


def enzyme_action_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows per step at which they leave the metabolism and effect edges."""
    g = _g(spark, data_dir)
    return E.enzyme_action_losses(g.enzyme_action_extract, g.compound_mapping, g.uniprot_target_keys)


# --- edges -------------------------------------------------------------------------

def mechanism_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound-target edges from drug mechanisms."""
    return _g(spark, data_dir).mechanism_edges


def np_activity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound-target edges from natural-product activities."""
    return _g(spark, data_dir).np_activity_edges


def natural_product_potencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each natural product's typical potency on each target; measurements that can't be used are stored apart."""
    g = _g(spark, data_dir)
    measured = potencies.measurements(g.inputs["np_activities"], g.compound_mapping, g.target, g.compound_properties)
    measured = _write_and_read(spark, data_dir, measured, "staging", "np_measurements")
    unusable = measured.filter("reason is not null")
    _write_and_read(spark, data_dir, unusable.drop("value_nm"), "quarantine", "np_measurements")
    return potencies.typical_potencies(measured)


def compound_target_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pharmacodynamic edges."""
    return _g(spark, data_dir).compound_target_pd


def metabolism_chembl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metabolism edges from ChEMBL."""
    return _g(spark, data_dir).metabolism_chembl


def metabolism_substrates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metabolism edges where the exported drug is the substrate."""
    return _g(spark, data_dir).metabolism_substrates


def metabolism_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metabolism edges where the exported drug is the product."""
    return _g(spark, data_dir).metabolism_products


def compound_metabolism(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full metabolism edge table."""
    return _g(spark, data_dir).compound_metabolism


def enzyme_effect_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug → enzyme effect edges."""
    return _g(spark, data_dir).compound_enzyme_effect


# --- hierarchies ---------------------------------------------------------------------

def atc_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATC nodes."""
    return _g(spark, data_dir).atc


def atc_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATC hierarchy edges."""
    return _g(spark, data_dir).atc_hierarchy


def compound_atc_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound → level-5 ATC edges."""
    return _g(spark, data_dir).compound_atc


def organism_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source organism nodes."""
    return _g(spark, data_dir).organism


def taxon_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxon nodes, written as one table per rank and read back together."""
    g = _g(spark, data_dir)
    parts = []
    for rank in H.RANKS:
        stored = _write_and_read(spark, data_dir, g.rank_table(rank), "tables", rank)
        parts.append(stored.select(F.lit(rank).alias("rank"), F.col(f"{rank}_tax_id").alias("tax_id"), F.col(f"{rank}_name").alias("name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def taxon_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxonomy edges, written as one table per edge kind and read back together."""
    g = _g(spark, data_dir)
    parts = []
    for edge, child, parent in H.TAXON_EDGES:
        stored = _write_and_read(spark, data_dir, g.edge_table(edge), "tables", edge)
        parts.append(stored.select(F.lit(edge).alias("edge"), F.col(child).alias("child_id"), F.col(parent).alias("parent_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def organism_compound_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organism → compound edges."""
    return _g(spark, data_dir).organism_compound


# --- profiling -------------------------------------------------------------------------

def multi_record_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 molecules by distinct compound records."""
    return P.multi_record_molecules(I.load_table(spark, data_dir, "compound_records"))


def molecule_mechanisms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mechanism rows of molecule 241 with target names."""
    return P.molecule_mechanisms(I.load_table(spark, data_dir, "drug_mechanism"), I.load_table(spark, data_dir, "targets"))


def staging_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the natural-product activity table."""
    return P.staging_row_count(I.load_table(spark, data_dir, "np_activities"))


# --- questions to the graph --------------------------------------------------------------

def drug_enzyme_natural_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural products active on each enzyme that metabolises a drug."""
    g = _g(spark, data_dir)
    return Q.drug_enzyme_natural_products(g.compound_metabolism, g.np_activity_edges)


def drug_drug_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug pairs where one affects an enzyme that metabolises the other."""
    g = _g(spark, data_dir)
    return Q.drug_drug_interactions(g.compound_metabolism, g.compound_enzyme_effect)


def organism_drug_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisms whose natural products act on an enzyme that metabolises a drug."""
    g = _g(spark, data_dir)
    return Q.organism_drug_interactions(
        g.compound_metabolism, g.compound_target_pd, g.compound_enzyme_effect, g.organism_compound, g.organism
    )


def protein_class_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets, compounds and natural products of every protein class with the classes below it."""
    g = _g(spark, data_dir)
    return Q.protein_class_compounds(
        g.inputs["protein_classification"], g.target_protein_class, g.compound_target_pd, g.compound_natural_product
    )


def similar_compounds(spark: SparkSession, data_dir: str, min_similarity: float = M.MIN_SIMILARITY) -> DataFrame:
    """All pairs of compounds with similar structures."""
    g = _g(spark, data_dir)
    features = M.compound_features(g.compound, g.readable, g.np_products, g.inputs["molecules"])
    return M.similar_pairs(features, min_similarity)


def natural_product_target_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New targets of natural products, by the known targets of similar compounds."""
    g = _g(spark, data_dir)
    return M.target_predictions(similar_compounds(spark, data_dir), g.compound_target_pd, g.compound_natural_product)


def organism_typical_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets on which an organism's natural products act more often than chance explains."""
    graph = _built_graph(spark, data_dir)
    return enrichment.typical_targets(graph["organism_compound"], graph["compound_target_pd"])


def drug_organism_chains(
    spark: SparkSession, data_dir: str, compound_key: str | None = None, max_length: int = proximity.MAX_LENGTH
) -> DataFrame:
    """All shortest chains from organisms to a drug, by default the one with the most enzymes."""
    graph = _built_graph(spark, data_dir)
    drug = compound_key or proximity.most_metabolised_drug(graph["compound_metabolism"])
    return proximity.organism_chains(proximity.links(Q.edge_list(graph)), drug, max_length)


def drug_neighbourhood(
    spark: SparkSession, data_dir: str, compound_key: str | None = None, restart: float = proximity.RESTART
) -> DataFrame:
    """Compounds, targets and organisms scored by their nearness to a drug, by default the one with the most enzymes."""
    graph = _built_graph(spark, data_dir)
    drug = compound_key or proximity.most_metabolised_drug(graph["compound_metabolism"])
    return proximity.nearness(proximity.links(Q.edge_list(graph)), drug, restart)


def graph_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph as a node list and a typed edge list, both written; returns the edges."""
    graph = _built_graph(spark, data_dir)
    _write_and_read(spark, data_dir, Q.node_list(graph), "exports", "nodes")
    return _write_and_read(spark, data_dir, Q.edge_list(graph), "exports", "edges")


# --- graph build and audits --------------------------------------------------------------

def _built_graph(spark: SparkSession, data_dir: str) -> StoredGraph:
    """The graph of ``data_dir`` as stored by this application, built first if it is not complete."""
    out_dir = work_path(spark, data_dir, "graph")
    ensure_graph(spark, I.Inputs(spark, data_dir), out_dir)
    return read_graph(spark, out_dir)


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every graph table; return each table's stored row count."""
    return build_graph(spark, I.Inputs(spark, data_dir), work_path(spark, data_dir, "graph"))


def graph_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph, then bring it up to date from the delivered changes; return what changed in each table."""
    out_dir = work_path(spark, data_dir, "updated", uuid.uuid4().hex)
    return update_graph(spark, _built_graph(spark, data_dir), I.Inputs(spark, data_dir), load_changes(spark, data_dir), out_dir)


def graph_publish(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Publish the graph without rows that break a constraint; return what went where."""
    return publish_graph(spark, _built_graph(spark, data_dir), work_path(spark, data_dir, "published"), strict)


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys of the built graph."""
    return V.audit_keys(_built_graph(spark, data_dir), GRAPH_SPECS)


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan references of the built graph."""
    return V.audit_references(_built_graph(spark, data_dir), GRAPH_SPECS)


def audit_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed value checks of the built graph."""
    return V.audit_checks(_built_graph(spark, data_dir), GRAPH_SPECS)


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and length violations of the built graph."""
    return V.audit_columns(_built_graph(spark, data_dir), GRAPH_SPECS)


def graph_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All integrity rules over the built graph."""
    return V.graph_integrity_audit(_built_graph(spark, data_dir), GRAPH_SPECS)
