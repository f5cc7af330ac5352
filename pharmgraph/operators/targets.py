"""Target nodes, protein classes, subset edges and protein-accession resolution.

``targets`` and ``target_types`` are lookup tables whose size does not grow
with the compound data; they are broadcast only after a bounded row check.
Per-target facts that live in a target's nested ``components`` array (for
example "exactly one distinct protein component") are computed inside the
row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmgraph.functions.columns import stable_key

CHEMBL = "chembl"


def target_key(chembl_id: F.Column) -> F.Column:
    """The stable 64-bit node key of a ChEMBL target."""
    return stable_key(F.concat(F.lit(CHEMBL + ":"), chembl_id))


def target_registry(targets: DataFrame, target_types: DataFrame) -> DataFrame:
    """Every target as a node; ``is_protein`` iff its type's parent is 'PROTEIN'.

    Columns: target_key, source, source_target_id, tid, pref_name,
    target_type, organism, tax_id, is_protein (never null).
    """
    return targets.join(target_types.select("target_type", "parent_type"), "target_type", "left").select(
        target_key(F.col("chembl_id")).alias("target_key"),
        F.lit(CHEMBL).alias("source"),
        F.col("chembl_id").alias("source_target_id"),
        F.col("tid").cast("int").alias("tid"),
        "pref_name",
        "target_type",
        "organism",
        F.col("tax_id").cast("int").alias("tax_id"),
        F.coalesce(F.col("parent_type") == "PROTEIN", F.lit(False)).alias("is_protein"),
    )


def target_protein_classes(targets: DataFrame, protein_classification: DataFrame) -> DataFrame:
    """Distinct (target_key, protein_class_id, class_level, pref_name) via components."""
    classes = protein_classification.select(F.col("protein_class_id").alias("class_id"), "class_level", "pref_name")
    pairs = (
        targets.select(target_key(F.col("chembl_id")).alias("target_key"), F.explode("components").alias("c"))
        .select("target_key", F.explode("c.protein_class_ids").alias("class_id"))
    )
    return (
        pairs.join(classes, "class_id")
        .select(
            "target_key",
            F.col("class_id").cast("int").alias("protein_class_id"),
            F.col("class_level").cast("int").alias("class_level"),
            "pref_name",
        )
        .distinct()
    )


def protein_class_edges(protein_classification: DataFrame) -> DataFrame:
    """(protein_class_id, parent_id) of every class with a parent, dangling or not."""
    return protein_classification.filter(F.col("parent_id").isNotNull()).select(
        F.col("protein_class_id").cast("int").alias("protein_class_id"),
        F.col("parent_id").cast("int").alias("parent_id"),
    )


def target_subset_edges(targets: DataFrame, registry: DataFrame) -> DataFrame:
    """Subset edges from 'SUBSET OF' / 'SUPERSET OF' relations, keyed by target_key.

    Both ends must be known targets; self-edges and other relations are dropped.
    """
    rel = targets.select(F.col("tid").alias("_tid"), F.explode("relations").alias("r")).select(
        "_tid", F.col("r.related_tid").alias("_rel"), F.col("r.relationship").alias("_kind")
    ).filter(F.col("_kind").isin("SUBSET OF", "SUPERSET OF"))
    oriented = rel.select(
        F.when(F.col("_kind") == "SUBSET OF", F.col("_tid")).otherwise(F.col("_rel")).alias("_child"),
        F.when(F.col("_kind") == "SUBSET OF", F.col("_rel")).otherwise(F.col("_tid")).alias("_parent"),
    )
    keys = registry.select(F.col("tid").cast("bigint").alias("_k_tid"), "target_key")
    child = keys.select(F.col("_k_tid").alias("_child"), F.col("target_key").alias("child_target_key"))
    parent = keys.select(F.col("_k_tid").alias("_parent"), F.col("target_key").alias("parent_target_key"))
    return (
        oriented.join(child, "_child")
        .join(parent, "_parent")
        .filter(F.col("child_target_key") != F.col("parent_target_key"))
        .select("child_target_key", "parent_target_key")
        .distinct()
    )


def _protein_components(targets: DataFrame) -> DataFrame:
    return targets.select("tid", F.explode("components").alias("c")).filter(
        F.col("c.component_type") == "PROTEIN"
    )


def uniprot_targets(targets: DataFrame) -> DataFrame:
    """Distinct (uniprot_id, tid, organism, tax_id) of 'PROTEIN' components."""
    return (
        _protein_components(targets)
        .select(
            F.col("c.accession").alias("uniprot_id"),
            F.col("tid").cast("int").alias("tid"),
            F.col("c.organism").alias("organism"),
            F.col("c.tax_id").cast("int").alias("tax_id"),
        )
        .distinct()
    )


def single_protein_targets(targets: DataFrame) -> DataFrame:
    """``uniprot_targets`` rows of targets with exactly one distinct protein component.

    A target's components sit in its own row, so the distinct count is an
    array expression rather than a grouped aggregation.
    """
    n_proteins = F.size(
        F.array_distinct(
            F.filter(
                F.transform(
                    F.filter("components", lambda c: c["component_type"] == "PROTEIN"),
                    lambda c: c["component_id"],
                ),
                lambda i: i.isNotNull(),
            )
        )
    )
    return uniprot_targets(targets.filter(n_proteins == 1))


def uniprot_target_keys(single_protein: DataFrame, registry: DataFrame) -> DataFrame:
    """Accession → key of single-protein ChEMBL protein targets, with the target's organism."""
    proteins = registry.filter((F.col("source") == CHEMBL) & F.col("is_protein")).select(
        "tid", "target_key", "source_target_id", "pref_name", "organism", "tax_id"
    )
    return single_protein.select("uniprot_id", "tid").join(proteins, "tid").select(
        "uniprot_id",
        "target_key",
        F.col("source_target_id").alias("chembl_target_id"),
        F.col("pref_name").alias("target_name"),
        "organism",
        "tax_id",
    )


def ambiguous_uniprot_ids(uniprot: DataFrame) -> DataFrame:
    """Accessions with more than one distinct target: (uniprot_id, n_targets)."""
    return (
        uniprot.groupBy("uniprot_id")
        .agg(F.count_distinct("tid").alias("n_targets"))
        .filter(F.col("n_targets") > 1)
    )
