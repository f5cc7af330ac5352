"""Questions to the finished graph: which drugs, enzymes, natural products and organisms meet.

Edges are reduced to distinct pairs before they are joined, and counted on the
narrower side first, so an enzyme with very many edges adds no more rows than
the answer has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drug_enzymes_metabolising(metabolism: DataFrame) -> DataFrame:
    """Distinct (drug_compound_key, enzyme_target_key): a drug and an enzyme that metabolises it."""
    return (
        metabolism.select(
            F.col("substrate_compound_key").alias("drug_compound_key"),
            F.col("metabolism_target_key").alias("enzyme_target_key"),
        )
        .dropna()
        .distinct()
    )


def drug_enzyme_natural_products(metabolism: DataFrame, np_edges: DataFrame) -> DataFrame:
    """For each drug and each enzyme that metabolises it: how many natural products act on that enzyme.

    ``np_edges`` are the target edges from natural-product activities.  The drug
    itself counts if it is one of them.
    """
    active = np_edges.groupBy(F.col("target_key").alias("enzyme_target_key")).agg(
        F.count_distinct("compound_key").alias("n")
    )
    return (
        drug_enzymes_metabolising(metabolism)
        .join(active, "enzyme_target_key", "left")
        .select("drug_compound_key", "enzyme_target_key", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_natural_products"))
    )


def drug_drug_interactions(metabolism: DataFrame, effects: DataFrame) -> DataFrame:
    """Directed drug pairs where the first affects an enzyme that metabolises the second.

    Columns: affecting_compound_key, effect_type, affected_compound_key,
    n_enzymes (distinct enzymes that both have).  A drug isn't paired with itself.
    """
    affecting = (
        effects.select(F.col("compound_key").alias("affecting_compound_key"), "effect_type", "enzyme_target_key")
        .dropna()
        .distinct()
    )
    return (
        affecting.join(
            drug_enzymes_metabolising(metabolism).withColumnRenamed("drug_compound_key", "affected_compound_key"),
            "enzyme_target_key",
        )
        .filter("affecting_compound_key != affected_compound_key")
        .groupBy("affecting_compound_key", "effect_type", "affected_compound_key")
        .agg(F.count("*").alias("n_enzymes"))
    )


def organism_drug_interactions(
    metabolism: DataFrame, target_edges: DataFrame, effects: DataFrame, organism_compounds: DataFrame, organisms: DataFrame
) -> DataFrame:
    """Organisms whose compounds act on an enzyme that metabolises a drug.

    Columns: org_id, org_name, drug_compound_key, enzyme_target_key,
    n_constituents (distinct compounds of the organism that act on the enzyme).
    They are counted per organism and enzyme before drugs are joined.
    """
    acting = (
        target_edges.select("compound_key", F.col("target_key").alias("enzyme_target_key"))
        .union(effects.select("compound_key", "enzyme_target_key"))
        .distinct()
    )
    drugs = drug_enzymes_metabolising(metabolism)
    constituents = (
        organism_compounds.select("org_id", "compound_key")
        .distinct()
        .join(acting.join(drugs.select("enzyme_target_key").distinct(), "enzyme_target_key", "left_semi"), "compound_key")
        .groupBy("org_id", "enzyme_target_key")
        .agg(F.count("*").alias("n_constituents"))
    )
    return (
        constituents.join(organisms.select("org_id", "org_name"), "org_id")
        .join(drugs, "enzyme_target_key")
        .select("org_id", "org_name", "drug_compound_key", "enzyme_target_key", "n_constituents")
    )


def covered_classes(protein_classification: DataFrame) -> DataFrame:
    """Distinct (protein_class_id, covered_id): each class with itself and all classes below it.

    Paths double in length with every round; classes on a loop cover each other.
    """
    classes = protein_classification.select(F.col("protein_class_id").cast("int").alias("covered_id"), F.col("parent_id").cast("int"))
    own = classes.select(F.col("covered_id").alias("protein_class_id"), "covered_id")
    parents = classes.join(own.select(F.col("protein_class_id").alias("parent_id")), "parent_id", "left_semi")
    covered = own.union(parents.select("parent_id", "covered_id")).distinct().checkpoint()
    before, count = 0, covered.count()
    while count != before:
        further = covered.toDF("between", "further")
        covered = (
            covered.join(further, F.col("covered_id") == F.col("between"))
            .select("protein_class_id", F.col("further").alias("covered_id"))
            .distinct()
            .checkpoint()
        )
        before, count = count, covered.count()
    return covered


def protein_class_compounds(
    protein_classification: DataFrame, target_classes: DataFrame, target_edges: DataFrame, natural_products: DataFrame
) -> DataFrame:
    """Distinct targets, compounds and natural products of every class and the classes below it.

    Columns: protein_class_id, n_targets, n_compounds, n_natural_products; 0
    where a class has none.
    """
    targets = (
        covered_classes(protein_classification)
        .join(target_classes.select(F.col("protein_class_id").alias("covered_id"), "target_key"), "covered_id")
        .select("protein_class_id", "target_key")
        .distinct()
    )
    tagged = natural_products.select("compound_key").distinct().withColumn("natural", F.lit(1))
    compounds = (
        targets.join(target_edges.select("target_key", "compound_key").distinct(), "target_key")
        .select("protein_class_id", "compound_key")
        .distinct()
        .join(tagged, "compound_key", "left")
        .groupBy("protein_class_id")
        .agg(F.count("*").alias("n_compounds"), F.count("natural").alias("n_natural_products"))
    )
    counts = ["n_targets", "n_compounds", "n_natural_products"]
    return (
        protein_classification.select(F.col("protein_class_id").cast("int").alias("protein_class_id"))
        .join(targets.groupBy("protein_class_id").agg(F.count("*").alias("n_targets")), "protein_class_id", "left")
        .join(compounds, "protein_class_id", "left")
        .fillna(0, counts)
        .select("protein_class_id", *counts)
    )


#: Node tables with their identifier.
NODES = {
    "compound": "compound_key",
    "target": "target_key",
    "atc": "atc_code",
    "organism": "org_id",
    "species": "species_tax_id",
    "genus": "genus_tax_id",
    "family": "family_tax_id",
    "kingdom": "kingdom_tax_id",
    "superkingdom": "superkingdom_tax_id",
}

#: Edges: table, relation, and type and column of both ends.
EDGES = (
    ("compound_target_pd", "compound_target_pd", "compound", "compound_key", "target", "target_key"),
    ("compound_enzyme_effect", "compound_enzyme_effect", "compound", "compound_key", "target", "enzyme_target_key"),
    ("compound_metabolism", "metabolised_by", "compound", "substrate_compound_key", "target", "metabolism_target_key"),
    ("compound_metabolism", "produced_by", "compound", "metabolite_compound_key", "target", "metabolism_target_key"),
    ("compound_metabolism", "metabolised_to", "compound", "substrate_compound_key", "compound", "metabolite_compound_key"),
    ("compound_atc", "compound_atc", "compound", "compound_key", "atc", "atc5_code"),
    ("organism_compound", "organism_compound", "organism", "org_id", "compound", "compound_key"),
    ("target_protein_class", "target_protein_class", "target", "target_key", "protein_class", "protein_class_id"),
    ("target_subset", "target_subset", "target", "child_target_key", "target", "parent_target_key"),
    ("protein_class_hierarchy", "protein_class_hierarchy", "protein_class", "protein_class_id", "protein_class", "parent_id"),
    ("atc_hierarchy", "atc_hierarchy", "atc", "child_atc", "atc", "parent_atc"),
    ("organism_species", "organism_species", "organism", "org_id", "species", "species_tax_id"),
    ("species_genus", "species_genus", "species", "species_tax_id", "genus", "genus_tax_id"),
    ("genus_family", "genus_family", "genus", "genus_tax_id", "family", "family_tax_id"),
    ("family_kingdom", "family_kingdom", "family", "family_tax_id", "kingdom", "kingdom_tax_id"),
    ("kingdom_superkingdom", "kingdom_superkingdom", "kingdom", "kingdom_tax_id", "superkingdom", "superkingdom_tax_id"),
)


def node_list(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every node of the graph as (node_type, node_id), ids as text; protein classes are those that edges name."""
    parts = [tables[t].select(F.lit(t).alias("node_type"), F.col(c).cast("string").alias("node_id")) for t, c in NODES.items()]
    ends = [
        tables[table].select(F.lit(kind), F.col(column).cast("string"))
        for table, _, *ends in EDGES
        for kind, column in (ends[:2], ends[2:])
        if kind == "protein_class"
    ]
    nodes = parts[0]
    for part in [*parts[1:], *ends]:
        nodes = nodes.union(part)
    return nodes.dropna().distinct()


def edge_list(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every distinct edge of the graph with its relation and the type and id (as text) of both ends.

    Edges with a null end are left out; attributes such as action and source don't split an edge.
    """
    edges = None
    for table, relation, subject, subject_column, object_, object_column in EDGES:
        part = tables[table].select(
            F.lit(subject).alias("subject_type"),
            F.col(subject_column).cast("string").alias("subject_id"),
            F.lit(relation).alias("relation"),
            F.lit(object_).alias("object_type"),
            F.col(object_column).cast("string").alias("object_id"),
        )
        edges = part if edges is None else edges.union(part)
    return edges.dropna().distinct()
