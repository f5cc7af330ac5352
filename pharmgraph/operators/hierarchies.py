"""ATC classification, organism taxonomy and organism → compound edges.

Wide rows (five ATC levels, five taxonomic ranks) are unpivoted with one
``inline`` over an array of structs, so each operator scans its input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmgraph.functions.columns import first_per_key, valid_id
from pharmgraph.operators.compounds import CHEMBL, NP

RANKS = ("species", "genus", "family", "kingdom", "superkingdom")
# (edge name, child id column, parent id column) of the taxonomy edges.
TAXON_EDGES = (
    ("organism_species", "org_id", "species_tax_id"),
    ("species_genus", "species_tax_id", "genus_tax_id"),
    ("genus_family", "genus_tax_id", "family_tax_id"),
    ("family_kingdom", "family_tax_id", "kingdom_tax_id"),
    ("kingdom_superkingdom", "kingdom_tax_id", "superkingdom_tax_id"),
)


def atc_nodes(atc: DataFrame) -> DataFrame:
    """One node per ATC code: (atc_code, atc_level, atc_name).

    Level 5 is named by ``who_name``, levels 1-4 by their descriptions;
    per code the smallest (level, name) wins, nulls last.
    """
    cands = F.array(
        *[
            F.struct(
                F.col(f"level{i}").alias("atc_code"),
                F.lit(i).alias("atc_level"),
                F.col("who_name" if i == 5 else f"level{i}_description").alias("atc_name"),
            )
            for i in range(1, 6)
        ]
    )
    rows = atc.select(F.inline(cands)).filter(F.col("atc_code").isNotNull())
    return first_per_key(
        rows, ["atc_code"], [F.col("atc_level"), F.col("atc_name").asc_nulls_last()]
    ).select("atc_code", "atc_level", "atc_name")


def atc_edges(atc: DataFrame) -> DataFrame:
    """Distinct (child_atc, parent_atc) between adjacent levels; no bridging over nulls."""
    pairs = F.array(
        *[
            F.struct(F.col(f"level{i}").alias("child_atc"), F.col(f"level{i - 1}").alias("parent_atc"))
            for i in range(5, 1, -1)
        ]
    )
    return (
        atc.select(F.inline(pairs))
        .filter(F.col("child_atc").isNotNull() & F.col("parent_atc").isNotNull())
        .distinct()
    )


def compound_atc_edges(molecules: DataFrame, mapping: DataFrame) -> DataFrame:
    """Distinct (compound_key, atc5_code, 'chembl') from molecules' level-5 codes."""
    codes = molecules.select(
        F.col("molregno").cast("string").alias("_molregno_text"), F.explode("atc_classifications").alias("atc5_code")
    )
    compounds = mapping.filter(F.col("source") == CHEMBL).select(
        F.col("source_sub_id").alias("_molregno_text"), "compound_key"
    )
    return (
        codes.join(compounds, "_molregno_text")
        .select("compound_key", "atc5_code", F.lit(CHEMBL).alias("source"))
        .distinct()
    )


def organism_nodes(species_info: DataFrame) -> DataFrame:
    """One node per valid org_id; the smallest (org_name, org_tax_id) wins, nulls last."""
    rows = species_info.filter(valid_id(F.col("org_id"))).select("org_id", "org_name", "org_tax_id")
    return first_per_key(
        rows, ["org_id"], [F.col("org_name").asc_nulls_last(), F.col("org_tax_id").asc_nulls_last()]
    )


def taxon_nodes(species_info: DataFrame) -> DataFrame:
    """(rank, tax_id, name) per valid id of each rank; name = smallest non-null name."""
    cands = F.array(
        *[
            F.struct(
                F.lit(r).alias("rank"), F.col(f"{r}_tax_id").alias("tax_id"), F.col(f"{r}_name").alias("name")
            )
            for r in RANKS
        ]
    )
    return (
        species_info.select(F.inline(cands))
        .filter(valid_id(F.col("tax_id")))
        .groupBy("rank", "tax_id")
        .agg(F.min("name").alias("name"))
    )


def taxon_edges(species_info: DataFrame) -> DataFrame:
    """Distinct (edge, child_id, parent_id) between adjacent ranks; no bridging."""
    pairs = F.array(
        *[
            F.struct(F.lit(e).alias("edge"), F.col(c).alias("child_id"), F.col(p).alias("parent_id"))
            for e, c, p in TAXON_EDGES
        ]
    )
    return (
        species_info.select(F.inline(pairs))
        .filter(valid_id(F.col("child_id")) & valid_id(F.col("parent_id")))
        .distinct()
    )


def organism_compound_edges(np_compounds: DataFrame, mapping: DataFrame, organisms: DataFrame) -> DataFrame:
    """Distinct (org_id, compound_key) through NP crosswalk rows, for known organisms."""
    reported = np_compounds.select("np_id", F.explode("org_ids").alias("org_id"))
    compounds = mapping.filter(F.col("source") == NP).select(F.col("source_id").alias("np_id"), "compound_key")
    return (
        reported.join(organisms.select("org_id"), "org_id", "left_semi")
        .join(compounds, "np_id")
        .select("org_id", "compound_key")
        .distinct()
    )
