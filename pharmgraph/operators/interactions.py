"""Compound-target interaction edges: mechanisms, NP activities, metabolism, enzyme effects.

Joins follow identifiers across sources (record → molregno → compound,
tid or ChEMBL id → target, accession → target).  Inner joins drop what does
not resolve and duplicate lookup rows multiply evidence, exactly as the
edge definitions state; no extra de-duplication is added.

Scale notes: no join is forced into a broadcast; Spark broadcasts a lookup side
by its measured size and splits skewed partitions beyond it.  Activity rows (the largest input, with one very hot
target) are pre-aggregated per (np_id, target ChEMBL id) before any join,
so the hot target costs one partial count per task instead of a skewed
shuffle.  Optional (nullable) join keys bypass their join instead of
landing in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmgraph.functions.columns import first_per_key
from pharmgraph.operators.compounds import CHEMBL, NP

METABOLISM_ACTIONS = ("substrate", "metabolizer", "product of", "cleavage")
SUBSTRATE_ACTIONS = ("substrate", "metabolizer")
PRODUCT_ACTIONS = ("product of", "cleavage")
EFFECT_ACTIONS = ("inhibitor", "inducer", "activator", "downregulator", "inactivator")

EDGE_COLUMNS = (
    "compound_key",
    "target_key",
    "action_type",
    "direct_interaction",
    "molecular_mechanism",
    "disease_efficacy",
    "source",
    "evidence_count",
    "source_ids",
)
METABOLISM_COLUMNS = (
    "substrate_compound_key",
    "metabolite_compound_key",
    "metabolism_target_key",
    "enzyme_name",
    "organism",
    "tax_id",
    "source",
)


def _chembl_compounds_by_molregno(mapping: DataFrame) -> DataFrame:
    """(molregno text, compound_key) of ChEMBL crosswalk rows."""
    return mapping.filter(F.col("source") == CHEMBL).select(
        F.col("source_sub_id").alias("_molregno_text"), "compound_key"
    )


def left_join_optional(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, right_cols: list[str]
) -> DataFrame:
    """Left join on a nullable key without sending all null keys to one partition.

    The join runs on (key, salt): the salt is 0 for every right row and for
    left rows with a key, and a bucket from a hash of the row for left rows
    whose key is null.  Null keys never match, so results are unchanged,
    but those rows are hash-partitioned over many tasks instead of one.
    """
    buckets = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.when(F.col(left_key).isNull(), F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.lit(buckets))).otherwise(F.lit(0))
    # The right salt is written as an expression of the key (0 for every row
    # that can match) so the optimizer cannot fold it into a constant and
    # drop it from the shuffle keys.
    rk = F.col(right_key)
    r = right.select(rk.alias("_rk"), F.when(rk.isNull(), 1).otherwise(0).cast("bigint").alias("_rsalt"), *right_cols)
    salted = left.withColumn("_lsalt", salt.cast("bigint"))
    cond = (F.col(left_key) == F.col("_rk")) & (F.col("_lsalt") == F.col("_rsalt"))
    return salted.join(r, cond, "left").drop("_rk", "_rsalt", "_lsalt")


def mechanism_edges(
    drug_mechanism: DataFrame, compound_records: DataFrame, mapping: DataFrame, registry: DataFrame
) -> DataFrame:
    """Edges per (compound, target, action_type) from drug mechanisms.

    The compound comes through the mechanism's record, not its own molregno.
    Flags are OR-ed (null only when every value is null); evidence_count is
    the number of joined rows; source_ids are the mec_ids as text, sorted,
    duplicates kept.
    """
    dm = drug_mechanism.filter(F.col("tid").isNotNull()).select(
        "mec_id", "record_id", "tid", "action_type", "direct_interaction", "molecular_mechanism", "disease_efficacy"
    )
    records = compound_records.select("record_id", F.col("molregno").cast("string").alias("_molregno_text"))
    joined = (
        dm.join(records, "record_id")
        .join(_chembl_compounds_by_molregno(mapping), "_molregno_text")
        .join(registry.select("tid", "target_key").withColumnRenamed("tid", "_tid"), F.col("tid") == F.col("_tid"))
    )
    return joined.groupBy("compound_key", "target_key", "action_type").agg(
        F.bool_or(F.col("direct_interaction") == 1).alias("direct_interaction"),
        F.bool_or(F.col("molecular_mechanism") == 1).alias("molecular_mechanism"),
        F.bool_or(F.col("disease_efficacy") == 1).alias("disease_efficacy"),
        F.lit(CHEMBL).alias("source"),
        F.count(F.lit(1)).cast("int").alias("evidence_count"),
        F.sort_array(F.collect_list(F.col("mec_id").cast("string"))).alias("source_ids"),
    ).select(*EDGE_COLUMNS)


def np_activity_edges(np_activities: DataFrame, mapping: DataFrame, registry: DataFrame) -> DataFrame:
    """Edges per (compound, target) from natural-product activities.

    evidence_count counts joined rows, repeated activity rows included:
    activities are first counted per (np_id, target ChEMBL id), and the
    counts are summed over the joins, which gives the same number.
    """
    counts = (
        np_activities.filter(F.col("target_chembl_id").isNotNull())
        .groupBy("np_id", "target_chembl_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    compounds = mapping.filter(F.col("source") == NP).select(F.col("source_id").alias("np_id"), "compound_key")
    targets = registry.select(F.col("source_target_id").alias("target_chembl_id"), "target_key")
    joined = counts.join(targets, "target_chembl_id").join(compounds, "np_id")
    return joined.groupBy("compound_key", "target_key").agg(
        F.sum("_n").cast("int").alias("evidence_count")
    ).select(
        "compound_key",
        "target_key",
        F.lit(None).cast("string").alias("action_type"),
        F.lit(None).cast("boolean").alias("direct_interaction"),
        F.lit(None).cast("boolean").alias("molecular_mechanism"),
        F.lit(None).cast("boolean").alias("disease_efficacy"),
        F.lit(NP).alias("source"),
        "evidence_count",
        F.lit(None).cast("array<string>").alias("source_ids"),
    )


def compound_target_pd(mechanisms: DataFrame, activities: DataFrame) -> DataFrame:
    """All pharmacodynamic edges: mechanism edges and NP activity edges."""
    return mechanisms.select(*EDGE_COLUMNS).unionByName(activities.select(*EDGE_COLUMNS))


def metabolism_chembl(
    metabolism: DataFrame, compound_records: DataFrame, mapping: DataFrame, registry: DataFrame
) -> DataFrame:
    """Substrate → metabolite edges with their enzyme target, from ChEMBL metabolism.

    The substrate record must exist; the substrate and metabolite compounds
    and the enzyme target are each optional.
    """
    records = compound_records.select("record_id", F.col("molregno").cast("string").alias("_molregno_text"))
    by_molregno = _chembl_compounds_by_molregno(mapping)
    m = metabolism.select(
        "substrate_record_id", "metabolite_record_id", "enzyme_tid", "enzyme_name", "organism", "tax_id"
    )
    sub = m.join(records.withColumnRenamed("record_id", "substrate_record_id"), "substrate_record_id")
    sub = left_join_optional(sub, by_molregno, "_molregno_text", "_molregno_text", ["compound_key"])
    sub = sub.withColumnRenamed("compound_key", "substrate_compound_key").drop("_molregno_text")
    met_records = records.select(
        F.col("record_id").alias("_met_record"), F.col("_molregno_text").alias("_met_molregno")
    )
    met = left_join_optional(sub, met_records, "metabolite_record_id", "_met_record", ["_met_molregno"])
    met = left_join_optional(met, by_molregno, "_met_molregno", "_molregno_text", ["compound_key"])
    met = met.withColumnRenamed("compound_key", "metabolite_compound_key")
    targets = registry.select(F.col("tid").cast("bigint").alias("_tid"), F.col("target_key").alias("metabolism_target_key"))
    out = left_join_optional(met, targets, "enzyme_tid", "_tid", ["metabolism_target_key"])
    return out.select(
        "substrate_compound_key",
        "metabolite_compound_key",
        "metabolism_target_key",
        "enzyme_name",
        "organism",
        F.col("tax_id").cast("int").alias("tax_id"),
        F.lit(CHEMBL).alias("source"),
    ).distinct()


def route_enzyme_actions(enzyme_action: DataFrame) -> DataFrame:
    """Add ``route`` ('metabolism' or 'effect') by exact action; drop other rows.

    Rows without a ChEMBL id, null actions and case or spacing variants are dropped.
    """
    route = F.when(F.col("action").isin(*METABOLISM_ACTIONS), "metabolism").when(
        F.col("action").isin(*EFFECT_ACTIONS), "effect"
    )
    return (
        enzyme_action.filter(F.col("chembl_id").isNotNull())
        .withColumn("route", route)
        .filter(F.col("route").isNotNull())
    )


def resolve_enzyme_drugs(routed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add the compound_key of each routed row through its ChEMBL id; unmatched rows drop."""
    compounds = mapping.filter(F.col("source") == CHEMBL).select(
        F.col("source_id").alias("chembl_id"), "compound_key"
    )
    return routed.join(compounds, "chembl_id").select(*routed.columns, "compound_key")


def _metabolism_from_export(resolved: DataFrame, uniprot_keys: DataFrame, actions: tuple[str, ...], as_substrate: bool) -> DataFrame:
    keys = uniprot_keys.select("uniprot_id", "target_key", F.col("organism").alias("_t_org"), F.col("tax_id").alias("_t_tax"))
    rows = resolved.filter(F.col("action").isin(*actions)).join(keys, "uniprot_id")
    drug = F.col("compound_key")
    none = F.lit(None).cast("string")
    return rows.select(
        (drug if as_substrate else none).alias("substrate_compound_key"),
        (none if as_substrate else drug).alias("metabolite_compound_key"),
        F.col("target_key").alias("metabolism_target_key"),
        "enzyme_name",
        F.col("_t_org").alias("organism"),
        F.col("_t_tax").cast("int").alias("tax_id"),
        F.lit("drugbank").alias("source"),
    ).distinct()


def metabolism_substrates(resolved: DataFrame, uniprot_keys: DataFrame) -> DataFrame:
    """Drug is the substrate ('substrate', 'metabolizer'); organism from the target."""
    return _metabolism_from_export(resolved, uniprot_keys, SUBSTRATE_ACTIONS, True)


def metabolism_products(resolved: DataFrame, uniprot_keys: DataFrame) -> DataFrame:
    """Drug is the metabolite ('product of', 'cleavage'); organism from the target."""
    return _metabolism_from_export(resolved, uniprot_keys, PRODUCT_ACTIONS, False)


def compound_metabolism(chembl_rows: DataFrame, substrates: DataFrame, products: DataFrame) -> DataFrame:
    """The three metabolism parts appended (each already distinct within itself)."""
    cols = list(METABOLISM_COLUMNS)
    return chembl_rows.select(*cols).unionByName(substrates.select(*cols)).unionByName(products.select(*cols))


def enzyme_effect_edges(resolved: DataFrame, uniprot_keys: DataFrame) -> DataFrame:
    """One edge per (compound, enzyme target, effect, source) for effect actions.

    Names come from the drug record and tax_id from the target; among rows
    sharing the key the smallest (enzyme_name, gene_name, organism) wins,
    nulls last.
    """
    keys = uniprot_keys.select("uniprot_id", "target_key", F.col("tax_id").alias("_t_tax"))
    rows = (
        resolved.filter((F.col("route") == "effect") & F.col("action").isin(*EFFECT_ACTIONS))
        .join(keys, "uniprot_id")
        .select(
            "compound_key",
            F.col("target_key").alias("enzyme_target_key"),
            F.col("action").alias("effect_type"),
            "enzyme_name",
            "gene_name",
            "organism",
            F.col("_t_tax").cast("int").alias("tax_id"),
            F.lit("drugbank").alias("source"),
        )
    )
    return first_per_key(
        rows,
        ["compound_key", "enzyme_target_key", "effect_type", "source"],
        [
            F.col("enzyme_name").asc_nulls_last(),
            F.col("gene_name").asc_nulls_last(),
            F.col("organism").asc_nulls_last(),
        ],
    )


# Steps at which an enzyme-action row leaves the edge build, in build order.
LOSS_STEPS = ("no_chembl_id", "action_not_routed", "no_compound", "no_protein_target", "kept")


def enzyme_action_losses(extract: DataFrame, mapping: DataFrame, uniprot_keys: DataFrame) -> DataFrame:
    """Where the enzyme-action extract rows leave the metabolism and effect edges.

    Each row is counted once, at the first step that drops it: no ChEMBL id,
    an action that routes nowhere (null, other text, case or space
    variants), a ChEMBL id that no compound maps, a protein accession with
    no single-protein target; rows that reach an edge are ``kept``.  Every
    step has a row, also with 0.  Lookups are distinct id lists joined on
    their non-null ids, so rows without an id never meet in one partition.
    """
    chembl_ids = (
        mapping.filter(F.col("source") == CHEMBL)
        .select(F.col("source_id").alias("_cid"))
        .distinct()
        .withColumn("_has_compound", F.lit(True))
    )
    accessions = (
        uniprot_keys.select(F.col("uniprot_id").alias("_acc")).distinct().withColumn("_has_target", F.lit(True))
    )
    routed = F.col("action").isin(*METABOLISM_ACTIONS, *EFFECT_ACTIONS)
    rows = extract.select("chembl_id", "uniprot_id", routed.alias("_routed"))
    rows = left_join_optional(rows, chembl_ids, "chembl_id", "_cid", ["_has_compound"])
    rows = left_join_optional(rows, accessions, "uniprot_id", "_acc", ["_has_target"])
    step = (
        F.when(F.col("chembl_id").isNull(), "no_chembl_id")
        .when(~F.coalesce(F.col("_routed"), F.lit(False)), "action_not_routed")
        .when(F.col("_has_compound").isNull(), "no_compound")
        .when(F.col("_has_target").isNull(), "no_protein_target")
        .otherwise("kept")
    )
    counts = rows.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("_n"))
    steps = extract.sparkSession.createDataFrame(
        [(i, s) for i, s in enumerate(LOSS_STEPS)], "step_order int, step string"
    )
    return steps.join(counts, "step", "left").select(
        "step_order", "step", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_rows")
    )
