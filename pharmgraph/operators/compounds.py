"""Canonical compounds, the identifier crosswalk and compound attributes.

A compound is one structure key (InChIKey).  ChEMBL molecules and natural
products are resolved to compounds through that key, and every attribute
table hangs off ``compound_key`` = ``'CMP_' || key``.

Inputs are the readable molecules and the resolved natural products, with or
without their fingerprints (parameters ``chembl_fp`` and ``np_fp``), and the
``molecules`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmgraph.functions.columns import first_per_key

CHEMBL = "chembl"
NP = "np"
PROPERTY_COLUMNS = (
    "mw_freebase",
    "full_mwt",
    "alogp",
    "hba",
    "hbd",
    "psa",
    "rtb",
    "aromatic_rings",
    "heavy_atoms",
    "num_ro5_violations",
    "qed_weighted",
    "np_likeness_score",
)


def compound_key(key_col: str) -> F.Column:
    return F.concat(F.lit("CMP_"), F.col(key_col))


def compound_registry(chembl_fp: DataFrame, np_fp: DataFrame) -> DataFrame:
    """One compound per distinct structure key of either source.

    The InChI comes from a ChEMBL row when the key has one, else from a
    natural-product row; among several, the smallest in binary order, nulls
    last.  Columns: compound_key, compound_inchi, compound_inchi_key.
    """
    cands = (
        chembl_fp.select(
            F.col("standard_inchi").alias("inchi"),
            F.col("standard_inchi_key").alias("inchi_key"),
            F.lit(0).alias("_src"),
        )
        .unionByName(
            np_fp.select(
                F.col("np_inchi").alias("inchi"),
                F.col("np_inchi_key").alias("inchi_key"),
                F.lit(1).alias("_src"),
            )
        )
        .filter(F.col("inchi_key").isNotNull())
    )
    picked = first_per_key(cands, ["inchi_key"], [F.col("_src"), F.col("inchi").asc_nulls_last()])
    return picked.select(
        compound_key("inchi_key").alias("compound_key"),
        F.col("inchi").alias("compound_inchi"),
        F.col("inchi_key").alias("compound_inchi_key"),
    )


def attach_chembl_id(chembl_fp: DataFrame, molecules: DataFrame) -> DataFrame:
    """Add ``chembl_id`` looked up by molregno; unmatched rows keep a null id."""
    ids = molecules.select("molregno", "chembl_id")
    return chembl_fp.join(ids, "molregno", "left").select(*chembl_fp.columns, "chembl_id")


def _registry_keys(compound: DataFrame) -> DataFrame:
    return compound.select("compound_key", "compound_inchi_key")


def mapping_chembl(compound: DataFrame, chembl_fp_ids: DataFrame) -> DataFrame:
    """Crosswalk rows (compound_key, 'chembl', chembl_id, molregno as text).

    Rows without a ChEMBL id are dropped; per (compound_key, source_id) the
    smallest molregno text wins.
    """
    rows = (
        chembl_fp_ids.filter(F.col("chembl_id").isNotNull())
        .join(_registry_keys(compound), F.col("standard_inchi_key") == F.col("compound_inchi_key"))
        .select(
            "compound_key",
            F.lit(CHEMBL).alias("source"),
            F.col("chembl_id").alias("source_id"),
            F.col("molregno").cast("string").alias("source_sub_id"),
        )
    )
    return first_per_key(
        rows, ["compound_key", "source", "source_id"], [F.col("source_sub_id").asc_nulls_last()]
    )


def mapping_np(compound: DataFrame, np_fp: DataFrame) -> DataFrame:
    """Crosswalk rows (compound_key, 'np', np_id, the product's ChEMBL id)."""
    rows = np_fp.join(
        _registry_keys(compound), F.col("np_inchi_key") == F.col("compound_inchi_key")
    ).select(
        "compound_key",
        F.lit(NP).alias("source"),
        F.col("np_id").alias("source_id"),
        F.col("chembl_id").alias("source_sub_id"),
    )
    return first_per_key(
        rows, ["compound_key", "source", "source_id"], [F.col("source_sub_id").asc_nulls_last()]
    )


def chembl_molregnos(mapping: DataFrame) -> DataFrame:
    """(compound_key, molregno) of ChEMBL crosswalk rows.

    The source filter is applied before the sub id is read as a number, and
    non-numeric sub ids become null instead of failing.
    """
    return mapping.filter(F.col("source") == CHEMBL).select(
        "compound_key", F.col("source_sub_id").try_cast("bigint").alias("molregno")
    ).filter(F.col("molregno").isNotNull())


def compound_properties(compound: DataFrame, chembl_fp: DataFrame, molecules: DataFrame) -> DataFrame:
    """Exactly one descriptor row per compound, from its lowest-molregno molecule.

    Candidates are ChEMBL fingerprint rows of the compound's key whose
    molregno exists in ``molecules``; compounds without one get nulls.
    """
    mols = molecules.select("molregno", "molecule_properties")
    lowest = (
        chembl_fp.select(F.col("standard_inchi_key").alias("compound_inchi_key"), "molregno")
        .join(mols.select("molregno"), "molregno", "left_semi")
        .groupBy("compound_inchi_key")
        .agg(F.min("molregno").alias("molregno"))
    )
    picked = lowest.join(mols, "molregno").select(
        "compound_inchi_key", *[F.col("molecule_properties")[c].alias(c) for c in PROPERTY_COLUMNS]
    )
    return compound.select("compound_key", "compound_inchi_key").join(
        picked, "compound_inchi_key", "left"
    ).select("compound_key", *PROPERTY_COLUMNS)


def preferred_names(mapping: DataFrame, molecules: DataFrame) -> DataFrame:
    """Name rows (compound_key, 'pref_name', name, 'chembl'), distinct and untrimmed."""
    names = molecules.select("molregno", F.col("pref_name").alias("name")).filter(
        F.col("name").isNotNull()
    )
    return (
        chembl_molregnos(mapping)
        .join(names, "molregno")
        .select(
            "compound_key",
            F.lit("pref_name").alias("name_type"),
            "name",
            F.lit(CHEMBL).alias("source"),
        )
        .distinct()
    )


def synonym_names(mapping: DataFrame, molecules: DataFrame) -> DataFrame:
    """Name rows (compound_key, 'synonym', name, 'chembl'), distinct and case-sensitive."""
    syns = (
        molecules.select("molregno", F.explode("molecule_synonyms").alias("s"))
        .select("molregno", F.col("s.synonyms").alias("name"))
        .filter(F.col("name").isNotNull())
    )
    return (
        chembl_molregnos(mapping)
        .join(syns, "molregno")
        .select(
            "compound_key",
            F.lit("synonym").alias("name_type"),
            "name",
            F.lit(CHEMBL).alias("source"),
        )
        .distinct()
    )


def compound_names(mapping: DataFrame, molecules: DataFrame) -> DataFrame:
    """Preferred names and synonyms together."""
    return preferred_names(mapping, molecules).unionByName(synonym_names(mapping, molecules))


def natural_product_tags(mapping: DataFrame, molecules: DataFrame) -> DataFrame:
    """(compound_key, source): 'chembl' for ChEMBL's flag, 'external_np' for NP presence."""
    flagged = molecules.filter(F.col("natural_product") == 1).select("molregno")
    chembl = (
        chembl_molregnos(mapping)
        .join(flagged, "molregno", "left_semi")
        .select("compound_key", F.lit(CHEMBL).alias("source"))
    )
    external = mapping.filter(F.col("source") == NP).select(
        "compound_key", F.lit("external_np").alias("source")
    )
    return chembl.unionByName(external).distinct()


def compound_fingerprint(
    compound: DataFrame, chembl_fp: DataFrame, np_fp: DataFrame, fp_type: str = "CIRC2"
) -> DataFrame:
    """One vector per compound: ChEMBL's (lowest molregno), else the NP one (lowest np_id).

    Winners are chosen on narrow (key, id) columns; the 2048-element vectors
    only travel in the final joins back on the winning id.  Stored vectors look
    small, as they compress well, so these joins are told not to broadcast them.
    """
    keys = compound.select("compound_key", "compound_inchi_key")
    c_rows = chembl_fp.filter(F.col("fingerprint").isNotNull()).select(
        F.col("standard_inchi_key").alias("compound_inchi_key"), "molregno"
    )
    c_win = c_rows.groupBy("compound_inchi_key").agg(F.min("molregno").alias("molregno"))
    chembl = (
        keys.join(c_win, "compound_inchi_key")
        .hint("shuffle_hash")
        .join(chembl_fp.select("molregno", "fingerprint"), "molregno")
        .select("compound_key", F.lit(fp_type).alias("fp_type"), "fingerprint", F.lit(CHEMBL).alias("fp_source"))
    )
    n_rows = np_fp.filter(F.col("fingerprint").isNotNull() & F.col("np_inchi_key").isNotNull()).select(
        F.col("np_inchi_key").alias("compound_inchi_key"), "np_id"
    )
    n_win = (
        n_rows.join(c_win.select("compound_inchi_key"), "compound_inchi_key", "left_anti")
        .groupBy("compound_inchi_key")
        .agg(F.min("np_id").alias("np_id"))
    )
    natural = (
        keys.join(n_win, "compound_inchi_key")
        .hint("shuffle_hash")
        .join(np_fp.select("np_id", "fingerprint"), "np_id")
        .select("compound_key", F.lit(fp_type).alias("fp_type"), "fingerprint", F.lit(NP).alias("fp_source"))
    )
    return chembl.unionByName(natural)


def fingerprint_agreement(compound: DataFrame, chembl_fp: DataFrame, np_fp: DataFrame) -> DataFrame:
    """Per compound with both a ChEMBL and a natural-product vector: how far they agree.

    The ChEMBL side is the vector of the lowest molregno and the NP side the
    vector of the lowest np_id, the same rows ``compound_fingerprint`` would
    choose from each source.  Columns: compound_key, molregno, np_id,
    chembl_bits, np_bits, shared_bits (set in both), tanimoto (shared over
    set in either; null when neither has a bit) and identical.  Each side is
    one aggregation per structure key (``min_by``, combined map-side); vectors
    are never broadcast.
    """
    chembl = (
        chembl_fp.filter(F.col("fingerprint").isNotNull() & F.col("standard_inchi_key").isNotNull())
        .groupBy(F.col("standard_inchi_key").alias("compound_inchi_key"))
        .agg(
            F.min("molregno").alias("molregno"),
            F.min_by("fingerprint", "molregno").alias("_c"),
        )
    )
    natural = (
        np_fp.filter(F.col("fingerprint").isNotNull() & F.col("np_inchi_key").isNotNull())
        .groupBy(F.col("np_inchi_key").alias("compound_inchi_key"))
        .agg(F.min("np_id").alias("np_id"), F.min_by("fingerprint", "np_id").alias("_n"))
    )

    def ones(v: str) -> F.Column:
        return F.aggregate(v, F.lit(0), lambda acc, x: acc + x.cast("int"))

    shared = F.aggregate(
        F.zip_with("_c", "_n", lambda a, b: (a * b).cast("int")), F.lit(0), lambda acc, x: acc + x
    )
    pairs = (
        compound.select("compound_key", "compound_inchi_key")
        .join(chembl.hint("merge"), "compound_inchi_key")
        .join(natural.hint("merge"), "compound_inchi_key")
        .select(
            "compound_key",
            "molregno",
            "np_id",
            ones("_c").alias("chembl_bits"),
            ones("_n").alias("np_bits"),
            shared.alias("shared_bits"),
            (F.col("_c") == F.col("_n")).alias("identical"),
        )
    )
    union = F.col("chembl_bits") + F.col("np_bits") - F.col("shared_bits")
    return pairs.select(
        "compound_key",
        "molregno",
        "np_id",
        "chembl_bits",
        "np_bits",
        "shared_bits",
        F.when(union > 0, F.col("shared_bits") / union).alias("tanimoto"),
        "identical",
    )
