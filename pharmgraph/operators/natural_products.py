"""Natural-product structures: pick the structure string, repair keys, fingerprint.

No InChI parser is involved: a natural product is fingerprinted when its
chosen InChI equals the standard InChI of a ChEMBL molecule with a readable
molfile, and its missing key is filled from ChEMBL keys of the same InChI.
Both lookups are equi-joins on the InChI text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmgraph.functions.columns import is_missing, null_if_missing


def best_structure(np_compounds: DataFrame) -> DataFrame:
    """Add ``np_inchi``: the standard InChI, else the other InChI; drop rows with neither.

    Null, ``''``, ``'NA'`` and ``'n.a.'`` count as missing (exact match).
    """
    chosen = F.coalesce(null_if_missing(F.col("standard_inchi")), null_if_missing(F.col("inchi")))
    return (
        np_compounds.select(
            "np_id", "standard_inchi", "inchi", "chembl_id", "standard_inchi_key", chosen.alias("np_inchi")
        ).filter(F.col("np_inchi").isNotNull())
    )


def known_inchi_keys(molecules: DataFrame) -> DataFrame:
    """One row per ChEMBL standard InChI: the smallest non-null key (inchi, inchi_key)."""
    s = F.col("molecule_structures")
    return (
        molecules.select(
            s["standard_inchi"].alias("inchi"), s["standard_inchi_key"].alias("inchi_key")
        )
        .filter(F.col("inchi").isNotNull() & F.col("inchi_key").isNotNull())
        .groupBy("inchi")
        .agg(F.min("inchi_key").alias("inchi_key"))
    )


def _with_key(best: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Add ``np_inchi_key``; ``known_keys`` has one row per ``inchi``, so no row is lost or repeated."""
    key = F.when(~is_missing(F.col("standard_inchi_key")), F.col("standard_inchi_key")).otherwise(F.col("inchi_key"))
    known = known_keys.select(F.col("inchi").alias("np_inchi"), "inchi_key")
    return best.join(known, "np_inchi", "left").withColumn("np_inchi_key", key).drop("inchi_key")


def backfill_inchi_key(best: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Keep a present key; otherwise take the known key of the same InChI; else null."""
    return _with_key(best, known_keys).select("np_id", "np_inchi", "np_inchi_key")


def fingerprints_by_inchi(chembl_fp: DataFrame) -> DataFrame:
    """One vector per standard InChI among readable ChEMBL molecules (lowest molregno wins).

    A single aggregation (``min_by``, combined map-side) reads the staging
    rows once; when a caller needs only the InChIs, Catalyst drops the
    vector from it and the step is a plain distinct.
    """
    return (
        chembl_fp.filter(F.col("standard_inchi").isNotNull())
        .groupBy(F.col("standard_inchi").alias("inchi"))
        .agg(F.min_by("fingerprint", "molregno").alias("fingerprint"))
    )


def resolve_products(
    np_compounds: DataFrame, readable: DataFrame, known_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Natural products whose chosen InChI is that of a readable ChEMBL molecule, and the others.

    Returns ``(products, unresolved)``.  ``products``: np_id, chembl_id (null,
    ``''`` and ``'NA'`` become null; ``'n.a.'`` is kept as loaded), np_inchi,
    np_inchi_key (repaired).  ``unresolved``: np_id, np_inchi.
    """
    best = best_structure(np_compounds)
    inchis = readable.select(F.col("standard_inchi").alias("np_inchi")).filter(F.col("np_inchi").isNotNull()).distinct()
    products = _with_key(best, known_keys).join(inchis, "np_inchi", "left_semi").select(
        "np_id",
        F.when(~F.col("chembl_id").isin("", "NA"), F.col("chembl_id")).alias("chembl_id"),
        "np_inchi",
        "np_inchi_key",
    )
    return products, best.join(inchis, "np_inchi", "left_anti").select("np_id", "np_inchi")


def add_fingerprints(products: DataFrame, chembl_fp: DataFrame) -> DataFrame:
    """The natural-product fingerprint staging rows: resolved products with their vector.

    Vectors are never broadcast: stored ones look small, as they compress well.
    """
    vectors = fingerprints_by_inchi(chembl_fp).withColumnRenamed("inchi", "np_inchi")
    return products.join(vectors.hint("merge"), "np_inchi").select(
        F.lit("np").alias("source"), "np_id", "chembl_id", "np_inchi", "np_inchi_key", "fingerprint"
    )


def np_fingerprints(
    np_compounds: DataFrame, chembl_fp: DataFrame, known_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint staging rows of the resolved natural products, and the unresolved products."""
    products, unresolved = resolve_products(np_compounds, chembl_fp, known_keys)
    return add_fingerprints(products, chembl_fp), unresolved
