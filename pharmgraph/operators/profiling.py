"""Spot checks over the raw tables: multi-record molecules, one molecule's
mechanisms, staging row counts, action histograms and ambiguous accessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmgraph.operators.targets import ambiguous_uniprot_ids

__all__ = [
    "action_histogram",
    "ambiguous_uniprot_ids",
    "molecule_mechanisms",
    "multi_record_molecules",
    "staging_row_count",
]


def multi_record_molecules(compound_records: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` molecules by distinct record count, among those with more than one.

    Ties are broken by molregno.  The limit is the report itself (a top-k).
    """
    return (
        compound_records.groupBy("molregno")
        .agg(F.count_distinct("record_id").alias("n_record"))
        .filter(F.col("n_record") > 1)
        .orderBy(F.col("n_record").desc(), F.col("molregno").asc_nulls_last())
        .limit(k)
    )


def molecule_mechanisms(drug_mechanism: DataFrame, targets: DataFrame, molregno: int = 241) -> DataFrame:
    """Mechanism rows of one molecule with their target names, ordered by record_id."""
    names = targets.select(F.col("tid").alias("_tid"), F.col("pref_name").alias("target_name"))
    return (
        drug_mechanism.filter(F.col("molregno") == molregno)
        .join(names, F.col("tid") == F.col("_tid"), "left")
        .select("record_id", "molregno", "mechanism_of_action", "action_type", "target_name")
        .orderBy("record_id")
    )


def staging_row_count(table: DataFrame) -> DataFrame:
    """One row: the number of rows of a staging table, repeated rows included."""
    return table.agg(F.count(F.lit(1)).alias("n_rows"))


def action_histogram(enzyme_action: DataFrame) -> DataFrame:
    """Rows per exact action value (null is its own group), most frequent first."""
    return (
        enzyme_action.groupBy("action")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy(F.col("n_rows").desc(), F.col("action").asc_nulls_first())
    )
