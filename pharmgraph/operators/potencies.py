"""Typical potencies of natural products: measurements in one unit, and those that can't be used with the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmgraph.operators.compounds import NP
from pharmgraph.operators.interactions import left_join_optional

POTENCY_TYPES = ("IC50", "EC50", "GI50", "Ki", "Kd")
#: Nanomoles a litre in one of each unit; both code points of the micro sign occur.
MOLAR_UNITS = {"nM": 1.0, "uM": 1e3, "µM": 1e3, "μM": 1e3}
MASS_UNIT = "ug/mL"  # 1e6 nM, divided by the molecular weight


def _first_reason(*reasons: tuple[str, Column]) -> Column:
    """The name of the first condition that isn't met; null if all are."""
    return F.coalesce(*(F.when(~F.coalesce(met, F.lit(False)), name) for name, met in reasons))


def measurements(np_activities: DataFrame, mapping: DataFrame, registry: DataFrame, properties: DataFrame) -> DataFrame:
    """Every measurement once, with its compound, target and value in nM, or the first ``reason`` against using it.

    Reasons: type, relation, value, unit, compound, target (none found), weight (needed
    for the unit, but unknown).  Rows that are equal in ``activity_id`` are one measurement.
    """
    value, unit = F.col("activity_value"), F.col("activity_units")
    columns = ("activity_id", "np_id", "target_chembl_id", "activity_type", "activity_relation", "activity_value", "activity_units")
    once = np_activities.select(*columns).dropDuplicates(["activity_id"])
    compounds = mapping.filter(F.col("source") == NP).select("source_id", "compound_key")
    compounds = compounds.join(properties.select("compound_key", F.col("full_mwt").cast("double").alias("weight")), "compound_key", "left")
    found = left_join_optional(once, compounds, "np_id", "source_id", ["compound_key", "weight"])
    found = left_join_optional(found, registry, "target_chembl_id", "source_target_id", ["target_key"])
    reason = _first_reason(
        ("type", F.col("activity_type").isin(*POTENCY_TYPES)),
        ("relation", F.col("activity_relation") == "="),
        ("value", (value > 0) & (value < float("inf"))),  # not a number is above all numbers
        ("unit", unit.isin(*MOLAR_UNITS, MASS_UNIT)),
        ("compound", F.col("compound_key").isNotNull()),
        ("target", F.col("target_key").isNotNull()),
        ("weight", (unit != MASS_UNIT) | (F.col("weight") > 0)),
    )
    in_nm = F.when(unit == MASS_UNIT, value * 1e6 / F.when(F.col("weight") > 0, F.col("weight")))
    for name, factor in MOLAR_UNITS.items():
        in_nm = in_nm.when(unit == name, value * factor)
    return found.select(*columns, "compound_key", "target_key", in_nm.alias("value_nm"), reason.alias("reason"))


def typical_potencies(measured: DataFrame) -> DataFrame:
    """The median of the usable measurements of each compound, target and type.

    Columns: compound_key, target_key, activity_type, n_measurements, median_nm.  Equal
    values are counted before they meet, so a group takes room for its different values only.
    """
    group = ("compound_key", "target_key", "activity_type")
    counts = measured.filter("reason is null").groupBy(*group, "value_nm").agg(F.count("*").alias("n"))
    return counts.groupBy(*group).agg(
        F.sum("n").alias("n_measurements"), F.percentile("value_nm", F.lit(0.5), F.col("n")).alias("median_nm")
    )
