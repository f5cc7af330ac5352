"""Targets on which an organism's natural products act more often than chance explains."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms of a probability that are summed at once; the sum ends when they no longer count.
_TERMS = 4096


def tail_probability(both: int, first: int, second: int, total: int) -> float:
    """The probability that ``first`` of ``total`` things, drawn at random, have ``both`` or more of ``second`` marked ones."""
    drawn, marked = sorted((first, second))  # the same either way, to the last bit
    at = max(both, drawn + marked - total, 0)
    if at > drawn:
        return 0.0

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    log_term = log_choose(marked, at) + log_choose(total - marked, drawn - at) - log_choose(total, drawn)
    sums = []
    while True:
        k = np.arange(at, min(at + _TERMS, drawn), dtype=float)
        ratios = (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1))
        logs = log_term + np.concatenate([[0.0], np.cumsum(np.log(ratios))])
        sums.append(float(np.exp(logs[: _TERMS if len(k) == _TERMS else None]).sum()))
        at += _TERMS
        if len(k) < _TERMS or (ratios[-1] < 1 and logs[-1] < math.log(sum(sums) or 1e-300) - 50):
            return min(1.0, math.fsum(sums))
        log_term = float(logs[-1])


def _tails(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        columns = rows[["n_both", "n_organism", "n_target", "n_all"]].itertuples(index=False)
        yield rows.assign(p_value=[tail_probability(*map(int, row)) for row in columns])


def false_discovery_rates(values: DataFrame) -> DataFrame:
    """(p_value, q_value) for each distinct ``p_value`` of a table, by Benjamini and Hochberg's rule.

    The rank of a value and the least rate from there on need all values in order.  They
    are sorted over many tasks; each task's count and least rate are all that the
    others have to know.
    """
    counts = values.groupBy("p_value").agg(F.count("*").alias("n")).orderBy("p_value")
    counts = counts.withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = dict(counts.groupBy("part").agg(F.sum("n")).orderBy("part").collect())  # one row for each task
    before = list(accumulate(sizes.values(), initial=0))
    spark = values.sparkSession
    starts = spark.createDataFrame(list(zip(sizes, before)), "part int, before long")
    ranked = counts.join(starts, "part").withColumn(
        "rate", F.expr(f"p_value * {before[-1]} / (before + sum(n) OVER (PARTITION BY part ORDER BY p_value))")
    )
    ranked = ranked.checkpoint()
    least = dict(ranked.groupBy("part").agg(F.min("rate")).collect())
    later = list(accumulate((least[p] for p in reversed(sizes)), min, initial=1.0))[:-1]
    ends = spark.createDataFrame(list(zip(reversed(sizes), later)), "part int, later double")
    own = F.expr("min(rate) OVER (PARTITION BY part ORDER BY p_value DESC)")
    return ranked.join(ends, "part").select("p_value", F.least(own, "later").alias("q_value"))


def typical_targets(organism_compound: DataFrame, compound_target: DataFrame) -> DataFrame:
    """One row for each organism and target that share a compound, with how surprising that is.

    Columns: org_id, target_key, n_both, n_organism, n_target, n_all (compounds of both, of
    the organism, of the target, and in all), p_value and q_value.  Only compounds that have
    an organism and a target count.
    """
    made = organism_compound.select("org_id", "compound_key").distinct()
    acts = compound_target.select("compound_key", "target_key").distinct()
    made, acts = (a.join(b.select("compound_key").distinct(), "compound_key", "left_semi") for a, b in ((made, acts), (acts, made)))
    made, acts = made.checkpoint(), acts.checkpoint()
    n_all = made.select("compound_key").distinct().count()
    shared = (
        made.join(acts, "compound_key")
        .groupBy("org_id", "target_key")
        .agg(F.count("*").alias("n_both"))
        .join(made.groupBy("org_id").agg(F.count("*").alias("n_organism")), "org_id")
        .join(acts.groupBy("target_key").agg(F.count("*").alias("n_target")), "target_key")
        .withColumn("n_all", F.lit(n_all).cast("long"))
        .checkpoint()
    )
    counts = ["n_both", "n_organism", "n_target", "n_all"]
    cases = shared.select(*counts).distinct()  # many rows have the same counts
    tails = cases.mapInPandas(_tails, f"{', '.join(f'{c} long' for c in counts)}, p_value double").checkpoint()
    tested = shared.join(tails, counts)
    return tested.join(false_discovery_rates(tested), "p_value").select("org_id", "target_key", *counts, "p_value", "q_value")
