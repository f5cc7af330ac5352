"""Rows of the graph that break its constraints, told apart from those that can be published."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmgraph.operators.audit import TableSpec
from pharmgraph.operators.interactions import left_join_optional

RULES = "broken_rules"


def _row_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """Rules that a row breaks by itself or with the rows that share a key with it."""
    required = dict.fromkeys([c for c in spec.key or () if c not in spec.key_nullable] + list(spec.not_null))
    rules = [(f"null:{c}", F.col(c).isNull()) for c in required]
    rules += [(f"length:{c}", F.length(c) > n) for c, n in spec.lengths]
    rules += [(f"check:{name}", ~predicate()) for name, predicate in spec.checks]
    for columns in [*([spec.key] if spec.key else []), *spec.unique]:
        shared = F.count("*").over(Window.partitionBy(*columns))
        rules.append(("key:" + ",".join(columns), shared > 1))
    return rules


def judged(table: DataFrame, spec: TableSpec, published: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``broken_rules``, the sorted names of the rules that a row breaks.

    Of rows that share a key, all break its rule.  A reference has to name a row
    of the ``published`` tables; null references pass.
    """
    columns = table.columns
    rules = _row_rules(spec)
    for i, (column, other, key) in enumerate(spec.refs):
        known = published[other].select(F.col(key).alias("_known")).distinct().withColumn(f"_found{i}", F.lit(True))
        table = left_join_optional(table, known, column, "_known", [f"_found{i}"])
        rules.append((f"ref:{column}->{other}", F.col(column).isNotNull() & F.col(f"_found{i}").isNull()))
    broken = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in rules)))
    return table.select(*columns, F.array_sort(broken).alias(RULES))
