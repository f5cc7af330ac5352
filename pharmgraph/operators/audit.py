"""Integrity audits of the built graph: keys, references, value checks, columns.

Parquet tables do not enforce constraints, so each declared constraint is
checked as a data-quality job that returns ``(table_name, rule,
n_violations)``.  Every rule yields a row, also when it finds nothing.
Counts are aggregations (map-side combined); orphan checks are anti-joins.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableSpec:
    """Declared constraints of one graph table.

    ``key``: primary-key columns (None when the table has none);
    ``unique``: further unique column sets; ``refs``: (column, table,
    referenced column) foreign keys; ``not_null``: NOT NULL columns besides
    the key; ``key_nullable``: key columns allowed to be null;
    ``lengths``: (column, max characters); ``checks``: (rule name, predicate
    factory), a null predicate passes.
    """

    key: tuple[str, ...] | None
    unique: tuple[tuple[str, ...], ...] = ()
    refs: tuple[tuple[str, str, str], ...] = ()
    not_null: tuple[str, ...] = ()
    key_nullable: tuple[str, ...] = ()
    lengths: tuple[tuple[str, int], ...] = ()
    checks: tuple[tuple[str, Callable[[], Column]], ...] = field(default=())


RESULT_SCHEMA = "table_name string, rule string, n_violations bigint"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """Rows minus distinct key values (nulls compare equal inside the struct)."""
    key_sets = ([spec.key] if spec.key else []) + list(spec.unique)
    return [
        ("key:" + ",".join(cols), F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(c) for c in cols])))
        for cols in key_sets
    ]


def _check_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """Rows whose predicate is false; a null outcome passes."""
    return [(f"check:{rule}", F.count_if(F.coalesce(~predicate(), F.lit(False)))) for rule, predicate in spec.checks]


def _column_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """Nulls in key and NOT NULL columns; strings longer than their declared length."""
    required = [c for c in (spec.key or ()) if c not in spec.key_nullable]
    required += [c for c in spec.not_null if c not in required]
    rules = [(f"null:{c}", F.count_if(F.col(c).isNull())) for c in required]
    rules += [(f"length:{c}", F.count_if(F.length(F.col(c)) > n)) for c, n in spec.lengths]
    return rules


_RULES = {"key": _key_rules, "check": _check_rules, "column": _column_rules}


def _table_rules(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], kinds: tuple[str, ...], prefix: bool
) -> DataFrame:
    """Every rule of ``kinds`` over every table, one aggregation pass per table.

    All rules of one table become columns of a single ``agg`` (so the table
    is scanned once) and are then stacked into (table_name, rule,
    n_violations) rows.
    """
    parts = []
    for name, spec in specs.items():
        rules = [
            ((f"{kind}:" if prefix else "") + rule, expr) for kind in kinds for rule, expr in _RULES[kind](spec)
        ]
        if not rules:
            continue
        wide = tables[name].agg(*[expr.alias(f"_r{i}") for i, (_, expr) in enumerate(rules)])
        stacked = F.array(
            *[F.struct(F.lit(r).alias("rule"), F.col(f"_r{i}").alias("n")) for i, (r, _) in enumerate(rules)]
        )
        parts.append(
            wide.select(F.inline(stacked)).select(
                F.lit(name).alias("table_name"), "rule", F.col("n").cast("bigint").alias("n_violations")
            )
        )
    return _union(parts)


def audit_keys(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Duplicates under every primary key and unique constraint (nulls compare equal).

    n_violations = rows - distinct key values.
    """
    return _table_rules(tables, specs, ("key",), prefix=False)


def _reference_rules(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], prefix: str
) -> DataFrame:
    """Orphan counts of every foreign key, one anti-join per referenced table.

    All references to one table (for example the eleven compound_key columns)
    are counted per distinct value and rule (combined map-side, so a value
    that a large share of rows points to crosses the shuffle once per task),
    unioned, and anti-joined with the referenced keys once; the counts of
    the orphan values are summed per rule.  Rules without orphans report 0.
    """
    users: dict[tuple[str, str], list[tuple[str, str, str]]] = {}
    all_rules = []
    for name, spec in specs.items():
        for col, ref_table, ref_col in spec.refs:
            rule = f"{prefix}ref:{col}->{ref_table}"
            users.setdefault((ref_table, ref_col), []).append((name, col, rule))
            all_rules.append((name, rule))
    if not all_rules:
        return tables[next(iter(tables))].sparkSession.createDataFrame([], RESULT_SCHEMA)
    found = []
    for (ref_table, ref_col), refs in users.items():
        values = _union(
            [
                tables[name]
                .filter(F.col(col).isNotNull())
                .select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.col(col).alias("_ref"))
                for name, col, rule in refs
            ]
        ).groupBy("table_name", "rule", "_ref").agg(F.count(F.lit(1)).alias("_n"))
        keys = tables[ref_table].select(F.col(ref_col).alias("_ref"))
        found.append(
            values.join(keys, "_ref", "left_anti").groupBy("table_name", "rule").agg(F.sum("_n").alias("_n"))
        )
    spark = found[0].sparkSession
    expected = spark.createDataFrame(all_rules, "table_name string, rule string")
    return expected.join(_union(found), ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_violations")
    )


def audit_references(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Orphans under every foreign key: non-null references matching no row."""
    return _reference_rules(tables, specs, "")


def audit_checks(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Rows failing a value check; a null outcome passes."""
    return _table_rules(tables, specs, ("check",), prefix=False)


def audit_columns(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Nulls in key and NOT NULL columns, and strings over their declared length."""
    return _table_rules(tables, specs, ("column",), prefix=False)


class IntegrityError(RuntimeError):
    """Raised by a strict audit when some rule finds violations."""


def graph_integrity_audit(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], strict: bool = False
) -> DataFrame:
    """All four audits; each rule is prefixed by its audit kind.

    Key, check and column rules of a table share one scan of it; foreign
    keys share one anti-join per referenced table.  With ``strict=True``
    the (small, one row per rule) result is evaluated and an
    ``IntegrityError`` lists every rule with violations.
    """
    result = _table_rules(tables, specs, ("key", "check", "column"), prefix=True).unionByName(
        _reference_rules(tables, specs, "reference:")
    )
    if strict:
        bad = result.filter(F.col("n_violations") > 0).collect()
        if bad:
            listing = ", ".join(f"{r.table_name} {r.rule}={r.n_violations}" for r in bad)
            raise IntegrityError(f"graph audit failed: {listing}")
    return result
