"""Column-level helpers: missing markers, deterministic picks, stable keys.

Everything here returns Spark ``Column`` expressions or lazily transformed
``DataFrame`` objects, so the work stays inside the JVM and within
whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Text values that stand for "no value" in structure strings, keys and ids
# of the natural-product source, besides SQL null.
MISSING_MARKERS = ("", "NA", "n.a.")

# Taxonomy and organism ids that stand for "no id" (``'NA'`` is a real id there).
INVALID_ID_MARKERS = ("", "n.a.")


def is_missing(col: Column) -> Column:
    """True when ``col`` is null or one of the missing markers (exact match)."""
    return col.isNull() | col.isin(*MISSING_MARKERS)


def null_if_missing(col: Column) -> Column:
    """``col`` unless it is null or a missing marker, else null."""
    return F.when(~is_missing(col), col)


def null_if_empty(col: Column) -> Column:
    """Empty text becomes null; anything else, white space included, is kept."""
    return F.when(col != "", col)


def valid_id(col: Column) -> Column:
    """True when a taxonomy or organism id is present (not null, ``''`` or ``'n.a.'``)."""
    return col.isNotNull() & ~col.isin(*INVALID_ID_MARKERS)


def stable_key(text: Column) -> Column:
    """A 60-bit surrogate key: the first 15 hex digits of ``md5(text)`` as a bigint.

    It needs no global sort or sequence, is identical on every rerun and
    every partitioning, and can be recomputed anywhere from the natural key.
    """
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda variable.

    Catalyst may inline a projected column into every place that reads it;
    inside a higher-order function that would re-evaluate the whole
    expression once per array element.  Binding through a one-element
    ``transform`` keeps the value computed exactly once.
    """
    return F.get(F.transform(F.array(value), body), 0)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Iterable[Column]
) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order`` (a total order).

    Expressed as ``row_number() == 1`` so Spark plans a group limit on the
    map side before the shuffle: a hot key sends at most one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
    )
