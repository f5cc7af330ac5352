"""Typical potencies against plain Python, on random measurements with every kind of fault."""

from __future__ import annotations

import random
from statistics import median

import pytest

from pharmgraph.operators.compounds import CHEMBL, NP
from pharmgraph.operators.potencies import measurements, typical_potencies

ACTIVITY = (
    "activity_id long, np_id string, target_chembl_id string, activity_type string, "
    "activity_relation string, activity_value double, activity_units string"
)
COMPOUNDS = {"n1": "a", "n2": "a", "n3": "b", "n4": "c", "n5": "d"}
WEIGHTS = {"a": 250.0, "b": None, "c": 0.0}
TARGETS = {"t1": 1, "t2": 2}
FACTORS = {"nM": 1, "uM": 1000, "µM": 1000, "μM": 1000}


def _frames(spark, rows):
    mapping = [(key, NP, np_id) for np_id, key in COMPOUNDS.items()] + [("wrong", CHEMBL, "n9")]
    return (
        spark.createDataFrame(rows, ACTIVITY),
        spark.createDataFrame(mapping, "compound_key string, source string, source_id string"),
        spark.createDataFrame([*TARGETS.items()], "source_target_id string, target_key long"),
        spark.createDataFrame([*WEIGHTS.items()], "compound_key string, full_mwt double"),
    )


def _judged(np_id, target, kind, relation, value, unit):
    """Value in nM, or the reason against it."""
    key = COMPOUNDS.get(np_id)
    if kind not in ("IC50", "EC50", "GI50", "Ki", "Kd"):
        return "type"
    if relation != "=":
        return "relation"
    if value is None or not 0 < value < float("inf"):
        return "value"
    if unit not in FACTORS and unit != "ug/mL":
        return "unit"
    if key is None:
        return "compound"
    if target not in TARGETS:
        return "target"
    if unit == "ug/mL":
        return value * 1e6 / WEIGHTS[key] if WEIGHTS.get(key) else "weight"
    return value * FACTORS[unit]


def test_matches_plain_python(spark):
    rng = random.Random(4)
    values = [0.5, 1.0, 2.0, 3.5, 10.0, 0.0, -1.0, None, float("nan"), float("inf")]
    rows = [
        (
            i,
            rng.choice([*COMPOUNDS, "n1", "n2", "n9", None]),
            rng.choice(["t1", "t1", "t1", "t2", "t3", None]),
            rng.choice(["IC50", "IC50", "Ki", "ic50", None]),
            rng.choice(["=", "=", "=", "=", ">", None]),
            rng.choice(values[:5] * 3 + values),
            rng.choice([*FACTORS, "ug/mL", "ug/mL", "UM", None]),
        )
        for i in range(1500)
    ]
    measured = measurements(*_frames(spark, rows + rows[::3]))  # loaded twice in part
    want, reasons = {}, {}
    for i, np_id, target, kind, *rest in rows:
        result = _judged(np_id, target, kind, *rest)
        if isinstance(result, str):
            reasons[i] = result
        else:
            want.setdefault((COMPOUNDS[np_id], TARGETS[target], kind), []).append(result)
    set_aside = measured.filter("reason is not null").collect()
    assert len(set_aside) == len(reasons) and {r.activity_id: r.reason for r in set_aside} == reasons
    assert set(reasons.values()) == {"type", "relation", "value", "unit", "compound", "target", "weight"}
    got = typical_potencies(measured).collect()
    assert len(got) == len(want)
    for r in got:
        own = want[r.compound_key, r.target_key, r.activity_type]
        assert (r.n_measurements, r.median_nm) == (len(own), pytest.approx(median(own), rel=1e-12))


def test_no_measurements(spark):
    assert typical_potencies(measurements(*_frames(spark, []))).count() == 0
