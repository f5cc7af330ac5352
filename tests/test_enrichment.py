"""Typical targets against exact fractions over all organisms and targets, on random links."""

from __future__ import annotations

import random
from fractions import Fraction
from math import comb

import pytest

from pharmgraph.operators.enrichment import tail_probability, typical_targets


def _tail(both, first, second, total):
    ways = sum(comb(second, k) * comb(total - second, first - k) for k in range(both, min(first, second) + 1))
    return Fraction(ways, comb(total, first))


def test_matches_exact_fractions(spark):
    rng = random.Random(3)
    made = {(f"o{int(rng.expovariate(0.2))}", f"c{rng.randrange(60)}") for _ in range(300)}
    acts = {(f"c{rng.randrange(20, 80)}", int(rng.expovariate(0.2))) for _ in range(300)}
    got = typical_targets(
        spark.createDataFrame([*made, *made], "org_id string, compound_key string"),
        spark.createDataFrame([*acts, *acts], "compound_key string, target_key long"),
    ).collect()
    both = {c for _, c in made} & {c for c, _ in acts}
    of_organism, of_target = {}, {}
    for organism, compound in made:
        of_organism.setdefault(organism, set()).update({compound} & both)
    for compound, target in acts:
        of_target.setdefault(target, set()).update({compound} & both)
    want = {}
    for organism, own in of_organism.items():
        for target, other in of_target.items():
            if own & other:
                counts = len(own & other), len(own), len(other), len(both)
                want[organism, target] = counts, _tail(*counts)
    values = sorted(p for _, p in want.values())
    rates = {p: p * len(values) / sum(v <= p for v in values) for p in set(values)}
    assert len(got) == len(want) > 100
    for r in got:
        counts, p = want[r.org_id, r.target_key]
        assert (r.n_both, r.n_organism, r.n_target, r.n_all) == counts
        assert r.p_value == pytest.approx(float(p), rel=1e-9)
        assert r.q_value == pytest.approx(float(min(q for v, q in rates.items() if v >= p)), rel=1e-9)


@pytest.mark.parametrize("counts", [(1, 1, 1, 1), (5, 9000, 9500, 20000), (4400, 9000, 9500, 20000), (4700, 9000, 9500, 20000)])
def test_probabilities_of_large_counts(counts):
    assert tail_probability(*counts) == pytest.approx(float(_tail(*counts)), rel=1e-7)


def test_no_links(spark):
    made = spark.createDataFrame([("o", "c")], "org_id string, compound_key string")
    assert typical_targets(made, spark.createDataFrame([], "compound_key string, target_key long")).count() == 0
