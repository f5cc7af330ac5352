"""Name matching against edit distances of all pairs, on made-up names."""

from __future__ import annotations

import random
import unicodedata

import pytest

from pharmgraph.operators.name_matching import drug_name_matches

DRUGS = "drug_seq long, drugbank_id string, drug_name string, chembl_id string"
MOLECULES = "chembl_id string, pref_name string, molecule_synonyms array<struct<syn_type: string, synonyms: string>>"


def _plain(name):
    name = "".join(c for c in unicodedata.normalize("NFKD", name or "") if not unicodedata.combining(c))
    return " ".join(name.lower().split())


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def _variant(rng, name):
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "a", "é", " ", "X"]) + name[at + rng.randrange(2) :]
    return name


@pytest.mark.parametrize("max_distance", [0, 1, 2])
def test_nearest_names_match_all_pairs(spark, max_distance):
    rng = random.Random(max_distance)
    words = ["".join(rng.choice("abcdeo") for _ in range(rng.randrange(1, 12))) for _ in range(60)]
    molecules = []
    for i in range(80):
        synonyms = [("x", _variant(rng, rng.choice(words))) for _ in range(rng.randrange(4))]
        molecules.append((f"M{i}", rng.choice([None, "", rng.choice(words).upper()]), rng.choice([None, synonyms, [("x", None), *synonyms]])))
    molecules.append(("M80", "Acidum  ﬁnale", None))
    names = [_variant(rng, rng.choice(words)) for _ in range(120)] + [None, " ", "́", "a", "acidum finále\n"]
    ids = [None, "gone", "M3"]
    drugs = [(i, f"D{i}", name, ids[i % 3] if i < 120 else None) for i, name in enumerate(names)]
    want = set()
    for seq, drugbank_id, name, chembl_id in drugs:
        if chembl_id == "M3" or not _plain(name):
            continue
        found = {}
        for molecule, pref_name, synonyms in molecules:
            known = filter(None, map(_plain, [pref_name, *(s for _, s in synonyms or [])]))
            distance = min((_distance(_plain(name), k) for k in known), default=99)
            if distance <= max_distance:
                found[molecule] = distance
        nearest = [m for m, d in found.items() if d == min(found.values())]
        want |= {(seq, drugbank_id, m, found[m], len(nearest)) for m in nearest}
    got = drug_name_matches(spark.createDataFrame(drugs, DRUGS), spark.createDataFrame(molecules, MOLECULES), max_distance).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 20
