"""Drugs without a usable ChEMBL id, matched to molecules by name.

Names may differ in a few letters.  Comparing every drug name with every molecule
name isn't needed: a molecule name is cut into one piece more than letters may
differ, so at least one piece is left whole in any variant, hardly moved.  Drug names
look for those pieces where they can be, and only pairs that share one are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

MAX_DISTANCE = 2


@pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without accents, case and superfluous white space; null if nothing is left."""

    def plain(name: str | None) -> str | None:
        letters = (c for c in unicodedata.normalize("NFKD", name or "") if not unicodedata.combining(c))
        return " ".join("".join(letters).lower().split()) or None

    return names.map(plain)


def _pieces(name: Column, parts: int) -> Column:
    """A name's consecutive pieces, whose lengths depend on the length of the name only."""
    size = F.length(name)

    def piece(i: Column) -> Column:
        begin = F.floor(i * size / parts).cast("int")
        end = F.floor((i + 1) * size / parts).cast("int")
        return F.struct(size.alias("size"), i.alias("nth"), F.substring(name, begin + 1, end - begin).alias("piece"))

    return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), piece)


def _probes(name: Column, parts: int) -> Column:
    """What a variant's pieces can be: substrings at most ``parts - 1`` letters from their place."""
    reach = parts - 1
    shifts = F.sequence(F.lit(-reach), F.lit(reach))

    def of_size(size: Column) -> Column:
        def nth(i: Column) -> Column:
            begin = F.floor(i * size / parts).cast("int")
            length = F.floor((i + 1) * size / parts).cast("int") - begin
            places = F.filter(F.transform(shifts, lambda s: begin + s), lambda at: (at >= 0) & (at + length <= F.length(name)))
            return F.transform(
                places, lambda at: F.struct(size.alias("size"), i.alias("nth"), F.substring(name, at + 1, length).alias("piece"))
            )

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), nth))

    sizes = F.sequence(F.greatest(F.length(name) - reach, F.lit(1)), F.length(name) + reach)
    return F.array_distinct(F.flatten(F.transform(sizes, of_size)))


def similar_names(names: DataFrame, known: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(name, known, distance) of the known names nearest to each name, at most ``max_distance`` edits away.

    Both tables have a column ``name`` without repeats.  An edit inserts, deletes or
    replaces one character.
    """
    parts = max_distance + 1
    index = known.select(F.col("name").alias("known"), F.inline(_pieces(F.col("name"), parts)))
    probes = names.select("name", F.inline(_probes(F.col("name"), parts)))
    pairs = probes.join(index, ["size", "nth", "piece"]).select("name", "known").distinct()
    compared = pairs.withColumn("distance", F.levenshtein("name", "known", max_distance)).filter("distance >= 0")
    nearest = compared.groupBy("name").agg(F.min("distance").alias("distance"))
    return compared.join(nearest, ["name", "distance"]).select("name", "known", "distance")


def drug_name_matches(drugs: DataFrame, molecules: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Molecules whose names are nearest to that of a drug without a usable ChEMBL id.

    ``drugs`` has ``drug_seq, drugbank_id, drug_name, chembl_id``.  An id is usable if a
    molecule has it.  Preferred names and synonyms count alike.  Columns: drug_seq,
    drugbank_id, chembl_id, distance, n_candidates; with more than one candidate the
    match is unclear, and all are listed.
    """
    lost = drugs.join(molecules.select("chembl_id"), "chembl_id", "left_anti")
    lost = lost.select("drug_seq", "drugbank_id", plain_name("drug_name").alias("name")).filter("name is not null")
    every = F.concat(F.array("pref_name"), F.coalesce(F.col("molecule_synonyms.synonyms"), F.array().cast("array<string>")))
    written = molecules.select("chembl_id", F.explode(F.array_distinct(every)).alias("written")).filter("written is not null")
    plain = written.select("written").distinct().withColumn("known", plain_name("written")).filter("known is not null")
    known = written.join(plain, "written").select("chembl_id", "known").distinct().checkpoint()
    lost = lost.checkpoint()
    matches = similar_names(lost.select("name").distinct(), known.select(F.col("known").alias("name")).distinct(), max_distance)
    by_name = matches.join(known, "known").select("name", "chembl_id", "distance").distinct()
    counts = by_name.groupBy("name").agg(F.count("*").alias("n_candidates"))
    return lost.join(by_name.join(counts, "name"), "name").select(
        "drug_seq", "drugbank_id", "chembl_id", "distance", "n_candidates"
    )
