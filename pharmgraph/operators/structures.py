"""Molfile unnesting and circular (Morgan-style) fingerprints, all in Spark SQL.

A molecule's molfile, atoms and bonds all live in one row, so every step up
to the folded bit vector is a per-row expression over arrays: no shuffle,
no Python worker.  Only the table-shaped outputs (atom, bond and feature
rows) are exploded, and folding a feature *table* is one map-side-combined
aggregation.

Readable molfile (V2000 connection table): not null; the fourth line is a
counts line carrying ``V2000`` with the atom count in columns 1-3 and the
bond count in columns 4-6; the next lines are that many atom lines (element
symbol in columns 32-34) and bond lines (two atom numbers within range,
bond order 1 to 4 in columns 7-9); an ``M  END`` line follows.  LF and CRLF
line ends are both accepted.  Charges come from ``M  CHG`` property lines.

Circular features follow the extended-connectivity idea (Rogers and Hahn,
J. Chem. Inf. Model. 50(5), 2010): radius 0 identifies (element, degree,
charge); radius r identifies (r, the atom's radius r-1 identifier, the
sorted list of (bond order, neighbour's radius r-1 identifier)).  Sorting
the neighbour list makes identifiers independent of atom numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmgraph.functions.columns import let

DEFAULT_RADIUS = 2
_ATOMS = "array<struct<atom_idx:int,element:string,charge:int>>"
_BONDS = "array<struct<a:int,b:int,order:int>>"
DEFAULT_BITS = 2048


def _field(line: Column, start: int, length: int) -> Column:
    return F.trim(F.substring(line, start, length))


def _charge_pairs(tail: Column) -> Column:
    """(atom, charge) pairs of every ``M  CHG`` line, in file order."""
    tokens = F.transform(
        F.filter(tail, lambda ln: ln.startswith("M  CHG")),
        lambda ln: F.split(F.trim(F.substring(ln, F.lit(10), F.length(ln))), " +"),
    )
    return F.flatten(
        F.transform(
            tokens,
            lambda t: F.transform(
                F.filter(
                    F.sequence(F.lit(0), F.greatest(F.size(t) - 1, F.lit(0))),
                    lambda i: (i % 2 == 0) & (i + 1 < F.size(t)),
                ),
                lambda i: F.struct(
                    F.get(t, i).try_cast("int").alias("atom"),
                    F.get(t, i + 1).try_cast("int").alias("charge"),
                ),
            ),
        )
    )


def _connection_table(lines: Column, head: Column) -> Column:
    n_atoms, n_bonds = head["n_atoms"], head["n_bonds"]
    atom_lines = F.slice(lines, 5, n_atoms)
    bond_lines = F.slice(lines, n_atoms + 5, n_bonds)
    tail = F.slice(lines, n_atoms + n_bonds + 5, F.size(lines))

    def with_charges(chg: Column) -> Column:
        atoms = F.transform(
            atom_lines,
            lambda ln, k: F.struct(
                (k + 1).alias("atom_idx"),
                _field(ln, 32, 3).alias("element"),
                F.coalesce(
                    F.try_element_at(F.filter(chg, lambda p: p["atom"] == k + 1), F.lit(-1))["charge"],
                    F.lit(0),
                ).alias("charge"),
            ),
        )
        bonds = F.transform(
            bond_lines,
            lambda ln: F.struct(
                _field(ln, 1, 3).try_cast("int").alias("a"),
                _field(ln, 4, 3).try_cast("int").alias("b"),
                _field(ln, 7, 3).try_cast("int").alias("order"),
            ),
        )
        return F.struct(atoms.alias("atoms"), bonds.alias("bonds"))

    def check(g: Column) -> Column:
        atoms_ok = F.forall(g["atoms"], lambda at: F.length(at["element"]) > 0)
        bonds_ok = F.forall(
            g["bonds"],
            lambda x: F.coalesce(
                x["a"].between(1, n_atoms) & x["b"].between(1, n_atoms) & x["order"].between(1, 4),
                F.lit(False),
            ),
        )
        end_ok = F.exists(tail, lambda ln: F.rtrim(ln) == "M  END")
        return F.struct(
            (atoms_ok & bonds_ok & end_ok).alias("readable"),
            g["atoms"].alias("atoms"),
            g["bonds"].alias("bonds"),
        )

    return let(let(_charge_pairs(tail), with_charges), check)


def molfile_graph(molfile: Column) -> Column:
    """Parse a V2000 molfile into ``struct<readable, atoms, bonds>``.

    ``atoms`` is ``array<struct<atom_idx int, element string, charge int>>``
    (numbered from 1 in file order), ``bonds`` is
    ``array<struct<a int, b int, order int>>``.  Unreadable blocks give
    ``readable = false`` (or a null struct when even the counts line fails).
    """

    def with_lines(lines: Column) -> Column:
        counts = F.get(lines, 3)
        head = F.struct(
            _field(counts, 1, 3).try_cast("int").alias("n_atoms"),
            _field(counts, 4, 3).try_cast("int").alias("n_bonds"),
            F.coalesce(counts.contains("V2000"), F.lit(False)).alias("v2000"),
        )

        def with_head(h: Column) -> Column:
            shape_ok = F.coalesce(
                h["v2000"]
                & (h["n_atoms"] >= 0)
                & (h["n_bonds"] >= 0)
                & (F.size(lines) >= h["n_atoms"] + h["n_bonds"] + 5),
                F.lit(False),
            )
            return F.when(shape_ok, _connection_table(lines, h))

        return let(head, with_head)

    return F.when(molfile.isNotNull(), let(F.split(molfile, r"\r?\n"), with_lines))


def _spread(rows: DataFrame) -> DataFrame:
    """Deal rows out to all cores if they come in fewer pieces, as from one small file; else leave them in place."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, "molregno") if rows.rdd.getNumPartitions() < cores else rows


def parse_structures(molecules: DataFrame) -> DataFrame:
    """Per molecule: identifiers, ``readable`` flag, atom and bond arrays.

    Output: molregno, standard_inchi, standard_inchi_key, readable, atoms, bonds.
    Molecules without a structure or molfile are unreadable.  Molfiles, the
    widest column, are parsed in the task that reads them, unless a small
    table would leave cores idle.
    """
    s = F.col("molecule_structures")
    rows = molecules.select(
        "molregno",
        s["standard_inchi"].alias("standard_inchi"),
        s["standard_inchi_key"].alias("standard_inchi_key"),
        s["molfile"].alias("molfile"),
    )
    unreadable = F.struct(
        F.lit(False).alias("readable"),
        F.lit(None).cast(_ATOMS).alias("atoms"),
        F.lit(None).cast(_BONDS).alias("bonds"),
    )
    # The parse is emitted through a one-row generator: Catalyst keeps filters
    # on generator output above the generator, so a later "readable" filter
    # does not repeat the whole parse.
    parsed = F.array(F.coalesce(molfile_graph(F.col("molfile")), unreadable))
    return _spread(rows).select("molregno", "standard_inchi", "standard_inchi_key", F.inline(parsed))


_PART = "struct<part:string,atom_idx:int,element:string,charge:int,a:int,b:int,order:int>"


def structure_tables(molecules: DataFrame) -> DataFrame:
    """Atom, bond and reject rows of every molecule, told apart by ``part``.

    Columns: part, mol_id, atom_idx, element, charge, a, b, order.  Atoms and
    bonds appear only for readable molfiles; every other molecule is one
    ``reject`` row.  All three parts come from one pass over the molecules.
    """
    null_int = F.lit(None).cast("int")
    atom_rows = F.transform(
        "atoms",
        lambda at: F.struct(
            F.lit("atom").alias("part"), at["atom_idx"].alias("atom_idx"), at["element"].alias("element"),
            at["charge"].alias("charge"), null_int.alias("a"), null_int.alias("b"), null_int.alias("order"),
        ),
    )
    bond_rows = F.transform(
        "bonds",
        lambda x: F.struct(
            F.lit("bond").alias("part"), null_int.alias("atom_idx"), F.lit(None).cast("string").alias("element"),
            null_int.alias("charge"), x["a"].alias("a"), x["b"].alias("b"), x["order"].alias("order"),
        ),
    )
    reject = F.array(F.struct(F.lit("reject").alias("part"), *[F.lit(None).alias(c) for c in ("atom_idx", "element", "charge", "a", "b", "order")]).cast(_PART))
    rows = F.when(F.col("readable"), F.concat(atom_rows, bond_rows).cast(f"array<{_PART}>")).otherwise(reject)
    return parse_structures(molecules).select(F.col("molregno").alias("mol_id"), F.inline(rows)).select(
        "part", "mol_id", "atom_idx", "element", "charge", "a", "b", "order"
    )


def readable_molecules(molecules: DataFrame) -> DataFrame:
    """(molregno, standard_inchi, standard_inchi_key) of molecules with a readable molfile."""
    return parse_structures(molecules).filter("readable").select("molregno", "standard_inchi", "standard_inchi_key")


def feature_arrays(atoms: Column, bonds: Column, radius: int = DEFAULT_RADIUS) -> Column:
    """Circular features of one molecule as ``array<struct<atom_idx, radius, feature>>``.

    Atoms without bonds carry only their radius-0 feature.
    """

    def with_neighbours(nbrs: Column) -> Column:
        f0 = F.transform(
            atoms,
            lambda at, k: F.xxhash64(F.lit(0), at["element"], F.size(F.get(nbrs, k)), at["charge"]),
        )

        def grow(prev: Column, r: int) -> Column:
            return F.transform(
                nbrs,
                lambda nb, k: F.when(
                    F.size(nb) > 0,
                    F.xxhash64(
                        F.lit(r),
                        F.get(prev, k),
                        F.array_sort(
                            F.transform(
                                nb,
                                lambda e: F.struct(
                                    e["order"].alias("order"),
                                    F.get(prev, e["nbr"] - 1).alias("f"),
                                ),
                            )
                        ),
                    ),
                ),
            )

        def rows(level: Column, r: int) -> Column:
            return F.transform(
                level,
                lambda f, k: F.struct(
                    (k + 1).alias("atom_idx"), F.lit(r).alias("radius"), f.alias("feature")
                ),
            )

        def chain(prev: Column, r: int, acc: list[Column]) -> Column:
            out = acc + [rows(prev, r - 1)]
            if r > radius:
                return F.filter(F.concat(*out), lambda x: x["feature"].isNotNull())
            return let(grow(prev, r), lambda nxt: chain(nxt, r + 1, out))

        return let(f0, lambda p0: chain(p0, 1, []))

    neighbours = F.transform(
        atoms,
        lambda at: F.transform(
            F.filter(bonds, lambda x: (x["a"] == at["atom_idx"]) | (x["b"] == at["atom_idx"])),
            lambda x: F.struct(
                x["order"].alias("order"),
                F.when(x["a"] == at["atom_idx"], x["b"]).otherwise(x["a"]).alias("nbr"),
            ),
        ),
    )
    return let(neighbours, with_neighbours)


def dense_bits(bits: Column, n_bits: int = DEFAULT_BITS) -> Column:
    """Dense ``array<tinyint>`` of length ``n_bits`` with 1 at each position in ``bits``.

    ``bits`` must be distinct positions in ``[0, n_bits)``.  They are sorted,
    and each set bit contributes the run of zeros before it and a one, so
    the work per row grows with the number of set bits, not with ``n_bits``.
    """
    zero, one = F.lit(0).cast("tinyint"), F.lit(1).cast("tinyint")

    def build(sorted_bits: Column) -> Column:
        runs = F.transform(
            sorted_bits,
            lambda b, i: F.concat(
                F.array_repeat(zero, b - F.coalesce(F.get(sorted_bits, i - 1), F.lit(-1)) - 1),
                F.array(one),
            ),
        )
        last = F.coalesce(F.get(sorted_bits, F.size(sorted_bits) - 1), F.lit(-1))
        return F.concat(F.flatten(runs), F.array_repeat(zero, F.lit(n_bits - 1) - last))

    return let(F.array_sort(bits), build)


def fold_features(features: Column, n_bits: int = DEFAULT_BITS) -> Column:
    """Dense ``array<tinyint>`` of length ``n_bits``: 1 where some feature mod n_bits lands."""
    return dense_bits(F.array_distinct(F.transform(features, lambda f: F.pmod(f, F.lit(n_bits)).cast("int"))), n_bits)


def circular_features(molecules: DataFrame, radius: int = DEFAULT_RADIUS) -> DataFrame:
    """One row per (mol_id, atom_idx, radius) of every readable molecule."""
    return (
        parse_structures(molecules)
        .filter("readable")
        .select(
            F.col("molregno").alias("mol_id"),
            F.inline(feature_arrays(F.col("atoms"), F.col("bonds"), radius)),
        )
    )


def fold_fingerprint(features: DataFrame, n_bits: int = DEFAULT_BITS) -> DataFrame:
    """Fold a feature table (mol_id, feature) into one presence vector per molecule.

    The set of bit positions is combined map-side, so at most ``n_bits``
    values per molecule cross the shuffle whatever the feature count.
    """
    return features.groupBy("mol_id").agg(
        F.collect_set(F.pmod(F.col("feature"), F.lit(n_bits)).cast("int")).alias("_bits")
    ).select("mol_id", dense_bits(F.col("_bits"), n_bits).alias("fingerprint"))


def fingerprinted_molecules(
    molecules: DataFrame, radius: int = DEFAULT_RADIUS, n_bits: int = DEFAULT_BITS
) -> DataFrame:
    """Every molecule with its fingerprint and whether its molfile is readable.

    Columns: source ('chembl'), molregno, standard_inchi, standard_inchi_key,
    fingerprint (``array<tinyint>`` of ``n_bits``, null if unreadable),
    readable.  One pass, row by row.
    """
    feats = feature_arrays(F.col("atoms"), F.col("bonds"), radius)
    vector = fold_features(F.transform(feats, lambda x: x["feature"]), n_bits)
    return parse_structures(molecules).select(
        F.lit("chembl").alias("source"),
        "molregno",
        "standard_inchi",
        "standard_inchi_key",
        F.when(F.col("readable"), vector).alias("fingerprint"),
        "readable",
    )


def chembl_fingerprints(
    molecules: DataFrame, radius: int = DEFAULT_RADIUS, n_bits: int = DEFAULT_BITS
) -> DataFrame:
    """The fingerprint staging rows: one per readable molfile."""
    return fingerprinted_molecules(molecules, radius, n_bits).filter("readable").drop("readable")
