"""A stored graph brought up to date from changed inputs, at the cost of what changed.

1. Each delivery is compared with the rows that it names, so a row that is put again
   unchanged counts as no change.
2. A table is looked at only if an input that it is made from has changed.
3. Changed molecules, natural products, activities and drugs touch some compounds.  The
   tables of compounds are derived anew for these alone, from all the evidence that is
   left: an edge goes when its last evidence goes, and not before.
4. The new rows are compared with the stored ones.  A table without a difference
   isn't written; the updated graph keeps the earlier file.

Molecules are the costly input: only changed ones are parsed.  What has no compound,
and edges whose other inputs changed, is derived whole.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmgraph.operators import natural_products as N
from pharmgraph.operators import structures as S
from pharmgraph.operators.compounds import CHEMBL, NP, compound_key
from pharmgraph.operators.drugs import drug_identifiers
from pharmgraph.plans.graph import CONCURRENT_WRITES, GRAPH_TABLES, GraphFrames, StoredGraph, graph_row_counts
from pharmgraph.sources.changes import ChangedInputs, changed_rows, delivered_rows
from pharmgraph.sources.drug_xml import parse_drugs
from pharmgraph.sources.tables import Inputs

STRUCTURES = "staging/structures"
_TABLES = "_tables"

_TARGETS = ("targets", "target_types")
_COMPOUNDS = ("molecules", "np_compounds")
#: For each table the inputs whose changes touch single compounds, and those after which it is derived whole.
MADE_FROM: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "compound": ((), _COMPOUNDS),
    "compound_mapping": ((), _COMPOUNDS),
    "compound_properties": (_COMPOUNDS, ()),
    "compound_name": (_COMPOUNDS, ()),
    "compound_natural_product": (_COMPOUNDS, ()),
    "compound_fingerprint": (_COMPOUNDS, ()),
    "target": ((), _TARGETS),
    "target_protein_class": ((), ("targets", "protein_classification")),
    "protein_class_hierarchy": ((), ("protein_classification",)),
    "target_subset": ((), _TARGETS),
    "compound_target_pd": ((*_COMPOUNDS, "np_activities"), ("drug_mechanism", "compound_records", *_TARGETS)),
    "compound_metabolism": ((), (*_COMPOUNDS, "metabolism", "compound_records", "drug_xml", *_TARGETS)),
    "compound_enzyme_effect": ((*_COMPOUNDS, "drug_xml"), _TARGETS),
    "atc": ((), ("atc_classification",)),
    "atc_hierarchy": ((), ("atc_classification",)),
    "compound_atc": (_COMPOUNDS, ()),
    "organism_compound": (_COMPOUNDS, ("species_info",)),
}
#: The first tables to settle, since others are derived from them.
_FIRST = ("target", "organism", "compound", "compound_mapping")


def made_from(table: str) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """See ``MADE_FROM``; organisms and their taxonomy come from one input."""
    return MADE_FROM.get(table, ((), ("species_info",)))


class _Store:
    """Intermediate and new tables below the update's folder."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def _touched_compounds(
    changed: Mapping[str, DataFrame], before: DataFrame, mapping: DataFrame, products: DataFrame
) -> DataFrame:
    """``compound_key`` of all compounds that changed rows have to do with, before or after.

    ``before`` and ``mapping`` are the crosswalk then and now, ``products`` the resolved
    natural products now.  Products take their fingerprint from a molecule with their InChI.
    """
    found = [changed_rows(before.select(*mapping.columns), mapping).select("compound_key")]

    def mapped(source: str, ids: DataFrame) -> DataFrame:
        own = mapping.filter(F.col("source") == source)
        return own.join(ids.toDF("source_id"), "source_id", "left_semi").select("compound_key")

    if "molecules" in changed:
        structures = changed["molecules"].select("molecule_structures.*")
        found.append(structures.select(compound_key("standard_inchi_key").alias("compound_key")))
        inchis = structures.select(F.col("standard_inchi").alias("np_inchi"))
        found.append(products.join(inchis, "np_inchi", "left_semi").select(compound_key("np_inchi_key").alias("compound_key")))
    for name in ("np_compounds", "np_activities"):
        if name in changed:
            found.append(mapped(NP, changed[name].select("np_id")))
    if "drug_xml" in changed:
        found.append(mapped(CHEMBL, drug_identifiers(parse_drugs(changed["drug_xml"])).select("chembl_id")))
    keys = found[0]
    for more in found[1:]:
        keys = keys.union(more)
    return keys.filter("compound_key is not null").distinct()


def _only(table: DataFrame, keys: DataFrame, column: str = "compound_key") -> DataFrame:
    return table.join(keys.toDF(column), column, "left_semi").select(*table.columns)


def _frames_of(g: GraphFrames, compounds: DataFrame) -> GraphFrames:
    """The same frames for some compounds only."""
    own = GraphFrames(g.inputs, g.radius, g.n_bits)
    keys = compounds.select(F.expr("substr(compound_key, 5)").alias("key"))
    own.target, own.organism = g.target, g.organism
    own.compound, own.compound_mapping = _only(g.compound, compounds), _only(g.compound_mapping, compounds)
    own.np_products = _only(g.np_products, keys, "np_inchi_key")
    of_products = _only(g.chembl_fp, own.np_products.select("np_inchi").distinct(), "standard_inchi")
    own.np_fp = N.add_fingerprints(own.np_products, of_products)
    own.chembl_fp = _only(g.chembl_fp, keys, "standard_inchi_key")
    own.readable = own.chembl_fp.drop("fingerprint")
    return own


def update_graph(
    spark: SparkSession, graph: StoredGraph, inputs: Inputs, changes: Mapping[str, DataFrame], out_dir: str
) -> DataFrame:
    """Write the tables of a stored graph that deliveries for its ``inputs`` change.

    The result, read by ``updated_graph``, equals a graph built from the changed inputs.
    ``out_dir`` must be a new folder; it gets the changed tables, and a list of where all
    tables are once they are complete, so a stopped update leaves the earlier graph as it was.
    Returns ``table_name, n_before, n_after, n_added, n_removed`` of every table; a row with
    a changed value counts as removed and added.
    """
    store = _Store(spark, out_dir)
    changed = {name: store(delivered_rows(inputs[name], rows), f"changed/{name}") for name, rows in changes.items()}
    changed = {name: rows for name, rows in changed.items() if not rows.isEmpty()}
    paths = {name: graph.path(name) for name in (*GRAPH_TABLES, STRUCTURES)}
    after = ChangedInputs(inputs, {name: changes[name] for name in changed})

    g = GraphFrames(after)
    g.structures = spark.read.parquet(paths[STRUCTURES])
    if "molecules" in changed:
        rows = changed["molecules"]
        parsed = S.fingerprinted_molecules(rows.filter("n > 0").drop("n"), g.radius, g.n_bits)
        kept = g.structures.join(rows.select("molregno"), "molregno", "left_anti")
        g.structures = store(kept.unionByName(parsed), STRUCTURES)
        paths[STRUCTURES] = f"{out_dir}/{STRUCTURES}"
    g.readable = g.chembl_fp.drop("fingerprint")
    for name in _FIRST:
        if not set(made_from(name)[1]) & set(changed):
            setattr(g, name, graph[name])

    def settle(name: str, compounds: DataFrame | None) -> tuple[str, int, int]:
        """Derive a table or the rows of some compounds, and write it if anything differs."""
        old = graph[name]
        if compounds is None:
            new = store(g.table(name).select(*old.columns), f"derived/{name}")
            before = old
        else:
            new = store(own.table(name).select(*old.columns), f"derived/{name}")
            before = _only(old, compounds)
        counts = F.coalesce(F.sum(F.greatest("n", F.lit(0))), F.lit(0)), F.coalesce(F.sum(F.greatest(-F.col("n"), F.lit(0))), F.lit(0))
        added, removed = changed_rows(before, new).agg(*counts).first()
        if added or removed:
            if compounds is not None:
                rest = old.join(compounds, "compound_key", "left_anti").select(*old.columns)
                store(rest.unionByName(new), name)
            paths[name] = f"{out_dir}/{name}" if compounds is not None else f"{out_dir}/derived/{name}"
        return name, added, removed

    counts = []
    for name in _FIRST:
        if set(made_from(name)[1]) & set(changed):
            counts.append(settle(name, None))
            setattr(g, name, spark.read.parquet(f"{out_dir}/derived/{name}"))
    rest = [n for n in GRAPH_TABLES if n not in _FIRST and {*made_from(n)[0], *made_from(n)[1]} & set(changed)]
    touched = None
    if any(not set(made_from(n)[1]) & set(changed) for n in rest):
        g.np_products = store(g.np_products, "derived/np_products")
        touched = store(_touched_compounds(changed, graph["compound_mapping"], g.compound_mapping, g.np_products), "touched")
        own = _frames_of(g, touched)
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        done = [pool.submit(settle, n, None if set(made_from(n)[1]) & set(changed) else touched) for n in rest]
        counts += [d.result() for d in done]

    differences = {name: (added, removed) for name, added, removed in counts}
    rows = [(r.table_name, r.n_rows, *differences.get(r.table_name, (0, 0))) for r in graph_row_counts(graph).collect()]
    spark.createDataFrame([(json.dumps(paths),)], "paths string").coalesce(1).write.text(f"{out_dir}/{_TABLES}")
    return spark.createDataFrame(
        [(name, n, n + added - removed, added, removed) for name, n, added, removed in rows],
        "table_name string, n_before long, n_after long, n_added long, n_removed long",
    )


def updated_graph(spark: SparkSession, out_dir: str) -> StoredGraph:
    """The graph after the update that was written to ``out_dir``; it can be updated again."""
    return StoredGraph(spark, out_dir, json.loads(spark.read.text(f"{out_dir}/{_TABLES}").first()[0]))
