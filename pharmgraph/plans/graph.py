"""The 28 graph tables: how each is derived, its constraints, and the full build.

``GraphFrames`` wires the operators together lazily; ``build_graph`` writes
the staging tables first, then every graph table in dependency order,
re-reading what it wrote so later tables start from stored data instead of
recomputing (and so a lost executor only repeats the current table).
Each table is written with ``mode("overwrite")``: a rerun after a stop
rewrites every table whole and gives identical contents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmgraph.operators import compounds as C
from pharmgraph.operators import hierarchies as H
from pharmgraph.operators import interactions as E
from pharmgraph.operators import natural_products as N
from pharmgraph.operators import structures as S
from pharmgraph.operators import targets as T
from pharmgraph.operators.audit import TableSpec, graph_integrity_audit
from pharmgraph.operators.drugs import drug_enzyme_actions
from pharmgraph.plans.workspace import files_state, is_written, stored_once
from pharmgraph.sources.csv_io import ENZYME_STAGING_COLUMNS
from pharmgraph.sources.drug_xml import parse_drugs
from pharmgraph.sources.tables import INPUT_TABLES, Inputs

GRAPH_TABLES = (
    "compound",
    "compound_mapping",
    "compound_properties",
    "compound_name",
    "compound_natural_product",
    "compound_fingerprint",
    "target",
    "target_protein_class",
    "protein_class_hierarchy",
    "target_subset",
    "compound_target_pd",
    "compound_metabolism",
    "compound_enzyme_effect",
    "atc",
    "atc_hierarchy",
    "compound_atc",
    "organism",
    "species",
    "genus",
    "family",
    "kingdom",
    "superkingdom",
    "organism_species",
    "species_genus",
    "genus_family",
    "family_kingdom",
    "kingdom_superkingdom",
    "organism_compound",
)

def _ck(col: str = "compound_key") -> tuple[str, str, str]:
    return (col, "compound", "compound_key")


def _tk(col: str) -> tuple[str, str, str]:
    return (col, "target", "target_key")


def _taxon_specs() -> dict[str, TableSpec]:
    specs: dict[str, TableSpec] = {r: TableSpec(key=(f"{r}_tax_id",)) for r in H.RANKS}
    node_of = {"org_id": ("organism", "org_id")}
    node_of.update({f"{r}_tax_id": (r, f"{r}_tax_id") for r in H.RANKS})
    for edge, child, parent in H.TAXON_EDGES:
        specs[edge] = TableSpec(
            key=(child, parent), refs=((child, *node_of[child]), (parent, *node_of[parent]))
        )
    return specs


GRAPH_SPECS: dict[str, TableSpec] = {
    "compound": TableSpec(
        key=("compound_key",),
        unique=(("compound_inchi_key",),),
        lengths=(("compound_key", 40), ("compound_inchi_key", 27)),
    ),
    "compound_mapping": TableSpec(
        key=("compound_key", "source", "source_id"), refs=(_ck(),), lengths=(("compound_key", 40),)
    ),
    "compound_properties": TableSpec(key=("compound_key",), refs=(_ck(),), lengths=(("compound_key", 40),)),
    "compound_name": TableSpec(
        key=("compound_key", "name_type", "name"),
        refs=(_ck(),),
        not_null=("name",),
        lengths=(("compound_key", 40),),
        checks=(("name_type", lambda: F.col("name_type").isin("pref_name", "synonym")),),
    ),
    "compound_natural_product": TableSpec(
        key=("compound_key", "source"),
        refs=(_ck(),),
        lengths=(("compound_key", 40),),
        checks=(("source", lambda: F.col("source").isin("chembl", "external_np")),),
    ),
    "compound_fingerprint": TableSpec(
        key=("compound_key", "fp_type"),
        refs=(_ck(),),
        not_null=("fp_type", "fingerprint"),
        lengths=(("compound_key", 40),),
    ),
    "target": TableSpec(
        key=("target_key",),
        unique=(("source", "source_target_id"),),
        not_null=("source", "source_target_id", "pref_name"),
    ),
    "target_protein_class": TableSpec(key=("target_key", "protein_class_id"), refs=(_tk("target_key"),)),
    "protein_class_hierarchy": TableSpec(key=("protein_class_id", "parent_id")),
    "target_subset": TableSpec(
        key=("child_target_key", "parent_target_key"),
        refs=(_tk("child_target_key"), _tk("parent_target_key")),
        not_null=("child_target_key", "parent_target_key"),
        checks=(("no_self", lambda: F.col("child_target_key") != F.col("parent_target_key")),),
    ),
    "compound_target_pd": TableSpec(
        key=("compound_key", "target_key", "action_type", "source"),
        key_nullable=("action_type",),
        refs=(_ck(),),
        lengths=(("compound_key", 40),),
    ),
    "compound_metabolism": TableSpec(
        key=None,
        refs=(_ck("substrate_compound_key"), _ck("metabolite_compound_key"), _tk("metabolism_target_key")),
        not_null=("source",),
        lengths=(("substrate_compound_key", 40), ("metabolite_compound_key", 40)),
    ),
    "compound_enzyme_effect": TableSpec(
        key=("compound_key", "enzyme_target_key", "effect_type", "source"),
        refs=(_ck(), _tk("enzyme_target_key")),
        not_null=("source",),
        lengths=(("compound_key", 40),),
        checks=(("effect_type", lambda: F.col("effect_type").isin(*E.EFFECT_ACTIONS)),),
    ),
    "atc": TableSpec(key=("atc_code",)),
    "atc_hierarchy": TableSpec(
        key=("child_atc", "parent_atc"),
        refs=(("child_atc", "atc", "atc_code"), ("parent_atc", "atc", "atc_code")),
    ),
    "compound_atc": TableSpec(
        key=("compound_key", "atc5_code", "source"),
        refs=(_ck(), ("atc5_code", "atc", "atc_code")),
        lengths=(("compound_key", 40),),
    ),
    "organism": TableSpec(key=("org_id",)),
    **_taxon_specs(),
    "organism_compound": TableSpec(
        key=("org_id", "compound_key"),
        refs=(("org_id", "organism", "org_id"), _ck()),
        lengths=(("compound_key", 40),),
    ),
}
GRAPH_SPECS = {name: GRAPH_SPECS[name] for name in GRAPH_TABLES}


class GraphFrames:
    """Lazy frames of every staging, intermediate and graph table.

    Any attribute may be replaced by a stored copy (``build_graph`` does so
    after each write); everything derived from it then starts from storage.
    """

    def __init__(self, inputs: Inputs, radius: int = S.DEFAULT_RADIUS, n_bits: int = S.DEFAULT_BITS):
        self.inputs = inputs
        self.radius = radius
        self.n_bits = n_bits

    # staging
    def _once(self, name: str, make: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """A table made from the molecules: parsed on first use, then read back while their files stay the same."""
        inputs = self.inputs
        return stored_once(inputs.spark, inputs.data_dir, name, ["molecules"], lambda: make(inputs["molecules"]))

    @cached_property
    def structures(self) -> DataFrame:
        name = f"fingerprinted-molecules-{self.radius}-{self.n_bits}"
        return self._once(name, lambda m: S.fingerprinted_molecules(m, self.radius, self.n_bits))

    @cached_property
    def readable(self) -> DataFrame:
        return self._once("readable-molecules", S.readable_molecules)

    @cached_property
    def chembl_fp(self) -> DataFrame:
        return self.structures.filter("readable").drop("readable")

    @cached_property
    def chembl_fp_rejects(self) -> DataFrame:
        return self.structures.filter("not readable").select("molregno")

    @cached_property
    def known_keys(self) -> DataFrame:
        return N.known_inchi_keys(self.inputs["molecules"])

    @cached_property
    def _np(self) -> tuple[DataFrame, DataFrame]:
        return N.resolve_products(self.inputs["np_compounds"], self.readable, self.known_keys)

    @cached_property
    def np_products(self) -> DataFrame:
        return self._np[0]

    @cached_property
    def np_fp(self) -> DataFrame:
        return N.add_fingerprints(self.np_products, self.chembl_fp)

    @cached_property
    def np_unresolved(self) -> DataFrame:
        return self._np[1]

    @cached_property
    def enzyme_action_extract(self) -> DataFrame:
        return drug_enzyme_actions(parse_drugs(self.inputs["drug_xml"]))

    @cached_property
    def enzyme_action(self) -> DataFrame:
        return self.enzyme_action_extract.select(*ENZYME_STAGING_COLUMNS)

    # compounds
    @cached_property
    def chembl_fp_ids(self) -> DataFrame:
        return C.attach_chembl_id(self.chembl_fp, self.inputs["molecules"])

    @cached_property
    def compound(self) -> DataFrame:
        return C.compound_registry(self.readable, self.np_products)

    @cached_property
    def mapping_chembl(self) -> DataFrame:
        return C.mapping_chembl(self.compound, C.attach_chembl_id(self.readable, self.inputs["molecules"]))

    @cached_property
    def mapping_np(self) -> DataFrame:
        return C.mapping_np(self.compound, self.np_products)

    @cached_property
    def compound_mapping(self) -> DataFrame:
        return self.mapping_chembl.unionByName(self.mapping_np)

    @cached_property
    def compound_properties(self) -> DataFrame:
        return C.compound_properties(self.compound, self.readable, self.inputs["molecules"])

    @cached_property
    def preferred_names(self) -> DataFrame:
        return C.preferred_names(self.compound_mapping, self.inputs["molecules"])

    @cached_property
    def synonym_names(self) -> DataFrame:
        return C.synonym_names(self.compound_mapping, self.inputs["molecules"])

    @cached_property
    def compound_name(self) -> DataFrame:
        return self.preferred_names.unionByName(self.synonym_names)

    @cached_property
    def compound_natural_product(self) -> DataFrame:
        return C.natural_product_tags(self.compound_mapping, self.inputs["molecules"])

    @cached_property
    def compound_fingerprint(self) -> DataFrame:
        return C.compound_fingerprint(self.compound, self.chembl_fp, self.np_fp)

    # targets
    @cached_property
    def target(self) -> DataFrame:
        return T.target_registry(self.inputs["targets"], self.inputs["target_types"])

    @cached_property
    def target_protein_class(self) -> DataFrame:
        return T.target_protein_classes(self.inputs["targets"], self.inputs["protein_classification"])

    @cached_property
    def protein_class_hierarchy(self) -> DataFrame:
        return T.protein_class_edges(self.inputs["protein_classification"])

    @cached_property
    def target_subset(self) -> DataFrame:
        return T.target_subset_edges(self.inputs["targets"], self.target)

    @cached_property
    def uniprot_targets(self) -> DataFrame:
        return T.uniprot_targets(self.inputs["targets"])

    @cached_property
    def single_protein_targets(self) -> DataFrame:
        return T.single_protein_targets(self.inputs["targets"])

    @cached_property
    def uniprot_target_keys(self) -> DataFrame:
        return T.uniprot_target_keys(self.single_protein_targets, self.target)

    # edges
    @cached_property
    def mechanism_edges(self) -> DataFrame:
        return E.mechanism_edges(
            self.inputs["drug_mechanism"], self.inputs["compound_records"], self.compound_mapping, self.target
        )

    @cached_property
    def np_activity_edges(self) -> DataFrame:
        return E.np_activity_edges(self.inputs["np_activities"], self.compound_mapping, self.target)

    @cached_property
    def compound_target_pd(self) -> DataFrame:
        return E.compound_target_pd(self.mechanism_edges, self.np_activity_edges)

    @cached_property
    def metabolism_chembl(self) -> DataFrame:
        return E.metabolism_chembl(
            self.inputs["metabolism"], self.inputs["compound_records"], self.compound_mapping, self.target
        )

    @cached_property
    def routed_enzyme_actions(self) -> DataFrame:
        return E.route_enzyme_actions(self.enzyme_action_extract)

    @cached_property
    def resolved_enzyme_drugs(self) -> DataFrame:
        return E.resolve_enzyme_drugs(self.routed_enzyme_actions, self.compound_mapping)

    @cached_property
    def metabolism_substrates(self) -> DataFrame:
        return E.metabolism_substrates(self.resolved_enzyme_drugs, self.uniprot_target_keys)

    @cached_property
    def metabolism_products(self) -> DataFrame:
        return E.metabolism_products(self.resolved_enzyme_drugs, self.uniprot_target_keys)

    @cached_property
    def compound_metabolism(self) -> DataFrame:
        return E.compound_metabolism(self.metabolism_chembl, self.metabolism_substrates, self.metabolism_products)

    @cached_property
    def compound_enzyme_effect(self) -> DataFrame:
        return E.enzyme_effect_edges(self.resolved_enzyme_drugs, self.uniprot_target_keys)

    # hierarchies
    @cached_property
    def atc(self) -> DataFrame:
        return H.atc_nodes(self.inputs["atc_classification"])

    @cached_property
    def atc_hierarchy(self) -> DataFrame:
        return H.atc_edges(self.inputs["atc_classification"])

    @cached_property
    def compound_atc(self) -> DataFrame:
        return H.compound_atc_edges(self.inputs["molecules"], self.compound_mapping)

    @cached_property
    def organism(self) -> DataFrame:
        return H.organism_nodes(self.inputs["species_info"])

    @cached_property
    def taxon_nodes(self) -> DataFrame:
        return H.taxon_nodes(self.inputs["species_info"])

    @cached_property
    def taxon_edges(self) -> DataFrame:
        return H.taxon_edges(self.inputs["species_info"])

    @cached_property
    def organism_compound(self) -> DataFrame:
        return H.organism_compound_edges(self.inputs["np_compounds"], self.compound_mapping, self.organism)

    def rank_table(self, rank: str) -> DataFrame:
        """One taxon node table: (<rank>_tax_id, <rank>_name)."""
        return self.taxon_nodes.filter(F.col("rank") == rank).select(
            F.col("tax_id").alias(f"{rank}_tax_id"), F.col("name").alias(f"{rank}_name")
        )

    def edge_table(self, edge: str) -> DataFrame:
        """One taxonomy edge table, named by its child and parent id columns."""
        _, child, parent = next(e for e in H.TAXON_EDGES if e[0] == edge)
        return self.taxon_edges.filter(F.col("edge") == edge).select(
            F.col("child_id").alias(child), F.col("parent_id").alias(parent)
        )

    def table(self, name: str) -> DataFrame:
        """Graph table ``name`` (one of ``GRAPH_TABLES``)."""
        if name in H.RANKS:
            return self.rank_table(name)
        if any(e[0] == name for e in H.TAXON_EDGES):
            return self.edge_table(name)
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in GRAPH_TABLES}


# Write order: each step may read tables stored by earlier steps.
_STAGING_STEPS = (
    ("structures", "enzyme_action_extract"),
    ("np_fp", "np_unresolved", "enzyme_action"),
)
_STAGES = (
    ("compound", "target"),
    ("compound_mapping",),
    tuple(t for t in GRAPH_TABLES if t not in ("compound", "compound_mapping", "target")),
)
# Stored tables that later steps read back instead of recomputing.
_REREAD = ("structures", "np_fp", "enzyme_action_extract", "compound", "compound_mapping", "target")
_PARTITION_BY = {"compound_mapping": ("source",)}
# Number of table writes of one step running as concurrent Spark jobs.
CONCURRENT_WRITES = 8


def _write(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _write_step(spark: SparkSession, g: GraphFrames, names: tuple[str, ...], folder: str) -> None:
    """Write the independent tables ``names`` below ``folder`` as concurrent Spark jobs.

    Small tables then do not leave cores idle while a large one runs.
    Stored tables in ``_REREAD`` replace their lazy frames afterwards.
    """
    frames = {name: g.table(name) if name in GRAPH_TABLES else getattr(g, name) for name in names}
    with ThreadPoolExecutor(max_workers=min(len(frames), CONCURRENT_WRITES)) as pool:
        done = [
            pool.submit(_write, df, f"{folder}/{name}", _PARTITION_BY.get(name, ()))
            for name, df in frames.items()
        ]
        for future in done:
            future.result()
    for name in names:
        if name in _REREAD:
            setattr(g, name, spark.read.parquet(f"{folder}/{name}"))


BUILD_STATE = "_build_state"
_STATE_SCHEMA = "state string, data_dir string, inputs string"


def inputs_state(inputs: Inputs) -> str:
    """A digest of the input tables' files; it changes when any of them does."""
    return files_state(inputs.spark, [f"{inputs.data_dir}/{name}.parquet" for name in INPUT_TABLES])


def record_build_state(spark: SparkSession, out_dir: str, state: str, data_dir: str, inputs: str) -> None:
    """Store state, input folder and input digest of the build below ``out_dir``, replacing the earlier record."""
    spark.createDataFrame([(state, data_dir, inputs)], _STATE_SCHEMA).coalesce(1).write.mode("overwrite").json(
        f"{out_dir}/{BUILD_STATE}"
    )


def build_state(spark: SparkSession, out_dir: str) -> tuple[str, str, str] | None:
    """(state, input folder, input digest) of the last build below ``out_dir``, or None when there is none.

    ``state`` is ``'building'`` from the start of a build until its last
    table is stored (and audited, in a strict build), then ``'complete'``; a
    stopped or rejected build stays ``'building'``.
    """
    try:
        rows = spark.read.schema(_STATE_SCHEMA).json(f"{out_dir}/{BUILD_STATE}").collect()
    except AnalysisException:
        return None
    return tuple(rows[0]) if len(rows) == 1 else None


def build_graph(spark: SparkSession, inputs: Inputs, out_dir: str, strict: bool = False) -> DataFrame:
    """Write the staging tables and all 28 graph tables below ``out_dir``.

    Layout: ``<out_dir>/staging/<name>`` for structures (every molecule with its
    fingerprint and whether it is readable), np_fp, np_unresolved,
    enzyme_action (nine loaded columns) and enzyme_action_extract (all ten
    extract columns), and ``<out_dir>/<table>`` for the graph
    (``compound_mapping`` partitioned by ``source``).  Staging tables are
    written first.  With ``strict``, a graph that breaks any of its constraints
    raises ``IntegrityError`` and the build isn't complete.  Returns
    (table_name, n_rows) of every graph table, counted from the stored files.
    ``<out_dir>/_build_state`` records whether the build finished (see
    ``build_state``).
    """
    state = inputs_state(inputs)
    record_build_state(spark, out_dir, "building", inputs.data_dir, state)
    g = GraphFrames(inputs)
    g.structures = S.fingerprinted_molecules(inputs["molecules"], g.radius, g.n_bits)
    _write_step(spark, g, _STAGING_STEPS[0], f"{out_dir}/staging")
    g.readable = g.chembl_fp.drop("fingerprint")
    _write_step(spark, g, _STAGING_STEPS[1], f"{out_dir}/staging")
    g.np_products = g.np_fp.drop("fingerprint")
    for step in _STAGES:
        _write_step(spark, g, step, out_dir)
    if strict:
        graph_integrity_audit(read_graph(spark, out_dir), GRAPH_SPECS, strict=True)
    record_build_state(spark, out_dir, "complete", inputs.data_dir, state)
    return graph_row_counts(read_graph(spark, out_dir))


def ensure_graph(spark: SparkSession, inputs: Inputs, out_dir: str) -> None:
    """Build the graph below ``out_dir`` unless a complete build of the same input files is stored there.

    Jobs that read the built graph (the audits) call this, so after one
    build in an application they read the stored tables instead of
    rebuilding.  A stopped build, changed input files or a missing table make
    it build again.
    """
    wanted = ("complete", inputs.data_dir, inputs_state(inputs))
    if build_state(spark, out_dir) != wanted or not all(is_written(spark, f"{out_dir}/{t}") for t in GRAPH_TABLES):
        build_graph(spark, inputs, out_dir)


class StoredGraph(Mapping):
    """The graph tables stored below one folder, each opened on first use.

    Opening a Parquet table reads its footer, so a job that needs four of
    the 28 tables opens only those four.  ``paths`` says where tables are that
    aren't in the folder itself.
    """

    def __init__(self, spark: SparkSession, out_dir: str, paths: Mapping[str, str] | None = None):
        self.spark = spark
        self.out_dir = out_dir
        self._paths = paths or {}
        self._open: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Where a table is stored."""
        return self._paths.get(name, f"{self.out_dir}/{name}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in GRAPH_TABLES:
            raise KeyError(name)
        if name not in self._open:
            self._open[name] = self.spark.read.parquet(self.path(name))
        return self._open[name]

    def __iter__(self) -> Iterator[str]:
        return iter(GRAPH_TABLES)

    def __len__(self) -> int:
        return len(GRAPH_TABLES)


def read_graph(spark: SparkSession, out_dir: str) -> StoredGraph:
    """The stored graph tables written by ``build_graph``, by table name."""
    return StoredGraph(spark, out_dir)


def graph_row_counts(graph: StoredGraph) -> DataFrame:
    """(table_name, n_rows) of every stored graph table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in graph.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
