"""Publication of a built graph: only rows that keep every constraint, in one step for its readers."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmgraph.operators.audit import IntegrityError
from pharmgraph.operators.quarantine import RULES, judged
from pharmgraph.plans.graph import CONCURRENT_WRITES, GRAPH_SPECS, StoredGraph, read_graph
from pharmgraph.plans.workspace import remove

_VERSIONS = "_versions"


def _newest(spark: SparkSession, out_dir: str) -> tuple[int, str | None]:
    """Number and folder of the last publication below ``out_dir``; 0 and None before the first."""
    try:
        versions = spark.read.schema("number long, version string").json(f"{out_dir}/{_VERSIONS}")
    except AnalysisException:
        return 0, None
    newest = versions.agg(F.max(F.struct("number", "version")).alias("newest")).first()["newest"]
    return tuple(newest) if newest else (0, None)


def published_graph(spark: SparkSession, out_dir: str) -> StoredGraph | None:
    """The tables published last below ``out_dir``; None before the first publication."""
    _, version = _newest(spark, out_dir)
    return read_graph(spark, f"{out_dir}/{version}") if version else None


def publish_graph(spark: SparkSession, graph: StoredGraph, out_dir: str, strict: bool = False) -> DataFrame:
    """Publish the rows of a stored graph that break no rule, and quarantine the others.

    Each publication is a new folder below ``out_dir``.  When it is whole, its name is
    added to the list of versions, in which nothing is ever replaced: readers, who
    find the newest one through ``published_graph``, have a graph at any moment, and a
    publication that fails or stops changes nothing for them.
    Quarantined rows are in its ``quarantine`` table, as JSON with their table and
    the rules that they break.  With ``strict``, any such row raises
    ``IntegrityError``.  Returns ``table_name, n_built, n_published,
    n_quarantined``.
    """
    version = uuid.uuid4().hex
    folder, judgements = f"{out_dir}/{version}", f"{out_dir}/{version}-judged"
    published: dict[str, DataFrame] = {}

    def publish(name: str) -> tuple[str, int, int, int]:
        path = f"{judgements}/{name}"
        judged(graph[name], GRAPH_SPECS[name], published).write.parquet(path)
        rows = spark.read.parquet(path)
        good, bad = rows.filter(F.size(RULES) == 0).drop(RULES), rows.filter(F.size(RULES) > 0)
        n_built, n_bad = rows.agg(F.count("*"), F.count_if(F.size(RULES) > 0)).first()
        if strict and n_bad:
            broken = bad.select(F.explode(RULES).alias("rule")).distinct().orderBy("rule").collect()
            raise IntegrityError(f"{name}: {n_bad} rows break {', '.join(r.rule for r in broken)}")
        good.write.parquet(f"{folder}/{name}")
        quarantined = bad.select(RULES, F.to_json(F.struct(*good.columns)).alias("row"))
        quarantined.write.parquet(f"{folder}/quarantine/table_name={name}")
        return name, n_built, n_built - n_bad, n_bad

    counts = []
    try:
        for refers in (False, True):  # tables that others refer to refer to none themselves
            names = [name for name, spec in GRAPH_SPECS.items() if bool(spec.refs) == refers]
            with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
                counts += pool.map(publish, names)
            published |= {name: spark.read.parquet(f"{folder}/{name}") for name in names}
    finally:
        remove(spark, judgements)
    newest = spark.createDataFrame([(_newest(spark, out_dir)[0] + 1, version)], "number long, version string")
    newest.coalesce(1).write.mode("append").json(f"{out_dir}/{_VERSIONS}")
    return spark.createDataFrame(counts, "table_name string, n_built long, n_published long, n_quarantined long")
