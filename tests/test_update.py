"""Graph updates against a full build from the changed inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pharmgraph.plans.graph import GRAPH_TABLES, build_graph, read_graph
from pharmgraph.plans.update import made_from
from pharmgraph.sources.tables import INPUT_TABLES, Inputs
from tests.conftest import as_multiset


def _rows(graph):
    return {name: as_multiset(df.select(*sorted(df.columns)).collect()) for name, df in graph.items()}


@pytest.fixture(scope="module")
def built(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("graph"))
    build_graph(spark, Inputs(spark, sf0001), out)
    graph = read_graph(spark, out)
    return graph, _rows(graph)


def _delivery(rows, change="put"):
    return rows.select(F.monotonically_increasing_id().alias("change_id"), F.lit(change).alias("change"), "*")


def test_every_table_is_made_from_known_inputs():
    assert all(set(made_from(t)[0] + made_from(t)[1]) <= set(INPUT_TABLES) for t in GRAPH_TABLES)
