"""Connected components of a graph by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmgraph.llm.staging import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """``node, component`` for every linked node but the smallest of its component.

    ``component`` is the smallest node that can be reached.  Links from a
    node to itself and links with a null end say nothing and are left out.
    Each round is stored, and rounds end when one changes nothing; their
    number grows with the logarithm of the longest path, and a node with
    very many links never has them gathered in one place.
    """
    a, b = F.col(first), F.col(second)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "stars")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"), F.sum(F.hash("low", "high"))).first()
        if state == before:
            return edges.toDF("node", "component")
        before = state
