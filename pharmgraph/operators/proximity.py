"""How near compounds, targets and organisms are to a drug in the graph, and through what.

Two nodes are linked if any edge of the relations below joins them, in either direction.
Nodes are written as type and id, such as ``target:12``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINKING_RELATIONS = (
    "organism_compound",
    "compound_target_pd",
    "compound_enzyme_effect",
    "metabolised_by",
    "produced_by",
    "metabolised_to",
)
MAX_LENGTH = 4
RESTART = 0.7
RELATIVE_ERROR = 1e-4


def node(kind: str | Column, identifier: str | Column) -> Column:
    """The name of a node."""
    return F.concat_ws(":", kind, identifier)


def links(edges: DataFrame) -> DataFrame:
    """Distinct (node, neighbour) of an edge list, each link in both directions and none from a node to itself."""
    ends = edges.filter(F.col("relation").isin(*LINKING_RELATIONS)).select(
        node("subject_type", "subject_id").alias("node"), node("object_type", "object_id").alias("neighbour")
    )
    return ends.union(ends.select("neighbour", "node")).filter("node != neighbour").distinct()


def most_metabolised_drug(metabolism: DataFrame) -> str | None:
    """The substrate with the most distinct enzymes, the smallest key of several; None without any."""
    counts = metabolism.dropna(subset=["substrate_compound_key"]).groupBy("substrate_compound_key")
    counts = counts.agg(F.count_distinct("metabolism_target_key").alias("n"))
    first = counts.orderBy(F.desc("n"), "substrate_compound_key").first()
    return first and first["substrate_compound_key"]


def organism_chains(linked: DataFrame, compound_key: str | None, max_length: int = MAX_LENGTH) -> DataFrame:
    """All shortest chains of links from organisms to a drug, through compounds and targets.

    ``linked`` has (node, neighbour), as from ``links``.  Columns: org_id, length (number
    of links, at most ``max_length``) and chain, the nodes from the organism to the drug
    joined by ' > '.

    First every node gets its distance to the drug, step by step and once only.  Then
    chains grow from the organisms along links that lead one step nearer, so each chain
    that is begun ends in a row of the result.
    """
    is_organism = F.col("node").startswith("organism:")
    linked = linked.filter(~F.col("neighbour").startswith("organism:")).checkpoint()
    inner = linked.filter(~is_organism)
    drug = linked.sparkSession.range(1).select(F.lit(f"compound:{compound_key}").alias("node"))
    reached, steps = [drug], []
    for length in range(1, max_length + 1):
        nearer = reached[-1].withColumnRenamed("node", "neighbour")
        step = inner.join(nearer, "neighbour").select("node", "neighbour")
        for earlier in reached:
            step = step.join(earlier, "node", "left_anti")
        steps.append(step.checkpoint())
        reached.append(steps[-1].select("node").distinct().checkpoint())

    chains, seen = None, None
    for length in range(1, max_length + 1):
        nearer = reached[length - 1].withColumnRenamed("node", "neighbour")
        begun = linked.filter(is_organism).join(nearer, "neighbour").select("node", "neighbour")
        if seen is not None:
            begun = begun.join(seen, "node", "left_anti")
        begun = begun.checkpoint()
        own = begun.select("node").distinct()
        seen = own if seen is None else seen.union(own)
        grown = begun.select("node", F.col("neighbour").alias("last"), F.concat_ws(" > ", "node", "neighbour").alias("chain"))
        for step in reversed(steps[: length - 1]):
            grown = grown.join(step.toDF("last", "next"), "last").select(
                "node", F.col("next").alias("last"), F.concat_ws(" > ", "chain", "next").alias("chain")
            )
        grown = grown.select(F.expr("substring(node, length('organism:') + 1)").alias("org_id"), F.lit(length).alias("length"), "chain")
        chains = grown if chains is None else chains.union(grown)
    return chains


def dealt_out(linked: DataFrame) -> DataFrame:
    """Links (id, to) kept by id, so that joins on it leave them where they are."""
    n_parts = int(linked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return linked.repartition(n_parts, "id").persist(StorageLevel.MEMORY_AND_DISK)


def moved_on(linked: DataFrame, scores: DataFrame) -> DataFrame:
    """(id, moved): the sum of ``last`` over all neighbours of each node."""
    moving = scores.filter("last > 0").select("id", "last").hint("shuffle_hash")
    return linked.join(moving, "id").groupBy(F.col("to").alias("id")).agg(F.sum("last").alias("moved"))


def nearness(linked: DataFrame, compound_key: str | None, restart: float = RESTART, relative_error: float = RELATIVE_ERROR) -> DataFrame:
    """The share of steps that an endless random walk from a drug spends at each node.

    At each step the walk returns to the drug with probability ``restart`` or else moves
    along one of the node's links, all equally likely.  Columns: node_type, node_id,
    score, for all nodes that the drug reaches; a drug without links scores 1, and without a
    drug there are no rows.

    A score is the sum of the chances to be at the node after 0, 1, 2, ... moves since the last
    return.  Every round adds one more move.  If no node's last chance was above ``c`` for
    each of its links, all later ones together are at most ``c * (1 - restart) / restart``
    for each link, as links go both ways.  The rounds end when that is within
    ``relative_error`` of every score and no new node was reached.

    Links are dealt out by node once and stay there.  A round moves only the last chances,
    summed for each neighbour before they leave, under short numbers instead of names.
    """
    spark = linked.sparkSession
    drug = f"compound:{compound_key}"
    nodes = linked.groupBy("node").agg(F.count("*").alias("n")).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    if nodes.filter(F.col("node") == drug).isEmpty():
        alone = [] if compound_key is None else [("compound", compound_key, 1.0)]
        return spark.createDataFrame(alone, "node_type string, node_id string, score double")
    ids = nodes.select("node", "id")
    linked = linked.join(ids, "node").select("id", "neighbour").join(ids.toDF("neighbour", "to"), "neighbour")
    linked = dealt_out(linked.select("id", "to"))
    # Values are kept for each link of a node, so a move only sums them.
    first = F.when(F.col("node") == drug, restart / F.col("n")).otherwise(0.0)
    scores = nodes.select("id", "n", first.alias("score"), first.alias("last")).checkpoint()
    n_reached, done = 1, False
    while not done:
        moved = moved_on(linked, scores)
        last = F.coalesce((1 - restart) * F.col("moved") / F.col("n"), F.lit(0.0))
        scores = scores.join(moved.hint("shuffle_hash"), "id", "left").select("id", "n", (F.col("score") + last).alias("score"), last.alias("last"))
        scores = scores.checkpoint()
        state = scores.filter("score > 0").agg(F.count("*").alias("n"), F.max("last").alias("last"), F.min("score").alias("score")).first()
        later = state["last"] * (1 - restart) / restart
        done = state["n"] == n_reached and later <= relative_error * state["score"]
        n_reached = state["n"]
    linked.unpersist()
    return (
        scores.filter("score > 0")
        .join(ids, "id")
        .select(
            F.substring_index("node", ":", 1).alias("node_type"),
            F.expr("substring(node, instr(node, ':') + 1)").alias("node_id"),
            (F.col("score") * F.col("n")).alias("score"),
        )
    )
