"""Connected components and hop distances on undirected graphs.

Edges have the columns ``node`` and ``other``, which can be of any type as long as it is the same. Both algorithms
use iterative joins. Each iteration is materialized as a table, so that neither the query plan nor its size estimate
grows across iterations. Intermediate files are deleted, leaving only those of the result.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tidemark.operators.skew import JoinLookup
from tidemark.own_files import JobScope
from tidemark.runtime import kept, new_scratch_path, delete_checkpoints, written


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return links.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def deduplicate_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, ignoring direction."""
    ordered = links.filter("node != other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return ordered.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, identified by a representative node.

    Uses randomized contraction: each iteration merges every node into the node with the lowest hash among
    itself and its neighbours. This removes a constant fraction of the nodes, so the number of iterations is
    logarithmic in the graph's size regardless of its diameter (Boegeholz, Brand and Todor, 2020).
    """
    with JobScope():
        return kept(_contract_until_converged(written(links.select("node", "other"))))


def _contract_until_converged(links: DataFrame) -> DataFrame:
    mappings: list[JoinLookup] = []
    while not links.isEmpty():
        node_key, other_key = (
            f"struct(xxhash64({c}, {len(mappings)}) AS draw, {c} AS node)"
            for c in ("node", "other")
        )
        leaders = (
            symmetrize_edges(links)
            .groupBy("node")
            .agg(expr(f"min(least({node_key}, {other_key})).node AS leader"))
        )
        mappings.append(JoinLookup(leaders, ["node"]))
        half_mapped = (
            mappings[-1].join(links).selectExpr("other AS node", "leader AS other")
        )
        contracted = written(
            deduplicate_edges(
                mappings[-1].join(half_mapped).selectExpr("leader AS node", "other")
            )
        )
        delete_checkpoints(links)
        links = contracted

    labels = written(
        (mappings.pop().table if mappings else links).toDF("node", "component")
    )
    for mapping in reversed(mappings):
        members = mapping.table.selectExpr("node AS follower", "leader AS node")
        labelled = JoinLookup(labels, ["node"], stored=True).join(members, "left")
        labels = written(
            labelled.selectExpr(
                "follower AS node", "coalesce(component, node) AS component"
            )
        )
    return labels


def compute_hop_distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    This is a multi-source breadth-first search, with ties going to the smallest source. The graph is undirected,
    so a frontier's neighbours are unvisited unless they are in the current or previous frontier, and no full
    visited set is needed. Each frontier is written as one partition of the output table.
    """
    spark = links.sparkSession
    folder = new_scratch_path(spark, "hops")
    frontier = written(
        sources.select("node").distinct().selectExpr("node", "node AS source"),
        f"{folder}/hops=0",
    )
    with JobScope():
        _write_frontiers(
            symmetrize_edges(written(links.select("node", "other"))), frontier, folder
        )
    schema = frontier.withColumn("hops", lit(0)).schema
    return spark.read.schema(schema).parquet(folder).select("node", "hops", "source")


def _write_frontiers(links: DataFrame, frontier: DataFrame, folder: str) -> None:
    previous = frontier
    for hops in count(1):
        lookup = JoinLookup(frontier, ["node"], stored=True)
        if lookup.is_empty:
            break
        neighbours = lookup.join(links).selectExpr(
            "other AS node", "source", "false AS known"
        )
        visited = frontier.union(previous).withColumn("known", lit(True))
        reached = (
            neighbours.union(visited)
            .groupBy("node")
            .agg(F.min("source").alias("source"), F.max("known").alias("known"))
        )
        previous = frontier
        frontier = written(
            reached.filter("NOT known").drop("known"), f"{folder}/hops={hops}"
        )
