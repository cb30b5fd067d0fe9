"""Graph algorithms as iterative joins. Each iteration is checkpointed, so query plans stay small at any depth."""

from itertools import count, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.operators.joins import skew_join, bloom_prefilter
from kumopost.sources.workspace import materialize, scratch_tables

_LEVELS_PER_UNION = 16


def compute_hop_distances(start_nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """Compute the minimum `hops` from any start node to each `node` by breadth-first search; null if unreachable.

    The graph is an adjacency list: one row per node with an array of `targets`. Start nodes and targets
    that are not in the graph are ignored. The graph is checkpointed once. Each level prefilters the scan
    by its frontier, so it shuffles and writes only that frontier and its edges.
    """
    with scratch_tables(graph.sparkSession) as checkpoint:
        graph, frontier = checkpoint(graph.select("node", "targets")), checkpoint(
            start_nodes.select("node").distinct()
        )
        visited = frontier.withColumn("hops", F.lit(0))
        for hops in count(1):
            sources = bloom_prefilter(graph, frontier, ["node"]).join(
                frontier, "node", "left_semi"
            )
            neighbours = checkpoint(
                sources.selectExpr("explode(targets) AS node").distinct()
            )
            frontier = checkpoint(
                neighbours.join(
                    bloom_prefilter(visited, neighbours, ["node"]), "node", "left_anti"
                )
            )
            if frontier.isEmpty():
                return materialize(graph.select("node").join(visited, "node", "left"))
            visited = visited.union(frontier.withColumn("hops", F.lit(hops)))
            if hops % _LEVELS_PER_UNION == 0:
                visited = checkpoint(visited.hint("rebalance"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, given undirected (`node`, `other`) edges."""
    return nodes.join(component_roots(edges), "node", "left").selectExpr(
        "node", "nvl(component, node) AS component"
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Like `connected_components`, but return only non-root nodes (those connected to a smaller node).

    Edges are rewired until every component is a star, using the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    links = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    with scratch_tables(edges.sparkSession) as checkpoint:
        links, steps = checkpoint(links.distinct()), cycle((_large_star, _small_star))
        while not _is_star_forest(links):
            links = checkpoint(next(steps)(links))
        return materialize(links.toDF("node", "component"))


def _min_neighbours(links: DataFrame, node_alias: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = skew_join(
        links.withColumnRenamed("low", "via"),
        _min_neighbours(links, "via"),
        "via",
        "left",
    )
    return joined.selectExpr("high", "nvl(lowest, via) AS low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = skew_join(links, _min_neighbours(links, "high"), "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_leaf) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
