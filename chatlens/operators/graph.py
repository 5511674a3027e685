"""Distributed connected components for large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    nullif,
)

from chatlens.operators.skew import MAX_HOT_KEYS, join_skewed
from chatlens.sources.scratch import materialize


def connected_components(edges: DataFrame, hot_nodes: int = MAX_HOT_KEYS) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node.

    `edges` has two columns, the endpoints of an undirected edge. This alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    so a path of n nodes converges in roughly log(n) iterations, the edge count never grows, and
    no node's adjacency list is ever collected in a single task.
    """
    current_edges = _materialize_canonical_edges(edges)
    while True:
        node_stats = _smallest_neighbours(
            current_edges.union(current_edges.select("neighbour", "node"))
        )
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        is_unconverged = (col("smallest") < col("node")) & (col("degree") > 1)
        node_count, unconverged_count = node_stats.agg(
            count("*"), count_if(is_unconverged)
        ).first()
        if not unconverged_count:
            return current_edges.select("node", col("neighbour").alias("root"))

        # Large-star: connect each node's larger neighbours to the minimum of it and its neighbours.
        large_star = _join_hubs(
            current_edges.toDF("neighbour", "node"), node_stats, node_count, hot_nodes
        )
        current_edges = _materialize_canonical_edges(
            large_star.select("neighbour", least("node", "smallest"))
        )

        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        small_star = _join_hubs(
            current_edges, _smallest_neighbours(current_edges), node_count, hot_nodes
        )
        endpoint = coalesce(nullif("neighbour", "smallest"), "node")
        current_edges = _materialize_canonical_edges(
            small_star.select(endpoint, "smallest")
        )


def _join_hubs(
    edges: DataFrame, node_stats: DataFrame, node_count: int, hot_nodes: int
) -> DataFrame:
    if node_count <= hot_nodes:
        return edges.join(broadcast(node_stats), "node")
    return join_skewed(edges, node_stats, "node", "degree", hot_nodes)


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("neighbour").alias("smallest"), count("*").alias("degree")
    )


def _materialize_canonical_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that node > neighbour, then deduplicate and materialize."""
    endpoints = edges.toDF("a", "b").filter(col("a") != col("b"))
    oriented = endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("neighbour")
    )
    return materialize(oriented.distinct(), "links")
