"""Graph algorithms on edge-list DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.skew import join_aggregate
from cartlake.workspace import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of an undirected graph to its `root`, the minimum node of its component.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The edge count never grows, and each iteration halves long chains.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("neighbour"),
    )
    oriented_edges = oriented_edges.filter("node > neighbour")
    while not _is_star_forest(oriented_edges):
        symmetric_edges = oriented_edges.union(
            oriented_edges.select("neighbour", "node")
        )
        large_star = (
            _with_min_neighbour(symmetric_edges)
            .filter("neighbour > node")
            .select("neighbour", "lowest")
        )
        small_star = _with_min_neighbour(
            large_star.toDF(*oriented_edges.columns)
        ).select(F.explode(F.array(*oriented_edges.columns)), "lowest")
        oriented_edges = truncate_lineage(
            small_star.toDF(*oriented_edges.columns)
            .filter("node > neighbour")
            .distinct()
        )
    return oriented_edges.toDF("node", "root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("lowest")
    )
    return join_aggregate(edges, min_neighbours, ["node"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("neighbour", "node")).alias("is_upper", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("links")
    )
    return degrees.filter("is_upper = 1 AND links > 1").isEmpty()
