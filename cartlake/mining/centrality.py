"""PageRank on the directed graph of products added to a cart consecutively."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import sum_or_zero
from cartlake.operators.skew import join_aggregate
from cartlake.sources.folders import union_by_name
from cartlake.workspace import truncate_lineage, materialize

# Scores (two numbers per product) are broadcast for up to this many products, and shuffled above that.
MAX_BROADCAST_PRODUCTS = 2_000_000

EDGES_PER_TASK = 5_000_000

# A multiple of two and three, so that oscillations on short cycles are in phase at every convergence check.
STEPS_PER_CHECK = 6
MAX_CHECKS = 100

_CART_POSITION_KEY = ["order_id", "position"]


@dataclass(frozen=True)
class Hubs:
    """High-fan-out cart positions, stored implicitly to avoid materializing a quadratic number of edges.

    A hub represents an edge from each of its `entries` to each of its `exits`. Both have the cart position
    key columns and a `product_id`.
    """

    entries: DataFrame
    exits: DataFrame

    def relay(self, amounts: DataFrame) -> DataFrame:
        """Sum `amount` over each hub's entries and return the total for each of its exits."""
        hub_totals = (
            self.entries.join(amounts, "product_id")
            .groupBy(*_CART_POSITION_KEY)
            .agg(F.sum("amount").alias("amount"))
        )
        return join_aggregate(self.exits, hub_totals, _CART_POSITION_KEY).select(
            "product_id", "amount"
        )


@dataclass(frozen=True)
class CartGraph:
    """Product nodes with their `in_weight` and `out_weight`, and edges between consecutive cart positions.

    `edges` has a `product_id`, a `target` and a `weight`. A product on both sides of a hub gets a self-loop
    of weight -1, which cancels the self-loop implied by the hub.
    """

    nodes: DataFrame
    edges: DataFrame
    hubs: Hubs | None


def build_cart_graph(silver: DataFrame, max_fan_out: int = 8) -> CartGraph:
    """Build the cart graph from silver. A position with more than `max_fan_out` products becomes a hub."""
    lines = materialize(
        silver.selectExpr("order_id", "add_to_cart_order AS position", "product_id")
    )
    successors = lines.withColumn("position", F.col("position") - 1)
    hub_positions = materialize(
        lines.groupBy(*_CART_POSITION_KEY).count().filter(F.col("count") > max_fan_out)
    )
    products = lines.select("product_id").distinct()

    transitions = (
        lines.join(hub_positions, _CART_POSITION_KEY, "left_anti")
        .join(successors.withColumnRenamed("product_id", "target"), _CART_POSITION_KEY)
        .filter("product_id != target")
        .selectExpr("product_id", "target", "1 AS weight")
    )
    hubs, weights = None, [products]
    if not hub_positions.isEmpty():
        hubs = Hubs(
            *(
                materialize(side.join(hub_positions, _CART_POSITION_KEY, "left_semi"))
                for side in (lines, successors)
            )
        )
        transitions = transitions.union(
            hubs.entries.intersect(hubs.exits).selectExpr(
                "product_id", "product_id", "-1"
            )
        )
        unit_amounts = products.withColumn("amount", F.lit(1))
        weights.append(hubs.relay(unit_amounts).toDF("product_id", "in_weight"))
        weights.append(
            Hubs(hubs.exits, hubs.entries)
            .relay(unit_amounts)
            .toDF("product_id", "out_weight")
        )

    edges = materialize(
        transitions.groupBy("product_id", "target").agg(F.sum("weight").alias("weight"))
    )
    weights.append(edges.selectExpr("target AS product_id", "weight AS in_weight"))
    weights.append(edges.selectExpr("product_id", "weight AS out_weight"))
    totals = [sum_or_zero(name).alias(name) for name in ("in_weight", "out_weight")]
    return CartGraph(
        materialize(union_by_name(weights).groupBy("product_id").agg(*totals)),
        edges,
        hubs,
    )


def compute_product_centrality(
    graph: CartGraph,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_broadcast_products: int = MAX_BROADCAST_PRODUCTS,
) -> DataFrame:
    """Return the nodes with their PageRank, iterating until every score's relative change is within `tolerance`."""
    node_count = graph.nodes.count()
    if not node_count:
        return graph.nodes.withColumn("score", F.lit(0.0))
    walk = _RandomWalk(graph, damping, broadcast=node_count <= max_broadcast_products)
    try:
        return graph.nodes.join(
            _run_power_iteration(walk, graph.nodes, tolerance), "product_id"
        )
    finally:
        walk.edges.unpersist()


class _RandomWalk:
    """The PageRank update, scaled so that each product receives a teleport mass of 1 per step.

    Edges are cached with the partitioning that a step needs, so only scores are shuffled or broadcast.
    """

    def __init__(self, graph: CartGraph, damping: float, broadcast: bool):
        self.damping = damping
        self._hubs = graph.hubs
        self._broadcast = broadcast
        # Zero-weight self-loops keep every product in each step's output and carry its `out_weight`.
        self_loops = graph.nodes.selectExpr(
            "product_id", "product_id AS target", "0 AS weight", "out_weight"
        )
        num_partitions = max(
            self_loops.sparkSession.sparkContext.defaultParallelism,
            graph.edges.count() // EDGES_PER_TASK,
        )
        self.edges = union_by_name([graph.edges, self_loops]).repartition(
            num_partitions, "target" if broadcast else "product_id"
        )
        self.edges.persist().count()

    def step(self, scores: DataFrame) -> DataFrame:
        contributions = scores.selectExpr(
            "product_id", "score / greatest(out_weight, 1) AS amount"
        )
        if self._hubs:
            # With hubs, contributions are read twice, which would double the query plan at every step.
            contributions = truncate_lineage(contributions)
        if self._broadcast:
            contributions = F.broadcast(contributions)
        inflows = self.edges.join(contributions, "product_id").selectExpr(
            "target AS product_id", "amount * weight AS amount", "out_weight"
        )
        if self._hubs:
            inflows = union_by_name([inflows, self._hubs.relay(contributions)])
        return inflows.groupBy("product_id").agg(
            F.expr("max(out_weight) AS out_weight"),
            F.expr(f"1 + {self.damping}D * sum(amount) AS score"),
        )


def _run_power_iteration(
    walk: _RandomWalk, nodes: DataFrame, tolerance: float
) -> DataFrame:
    """Run power iteration from uniform scores, batching the steps between convergence checks into one query.

    Each check rescales the scores so that outgoing and incoming teleport mass balance. Error in a closed
    cycle decays only at the damping rate; once it dominates, it is removed by extrapolation
    (Haveliwala et al., "Computing PageRank using Power Extrapolation", 2003). On a long chain the error
    decays at the same rate but also propagates, so extrapolation is disabled as soon as it fails to help.
    """
    score = F.col("score")
    delta = F.col("score") - F.col("before")
    teleport_mass = F.when(
        F.col("out_weight") > 0, (1 - walk.damping) * score
    ).otherwise(score)
    metrics = (
        F.sum(score),
        F.avg(teleport_mass),
        F.sum(F.abs(delta)),
        F.max(F.abs(delta / score)),
    )
    slowest_decay = walk.damping**STEPS_PER_CHECK

    scores = nodes.withColumn("score", F.lit(1 / (1 - walk.damping)))
    previous_residual = math.inf
    applied_factor = 0.0
    extrapolation_factor = slowest_decay / (1 - slowest_decay)
    for _ in range(MAX_CHECKS):
        previous_scores = scores.selectExpr("product_id", "score AS before")
        for _ in range(STEPS_PER_CHECK):
            scores = walk.step(scores)
        scores = truncate_lineage(scores.join(previous_scores, "product_id"))
        total_score, mean_teleport, residual, max_relative_change = scores.agg(
            *metrics
        ).first()
        if max_relative_change <= tolerance:
            return scores.select("product_id", (score / total_score).alias("score"))
        is_slow = residual > 0.9 * slowest_decay * previous_residual
        if is_slow and applied_factor:
            extrapolation_factor = 0.0
        applied_factor = extrapolation_factor if is_slow else 0.0
        scores = scores.withColumn(
            "score",
            (score + applied_factor * delta)
            / (mean_teleport + applied_factor * (mean_teleport - 1)),
        )
        previous_residual = residual
    raise RuntimeError(
        f"PageRank did not converge in {MAX_CHECKS * STEPS_PER_CHECK} steps"
    )
