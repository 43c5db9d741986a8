"""PageRank and connected components as iterative joins, checkpointed to shared tables."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from watchlake.operators.rows import join_null_safe, with_group_aggregates
from watchlake.sources.scratch import Workspace, materialize

_CHECKPOINT_INTERVAL = 8


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank as (node, score) from `nodes` (node) and `edges` (source, target, weight).

    Dangling nodes distribute their score uniformly over all nodes. Scores sum to 1. Iteration stops
    when the L1 change in scores between two checkpoints falls below `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("out")
    )
    vertices = materialize(nodes.join(out_weights, "node", "left"))
    # Add zero-weight self-loops so that nodes without incoming edges stay in the result.
    transitions = materialize(
        edges.join(vertices, col("source") == col("node"))
        .selectExpr("node", "target", "weight / out AS share")
        .unionByName(vertices.selectExpr("node", "node AS target", "0D AS share"))
    )
    num_nodes, num_non_dangling = vertices.selectExpr("count(*)", "count(out)").first()
    if not num_non_dangling:
        return vertices.select("node", lit(1 / max(num_nodes, 1)).alias("score"))

    # Scores are scaled so that the uniform term (teleport plus dangling mass) is 1 per node.
    # The scale is only recomputed at checkpoints, which does not change the fixed point.
    next_score = (expr("sum(share * score)") * damping + 1).alias("score")
    target_node = col("target").alias("node")
    total_mass = num_nodes
    dangling_mass = num_nodes - num_non_dangling
    delta = math.inf
    with Workspace(nodes.sparkSession) as workspace:
        state = workspace.save(vertices.withColumn("score", lit(1.0)))
        while delta >= tolerance * total_mass:
            scale = ((1 - damping) * total_mass + damping * dangling_mass) / num_nodes
            previous_scores = scores = state.select(
                "node", "out", (col("score") / scale).alias("score")
            )
            for _ in range(_CHECKPOINT_INTERVAL):
                scores = (
                    transitions.join(scores, "node")
                    .groupBy(target_node)
                    .agg(next_score)
                )
            next_state = scores.join(
                previous_scores.withColumnRenamed("score", "before"), "node"
            )
            state = workspace.save(next_state, state)
            total_mass, dangling_mass, delta = state.selectExpr(
                "sum(score)",
                "sum(if(out IS NULL, score, 0))",
                "sum(abs(score - before))",
            ).first()
        return workspace.result(state).select(
            "node", (col("score") / total_mass).alias("score")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the undirected graph given by `edges` (source, target).

    Each component is labelled by its minimum node id; that node is omitted from the output. Uses
    the alternating large-star/small-star algorithm of Kiveris et al. (2014), "Connected Components
    in MapReduce and Beyond": paths shrink geometrically, the edge count never grows, and adjacency
    lists are never collected.
    """
    with Workspace(edges.sparkSession) as workspace:
        current_edges = workspace.save(
            edges.filter("source != target")
            .selectExpr(
                "greatest(source, target) AS high", "least(source, target) AS low"
            )
            .distinct()
        )
        while not _is_forest_of_stars(current_edges):
            current_edges = workspace.save(
                _small_star(_large_star(current_edges)), current_edges
            )
        return workspace.result(current_edges).selectExpr(
            "high AS node", "low AS component"
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    edges_with_min = join_null_safe(edges, min_neighbours, ["low"], "left")
    return edges_with_min.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_aggregates(edges, ["high"], F.min("low").alias("least"))
    return edges_with_min.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
