"""Title and viewer affinity based on co-viewing and play order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from watchlake.analytics.behaviour import build_user_timelines
from watchlake.functions.events import is_identified_play
from watchlake.functions.numbers import reaches_share
from watchlake.operators.graph import connected_components, page_rank
from watchlake.operators.itemsets import frequent_itemsets
from watchlake.operators.minhash import find_nearest_sets
from watchlake.operators.overlap import most_similar_sets
from watchlake.operators.rows import with_group_aggregates
from watchlake.operators.sequences import with_previous
from watchlake.sources.scratch import materialize


def get_user_title_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct (user_id, content_id) pairs from play events."""
    return (
        events.filter(is_identified_play()).select("user_id", "content_id").distinct()
    )


def title_moves(events: DataFrame) -> DataFrame:
    """Count users' consecutive plays of different titles as (source, target, weight) edges.

    A user's first play has a null source, so every played title appears as a target.
    """
    plays = (
        build_user_timelines(events)
        .filter(is_identified_play())
        .select("user_id", "second", "content_id")
    )
    return (
        with_previous(plays.distinct(), "user_id", "content_id")
        .selectExpr("previous.content_id AS source", "content_id AS target")
        .filter("source IS DISTINCT FROM target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def find_related_titles(
    events: DataFrame, top_n: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each title's `top_n` related titles by exact Jaccard similarity of their audiences."""
    audiences = get_user_title_pairs(events).selectExpr(
        "content_id AS set_id", "user_id AS member"
    )
    return most_similar_sets(audiences, top_n, min_shared).toDF(
        "content_id", "place", "related_id", "shared_viewers", "jaccard"
    )


def find_similar_viewers(events: DataFrame, min_titles: int = 5) -> DataFrame:
    """Match each viewer of at least `min_titles` titles to one with a similar play history."""
    histories = get_user_title_pairs(events).selectExpr(
        "user_id AS set_id", "content_id AS member"
    )
    return find_nearest_sets(histories, min_titles).toDF(
        "user_id", "similar_user_id", "shared_titles", "jaccard"
    )


def compute_title_pagerank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each title's weighted in-degree, out-degree and PageRank in the transition graph."""
    nodes, edges = _build_transition_graph(events)
    degrees = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, into, out)"
        )
        .groupBy("node")
        .agg(F.sum("into").alias("moves_in"), F.sum("out").alias("moves_out"))
    )
    return (
        page_rank(nodes, edges, damping)
        .join(degrees, "node", "left")
        .fillna(0)
        .selectExpr("node AS content_id", "moves_in", "moves_out", "score")
    )


def cluster_titles(
    events: DataFrame, min_transitions: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Cluster titles into connected components of the transition graph.

    An edge is kept only if its weight is at least `min_transitions` and at least `min_share` of
    its source's total outgoing weight.
    """
    nodes, edges = _build_transition_graph(events)
    strong_edges = with_group_aggregates(
        edges, ["source"], F.sum("weight").alias("departures")
    ).filter(
        (col("weight") >= min_transitions)
        & reaches_share(col("weight"), col("departures"), min_share)
    )
    assignments = nodes.join(
        connected_components(strong_edges), "node", "left"
    ).selectExpr("node AS content_id", "coalesce(component, node) AS cluster_id")
    return with_group_aggregates(
        assignments, ["cluster_id"], count("*").alias("cluster_size")
    )


def find_frequent_itemsets(
    events: DataFrame, min_viewers: int = 5, min_support: float = 0.02
) -> DataFrame:
    """Find all sets of co-viewed titles that meet both `min_viewers` and `min_support`."""
    basket_items = materialize(get_user_title_pairs(events).toDF("basket", "item"))
    num_viewers = basket_items.select("basket").distinct().count()
    min_count = max(min_viewers, math.ceil(num_viewers * Fraction(str(min_support))))
    return frequent_itemsets(basket_items, min_count).select(
        col("items").alias("titles"),
        size("items").alias("set_size"),
        col("baskets").alias("viewers"),
        (col("baskets") / num_viewers).alias("support"),
    )


def _build_transition_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return played titles as nodes and the transitions between them as weighted edges."""
    transitions = materialize(title_moves(events))
    return transitions.selectExpr("target AS node").distinct(), transitions.filter(
        "source IS NOT NULL"
    )
