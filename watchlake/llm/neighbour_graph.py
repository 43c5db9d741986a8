"""Approximate nearest neighbours by cosine similarity, using greedy search on an NN-descent graph.

NN-descent (Dong et al., 2011) assumes that a neighbour's neighbour is likely to be a neighbour.
Each iteration runs a local join: nodes are grouped by shared neighbour and compared pairwise, and
each keeps its best candidates. The initial groups are random. A search starts at a node and follows
edges in both directions until its top candidates stop improving.

The graph has one node per distinct vector, so duplicates collapse into a single node. Traversal
uses int8 quantised codes; results are reranked on the original vectors in double precision.

Recall at a fixed beam width drops as the table grows, so every search estimates its recall against
brute force on a sample of its queries, and widens the beam until it meets the target.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial
from statistics import fmean, pstdev

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from watchlake.llm import arrays, vectors
from watchlake.llm import neighbour_lists as lists
from watchlake.operators.ranking import top_k
from watchlake.operators.rows import repartition_for_fanout
from watchlake.sources.scratch import Workspace

_ENTRY_POINTS = 8
# Split hubs whose group size exceeds this multiple of the degree.
_HUB_SPLIT_FACTOR = 3
_BROADCAST_BYTES = 1 << 24
_LISTS_PER_TASK = 10_000
_RECALL_SAMPLE_SIZE = 500
# The sampled recall must exceed the target by this many standard errors.
_MARGIN = 3
# Cosine similarities within this tolerance are treated as equal.
_ROUNDING_TOLERANCE = 1e-12
_BLOCK_ROWS = 1_000


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour index stored as two materialized tables.

    `members` has (id, vector, norm, node) for every indexed row. `links` has a `hub` node and a
    bounded array of its neighbours with their codes; a high-degree hub spans several rows. The
    graph has `nodes` nodes, each with up to `degree` outgoing neighbours.
    """

    members: DataFrame
    links: DataFrame
    dimensions: int
    entry_points: tuple[int, ...]
    nodes: int
    degree: int


def build_graph(
    embeddings: DataFrame,
    vector_col: str = "embedding",
    id_col: str = "vec_id",
    degree: int = 40,
    offers: int = 8,
    min_update_rate: float = 0.2,
) -> NeighbourGraph:
    """Build a graph index over the embeddings with `degree` neighbours per node.

    Each local join proposes the top `offers` candidates per node. Iteration stops once no more than
    `min_update_rate` of all neighbour entries change; the search does not need an exact graph.

    Rows are skipped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Shorter vectors are zero-padded.
    """
    with Workspace(embeddings.sparkSession) as workspace:
        members = workspace.result(
            _select_valid_vectors(embeddings, vector_col, id_col)
        )
        count, dimensions = members.selectExpr(
            "count(DISTINCT node)", "max(size(vector))"
        ).first()
        graph = workspace.save(_init_neighbour_lists(members, dimensions, count))
        initial_hub_count = count // degree + 1
        random_hubs_sql = f"transform(sequence(1, {degree}), lot -> pmod(xxhash64(node, lot), {initial_hub_count}))"
        hubs, update_count = array_distinct(expr(random_hubs_sql)), count * degree
        while update_count > min_update_rate * count * degree:
            edges = graph.select(
                "node", "code", _score_threshold(degree), explode(hubs).alias("hub")
            )
            join_groups = _split_skewed_hubs(edges, degree, count, workspace).drop(
                "hub"
            )
            local_join = partial(lists.introduce, offers=offers)
            candidates = _partition_and_sort(join_groups, "meeting", count).mapInArrow(
                local_join, lists.CANDIDATE_SCHEMA
            )
            graph, update_count = _merge_candidates(
                graph, candidates, degree, count, workspace
            )
            hubs = array_append("neighbours", col("node"))
        entry_rows = graph.select("node").orderBy("node").take(_ENTRY_POINTS)
        links = workspace.result(_links(graph, degree, count, workspace))
    entry_points = tuple(row.node for row in entry_rows)
    return NeighbourGraph(members, links, dimensions or 1, entry_points, count, degree)


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    vector_col: str = "embedding",
    id_col: str = "vec_id",
    k: int = 5,
    beam: int = 128,
    min_recall: float = 0.9,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's `k` approximate nearest neighbours.

    A search keeps its top `beam` nodes and ends once all of them have been expanded. It starts at
    the query's own node if the vector is indexed, otherwise at the graph's entry points.

    The beam is doubled until the lower confidence bound on sampled recall reaches `min_recall`.
    If a wider search would score as many edges as there are nodes, all queries fall back to brute
    force, which also covers disconnected parts of the graph.

    Rows with the same id count as one item, which is excluded from its own results and returned
    once, with its best score. Ties are broken by lowest id. Queries whose vectors are invalid or
    longer than all indexed vectors return no rows. Other columns are ignored.
    """
    with Workspace(queries.sparkSession) as workspace:
        valid_queries = _select_valid_vectors(queries, vector_col, id_col).filter(
            F.size("vector") <= graph.dimensions
        )
        count = queries.count()
        query_vectors = workspace.save(_limit_partitions(valid_queries, count))
        indexed_nodes = graph.members.select(
            "node", array("node").alias("own")
        ).distinct()
        start_nodes = coalesce("own", lit(list(graph.entry_points)).cast("array<long>"))
        initial_state = (
            _init_neighbour_lists(query_vectors, graph.dimensions, count)
            .join(indexed_nodes, "node", "left")
            .withColumn("fresh", start_nodes)
            .drop("own")
        )
        search_state, frontier_size = _save_neighbour_lists(
            _limit_partitions(initial_state, count), workspace
        )
        ground_truth = workspace.save(_sample_ground_truth(query_vectors, graph, k))
        while True:
            while frontier_size:
                candidates = _expand_frontier(search_state, graph, beam, frontier_size)
                search_state, frontier_size = _merge_candidates(
                    search_state, candidates, beam, count, workspace
                )
            results = workspace.save(
                _limit_partitions(
                    _rerank_exact(query_vectors, search_state, graph.members, k), count
                )
            )
            if _estimate_recall_lower_bound(results, ground_truth) >= min_recall:
                return workspace.result(results)
            beam *= 2
            # Edges are bidirectional, so a node averages up to twice `degree` edges.
            if beam * 2 * graph.degree >= graph.nodes:
                break
            # Reset the frontier to revisit candidates that the narrower beam pruned.
            reset_state = search_state.withColumn("fresh", col("neighbours"))
            search_state, frontier_size = _save_neighbour_lists(
                reset_state, workspace, search_state, results
            )
        exact_neighbours = (
            _brute_force_knn(query_vectors, graph, k)
            .groupBy("node")
            .agg(collect_set("reached").alias("neighbours"))
        )
        return workspace.result(
            _limit_partitions(
                _rerank_exact(query_vectors, exact_neighbours, graph.members, k), count
            )
        )


def _expand_frontier(
    search_state: DataFrame, graph: NeighbourGraph, beam: int, frontier_size: int
) -> DataFrame:
    """Generate candidates for each search from the edges of its frontier (`fresh`) nodes."""
    frontier = search_state.select(
        "node", "code", _score_threshold(beam), explode("fresh").alias("hub")
    )
    # Broadcast a small frontier to avoid shuffling the links table.
    if frontier_size * (graph.dimensions + 48) <= _BROADCAST_BYTES:
        frontier = broadcast(frontier)
    return graph.links.join(frontier, "hub").mapInArrow(
        lists.expand, lists.CANDIDATE_SCHEMA
    )


def _sample_ground_truth(
    queries: DataFrame, graph: NeighbourGraph, k: int
) -> DataFrame:
    """Return the exact result count (`due`) and minimum score (`bar`) per sampled `query_id`."""
    sample = (
        queries.select("id")
        .distinct()
        .orderBy(xxhash64("id"))
        .take(_RECALL_SAMPLE_SIZE)
    )
    return (
        _brute_force_knn(
            queries.filter(col("id").isin([row.id for row in sample])), graph, k
        )
        .groupBy("query_id")
        .agg(F.count("*").alias("due"), F.min("score").alias("bar"))
        .transform(_limit_partitions, len(sample))
    )


def _estimate_recall_lower_bound(results: DataFrame, ground_truth: DataFrame) -> float:
    """Estimate a lower confidence bound on overall recall from the sampled queries."""
    sample = ground_truth.collect()
    if not sample:
        return 1.0
    true_positives = results.join(broadcast(ground_truth), "query_id").filter(
        f"score >= bar - {_ROUNDING_TOLERANCE}"
    )
    hits = Counter(row.query_id for row in true_positives.select("query_id").collect())
    recalls = [hits[row.query_id] / row.due for row in sample]
    return fmean(recalls) - _MARGIN * pstdev(recalls) / math.sqrt(len(recalls))


def _brute_force_knn(queries: DataFrame, graph: NeighbourGraph, k: int) -> DataFrame:
    """Return (query_id, vec_id, score, node, reached) for each query's exact top `k` neighbours.

    `node` is the query's node and `reached` is the neighbour's node.
    """
    count = queries.count()
    query_blocks = _group_into_blocks(queries, count, "asked")
    if count * (8 * graph.dimensions + 48) <= _BROADCAST_BYTES:
        query_blocks = broadcast(query_blocks)
    query_schema = queries.selectExpr("id AS query_id", "node").schema
    neighbour_schema = graph.members.selectExpr(
        "id AS vec_id", "node AS reached", "norm AS score"
    ).schema
    compare_blocks = partial(lists.compare_blocks, dimensions=graph.dimensions, k=k)
    scored = (
        _group_into_blocks(graph.members, graph.members.count(), "members")
        .crossJoin(query_blocks)
        .mapInArrow(
            compare_blocks, StructType([*query_schema, *neighbour_schema]).toNullable()
        )
        .groupBy("query_id", "vec_id")
        .agg(F.max(struct("score", "node", "reached")).alias("best"))
        .select("query_id", "vec_id", "best.*")
    )
    return top_k(scored, ["query_id"], [desc("score"), "vec_id"], k).drop("place")


def _group_into_blocks(rows: DataFrame, count: int, output_col: str) -> DataFrame:
    """Hash `count` rows into arrays of about `_BLOCK_ROWS` rows, each sorted by id."""
    block_id = pmod(xxhash64("id", "node"), lit(count // _BLOCK_ROWS + 1))
    sorted_rows = sort_array(collect_list(struct("id", "node", "norm", "vector")))
    partitioned = repartition_for_fanout(rows.withColumn("block", block_id), "block")
    return _limit_partitions(
        partitioned.groupBy("block").agg(sorted_rows.alias(output_col)).drop("block"),
        count,
    )


def _select_valid_vectors(
    embeddings: DataFrame, vector_col: str, id_col: str
) -> DataFrame:
    rows = embeddings.select(id_col, col(vector_col).cast("array<double>")).toDF(
        "id", "vector"
    )
    return (
        vectors.filter_valid_vectors(rows.dropna())
        .withColumn("node", xxhash64("vector"))
        .distinct()
    )


def _init_neighbour_lists(members: DataFrame, dimensions: int, count: int) -> DataFrame:
    @arrow_udf("binary")
    def encode(values: pa.Array) -> pa.Array:
        return arrays.to_binary_array(
            vectors.quantise(vectors.to_padded_matrix(values, dimensions))[0]
        )

    return _limit_partitions(members.dropDuplicates(["node"]), count).select(
        "node",
        encode("vector").alias("code"),
        array().cast("array<long>").alias("neighbours"),
        array().cast("array<float>").alias("scores"),
    )


def _score_threshold(size: int) -> Column:
    """Return the score a candidate must exceed to enter a neighbour list capped at `size`."""
    return coalesce(get("scores", size - 1), lit(lists.NO_SCORE).cast("float")).alias(
        "floor"
    )


def _partition_and_sort(rows: DataFrame, key: str, count: int) -> DataFrame:
    return _limit_partitions(
        repartition_for_fanout(rows, key).sortWithinPartitions(key), count
    )


def _limit_partitions(rows: DataFrame, count: int) -> DataFrame:
    """Coalesce to suit `count` neighbour lists, limiting task and file overhead per iteration."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(parallelism, count // _LISTS_PER_TASK))


def _split_skewed_hubs(
    edges: DataFrame, degree: int, count: int, workspace: Workspace
) -> DataFrame:
    """Add a `meeting` group key to each (node, hub) edge: one per hub, salted for skewed hubs."""
    salt_buckets = ceil(F.count("*") / (_HUB_SPLIT_FACTOR * degree)).alias("parts")
    skewed_hubs = workspace.save(
        _limit_partitions(
            edges.groupBy("hub").agg(salt_buckets).filter("parts > 1"), count
        )
    )
    salted_key = expr("xxhash64(hub, pmod(xxhash64(node, hub), coalesce(parts, 1)))")
    return (
        edges.join(skewed_hubs, "hub", "left")
        .withColumn("meeting", salted_key)
        .drop("parts")
    )


def _merge_candidates(
    current_lists: DataFrame,
    candidates: DataFrame,
    size: int,
    count: int,
    workspace: Workspace,
) -> tuple[DataFrame, int]:
    rows = current_lists.drop("fresh").unionByName(candidates, allowMissingColumns=True)
    merge = partial(lists.merge, size=size)
    merged = _partition_and_sort(rows, "node", count).mapInArrow(
        merge, lists.NEIGHBOUR_LIST_SCHEMA
    )
    return _save_neighbour_lists(merged, workspace, current_lists)


def _save_neighbour_lists(
    rows: DataFrame, workspace: Workspace, *superseded: DataFrame
) -> tuple[DataFrame, int]:
    """Save the neighbour lists and return them with their total number of `fresh` neighbours."""
    observation = Observation()
    table = workspace.save(
        rows.observe(observation, F.sum(F.size("fresh")).alias("fresh")), *superseded
    )
    return table, observation.get["fresh"] or 0


def _links(
    graph: DataFrame, degree: int, count: int, workspace: Workspace
) -> DataFrame:
    """Build bidirectional adjacency lists, including self-loops, with each target node's code."""
    directed_edges = graph.selectExpr(
        "node", "explode(array_append(neighbours, node)) AS other"
    )
    edges = directed_edges.selectExpr(
        "stack(2, node, other, other, node) AS (hub, node)"
    )
    distinct_edges = _split_skewed_hubs(edges, 2 * degree, count, workspace).distinct()
    edges_with_codes = distinct_edges.join(graph.select("node", "code"), "node")
    return (
        repartition_for_fanout(edges_with_codes, "meeting")
        .groupBy("meeting", "hub")
        .agg(collect_list(struct("node", "code")).alias("links"))
        .drop("meeting")
    )


def _rerank_exact(
    queries: DataFrame, search_state: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    # Identical vectors tie, so only their lowest ids can rank. Keep k + 1, as one may be the query.
    eligible_members = top_k(members, ["node", "norm"], ["id"], k + 1).selectExpr(
        "node AS reached", "id AS vec_id", "vector AS other", "norm AS other_norm"
    )
    cosine = vectors.dot("vector", "other") / (col("norm") * col("other_norm"))
    scored = (
        queries.join(search_state.select("node", "neighbours"), "node")
        .withColumn("reached", explode("neighbours"))
        .join(eligible_members, "reached")
        .filter("id != vec_id")
        .groupBy(col("id").alias("query_id"), "vec_id")
        .agg(F.max(cosine).alias("score"))
    )
    ranked = top_k(scored, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")
