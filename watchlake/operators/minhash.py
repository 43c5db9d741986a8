"""Approximate nearest-neighbour search over sets using MinHash, iterated to a target recall."""

import math
import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)

from watchlake.operators.ranking import top_k
from watchlake.operators.rows import union_all, with_group_aggregates
from watchlake.session import task_count
from watchlake.sources.scratch import Workspace

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sort order i uses the MinHash values at i + offset. Pairwise differences between the offsets are
# distinct, so any two sort orders share at most one value.
_HASH_OFFSETS = (0, 1, 3, 7, 12)
_KEY_COLUMNS = tuple(f"key_{offset}" for offset in _HASH_OFFSETS)

# Bottom-k sketch size: candidate selection uses only this many of a set's smallest member hashes.
_SKETCH_SIZE = 1_000
# Target number of sets per cell of a sort order. Cells over four times this size are split.
_CELL_SETS = 8_192
_CELLS_PER_TASK = 16
# Row and column block sizes for the membership matrices.
_BLOCK_SETS = 256
_BLOCK_MEMBERS = 2_048
_PROBE_COUNT = 1_000


def find_nearest_sets(
    memberships: DataFrame,
    min_size: int = 1,
    threshold: float = 0.3,
    target_recall: float = 0.95,
) -> DataFrame:
    """Return each set's approximate nearest neighbour as (set_id, partner, shared, jaccard).

    Sets are sorted in several MinHash orders, where similar sets tend to be adjacent, and compared
    with their neighbours in each order (Bawa et al. 2005, "LSH Forest"). Unlike with hash buckets,
    large groups of near-duplicate sets add no extra cost. Only the neighbour selection is
    approximate; the overlap and Jaccard similarity of each returned pair are exact.

    Neighbours are compared in the task that sorts them, so each set is shuffled once per order
    regardless of the comparison window size. The window grows with the square root of the number of
    sets. Recall is estimated by comparing a sample of probe sets against all sets. Orders are added
    until the best match is found for a `target_recall` fraction of the probes whose best similarity
    is at least `threshold`.

    `memberships` must contain distinct (set_id, member) rows. Sets are only collected as sketches,
    so row size is bounded.
    """
    # One pass is enough if sets sharing a two-hash prefix fall within the comparison window.
    orders = math.ceil(math.log1p(-target_recall) / math.log1p(-(threshold**2)))
    with_sizes = with_group_aggregates(
        memberships, ["set_id"], F.count("*").alias("size")
    )
    with Workspace(memberships.sparkSession) as workspace:
        eligible = workspace.save(with_sizes.filter(col("size") >= min_size))
        hashed_members = eligible.dropna().withColumn("code", xxhash64("member"))
        sketches = workspace.save(_build_sketches(hashed_members))
        num_sets = sketches.count()
        ground_truth = workspace.save(
            _best_probe_similarities(sketches).filter(col("goal") >= threshold)
        )
        previous_matches = []
        for first_order in count(0, orders):
            signatures = workspace.save(
                sketches.join(
                    _build_signatures(hashed_members, first_order, orders), "set_id"
                )
            )
            candidates = union_all(
                [
                    _best_neighbours(signatures, num_sets, first_order, orders),
                    *previous_matches,
                ]
            )
            matches = workspace.save(
                _select_best_matches(candidates), signatures, *previous_matches
            )
            if _estimate_recall(ground_truth, matches) >= target_recall:
                return workspace.result(
                    _select_best_matches(
                        _score_candidate_pairs(matches, sketches, eligible)
                    )
                )
            previous_matches = [matches]


def _build_sketches(hashed_members: DataFrame) -> DataFrame:
    """Return (set_id, size, codes), where `codes` is a bottom-k sketch of the member hashes."""
    smallest_hashes = top_k(hashed_members, ["set_id"], ["code"], _SKETCH_SIZE)
    return smallest_hashes.groupBy("set_id", "size").agg(
        collect_list("code").alias("codes")
    )


def _build_signatures(hashed_members: DataFrame, first: int, orders: int) -> DataFrame:
    """Return (set_id, signature) with MinHash values for `orders` sort orders from `first` on."""
    seeds = range(first, first + orders + _HASH_OFFSETS[-1])
    minhash_exprs = ", ".join(f"min(hash({seed}, code))" for seed in seeds)
    return hashed_members.groupBy("set_id").agg(
        expr(f"array({minhash_exprs}) AS signature")
    )


def _best_neighbours(
    signed: DataFrame, sets: int, first: int, orders: int
) -> DataFrame:
    """Return (set_id, partner, jaccard) for each set's most similar neighbour in each sort order.

    Sets with the same first two sort keys go to the same cell. Oversized cells are split by
    salting.
    """
    num_cells = sets // _CELL_SETS + 1
    window_size = min(math.isqrt(sets) // 2, _CELL_SETS)
    sort_keys = (
        f"signature[order_no + {offset}] AS key_{offset}" for offset in _HASH_OFFSETS
    )
    cell_assignments = (
        signed.withColumn("order_no", expr(f"explode(sequence(0, {orders - 1}))"))
        .selectExpr("set_id", "size", "codes", "order_no", *sort_keys)
        .withColumn("cell", pmod(F.hash(*_KEY_COLUMNS[:2]), lit(num_cells)))
    )
    cell_sizes = cell_assignments.groupBy("order_no", "cell").agg(
        F.count("*").alias("load")
    )
    salt_expr = (
        f"int(pmod(hash(order_no + {first}, set_id), ceil(load / {4 * _CELL_SETS})))"
    )
    num_partitions = max(
        task_count(signed.sparkSession), orders * num_cells // _CELLS_PER_TASK
    )
    id_type = signed.schema["set_id"].dataType.simpleString()
    return (
        cell_assignments.join(broadcast(cell_sizes), ["order_no", "cell"])
        .withColumn("part", expr(salt_expr))
        .drop("load")
        .repartition(num_partitions, "order_no", "cell", "part")
        .groupBy("order_no", "cell", "part")
        .applyInArrow(
            lambda cell: _find_best_matches_in_cell(cell, window_size),
            f"set_id {id_type}, partner {id_type}, jaccard float",
        )
    )


def _find_best_matches_in_cell(cell: pa.Table, reach: int) -> pa.Table:
    """Find each set's best match among at least `reach` neighbours on either side in sort order.

    Ties are broken by lowest set id.
    """
    cell = cell.sort_by("set_id").combine_chunks()
    order = np.lexsort(
        [cell[name].to_numpy() for name in ("size", *reversed(_KEY_COLUMNS))]
    )
    sketches = cell.select(["size", "codes"])
    matches = np.zeros(len(cell), int)
    best_scores = np.zeros(len(cell), np.float32)
    for start in range(0, len(cell), _BLOCK_SETS):
        block, window = (
            np.sort(order[start : start + _BLOCK_SETS + lookahead])
            for lookahead in (0, reach)
        )
        similarities = _pairwise_jaccard(
            sketches.take(block), sketches.take(window), min_holders=2
        )
        similarities[np.arange(len(block)), np.searchsorted(window, block)] = 0
        for queries, candidates, axis in ((block, window, 1), (window, block, 0)):
            nearest = candidates[similarities.argmax(axis)]
            scores = similarities.max(axis)
            is_better = (scores > best_scores[queries]) | (
                (scores == best_scores[queries]) & (nearest < matches[queries])
            )
            matches[queries[is_better]], best_scores[queries[is_better]] = (
                nearest[is_better],
                scores[is_better],
            )
    ids = cell["set_id"]
    pairs = pa.table(
        {"set_id": ids, "partner": ids.take(matches), "jaccard": best_scores}
    )
    return pairs.filter(pa.array(best_scores > 0))


def _pairwise_jaccard(
    left: pa.Table, right: pa.Table, min_holders: int = 1
) -> np.ndarray:
    """Compute the Jaccard similarity matrix between the `left` and `right` sets.

    Values are estimates where a sketch is truncated. Only members that occur in at least
    `min_holders` of the right sets count towards the intersection.
    """
    hash_lists = [side["codes"].combine_chunks() for side in (left, right)]
    hashes = [side.flatten().to_numpy() for side in hash_lists]
    row_indices = [
        np.repeat(np.arange(len(side)), side.value_lengths().to_numpy())
        for side in hash_lists
    ]
    members, frequencies = np.unique(hashes[1], return_counts=True)
    common = pa.array(members[frequencies >= min_holders])
    common = common.filter(pc.is_in(common, pa.array(hashes[0])))
    column_indices = [
        pc.index_in(side, common).fill_null(-1).to_numpy() for side in hashes
    ]
    intersections = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), _BLOCK_MEMBERS):
        width = min(_BLOCK_MEMBERS, len(common) - start)
        indicators = [np.zeros((len(side), width), np.float32) for side in hash_lists]
        for matrix, rows, columns in zip(
            indicators, row_indices, column_indices, strict=True
        ):
            in_block = (start <= columns) & (columns < start + width)
            matrix[rows[in_block], columns[in_block] - start] = 1
        intersections += indicators[0] @ indicators[1].T
    left_sizes, right_sizes = (
        side["size"].to_numpy().astype(np.float32) for side in (left, right)
    )
    if max(left_sizes.max(), right_sizes.max()) > _SKETCH_SIZE:
        scale = np.maximum(np.maximum.outer(left_sizes, right_sizes) / _SKETCH_SIZE, 1)
        intersections = np.minimum(
            intersections * scale, np.minimum.outer(left_sizes, right_sizes)
        )
    return intersections / (np.add.outer(left_sizes, right_sizes) - intersections)


def _best_probe_similarities(sketches: DataFrame) -> DataFrame:
    """Return (set_id, goal) with each hash-sampled probe's maximum similarity to any other set."""
    probes = (
        sketches.orderBy(xxhash64("set_id"), "set_id").limit(_PROBE_COUNT).toArrow()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_ids = probes["set_id"].combine_chunks()
        best_scores = np.zeros(len(probes), np.float32)
        for batch in batches:
            for start in range(0, len(batch), _PROBE_COUNT):
                candidates = pa.Table.from_batches([batch.slice(start, _PROBE_COUNT)])
                similarities = _pairwise_jaccard(candidates, probes)
                self_indices = (
                    pc.index_in(candidates["set_id"], probe_ids)
                    .fill_null(-1)
                    .to_numpy()
                )
                similarities[self_indices >= 0, self_indices[self_indices >= 0]] = 0
                best_scores = np.maximum(best_scores, similarities.max(axis=0))
        yield pa.record_batch({"set_id": probe_ids, "goal": best_scores})

    id_type = sketches.schema["set_id"].dataType.simpleString()
    partition_scores = sketches.mapInArrow(
        score_partition, f"set_id {id_type}, goal float"
    )
    return partition_scores.groupBy("set_id").agg(F.max("goal").alias("goal"))


def _estimate_recall(ground_truth: DataFrame, matches: DataFrame) -> float:
    """Return the fraction of probes whose match is as similar as their brute-force best match."""
    recall_expr = "coalesce(avg(int(coalesce(jaccard, 0) >= goal)), 1)"
    return (
        ground_truth.join(matches, "set_id", "left").selectExpr(recall_expr).first()[0]
    )


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    return top_k(pairs, ["set_id"], [desc("jaccard"), "partner"], 1).drop("place")


def _score_candidate_pairs(
    candidates: DataFrame, sketches: DataFrame, eligible: DataFrame
) -> DataFrame:
    """Return exact (set_id, partner, shared, jaccard) for overlapping pairs, in both directions."""
    pairs = (
        candidates.join(
            sketches.selectExpr("set_id", "struct(size, set_id) AS this"), "set_id"
        )
        .join(
            sketches.selectExpr("set_id AS partner", "struct(size, set_id) AS other"),
            "partner",
        )
        .selectExpr(
            "least(this, other).set_id AS smaller",
            "greatest(this, other).set_id AS larger",
            "this.size + other.size AS sizes",
        )
    )
    return _count_shared(pairs.distinct(), eligible).selectExpr(
        "stack(2, smaller, larger, larger, smaller) AS (set_id, partner)",
        "shared",
        "shared / (sizes - shared) AS jaccard",
    )


def _count_shared(pairs: DataFrame, eligible: DataFrame) -> DataFrame:
    """Count each pair's shared members by semi-joining the smaller set against the larger."""
    # Force a sort-merge join: memberships look small enough to broadcast on disk, but are much
    # larger in memory.
    members = eligible.hint("merge")
    return (
        pairs.join(members.selectExpr("set_id AS smaller", "member"), "smaller")
        .join(
            members.selectExpr("set_id AS larger", "member"),
            ["larger", "member"],
            "left_semi",
        )
        .groupBy("smaller", "larger", "sizes")
        .agg(F.count("*").alias("shared"))
    )
