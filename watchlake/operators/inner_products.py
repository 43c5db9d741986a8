"""Exact top-k maximum inner product search (MIPS) with norm-based pruning."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, desc, expr

from watchlake.operators.ranking import top_k, with_position
from watchlake.sources.scratch import Workspace

_FIRST_BLOCK_ITEMS = 1_024
_BLOCK_ITEMS = 4_096
# Rounding to single precision can push a score slightly above its upper bound.
_ROUNDING_MARGIN = 1 + 1e-6

_NORM_EXPR = (
    "sqrt(aggregate(features, 0D, (total, x) -> total + double(x) * x)) AS length"
)
_NO_LOWER_BOUND = "double('-Infinity')"


def top_k_items(
    users: DataFrame, items: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Return each user's top `k` items as (user, item, score, place), breaking ties by lowest id.

    `users` and `items` have columns (id, features). The (user, item) pairs in `excluded` are
    omitted.

    An inner product is bounded by the product of the vector norms (Teflioudi et al. 2015, "LEMP"),
    so items are split into blocks by norm. The largest-norm block gives each user a score
    threshold, and blocks that cannot reach it are pruned. Each (user, block) pair yields at most
    `k` rows.
    """
    with Workspace(users.sparkSession) as workspace:
        users = workspace.save(users.selectExpr("id AS user", "features", _NORM_EXPR))
        items = workspace.save(_assign_blocks_by_norm(items))
        excluded = workspace.save(
            excluded.join(items, "item")
            .groupBy("user", "block")
            .agg(collect_list("item").alias("excluded"))
        )
        first_block_pairs = users.selectExpr(
            "user", "features", "0 AS block", f"{_NO_LOWER_BOUND} AS floor"
        )
        scored = workspace.save(_best_in_blocks(first_block_pairs, items, excluded, k))
        candidate_blocks = workspace.save(
            _find_candidate_blocks(users, items, scored, k)
        )
        if not candidate_blocks.isEmpty():
            scored = scored.unionByName(
                _best_in_blocks(candidate_blocks, items, excluded, k)
            )
        return workspace.result(top_k(scored, ["user"], [desc("score"), "item"], k))


def _assign_blocks_by_norm(items: DataFrame) -> DataFrame:
    """Return (item, features, length, block), with the largest-norm vectors in block 0."""
    with_norms = items.selectExpr("id AS item", "features", _NORM_EXPR)
    block_expr = f"int(greatest(0, ceil((position + 1 - {_FIRST_BLOCK_ITEMS}) / {_BLOCK_ITEMS})))"
    ranked = with_position(with_norms, [desc("length"), "item"])
    return ranked.selectExpr(*with_norms.columns, f"{block_expr} AS block")


def _find_candidate_blocks(
    users: DataFrame, items: DataFrame, scored: DataFrame, k: int
) -> DataFrame:
    """Return (user, features, block, floor) for blocks after 0 that may reach a user's top `k`."""
    max_norms = (
        items.filter("block > 0").groupBy("block").agg(F.max("length").alias("longest"))
    )
    thresholds = scored.groupBy("user").agg(
        expr(f"if(count(*) = {k}, min(score), NULL) AS floor")
    )
    return (
        users.join(thresholds, "user", "left")
        .withColumn("floor", expr(f"coalesce(floor, {_NO_LOWER_BOUND})"))
        .join(
            broadcast(max_norms),
            col("length") * col("longest") * _ROUNDING_MARGIN >= col("floor"),
        )
        .select("user", "features", "block", "floor")
    )


def _best_in_blocks(
    meetings: DataFrame, items: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Return (user, item, score) for the top `k` items of each (user, block) pair in `meetings`.

    Scores below the pair's `floor` threshold are dropped. Each block's users are hash-partitioned
    into tiles of about half the block size, and the block's items are replicated to every tile.
    """

    def score_tile(tile: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        item_ids = block["item"].to_numpy()
        thresholds = tile["floor"].to_numpy()
        rank = len(block["features"][0])
        user_matrix, item_matrix = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, rank)
            .astype(float)
            for table in (tile, block)
        )
        scores = (user_matrix @ item_matrix.T).astype(np.float32)
        rows = np.arange(len(tile))
        excluded_items = tile["excluded"].combine_chunks()
        excluded_rows = np.repeat(
            rows, excluded_items.value_lengths().fill_null(0).to_numpy()
        )
        scores[
            excluded_rows,
            np.searchsorted(item_ids, excluded_items.flatten().to_numpy()),
        ] = -np.inf
        results = []
        for _ in range(k):
            columns = scores.argmax(axis=1)
            top_scores = scores[rows, columns].astype(float)
            top_items = pa.table(
                {"user": tile["user"], "item": item_ids[columns], "score": top_scores}
            )
            results.append(
                top_items.filter(
                    pa.array((top_scores >= thresholds) & (top_scores > -np.inf))
                )
            )
            scores[rows, columns] = -np.inf
        return pa.concat_tables(results).combine_chunks()

    block_size = f"if(block = 0, {_FIRST_BLOCK_ITEMS}, {_BLOCK_ITEMS})"
    user_counts = meetings.groupBy("block").count()
    tile_counts = broadcast(
        user_counts.selectExpr("block", f"int(ceil(2 * count / {block_size})) AS tiles")
    )
    tiled_users = (
        meetings.join(excluded, ["user", "block"], "left")
        .join(tile_counts, "block")
        .selectExpr(
            "block AS user_block",
            "pmod(hash(user), tiles) AS tile",
            *("user", "features", "floor", "excluded"),
        )
    )
    replicated_items = items.join(tile_counts, "block").selectExpr(
        "block AS item_block",
        "explode(sequence(0, tiles - 1)) AS tile",
        "item",
        "features",
    )
    cogrouped = tiled_users.groupBy("user_block", "tile").cogroup(
        replicated_items.groupBy("item_block", "tile")
    )
    return cogrouped.applyInArrow(score_tile, "user int, item int, score double")
