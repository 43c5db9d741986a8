"""Tests comparing maximum inner product search with brute force."""

import numpy as np
import pyarrow as pa
import pytest

from watchlake.operators import inner_products
from watchlake.operators.inner_products import top_k_items


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(inner_products, "_FIRST_BLOCK_ITEMS", 16)
    monkeypatch.setattr(inner_products, "_BLOCK_ITEMS", 32)


def _create_vectors_df(spark, matrix):
    ids = pa.array(range(len(matrix)), pa.int32())
    features = pa.array(matrix.tolist(), pa.list_(pa.float32()))
    return spark.createDataFrame(pa.table({"id": ids, "features": features}))


def test_top_k_items_are_exact_with_block_pruning(spark, monkeypatch):
    rng = np.random.default_rng(0)
    users, items = (
        rng.integers(-3, 4, (count, 3)).astype(float) for count in (60, 336)
    )
    users[0] = 0
    items[40:] /= 64
    excluded = {
        (user, int(item))
        for user in range(60)
        for item in rng.integers(0, 40, user % 4)
    }
    excluded |= {(1, item) for item in range(334)} | {(2, item) for item in range(336)}
    excluded_table = pa.table(
        list(np.array(sorted(excluded), np.int32).T), ["user", "item"]
    )
    user_block_counts = []
    score_blocks = inner_products._best_in_blocks

    def count_and_score(user_blocks_df, *args):
        user_block_counts.append(user_blocks_df.count())
        return score_blocks(user_blocks_df, *args)

    monkeypatch.setattr(inner_products, "_best_in_blocks", count_and_score)
    vector_dfs = (_create_vectors_df(spark, matrix) for matrix in (users, items))
    actual = top_k_items(
        *vector_dfs, spark.createDataFrame(excluded_table), 3
    ).collect()

    item_norms = np.linalg.norm(items, axis=1)
    items_by_norm = np.argsort(-item_norms, kind="stable")
    expected, candidate_block_count = [], 0
    for user, scores in enumerate(users @ items.T):
        ranked = [
            n for n in np.argsort(-scores, kind="stable") if (user, n) not in excluded
        ]
        expected += [
            (user, item, scores[item], n + 1) for n, item in enumerate(ranked[:3])
        ]
        threshold = [
            *(scores[n] for n in ranked if n in items_by_norm[:16]),
            *[-np.inf] * 3,
        ][2]
        candidate_block_count += sum(
            np.linalg.norm(users[user]) * item_norms[items_by_norm[16::32]]
            >= threshold - 1e-9
        )
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert user_block_counts == [len(users), candidate_block_count]
