"""Tests that near-duplicate search over quantised blocks finds exactly the brute-force links."""

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import (
    INVALID_VECTORS,
    brute_force_components,
    create_embeddings_df,
)
from watchlake.llm.vector_duplicates import QuantisedVectors, link_near_duplicates


def _normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_links_and_components_match_brute_force_across_cells_and_blocks(
    spark, many_seams
):
    rng = np.random.default_rng(1)
    dense_cluster = rng.normal(1, 0.13, (150, 4)) * rng.uniform(0.01, 100, (150, 1))
    vectors = np.concatenate(
        [rng.normal(size=(400, 4)), dense_cluster, np.ones((40, 4))]
    )
    labels = rng.integers(0, 2, len(vectors))
    is_linked = (
        _normalise_vectors(vectors) @ _normalise_vectors(vectors).T >= 0.98
    ) & (labels[:, None] == labels)
    expected = brute_force_components(len(vectors), lambda a, b: is_linked[a, b])

    result_df = link_near_duplicates(
        create_embeddings_df(spark, vectors, label=labels.tolist()), block_rows=32
    )
    assert_same_rows(
        collect_sorted_rows(result_df), [(*row, row[0] == row[2]) for row in expected]
    )


def test_links_edge_case_rows_as_documented(spark):
    vectors = [
        [1.0],
        [2.0, 0.0],
        [2.0, 0.0],
        [3.0, -0.0],
        [1.0],
        [1.0],
        *INVALID_VECTORS * 2,
    ]
    ids = [None, 2, 2, 1, *range(3, 17)]
    labels = [0, 0, 0, 0, None, None, *[0] * 12]
    expected_linked = [
        (None, 3, 1, False),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (1, 3, 1, True),
    ]
    result_df = link_near_duplicates(
        create_embeddings_df(spark, vectors, vec_id=ids, label=labels)
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        expected_linked + [(vec_id, 0, vec_id, True) for vec_id in ids[4:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert link_near_duplicates(create_embeddings_df(spark, [])).collect() == []


@pytest.mark.parametrize("dimensions", [2, 64, 2_000])
def test_cosine_upper_bound_is_valid_and_tight(dimensions):
    unit_vectors = _normalise_vectors(
        np.random.default_rng(2).normal(size=(200, dimensions))
    )
    excess = (
        QuantisedVectors(unit_vectors).upper_bounds(np.arange(200), np.arange(200))
        - unit_vectors @ unit_vectors.T
    )
    assert 0 < excess.min() and excess.max() < 0.03
