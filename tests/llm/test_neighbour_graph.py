"""Tests that graph-based approximate nearest neighbour search has high recall and exact scores."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import INVALID_VECTORS, create_embeddings_df
from watchlake.llm.neighbour_graph import build_graph, search


def test_recall_against_brute_force_for_indexed_and_new_queries(spark, many_seams):
    rng = np.random.default_rng(3)
    dense_cluster = rng.normal(size=16) + rng.normal(0, 0.05, (200, 16))
    vectors = np.concatenate(
        [rng.normal(size=(800, 16)), dense_cluster, rng.normal(size=(20, 16))]
    )
    embeddings_df = create_embeddings_df(spark, vectors)
    graph = build_graph(embeddings_df.filter("vec_id < 1000"), degree=10, offers=5)
    results = search(
        graph, embeddings_df.filter("vec_id % 25 = 0 OR vec_id >= 1000"), beam=32
    ).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = (unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors)))[
        :, :1_000
    ]
    assert len(results) == 5 * 60
    expected_scores = [similarities[row.query_id, row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(expected_scores, abs=1e-12)
    true_neighbours = np.argsort(-similarities)[:, :5]
    for is_new_query in (False, True):
        group_results = [
            row for row in results if (row.query_id >= 1_000) == is_new_query
        ]
        assert (
            np.mean(
                [row.vec_id in true_neighbours[row.query_id] for row in group_results]
            )
            >= 0.9
        )


def _compute_recall(results, vectors, num_indexed, num_queries):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true_neighbours = np.argsort(
        -(unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors)))[
            :, :num_indexed
        ]
    )[:, :5]
    return sum(row.vec_id in true_neighbours[row.query_id] for row in results) / (
        5 * num_queries
    )


def test_increases_beam_width_when_too_small_for_dataset(spark):
    vectors = np.random.default_rng(5).normal(size=(3_000, 24))
    embeddings_df = create_embeddings_df(spark, vectors)
    result_df = search(
        build_graph(embeddings_df, degree=10, offers=5),
        embeddings_df.filter("vec_id % 5 = 0"),
        beam=6,
    )
    # A recall of exactly 1 would mean that the search fell back to brute force.
    assert 0.9 <= _compute_recall(result_df.collect(), vectors, 3_000, 600) < 1


def test_finds_neighbours_in_disconnected_graph(spark, many_seams):
    vectors = np.random.default_rng(6).normal(size=(1_210, 4))
    embeddings_df = create_embeddings_df(spark, vectors)
    graph = build_graph(embeddings_df.filter("vec_id < 1200"))
    pruned_links_df = graph.links.withColumn(
        "links", expr("filter(links, link -> link.node = hub)")
    )
    result_df = search(
        replace(graph, links=pruned_links_df.filter("size(links) > 0")),
        embeddings_df.filter("vec_id >= 1190"),
    )
    assert _compute_recall(result_df.collect(), vectors, 1_200, 20) == 1


def test_breaks_duplicate_ties_by_id_and_ignores_invalid_vectors(spark):
    vectors = [[1.0, 0.0]] * 51 + [[2.0], [0.0, 1.0], [0.0, 1.0], *INVALID_VECTORS]
    embeddings_df = create_embeddings_df(
        spark, vectors, vec_id=[1, *range(1, 51), 0, 60, None, *range(70, 76)]
    )
    result_df = search(
        build_graph(embeddings_df),
        embeddings_df.filter("vec_id = 1 OR vec_id >= 60"),
        k=3,
    )
    expected = [
        (1, rank, vec_id, 1.0) for rank, vec_id in enumerate((0, 2, 3), start=1)
    ]
    assert_same_rows(
        collect_sorted_rows(result_df),
        expected + [(60, vec_id + 1, vec_id, 0.0) for vec_id in range(3)],
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([[1.0], [-1.0]], [(0, 1, 1, -1.0), (1, 1, 0, -1.0)])],
)
def test_returns_all_candidates_when_fewer_than_k(spark, vectors, expected):
    embeddings_df = create_embeddings_df(spark, vectors)
    assert (
        collect_sorted_rows(search(build_graph(embeddings_df), embeddings_df))
        == expected
    )
