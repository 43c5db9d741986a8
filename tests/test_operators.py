"""Test the generic operators against brute-force results on inputs with one hot key."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
)

from tests.comparison import assert_same_rows, collect_sorted_rows
from watchlake.operators import minhash, overlap
from watchlake.operators.graph import connected_components, page_rank
from watchlake.operators.itemsets import frequent_itemsets
from watchlake.operators.minhash import find_nearest_sets
from watchlake.operators.overlap import most_similar_sets, overlapping_sets
from watchlake.operators.ranking import top_k, values_at_ranks, with_position
from watchlake.operators.rows import repeat_rows


def _create_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table(dict(zip(columns, zip(*rows, strict=True), strict=True)))
    )


def _generate_random_sets(num_sets, num_members, everywhere):
    """Generate small random sets, adding `everywhere` hot members that appear in nearly all of them."""
    rng = random.Random(num_sets)
    return {
        f"s{set_index:03d}": {
            f"m{rng.randrange(num_members)}" for _ in range(rng.randint(1, 9))
        }
        | {f"busy{hot_index}" for hot_index in range(everywhere) if rng.random() < 0.95}
        for set_index in range(num_sets)
    }


def _create_memberships_df(spark, sets, *columns):
    pairs = [(set_id, member) for set_id, members in sets.items() for member in members]
    return _create_df(spark, pairs, *(columns or ("set_id", "member")))


@pytest.mark.parametrize(("min_shared", "everywhere"), [(1, 0), (2, 1), (3, 1), (3, 4)])
def test_overlapping_sets_match_brute_force(spark, min_shared, everywhere):
    sets = _generate_random_sets(300, 40, everywhere)
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    result_df = overlapping_sets(_create_memberships_df(spark, sets), min_shared)
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("everywhere", [1, 5])
def test_most_similar_sets_match_brute_force(spark, everywhere):
    sets = _generate_random_sets(600, 300, everywhere)
    expected = []
    for set_id, query_set in sets.items():
        overlaps = (
            (other, len(query_set & members))
            for other, members in sets.items()
            if other != set_id
        )
        scored = [
            (other, n, n / len(query_set | sets[other]))
            for other, n in overlaps
            if n >= 3
        ]
        top_matches = sorted(scored, key=lambda row: (-row[2], row[0]))[:4]
        expected += [
            (set_id, rank, *row) for rank, row in enumerate(top_matches, start=1)
        ]
    assert_same_rows(
        collect_sorted_rows(
            most_similar_sets(_create_memberships_df(spark, sets), 4, 3)
        ),
        expected,
    )


def test_candidate_count_grows_linearly_with_members_common_to_all_sets(
    spark, monkeypatch
):
    candidate_counts = []

    def spy_top_k(df, keys, *args):
        if keys == ["set_a"]:
            candidate_counts.append(df.count())
        return top_k(df, keys, *args)

    monkeypatch.setattr(overlap, "top_k", spy_top_k)
    for count in (1_000, 4_000):
        sets = {
            set_id: members | set("abcde")
            for set_id, members in _generate_random_sets(count, count, 0).items()
        }
        most_similar_sets(_create_memberships_df(spark, sets), 10, 3)
    assert (
        10_000 < candidate_counts[0] < candidate_counts[1] < 4.5 * candidate_counts[0]
    )


def test_frequent_itemsets_returns_all_subsets_meeting_min_support(spark):
    baskets = _generate_random_sets(120, 10, everywhere=2)
    support_counts = Counter(
        subset
        for items in baskets.values()
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    expected = [
        (list(subset), count) for subset, count in support_counts.items() if count >= 6
    ]
    result_df = frequent_itemsets(
        _create_memberships_df(spark, baskets, "basket", "item"), 6
    )
    assert max(len(items) for items, _ in expected) >= 6
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_nearest_sets_are_near_optimal_with_exact_overlap_and_jaccard(spark):
    sets = _generate_random_sets(200, 30, everywhere=1) | {
        f"twin{n}": {"a", "b", "c"} for n in range(100)
    }
    sets["loner"] = {"x", "y", "z"}
    eligible = {
        set_id: members for set_id, members in sets.items() if len(members) >= 3
    }

    def jaccard(a, b):
        return len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b])

    matches = find_nearest_sets(_create_memberships_df(spark, sets), 3).collect()
    assert sorted(row.set_id for row in matches) == sorted(set(eligible) - {"loner"})
    num_near_optimal = 0
    for set_id, partner, shared_count, similarity in matches:
        assert set_id != partner
        assert (shared_count, similarity) == (
            len(sets[set_id] & sets[partner]),
            jaccard(set_id, partner),
        )
        num_near_optimal += similarity >= 0.8 * max(
            jaccard(set_id, other) for other in eligible if other != set_id
        )
    assert num_near_optimal >= 0.97 * len(matches)


def test_nearest_sets_maintain_recall_with_many_prefix_collisions(spark):
    rng = random.Random(7)
    sets = {set_id: rng.sample(range(100), 16) for set_id in range(2_500)}
    membership_matrix = np.array(
        [np.isin(range(100), members) for members in sets.values()], float
    )
    shared_counts = membership_matrix @ membership_matrix.T - 16 * np.eye(len(sets))
    max_jaccard = (shared_counts / (32 - shared_counts)).max(axis=1)
    actual = {
        row.set_id: row.jaccard
        for row in find_nearest_sets(_create_memberships_df(spark, sets)).collect()
    }
    assert (
        np.mean(
            [
                actual[set_id] == max_jaccard[set_id]
                for set_id in sets
                if max_jaccard[set_id] >= 0.3
            ]
        )
        >= 0.95
    )


def test_nearest_sets_look_up_at_most_one_pair_per_set_in_dense_cells(
    spark, monkeypatch
):
    sets = {f"twin{n}": range(-5, 0) for n in range(300)}
    sets |= {
        f"pair{n}": range(n // 2 * 10, n // 2 * 10 + 8 + n % 2) for n in range(100)
    }
    sets |= {"large": range(3_000), "larger": range(4_000)}
    lookup_counts = []
    original_count_shared = minhash._count_shared

    def spy_count_shared(pairs_df, eligible_df):
        lookup_counts.append(pairs_df.count())
        return original_count_shared(pairs_df, eligible_df)

    monkeypatch.setattr(minhash, "_count_shared", spy_count_shared)
    monkeypatch.setattr(minhash, "_CELL_SETS", 50)
    actual = {
        row.set_id: row[2:]
        for row in find_nearest_sets(_create_memberships_df(spark, sets)).collect()
    }
    expected_by_prefix = {"twin": (5, 1.0), "pair": (8, 8 / 9), "larg": (3_000, 0.75)}
    assert actual == {set_id: expected_by_prefix[set_id[:4]] for set_id in sets}
    assert sum(lookup_counts) <= len(sets)


def test_nearest_sets_add_sort_orders_until_target_recall_is_reached(
    spark, monkeypatch
):
    sets = {n: range(n // 2 * 10, n // 2 * 10 + 8 + n % 2) for n in range(40)}
    best_neighbours = minhash._best_neighbours

    def match_half_of_sets(signatures_df, count, offset, orders):
        return best_neighbours(signatures_df, count, offset, orders).filter(
            (col("set_id") < 20) == (offset > 0)
        )

    monkeypatch.setattr(minhash, "_best_neighbours", match_half_of_sets)
    actual = {
        row.set_id: row.partner
        for row in find_nearest_sets(_create_memberships_df(spark, sets)).collect()
    }
    assert actual == {n: n ^ 1 for n in sets}


def test_page_rank_matches_linear_system_solution(spark):
    rng = random.Random(3)
    num_nodes = 30
    edges = {(rng.randrange(20), rng.choice([0, rng.randrange(25)])) for _ in range(50)}
    slow_converging_edges = {(3, 25), (25, 26), (26, 25)}
    weighted_edges = [
        (a, b, rng.randint(1, 9)) for a, b in edges | slow_converging_edges if a != b
    ]
    transitions = np.zeros((num_nodes, num_nodes))
    for source, target, weight in weighted_edges:
        transitions[source, target] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )

    edges_df = _create_df(spark, weighted_edges, "source", "target", "weight")
    scores = dict(page_rank(spark.range(num_nodes).toDF("node"), edges_df).collect())
    assert [scores[node] for node in range(num_nodes)] == pytest.approx(
        expected, rel=1e-7
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = random.Random(5).sample(range(1_000), 600)
    chain = nodes[:300]
    star = nodes[300:590]
    ring = nodes[590:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*ring, ring[0]]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    result_df = connected_components(_create_df(spark, edges, "source", "target"))
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(node, root) for node, root in expected if node != root],
    )


def test_with_position_matches_sort_order_with_many_ties(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([0, 0, rng.randrange(50)])) for i in range(500)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    result_df = with_position(
        _create_df(spark, rows, "name", "score"), [desc("score"), "name"]
    )
    assert_same_rows(
        collect_sorted_rows(result_df.select("name", "position", "total_rows")),
        [(name, position, 500) for position, (name, _) in enumerate(sorted_rows)],
    )


def test_values_at_ranks_match_sort_order(spark):
    rng = random.Random(4)
    groups = {
        None: [rng.uniform(100, 100.2) for _ in range(400)],
        "wide": [5e-324, 1e-9, 1.0, 1.0, 2.0, 1e300, math.inf],
        "tied": [7.0] * 99 + [8.0],
        "single": [3.0],
    }
    ranks = {
        "first": lambda _: lit(1),
        "middle": lambda n: ceil(n / 2),
        "last": lambda n: n,
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    expected = [
        (key, min(values), sorted(values)[math.ceil(len(values) / 2) - 1], max(values))
        for key, values in groups.items()
    ]
    result_df = values_at_ranks(
        _create_df(spark, rows, "key", "value"), ["key"], "value", ranks
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_large_repeat_count_generates_all_rows_across_multiple_tasks(spark):
    repeats = 1_000_001
    counts_df = _create_df(
        spark, [("none", 0), ("one", 1), ("many", repeats)], "name", "times"
    )
    summary_df = (
        repeat_rows(counts_df, col("times"))
        .withColumn("task", spark_partition_id())
        .groupBy("name")
        .agg(F.count("*"), F.sum("position"), count_distinct("task") > 1)
    )
    assert collect_sorted_rows(summary_df) == [
        ("many", repeats, sum(range(repeats + 1)), True),
        ("one", 1, 1, False),
    ]
