"""Tests comparing estimates, samples and scores with exact results from DuckDB or NumPy."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows, connect, collect_sorted_rows
from watchlake.analytics import queries
from watchlake.analytics.audience import sample_users
from watchlake.sources.inputs import read_events
from watchlake.sql_files import load_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(data_dir):
    """Provide a function that runs SQL on the same tables in DuckDB and returns the rows."""
    with connect(data_dir) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


def _assert_close_counts(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    for key, expected in exact_counts.items():
        assert abs(estimates[key] - expected) <= (
            max(2, 0.05 * expected) if expected else 0
        ), key


def test_active_users_rollup_is_close_to_exact_counts(spark, data_dir, exact):
    exact_rows = exact("""SELECT region, grain,
                  CASE grain WHEN 'week' THEN date_trunc('week', activity_date)
                             WHEN 'month' THEN date_trunc('month', activity_date) END::DATE,
                  count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['week', 'month', 'all']) AS grain FROM activity_history)
           GROUP BY ALL""")
    estimates = queries.approx_active_users_rollup(spark, data_dir).collect()
    _assert_close_counts(
        *({row[:4]: row[4] for row in rows} for rows in (estimates, exact_rows))
    )


def test_viewer_estimates_are_close_before_and_after_increment(spark, data_dir, exact):
    high_water_mark_sql = load_sql("plans", "high_water_mark")
    exact_rows = exact(
        f"""WITH source AS (FROM activity_bronze WHERE event_type = 'play')
            SELECT content_id, count(DISTINCT user_id) FILTER (_ingestion_ts <= ({high_water_mark_sql})),
                   count(DISTINCT user_id)
            FROM ({load_sql("plans", "read_values")}) WHERE kept GROUP BY content_id"""
    )
    estimates = queries.approx_content_viewers(spark, data_dir).collect()
    for column in (1, 2):
        counts_by_title = [
            {row[0]: row[column] for row in rows} for rows in (estimates, exact_rows)
        ]
        _assert_close_counts(*counts_by_title)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, exact):
    groups = exact(
        """SELECT (device, region), list(watch_time ORDER BY watch_time) FROM activity_history
           WHERE event_type = 'play' AND watch_time > 0 AND isfinite(watch_time) GROUP BY ALL"""
    )
    actual = {
        row[:2]: row
        for row in queries.approx_watch_time_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for key, watch_times in groups:
        play_count = actual[key].plays
        assert play_count == len(watch_times)
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[key][3:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * play_count))
            max_rank = min(play_count, math.ceil((quantile + 0.005) * play_count))
            assert watch_times[min_rank - 1] <= estimate <= watch_times[max_rank - 1]


def test_heavy_hitters_are_within_error_bounds(spark, data_dir, exact):
    [(total,)] = exact("SELECT count(*) FROM activity_bronze")
    exact_counts = dict(exact("""SELECT (name, value), count(*)
               FROM activity_bronze UNPIVOT (value FOR name IN (user_id, content_id))
               GROUP BY ALL"""))
    estimates = {
        row[:2]: row[2]
        for row in queries.approx_heavy_hitters(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_similar_viewers_are_close_to_best_jaccard_match(spark, data_dir, exact):
    user_title_matrix = pd.crosstab(
        *map(list, zip(*exact(load_sql("analytics", "viewings")), strict=True))
    )
    user_title_matrix = user_title_matrix[user_title_matrix.sum(axis=1) >= 5].astype(
        float
    )
    title_counts = user_title_matrix.sum(axis=1).to_numpy()
    intersection_sizes = user_title_matrix @ user_title_matrix.T - np.diag(title_counts)
    jaccard = intersection_sizes / (
        np.add.outer(title_counts, title_counts) - intersection_sizes
    )

    actual = {
        row.user_id: row
        for row in queries.approx_similar_viewers(spark, data_dir).collect()
    }
    for user, neighbour, shared_titles, similarity in actual.values():
        assert shared_titles == intersection_sizes.at[user, neighbour] > 0
        assert similarity == jaccard.at[user, neighbour]
    max_jaccard = jaccard.max()[lambda values: values >= 0.3]
    is_near_best = [
        user in actual and actual[user].jaccard >= 0.8 * best
        for user, best in max_jaccard.items()
    ]
    assert np.mean(is_near_best) >= 0.95


def test_flow_rank_matches_exact_pagerank(spark, data_dir, exact):
    actual = queries.content_flow_rank(spark, data_dir).collect()
    title_index = {row.content_id: i for i, row in enumerate(actual)}
    assert title_index.keys() == {
        title for _, title in exact(load_sql("analytics", "viewings"))
    }
    transitions = np.zeros((len(actual), len(actual)))
    for source, target, weight in exact(load_sql("analytics", "title_moves")):
        transitions[title_index[source], title_index[target]] = weight
    assert [row.moves_in for row in actual] == list(transitions.sum(axis=0))
    assert [row.moves_out for row in actual] == list(transitions.sum(axis=1))

    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(actual), 0.15 / len(actual))
    expected = np.linalg.solve(
        np.eye(len(actual)) - 0.85 * transitions.T, teleport_vector
    )
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-8)


def test_panel_samples_ten_percent_of_users_with_full_histories(spark, data_dir, exact):
    all_users = exact(
        """SELECT user_id, count(*), count(DISTINCT activity_date), sum(watch_time)
           FROM activity_history WHERE user_id IS NOT NULL GROUP BY user_id"""
    )
    panel = collect_sorted_rows(queries.user_panel_sample(spark, data_dir))
    sampled_ids = {row[0] for row in panel}
    assert (
        abs(len(sampled_ids) - len(all_users) / 10)
        <= 1.2 * math.sqrt(len(all_users)) + 1
    )
    assert_same_rows(panel, [row for row in all_users if row[0] in sampled_ids])


def test_panel_membership_depends_on_seed_not_on_other_events(spark, sample_dir):
    def collect_user_ids(df):
        return {row.user_id for row in df.select("user_id").distinct().collect()}

    events_df = read_events(spark, sample_dir)
    weekend_df = events_df.where("is_weekend")
    assert collect_user_ids(sample_users(weekend_df)) == collect_user_ids(
        sample_users(events_df)
    ) & collect_user_ids(weekend_df)
    assert collect_user_ids(sample_users(events_df, seed=1)) != collect_user_ids(
        sample_users(events_df)
    )
    assert collect_user_ids(sample_users(events_df, rate=1)) == collect_user_ids(
        events_df
    ) - {None}
