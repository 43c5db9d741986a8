"""Model tests covering holdout accuracy, future data leakage and edge-case inputs."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.made_up import make_event, create_events_df
from watchlake.models import queries
from watchlake.models.anomalies import score_accounts, without_flagged_accounts
from watchlake.models.churn import predict_churn
from watchlake.models.forecast import forecast_users
from watchlake.models.imputation import impute_watch_time
from watchlake.models.recommendations import recommend
from watchlake.models.segments import FEATURES, segment_users
from watchlake.sources.inputs import read_events

CUTOFF = queries.DEFAULT_CUTOFF


@pytest.fixture(scope="module")
def history(large_dir):
    return pd.read_parquet(f"{large_dir}/activity_history.parquet")


def _to_pandas(df):
    return df.toArrow().to_pandas()


def _titles_by_user(events):
    plays = events[events.event_type == "play"].dropna(subset=["user_id", "content_id"])
    return plays.groupby("user_id").content_id.agg(set).to_dict()


def test_churn_model_meets_auc_and_calibration_thresholds(spark, large_dir, history):
    predictions = _to_pandas(queries.churn_prediction(spark, large_dir))
    activity_dates = history.dropna(subset="user_id").set_index("user_id").activity_date
    known_users = set(activity_dates[activity_dates <= CUTOFF].index)
    active_after_cutoff = set(
        activity_dates[
            (activity_dates > CUTOFF) & (activity_dates <= CUTOFF + timedelta(14))
        ].index
    )
    assert sorted(predictions.user_id) == sorted(known_users)
    assert (
        set(predictions.user_id[predictions.churned])
        == known_users - active_after_cutoff
    )

    churned_count = predictions.churned.sum()
    retained_count = (~predictions.churned).sum()
    rank_sum = predictions.churn_probability.rank()[predictions.churned].sum()
    assert (rank_sum - churned_count * (churned_count + 1) / 2) / (
        churned_count * retained_count
    ) >= 0.8
    assert predictions.churn_probability.mean() == pytest.approx(
        predictions.churned.mean(), abs=0.05
    )


def test_segments_are_compact_and_converged(spark, large_dir, history):
    segments = (
        _to_pandas(queries.user_segments(spark, large_dir))
        .set_index("user_id")
        .sort_index()
    )
    event_groups = [["play"], ["search", "skip"], ["like", "share", "comment"]]
    event_ratios = [
        history.event_type.isin(group).groupby(history.user_id).mean()
        for group in event_groups
    ]
    features = pd.concat(
        [np.log1p(history.groupby("user_id").size()), *event_ratios], axis=1
    )
    assert np.allclose(segments[list(FEATURES)], features)

    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    centroids = np.array(
        [points[segments.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), segments.segment].sum()
        <= 0.6 * (points**2).sum()
    )


def test_recommendations_beat_popularity_baseline(spark, large_dir, history):
    seen_titles = _titles_by_user(history[history.activity_date <= CUTOFF])
    holdout_titles = _titles_by_user(history[history.activity_date > CUTOFF])
    viewer_counts = pd.Series(
        [title for titles in seen_titles.values() for title in titles]
    ).value_counts()
    popular_titles = sorted(
        viewer_counts.index, key=lambda title: (-viewer_counts[title], title)
    )
    baseline_hits = sum(
        len(
            holdout_titles.get(user, set())
            & set([title for title in popular_titles if title not in titles][:10])
        )
        for user, titles in seen_titles.items()
    )
    recommendations = queries.content_recommendations(spark, large_dir).collect()
    assert (
        sum(
            row.content_id in holdout_titles.get(row.user_id, ())
            for row in recommendations
        )
        >= 1.5 * baseline_hits
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_recommends_up_to_ten_unseen_titles_per_viewer(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events = pd.read_parquet(f"{data_dir}/activity_history.parquet")
    seen_titles = _titles_by_user(events[events.activity_date <= CUTOFF])
    catalogue = set().union(*seen_titles.values())
    recommendations = _to_pandas(
        queries.content_recommendations(spark, data_dir)
    ).sort_values("place")
    assert set(recommendations.user_id) <= seen_titles.keys()
    for user, titles in seen_titles.items():
        user_recs = recommendations[recommendations.user_id == user]
        assert list(user_recs.place) == list(
            range(1, min(10, len(catalogue - titles)) + 1)
        )
        assert (
            user_recs.content_id.is_unique
            and set(user_recs.content_id) <= catalogue - titles
        )
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir, history):
    dau = history.groupby(["region", "activity_date"]).user_id.nunique()
    forecasts = queries.region_dau_forecast(spark, large_dir).collect()
    assert (
        len(forecasts) == 14 * history.region[history.activity_date <= CUTOFF].nunique()
    )
    error = baseline_error = 0
    for region, day, forecast, actual in forecasts:
        assert actual == dau.get((region, day), 0)
        same_weekday = CUTOFF - timedelta((CUTOFF - day).days % 7)
        error += abs(forecast - actual)
        baseline_error += abs(dau.get((region, same_weekday), 0) - actual)
    assert error < 0.8 * baseline_error


def test_watch_time_imputation_beats_median_baseline(spark, large_dir, history):
    plays = history[history.event_type == "play"]
    has_watch_time = plays.watch_time.between(0, np.inf, inclusive="neither")
    training = plays[has_watch_time & (plays.activity_date <= CUTOFF)]
    imputed = _to_pandas(queries.watch_time_imputation(spark, large_dir))
    assert len(imputed) == len(plays) - len(training)

    holdout = imputed[imputed.watch_time.between(0, np.inf, inclusive="neither")]
    mae = (holdout.watch_time - holdout.estimated_watch_time).abs().mean()
    assert mae <= 0.8 * (holdout.watch_time - training.watch_time.median()).abs().mean()


@pytest.mark.parametrize(
    ("model", "outcome"),
    [(predict_churn, ["churned"]), (recommend, []), (forecast_users, ["actual_users"])],
)
def test_events_after_cutoff_do_not_leak_into_predictions(
    spark, sample_dir, model, outcome
):
    events_df = read_events(spark, sample_dir)
    training_df = events_df.where(col("activity_date") <= CUTOFF)
    assert_same_rows(
        *(
            collect_sorted_rows(model(df, CUTOFF).drop(*outcome))
            for df in (events_df, training_df)
        )
    )


def test_watch_times_after_cutoff_do_not_leak_into_imputation(spark, sample_dir):
    events_df = read_events(spark, sample_dir)
    masked_watch_time = when(
        col("activity_date") <= CUTOFF, col("watch_time")
    ).otherwise(1.0)
    input_dfs = (events_df, events_df.withColumn("watch_time", masked_watch_time))
    assert_same_rows(
        *(
            collect_sorted_rows(impute_watch_time(df, CUTOFF).drop("watch_time"))
            for df in input_dfs
        )
    )


@pytest.mark.parametrize("cutoff", [CUTOFF, date(1970, 1, 1), date(2020, 1, 1)])
def test_predictions_stay_in_range_for_edge_cases_and_sparse_histories(
    spark, awkward_dir, cutoff
):
    events_df = read_events(spark, awkward_dir)
    probabilities = _to_pandas(predict_churn(events_df, cutoff)).churn_probability
    forecasts = _to_pandas(forecast_users(events_df, cutoff)).forecast_users
    estimates = _to_pandas(impute_watch_time(events_df, cutoff)).estimated_watch_time
    assert len(probabilities) and probabilities.between(0, 1).all()
    assert len(forecasts) and forecasts.between(0, np.inf, inclusive="left").all()
    assert len(estimates) and estimates.between(0, np.inf, inclusive="neither").all()


def test_edge_case_users_get_segments_and_finite_scores(spark, awkward_dir):
    event_counts = pd.read_parquet(
        f"{awkward_dir}/activity_history.parquet"
    ).user_id.value_counts()
    segments = _to_pandas(queries.user_segments(spark, awkward_dir))
    scores = _to_pandas(queries.account_anomaly_scores(spark, awkward_dir)).set_index(
        "user_id"
    )
    assert sorted(segments.user_id) == sorted(event_counts.index)
    assert set(segments.segment) == {0, 1, 2, 3}
    assert scores.events.to_dict() == event_counts.to_dict()
    assert np.isfinite(scores.drop(columns="verdict")).all(axis=None)


@pytest.mark.parametrize("kinds", [[None], [None, "play"], [None, "play", "like"]])
def test_users_with_identical_features_share_a_segment(spark, kinds):
    rows = [
        make_event(f"{event_type}{suffix}", "2025-01-01", event_type)
        for event_type in kinds
        for suffix in (1, 2)
    ]
    segment_sizes_df = (
        segment_users(create_events_df(spark, rows)).groupBy("segment").count()
    )
    assert [row["count"] for row in segment_sizes_df.collect()] == [2] * len(kinds)


def test_flags_only_injected_scripted_and_shared_accounts(spark):
    rng = random.Random(6)
    start = datetime(2025, 1, 1, 19)
    event_types = ["play", "play", "pause", "stop", "search", "like", None]
    normal_events = [
        make_event(
            f"u{user}",
            start + timedelta(day, seconds=40 * step),
            rng.choice(event_types),
        )
        for user in range(60)
        for day in range(rng.randint(1, 20))
        for step in range(rng.randint(1, 12))
    ]
    scripted_events = [
        make_event("script", start + timedelta(seconds=step), "like")
        for step in range(200)
    ]
    shared_account_events = [
        make_event(
            "shared",
            start + timedelta(minutes=17 * step),
            rng.choice(event_types),
            region=rng.choice(["NA", "EU", "APAC", "MEA"]),
            device=rng.choice(["mobile", "tablet", "smart_tv"]),
        )
        for step in range(2_000)
    ]
    events_df = create_events_df(
        spark,
        [
            *normal_events,
            *scripted_events,
            *shared_account_events,
            make_event(None, start),
        ],
    )

    scores_df = score_accounts(events_df)
    flagged_df = scores_df.where("verdict != 'normal'").select("user_id", "verdict")
    assert collect_sorted_rows(flagged_df) == [
        ("script", "scripted"),
        ("shared", "shared"),
    ]
    assert (
        without_flagged_accounts(events_df, scores_df).count() == len(normal_events) + 1
    )


def test_bursty_accounts_are_flagged_and_excluded_from_dau(spark, large_dir, history):
    scores = _to_pandas(queries.account_anomaly_scores(spark, large_dir))
    assert set(scores.verdict[scores.peak_per_minute >= 40]) == {"scripted"}
    assert scores.verdict[scores.events.idxmax()] == "shared"
    flagged_ids = scores.user_id[scores.verdict != "normal"]
    assert len(flagged_ids) < 0.01 * len(scores)

    users_by_date = (
        history[~history.user_id.isin(flagged_ids)].groupby("activity_date").user_id
    )
    expected = users_by_date.agg(["nunique", "size"]).itertuples(name=None)
    assert_same_rows(
        collect_sorted_rows(queries.dau_without_flagged_accounts(spark, large_dir)),
        expected,
    )


def test_account_classifier_meets_accuracy_and_recall_on_holdout_reviews(
    spark, large_dir
):
    predictions = _to_pandas(queries.trial_account_verdicts(spark, large_dir))
    user_ids = pd.read_parquet(f"{large_dir}/trial_activity.parquet").user_id.dropna()
    assert sorted(predictions.user_id) == sorted(set(user_ids))
    assert np.allclose(predictions.filter(like="p_").sum(axis=1), 1)
    holdout = predictions[predictions.held_out].dropna(subset="review")
    is_correct = holdout.verdict == holdout.review
    assert is_correct.mean() >= 0.8
    assert is_correct.groupby(holdout.review).mean().min() >= 0.6
