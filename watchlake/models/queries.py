"""Query entry points that run each model on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchlake.models.anomalies import score_accounts, without_flagged_accounts
from watchlake.models.churn import predict_churn
from watchlake.models.forecast import forecast_users
from watchlake.models.imputation import impute_watch_time
from watchlake.models.recommendations import recommend
from watchlake.models.reviews import classify_accounts
from watchlake.models.segments import segment_users
from watchlake.operators.metrics import DAU
from watchlake.sources.inputs import read_events, read_reviews, read_trial_events

# Default last date (inclusive) of the training data.
DEFAULT_CUTOFF = date(2025, 1, 17)


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each user's 14-day churn probability alongside the actual outcome.

    Predictions use no data after `cutoff`, so they can be backtested against `churned`.
    """
    return predict_churn(read_events(spark, data_dir), cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by volume and type of activity.

    Segment numbers are arbitrary; use the accompanying feature columns to interpret each
    segment.
    """
    return segment_users(read_events(spark, data_dir))


def content_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten titles to each viewer that they have not played yet.

    The model is trained on all plays up to `cutoff`.
    """
    return recommend(read_events(spark, data_dir), cutoff)


def region_dau_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each region's daily active users for the next two weeks, alongside the actuals.

    The forecast uses no data after `cutoff`.
    """
    return forecast_users(read_events(spark, data_dir), cutoff)


def watch_time_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate watch time for plays without a valid value and for all plays after `cutoff`.

    Treating missing watch time as zero understates the totals. The plays after `cutoff` serve as a
    holdout set for evaluating the estimates.
    """
    return impute_watch_time(read_events(spark, data_dir), cutoff)


def account_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for scripted and shared use.

    Returns one row per account, with its signals, both scores and a verdict.
    """
    return score_accounts(read_events(spark, data_dir))


def dau_without_flagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users and events, excluding scripted and shared accounts."""
    events = read_events(spark, data_dir)
    return DAU.compute(without_flagged_accounts(events, score_accounts(events)))


def trial_account_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trial account as genuine, scripted or shared, using staff reviews as labels.

    A fifth of the accounts are held out: their reviews are shown with the verdict, not trained on.
    """
    return classify_accounts(
        read_trial_events(spark, data_dir), read_reviews(spark, data_dir)
    )
