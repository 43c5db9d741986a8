"""Anomaly scoring to detect scripted or shared accounts and exclude them from metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit, sqrt, when

from watchlake.analytics.behaviour import compute_peak_rates
from watchlake.functions.events import has_user
from watchlake.operators.rows import with_group_aggregates
from watchlake.sources.scratch import materialize

# Pseudo-count that shrinks entropy and divergence towards zero for accounts with few events.
_PRIOR_EVENTS = 50

# Each signal maps to the minimum scale for its z-score. Most accounts have one region and one
# device, so the measured spread of a signal can be close to zero.
_SCRIPT_SIGNALS = {"ln(peak_per_minute)": 0.4, "action_oddity": 0.15}
_SHARING_SIGNALS = {"region_entropy": 0.25, "device_entropy": 0.3, "hour_entropy": 0.5}


def score_accounts(events: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return each account's signals, its two scores and a verdict: scripted, shared or normal.

    Scripted accounts have high event rates and few event types. Shared accounts are active across
    many regions, devices and hours. Each score is the root mean square of the robust z-scores of
    its signals, counting only deviations above the median.
    """
    accounts = materialize(_compute_signals(events))
    z_scores = _robust_z_scores(accounts, {**_SCRIPT_SIGNALS, **_SHARING_SIGNALS})
    script_score, sharing_score = (
        sqrt(sum(z_scores[signal] ** 2 for signal in signals) / len(signals))
        for signals in (_SCRIPT_SIGNALS, _SHARING_SIGNALS)
    )
    verdict = (
        when(col("anomaly_score") < threshold, "normal")
        .when(col("script_score") >= col("sharing_score"), "scripted")
        .otherwise("shared")
    )
    return (
        accounts.withColumns(
            {"script_score": script_score, "sharing_score": sharing_score}
        )
        .withColumn("anomaly_score", greatest("script_score", "sharing_score"))
        .withColumn("verdict", verdict)
    )


def without_flagged_accounts(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop events from accounts that `score_accounts` flagged as scripted or shared."""
    flagged = materialize(scores.filter("verdict != 'normal'").select("user_id"))
    return events.join(flagged, "user_id", "left_anti")


def _compute_signals(events: DataFrame) -> DataFrame:
    user_events = events.filter(has_user())
    accounts = compute_peak_rates(events).selectExpr(
        "user_id", "total_events AS events", "peak_events AS peak_per_minute"
    )
    accounts = accounts.join(_action_divergence(user_events), "user_id")
    for column in ("region", "device", "hour"):
        accounts = accounts.join(_entropy(user_events, column), "user_id")
    return accounts


def _entropy(events: DataFrame, column: str) -> DataFrame:
    """Compute the smoothed Shannon entropy of `column` for each user, in bits."""
    entropy_sql = (
        f"(sum(n) * log2(sum(n)) - sum(n * log2(n))) / (sum(n) + {_PRIOR_EVENTS})"
    )
    counts = events.groupBy("user_id", column).agg(count("*").alias("n"))
    return counts.groupBy("user_id").agg(expr(f"{entropy_sql} AS {column}_entropy"))


def _action_divergence(events: DataFrame) -> DataFrame:
    """Compute the smoothed KL divergence of each user's event types from the average, in bits."""
    action = coalesce("event_type", lit("")).alias("action")
    counts = events.groupBy("user_id", action).agg(count("*").alias("n"))
    with_totals = with_group_aggregates(counts, ["user_id"], F.sum("n").alias("total"))
    action_shares = materialize(with_totals.withColumn("share", expr("n / total")))
    num_users = action_shares.agg(F.sum("share")).scalar()
    divergence_sql = f"sum(n * log2(share / usual)) / (sum(n) + {_PRIOR_EVENTS})"
    return (
        with_group_aggregates(
            action_shares, ["action"], F.sum("share").alias("all_shares")
        )
        .withColumn("usual", col("all_shares") / num_users)
        .groupBy("user_id")
        .agg(expr(f"{divergence_sql} AS action_oddity"))
    )


def _robust_z_scores(
    accounts: DataFrame, signals: dict[str, float]
) -> dict[str, Column]:
    """Return each signal's z-score from its median and percentile spread, floored at zero."""
    quantiles = accounts.selectExpr(
        *(f"percentile_approx({signal}, array(0.16, 0.5, 0.84))" for signal in signals)
    ).first()
    z_scores = {}
    for (signal, min_scale), signal_quantiles in zip(
        signals.items(), quantiles, strict=True
    ):
        low, median, high = signal_quantiles or (0.0, 0.0, 0.0)
        excess = greatest(expr(signal) - median, lit(0.0))
        z_scores[signal] = excess / max((high - low) / 2, min_scale)
    return z_scores
