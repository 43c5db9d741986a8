"""Churn prediction from the recency and frequency of user activity."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, explode, expr, lit

from watchlake.functions.dates import WEEK_DAYS
from watchlake.functions.events import has_user
from watchlake.sources.scratch import materialize

# Half-life of the exponential decay applied to the full activity history. The decay keeps the
# features roughly comparable across snapshot dates.
_HALF_LIFE_DAYS = 21

_FEATURES = {
    "absence": "log1p(days_away)",
    "tenure": f"pow(0.5D, days_known / {_HALF_LIFE_DAYS})",
    "last_week": "log1p(days_in_week)",
    "last_fortnight": "log1p(days_in_fortnight)",
    "frequency": "log1p(active_days)",
    "volume": "log1p(events)",
    "missed_visits": "log1p(days_away * all_days / (days_known - days_away + 7))",
}


def predict_churn(
    events: DataFrame, cutoff: date, horizon_days: int = 14, training_snapshots: int = 3
) -> DataFrame:
    """Return the churn probability and actual outcome for each user seen by `cutoff`.

    Churn means no events in the next `horizon_days`. A logistic regression is fitted on
    `training_snapshots` weekly snapshots whose outcomes were known by the cutoff. This caps the
    labelled rows per user, while each row's features still cover the user's whole history.
    """
    training_dates = [
        cutoff - timedelta(days=horizon_days + WEEK_DAYS * weeks)
        for weeks in range(training_snapshots)
    ]
    snapshots = materialize(
        _build_snapshots(events, [cutoff, *training_dates], horizon_days)
    )
    examples = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(snapshots)
    training = examples.filter(col("as_of") < cutoff).selectExpr(
        "*", "double(churned) AS label"
    )
    current = examples.filter(col("as_of") == cutoff)

    num_examples, num_churned = training.selectExpr(
        "count(*)", "count_if(churned)"
    ).first()
    if 0 < num_churned < num_examples:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1 / num_examples, tol=1e-4
        )
        scored = regression.fit(training).transform(current)
    else:
        # Fitting needs both classes, so fall back to the smoothed base rate.
        scored = current.withColumn(
            "prediction", lit((num_churned + 1) / (num_examples + 2))
        )
    return scored.selectExpr("user_id", "prediction AS churn_probability", "churned")


def _build_snapshots(
    events: DataFrame, dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and a churn label per `as_of` date and user seen by then."""
    weight = f"if(age >= 0, pow(0.5D, age / {_HALF_LIFE_DAYS}), 0)"
    return (
        events.filter(
            has_user() & (col("activity_date") <= max(dates) + timedelta(horizon_days))
        )
        .groupBy("user_id", "activity_date")
        .agg(count("*").alias("events"))
        .withColumn("as_of", explode(lit(list(dates))))
        .withColumn("age", datediff("as_of", "activity_date"))
        .groupBy("user_id", "as_of")
        .agg(
            expr("min(if(age >= 0, age, NULL)) AS days_away"),
            expr("max(age) AS days_known"),
            expr("count_if(age BETWEEN 0 AND 6) AS days_in_week"),
            expr("count_if(age BETWEEN 0 AND 13) AS days_in_fortnight"),
            expr("count_if(age >= 0) AS all_days"),
            expr(f"sum({weight}) AS active_days"),
            expr(f"sum({weight} * events) AS events"),
            expr(f"count_if(age BETWEEN -{horizon_days} AND -1) = 0 AS churned"),
        )
        .filter("days_known >= 0")
        .selectExpr(
            "user_id",
            "as_of",
            "churned",
            *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
        )
    )
