"""Daily active user forecasts, modelled as a per-region level times weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    datediff,
    dayofweek,
    explode,
    floor,
    lit,
    percentile,
    sequence,
    try_divide,
    zeroifnull,
)

from watchlake.sources.scratch import checkpoint

# Weight of the cutoff date in a weighted median. Weights are integers of at least 1.
_FULL_WEIGHT = 2**32


def forecast_users(
    events: DataFrame,
    cutoff: date,
    horizon_days: int = 14,
    pattern_half_life: int = 42,
    level_half_life: int = 10,
) -> DataFrame:
    """Return forecast and actual daily users over the horizon for each region seen by `cutoff`.

    Seasonality is shared across regions, since small ones have too few users to estimate their own.
    Seasonality and level are medians, which are robust to outages and spikes. Both use the whole
    history with exponentially decaying weights. Half-lives are in days.
    """
    end_date = cutoff + timedelta(horizon_days)
    daily_users = checkpoint(
        events.filter(col("activity_date") <= end_date)
        .groupBy("region", "activity_date")
        .agg(count_distinct("user_id").alias("users"))
    )
    history = daily_users.filter(col("activity_date") <= cutoff)
    seasonality = (
        history.groupBy("activity_date")
        .agg(F.sum("users").alias("users"))
        .groupBy(dayofweek("activity_date").alias("weekday"))
        .agg(
            _recency_weighted_median(col("users"), cutoff, pattern_half_life).alias(
                "usual"
            )
        )
    )
    region_days = (
        history.groupBy("region")
        .agg(F.min("activity_date").alias("first_day"))
        .withColumn("activity_date", explode(sequence("first_day", lit(end_date))))
        .join(daily_users, ["region", "activity_date"], "left")
        .join(seasonality, dayofweek("activity_date") == col("weekday"), "left")
        .withColumns(
            {
                "users": zeroifnull("users"),
                "usual": _weekday_factor_or_default(seasonality),
            }
        )
    )
    level = _recency_weighted_median(
        try_divide("users", "usual"), cutoff, level_half_life
    )
    training_days = region_days.filter(col("activity_date") <= cutoff)
    levels = training_days.groupBy("region").agg(level.alias("level"))
    return (
        region_days.filter(col("activity_date") > cutoff)
        .join(levels, "region")
        .selectExpr(
            "region",
            "activity_date",
            "coalesce(level * usual, 0) AS forecast_users",
            "users AS actual_users",
        )
    )


def _recency_weighted_median(value: Column, cutoff: date, half_life: int) -> Column:
    age = datediff(lit(cutoff), "activity_date")
    weight = floor(F.pow(0.5, age / half_life) * _FULL_WEIGHT) + 1
    return percentile(value, 0.5, weight)


def _weekday_factor_or_default(seasonality: DataFrame) -> Column:
    """Return the weekday's seasonal factor, or the mean factor if that weekday has no history."""
    return coalesce("usual", seasonality.agg(avg("usual")).scalar())
