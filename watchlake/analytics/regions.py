"""Regional operational metrics: activity anomalies and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    dayofweek,
    explode,
    expr,
    least,
    lit,
    sort_array,
    to_date,
    unix_date,
    when,
)

from watchlake.functions.dates import WEEK_DAYS, from_epoch_seconds, to_epoch_seconds
from watchlake.functions.events import is_timed_play
from watchlake.operators.sequences import with_running_total
from watchlake.sources.scratch import checkpoint

# Exceeds the full timestamp range, but is small enough to add to epoch seconds without overflow.
_MAX_DURATION_SECONDS = 1e14


def detect_activity_anomalies(
    events: DataFrame,
    min_baseline: float = 10,
    drop_ratio: float = 0.5,
    spike_ratio: float = 2,
    lookback_weeks: int = 4,
) -> DataFrame:
    """Classify each region's daily event count against the same-weekday median of prior weeks.

    Every region gets a row for every date in the input, so days with no events can be flagged as
    drops.
    """
    daily_counts = checkpoint(
        events.groupBy("region", "activity_date").agg(count("*").alias("events"))
    )
    all_dates = daily_counts.agg(collect_set("activity_date")).scalar()
    date_spine = (
        daily_counts.select("region")
        .distinct()
        .withColumn("activity_date", explode(all_dates))
    )
    baseline_window = (
        Window.partitionBy("region", dayofweek("activity_date"))
        .orderBy(unix_date("activity_date"))
        .rangeBetween(-lookback_weeks * WEEK_DAYS, -WEEK_DAYS)
    )
    median_sql = (
        f"(history[{(lookback_weeks - 1) // 2}] + history[{lookback_weeks // 2}]) / 2"
    )
    actual = col("events")
    baseline = col("baseline")
    anomaly_label = (
        when(baseline.isNull() | (baseline < min_baseline), "unrated")
        .when(actual < baseline * drop_ratio, "drop")
        .when(actual > baseline * spike_ratio, "spike")
        .otherwise("normal")
    )
    return (
        date_spine.join(daily_counts, ["region", "activity_date"], "left")
        .fillna({"events": 0})
        .withColumn("history", sort_array(collect_list("events").over(baseline_window)))
        .withColumn(
            "baseline",
            expr(f"if(size(history) = {lookback_weeks}, {median_sql}, NULL)"),
        )
        .select(
            "region",
            "activity_date",
            "events",
            "baseline",
            anomaly_label.alias("verdict"),
        )
    )


def compute_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute each region's daily peak concurrent plays and the time the peak was first reached.

    Uses a sweep-line algorithm: a running total of +1 at each play's start and -1 at its end.
    """
    duration = ceil(least("watch_time", lit(_MAX_DURATION_SECONDS)))
    concurrency_deltas = (
        events.filter(is_timed_play())
        .select(
            "region",
            to_epoch_seconds("event_ts").alias("start"),
            duration.alias("duration"),
        )
        .selectExpr(
            "region", "stack(2, start, 1, start + duration, -1) AS (second, change)"
        )
        .groupBy("region", "second")
        .agg(F.sum("change").alias("change"), expr("count_if(change > 0) AS starts"))
    )
    return (
        with_running_total(concurrency_deltas, "region", "change", total="load")
        .filter("starts > 0")
        .withColumn("ts", from_epoch_seconds(col("second")))
        .groupBy("region", to_date("ts").alias("activity_date"))
        .agg(
            F.sum("starts").alias("plays"),
            F.max("load").alias("peak_concurrent"),
            expr("min(struct(-load, ts)).ts AS peak_ts"),
        )
    )
