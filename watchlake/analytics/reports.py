"""Standard reports and dashboard panels.

Most take a Gold dataset, which can be read from either the lake or the warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    current_date,
    date_sub,
    desc,
    desc_nulls_first,
    expr,
    floor,
    isnotnull,
    lit,
    to_date,
    when,
)

from watchlake.functions.dates import week_start
from watchlake.functions.numbers import is_finite, rounded_quotient
from watchlake.operators.ranking import values_at_ranks
from watchlake.operators.rows import join_null_safe
from watchlake.plans.run_log import FAILED, SUCCESS

_PANELS_SQL = """
    SELECT 'dau_trend' AS panel, activity_date, string(NULL) AS label,
           double(unique_users) AS amount
    FROM gold_dau
    UNION ALL
    SELECT 'region_activity', activity_date, region, double(total_events)
    FROM gold_region_engagement
    UNION ALL
    SELECT 'device_usage', NULL, device, double(total_events)
    FROM gold_device_distribution
    UNION ALL
    (SELECT 'top_content', NULL, content_id, total_watch_time
     FROM gold_watch_time_per_content
     ORDER BY total_watch_time DESC, content_id NULLS LAST
     LIMIT :titles)
"""


def get_recent_dau(
    dau: DataFrame, as_of: date | None = None, lookback_days: int = 30
) -> DataFrame:
    """Return DAU and events per user since `lookback_days` before `as_of` (default: today)."""
    reference_date = current_date() if as_of is None else lit(as_of)
    events_per_user = rounded_quotient(col("total_events"), col("unique_users"))
    return (
        dau.filter(col("activity_date") >= date_sub(reference_date, lookback_days))
        .withColumn("events_per_user", events_per_user)
        .orderBy("activity_date")
    )


def get_top_content(watch_time_per_content: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top titles by total watch time, reported in hours."""
    return (
        watch_time_per_content.orderBy(
            desc("total_watch_time"), asc_nulls_last("content_id")
        )
        .limit(top_n)
        .selectExpr(
            "content_id",
            "round(total_watch_time / 3600, 2) AS watch_hours",
            "play_count",
            "unique_viewers",
            "round(avg_watch_time, 2) AS avg_seconds",
        )
    )


def compute_weekly_region_engagement(region_engagement: DataFrame) -> DataFrame:
    """Aggregate regional engagement by week. `weekly_users` is user-days, not distinct users."""
    return (
        region_engagement.groupBy(
            "region", week_start("activity_date").alias("week_start")
        )
        .agg(
            F.sum("unique_users").alias("weekly_users"),
            F.sum("total_events").alias("weekly_events"),
            expr("round(sum(total_watch_time) / 3600, 2) AS watch_hours"),
        )
        .orderBy("week_start", "region")
    )


def compute_device_shares(device_distribution: DataFrame) -> DataFrame:
    """Compute each device's percentage of all events."""
    total_event_count = device_distribution.agg(F.sum("total_events")).scalar()
    return device_distribution.select(
        "device",
        "total_events",
        "unique_users",
        rounded_quotient(col("total_events") * 100, total_event_count).alias(
            "event_pct"
        ),
        F.round("avg_watch_time", 2).alias("avg_watch_sec"),
    ).orderBy(desc("total_events"), "device")


def compute_usage_by_hour(events: DataFrame) -> DataFrame:
    """Count events and distinct users by hour of day."""
    return (
        events.groupBy("hour")
        .agg(count("*").alias("events"), count_distinct("user_id").alias("users"))
        .orderBy("hour")
    )


def compute_usage_by_day_type(events: DataFrame) -> DataFrame:
    """Compute event counts and mean watch time for weekends and weekdays."""
    return events.groupBy("is_weekend").agg(
        count("*").alias("events"), avg("watch_time").alias("avg_watch")
    )


def query_dashboard_panels(spark: SparkSession, top_n: int = 10) -> DataFrame:
    """Query data for the four dashboard panels from the views created by `Lake.register_views`."""
    return spark.sql(_PANELS_SQL, args={"titles": top_n})


def get_latest_runs(run_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest run log entries. Null timestamps sort first, matching the warehouse."""
    return (
        run_log.orderBy(desc_nulls_first("run_timestamp"), desc("run_id"))
        .limit(limit)
        .withColumn("duration_sec", F.round("duration_sec", 2))
        .drop("notes")
    )


def compute_layer_health(run_log: DataFrame) -> DataFrame:
    """Compute run counts, failure counts, median duration and throughput per layer and week.

    Duration and throughput only include successful runs with a valid duration.
    """
    group_keys = ["layer", "week_start"]
    runs = run_log.withColumn("week_start", week_start(to_date("run_timestamp")))
    duration = col("duration_sec")
    is_timed_success = (
        (col("status") == SUCCESS) & (duration > 0) & is_finite("duration_sec")
    )
    has_throughput = is_timed_success & isnotnull("rows_processed")
    total_rows = F.sum(when(has_throughput, col("rows_processed").cast("double")))
    totals = runs.groupBy(*group_keys).agg(
        count("*").alias("runs"),
        count_if(col("status") == FAILED).alias("failed_runs"),
        (total_rows / F.sum(when(has_throughput, duration))).alias("rows_per_sec"),
    )
    median_bounds = values_at_ranks(
        runs.filter(is_timed_success),
        group_keys,
        "duration_sec",
        {
            "lower": lambda row_count: ceil(row_count / 2),
            "upper": lambda row_count: floor(row_count / 2) + 1,
        },
    )
    return join_null_safe(totals, median_bounds, group_keys, "left").selectExpr(
        *group_keys,
        "runs",
        "failed_runs",
        "(lower + upper) / 2 AS median_duration_sec",
        "rows_per_sec"
    )
