"""Data quality, lineage and late-arrival metrics for Bronze batches and source files."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from watchlake.functions.numbers import exceeds_share
from watchlake.functions.parsing import (
    is_missing,
    parse_leading_date,
    detect_timestamp_format,
)
from watchlake.operators.cleaning import (
    get_first_deliveries,
    silver_partition_date,
    read_values,
    to_events,
)

# Maximum allowed fraction of a batch's rows for each error type.
ERROR_RATE_THRESHOLDS: Mapping[str, float] = {
    "missing_watch_time": 0.06,
    "missing_device": 0.03,
    "missing_region": 0.015,
    "negative_rows": 0.015,
    "unreadable_rows": 0.01,
    "duplicate_rows": 0.03,
}


def check_batch_quality(
    archive: DataFrame, thresholds: Mapping[str, float] = ERROR_RATE_THRESHOLDS
) -> DataFrame:
    """Count errors per batch. A batch passes if no error rate exceeds its threshold."""
    error_counts = (
        read_values(archive)
        .groupBy("_ingestion_ts")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(is_missing(name)).alias(f"missing_{name}")
                for name in ("watch_time", "device", "region")
            ),
            expr("count_if(watch_seconds < 0) AS negative_rows"),
            expr("count_if(event_ts IS NULL) AS unreadable_rows"),
        )
    )
    first_seen_counts = (
        get_first_deliveries(archive)
        .groupBy("_ingestion_ts")
        .agg(count("*").alias("novel"))
    )
    violations = [
        exceeds_share(col(name), col("row_count"), threshold)
        for name, threshold in thresholds.items()
    ]
    return (
        error_counts.join(first_seen_counts, "_ingestion_ts", "left")
        .withColumn("duplicate_rows", col("row_count") - zeroifnull("novel"))
        .withColumn("passed", ~reduce(or_, violations, lit(False)))
        .withColumnRenamed("_ingestion_ts", "ingestion_ts")
        .drop("novel")
    )


def audit_timestamps(archive: DataFrame) -> DataFrame:
    """Report row count, time range and day/month ambiguity per batch and timestamp format."""
    ts_format = when(isnull("event_ts"), "unreadable").otherwise(
        detect_timestamp_format("timestamp")
    )
    is_ambiguous = expr("""ts_format IN ('day_first', 'month_first')
           AND day(event_ts) <= 12 AND day(event_ts) != month(event_ts)""")
    return (
        read_values(archive)
        .withColumn("ts_format", ts_format)
        .groupBy(col("_ingestion_ts").alias("ingestion_ts"), "ts_format")
        .agg(
            count("*").alias("row_count"),
            F.min("event_ts").alias("earliest_ts"),
            F.max("event_ts").alias("latest_ts"),
            count_if(is_ambiguous).alias("ambiguous_rows"),
        )
    )


def trace_file_lineage(archive: DataFrame) -> DataFrame:
    """Count the records first seen in each source file and how many of them reached Silver."""
    row_counts = archive.groupBy("_source_file").agg(count("*").alias("row_count"))
    first_seen_stats = (
        read_values(get_first_deliveries(archive))
        .withColumn("kept_date", silver_partition_date())
        .groupBy("_source_file")
        .agg(
            count("*").alias("first_rows"),
            count("kept_date").alias("silver_rows"),
            F.min("kept_date").alias("first_date"),
            F.max("kept_date").alias("last_date"),
            count_distinct("kept_date").alias("dates_touched"),
        )
    )
    return (
        row_counts.join(first_seen_stats, "_source_file", "left")
        .fillna(0)
        .withColumn("redelivered", col("first_rows") == 0)
        .withColumnRenamed("_source_file", "source_file")
    )


def compute_arrival_lags(archive: DataFrame) -> DataFrame:
    """Return the per-region distribution of days between event date and first ingestion."""
    lag_days = datediff(parse_leading_date("_ingestion_ts"), "activity_date")
    region_window = Window.partitionBy("region")
    cumulative_events = F.sum("events").over(
        region_window.orderBy(asc_nulls_last("lag_days"))
    )
    return (
        _events_with_lineage(archive)
        .groupBy("region", lag_days.alias("lag_days"))
        .agg(count("*").alias("events"))
        .withColumn(
            "cumulative_share", cumulative_events / F.sum("events").over(region_window)
        )
    )


def compute_restatements(archive: DataFrame) -> DataFrame:
    """Count the events and users that each batch added to each date, with running totals."""
    first_ingestion_ts = F.min("ingestion_ts").over(
        Window.partitionBy("activity_date", "user_id")
    )
    cumulative_window = Window.partitionBy("activity_date").orderBy("ingestion_ts")
    return (
        _events_with_lineage(archive)
        .groupBy("activity_date", "user_id", col("_ingestion_ts").alias("ingestion_ts"))
        .agg(count("*").alias("events"))
        .withColumn(
            "new_user", when(col("ingestion_ts") == first_ingestion_ts, col("user_id"))
        )
        .groupBy("activity_date", "ingestion_ts")
        .agg(
            F.sum("events").alias("added_events"),
            count("new_user").alias("added_users"),
        )
        .withColumn("total_events", F.sum("added_events").over(cumulative_window))
        .withColumn("unique_users", F.sum("added_users").over(cumulative_window))
    )


def _events_with_lineage(archive: DataFrame) -> DataFrame:
    """Return cleaned events with the lineage columns of their first occurrence."""
    return to_events(read_values(get_first_deliveries(archive)))
