"""Approximate aggregations using bounded-size sketches that merge without rescanning events."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from watchlake.analytics.content import PERCENTILES
from watchlake.functions.events import has_user, is_play, is_timed_play
from watchlake.operators.cleaning import read_values, to_events

# 2^14 registers: at most 8 KB per sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_MERGE_GROUPS = 512


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute an exact event count and a HyperLogLog sketch of users per date and region."""
    return events.groupBy("activity_date", "region").agg(
        count("*").alias("total_events"), _user_sketch_agg()
    )


def roll_up_user_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up event counts and estimated distinct users per region by week, month and all time."""
    periods_sql = """stack(3, 'week', trunc(activity_date, 'week'), 'month',
                       trunc(activity_date, 'month'), 'all', NULL) AS (grain, period_start)"""
    return (
        daily_sketches.selectExpr("*", periods_sql)
        .groupBy("region", "grain", "period_start")
        .agg(
            F.sum("total_events").alias("total_events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def build_viewer_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of each title's viewers from raw records.

    Duplicates do not affect the sketch, so deduplication is skipped to avoid a shuffle.
    """
    plays = to_events(read_values(records.filter(is_play())))
    return plays.groupBy("content_id").agg(_user_sketch_agg())


def update_viewer_sketches(
    viewer_sketches: DataFrame, new_records: DataFrame
) -> DataFrame:
    """Merge new raw records into sketches produced by `build_viewer_sketches`."""
    combined_sketches = viewer_sketches.unionByName(build_viewer_sketches(new_records))
    return combined_sketches.groupBy("content_id").agg(
        hll_union_agg("users").alias("users")
    )


def estimate_viewers(viewer_sketches: DataFrame, output_column: str) -> DataFrame:
    """Return each title's estimated distinct viewer count as `output_column`."""
    return viewer_sketches.select(
        "content_id", hll_sketch_estimate("users").alias(output_column)
    )


def estimate_watch_time_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of watch time per device and region."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        events.filter(is_timed_play())
        .groupBy("device", "region")
        .agg(
            count("*").alias("plays"),
            percentile_approx("watch_time", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(
                f"quantiles[{index}] AS p{percentile}"
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str] = ("user_id", "content_id"),
    min_share: float = 0.0045,
) -> DataFrame:
    """Return values that appear in roughly `min_share` or more of the rows, with estimated counts.

    Frequent-items sketches are built in a single pass, so only the top values are shuffled.
    Per-task sketches are merged in several groups to avoid a single-task bottleneck. The error in
    each count is less than `min_share / 10` of the total row count.
    """
    max_items_tracked = math.ceil(40 / min_share)
    top_k_sql = ", ".join(
        f"'{column}', approx_top_k(`{column}`, {max_items_tracked}, {max_items_tracked})"
        for column in columns
    )
    total_rows = df.selectExpr("count(*)").scalar()
    return (
        df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(expr(f"map({top_k_sql}) AS leaders"))
        .selectExpr("explode(leaders) AS (column_name, counted)")
        .selectExpr("column_name", "inline(counted) AS (key_value, estimate)")
        .groupBy("column_name", "key_value")
        .agg(F.sum("estimate").alias("approx_rows"))
        .filter(isnotnull("key_value") & (col("approx_rows") >= total_rows * min_share))
    )


def _user_sketch_agg() -> Column:
    """Build a HyperLogLog sketch of user IDs, hashed first because HLL ignores empty strings."""
    user_id_hash = when(has_user(), xxhash64("user_id"))
    return hll_sketch_agg(user_id_hash, _HLL_PRECISION).alias("users")
