"""Ordered operations on per-key timelines that avoid sorting all of a key's events in one task.

A plain window partitioned by user would send a shared account's billions of events to a single
task. These operators split each timeline into time blocks, process each block separately, and
pass only a few rows per block to a second step, whose size depends only on the time range.

Times are whole seconds in a column named `second`. Callers pre-aggregate simultaneous rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
)

from watchlake.functions.dates import DAY_SECONDS, HOUR_SECONDS


def with_previous(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add `previous`: the (second, value) of the key's preceding row, or null for its first row.

    Rows must be unique on (key, second, value); `value_col` breaks ties within a second.
    """
    order_by = ("second", value_col)
    hour_window = Window.partitionBy(key, _time_block(HOUR_SECONDS)).orderBy(*order_by)
    key_window = Window.partitionBy(key).orderBy(*order_by)
    previous_row = lag(struct(*order_by))
    lagged = df.select(
        "*",
        previous_row.over(hour_window).alias("previous"),
        lead("second").over(hour_window).isNull().alias("closes_hour"),
    ).withColumn("opens_hour", isnull("previous"))
    first_in_hour = (
        lagged.filter("opens_hour OR closes_hour")
        .withColumn("previous", previous_row.over(key_window))
        .filter("opens_hour")
    )
    return (
        lagged.filter("NOT opens_hour")
        .unionByName(first_in_hour)
        .drop("opens_hour", "closes_hour")
    )


def with_overlapping_blocks(
    df: DataFrame, *, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Add a time `block`, replicating rows near a boundary into the adjacent block.

    For each row with `is_original`, a window partitioned by key and `block` then contains all rows
    from `look_back` seconds before it to `look_ahead` seconds after it.
    """
    block_seconds = max(HOUR_SECONDS, 2 * (look_back + look_ahead))
    blocks = sequence(
        _time_block(block_seconds, -look_ahead), _time_block(block_seconds, look_back)
    )
    return df.withColumn("block", explode(blocks)).withColumn(
        "is_original", col("block") == _time_block(block_seconds)
    )


def with_running_total(
    df: DataFrame, key: str, delta_col: str, total: str
) -> DataFrame:
    """Add the inclusive running total of `delta_col`. Rows must be unique on (key, second)."""
    with_day = df.withColumn("_day", _time_block(DAY_SECONDS))
    key_window = Window.partitionBy(key).orderBy("_day")
    opening_balances = (
        with_day.groupBy(key, "_day")
        .agg(F.sum(delta_col).alias("_net"))
        .select(
            key,
            "_day",
            (F.sum("_net").over(key_window) - col("_net")).alias("_opening"),
        )
    )
    day_window = Window.partitionBy(key, "_day").orderBy("second")
    return (
        with_day.join(opening_balances, [key, "_day"])
        .withColumn(total, col("_opening") + F.sum(delta_col).over(day_window))
        .drop("_day", "_opening")
    )


def session_time_bucket(max_gap: int) -> Column:
    """Return a time bucket narrow enough that no gap within it exceeds `max_gap`.

    A key's rows in one bucket always belong to the same session, so they can be pre-aggregated.
    """
    return _time_block(max_gap + 1).alias("slot")


def with_session_no(intervals: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Sessionize (`first_second`, `last_second`) intervals, adding a 1-based `session_no` per key.

    Intervals may overlap. They must be time buckets or whole sessions, so that a key has only one
    or two per `max_gap` of elapsed time, regardless of its event count.
    """
    window = Window.partitionBy(key).orderBy("first_second", "last_second")
    max_previous_end = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        col("first_second") - max_previous_end > max_gap, lit(True)
    )
    return (
        intervals.withColumn("_opens", is_session_start)
        .withColumn("session_no", count_if("_opens").over(window))
        .drop("_opens")
    )


def _time_block(block_seconds: int, offset: int = 0) -> Column:
    return expr(f"floor((second + {offset}) / {block_seconds})")
