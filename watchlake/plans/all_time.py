"""Incremental maintenance of exact all-time metrics, reading only the changed dates' events.

Distinct user counts are not additive across dates, so the lake stores intermediate state in the
*tallies* table. Each row has a `dataset` and a `label` (the title or device). The table has three
kinds of partition:

- `week-<Monday>`: one row per label, user and date with an event.
- `users-<update>`: one update's deltas to the number of active dates per label and user.
- `totals`: events and watch time per date; rows with a null date hold the distinct user count.

An update diffs the changed dates against their rows in the weekly partitions and replaces all
affected partitions in one journalled rewrite. It handles both inserts and deletes, and is
idempotent.
"""

import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when

from watchlake.functions.dates import week_start
from watchlake.functions.events import has_user
from watchlake.operators.metrics import METRICS, Metric
from watchlake.operators.rows import broadcast_if_small, join_null_safe, union_all
from watchlake.sources.parquet_table import ParquetTable, in_partitions
from watchlake.sources.scratch import Workspace

ALL_TIME_METRICS = tuple(metric for metric in METRICS if not metric.is_daily)

_LABEL_KEY = ("dataset", "label")
_LABEL_USER_KEY = (*_LABEL_KEY, "user_id")
_WEEK = "week-"
_USERS = "users-"
_TOTALS = "totals"
# Compact the user partitions into one once there are this many.
_USER_PARTS = 32


def build_tallies(tallies: ParquetTable, events: DataFrame) -> None:
    """Compute the tallies from all events and overwrite the table."""
    _overwrite_tallies(tallies, _days(events), _label_events(events))


def rebuild_tallies(
    tallies: ParquetTable, events: DataFrame, dates: Sequence[str]
) -> None:
    """Update the tallies by re-aggregating; cheaper than `update_tallies` if most dates changed.

    Other dates keep their stored rows. An interrupted run leaves the tallies incomplete and
    requires a full build.
    """
    dated_partitions = set(tallies.partitions()) - set(_list_user_partitions(tallies))
    other_rows = tallies.read_partitions(dated_partitions).filter(
        ~in_partitions("activity_date", dates)
    )
    is_total = col("part") == _TOTALS
    with Workspace(tallies.spark) as workspace:
        unchanged = workspace.save(other_rows.filter(col("activity_date").isNotNull()))
        days = union_all([_days(events), unchanged.filter(~is_total)])
        _overwrite_tallies(
            tallies,
            days,
            union_all([_label_events(events), unchanged.filter(is_total)]),
        )


def update_tallies(
    tallies: ParquetTable, events: DataFrame, dates: Sequence[str]
) -> None:
    """Update the tallies for `dates` from `events`, which must be all events on those dates."""
    weeks = {
        f"{_WEEK}{day - timedelta(day.weekday())}"
        for day in map(date.fromisoformat, dates)
    }
    is_changed = in_partitions("activity_date", dates).eqNullSafe(True)
    stored_days = tallies.read_partitions(weeks)
    user_partitions = _list_user_partitions(tallies)
    stored_day_counts = tallies.read_partitions(user_partitions)
    with Workspace(tallies.spark) as workspace:
        days = _days(events)
        retractions = stored_days.filter(is_changed).withColumn("amount", lit(-1))
        deltas = workspace.save(
            _sum_amounts(union_all([days, retractions]), *_LABEL_USER_KEY)
        )

        unchanged = tallies.read_partitions([_TOTALS]).filter(~is_changed)
        user_deltas = _user_count_deltas(stored_day_counts, deltas)
        totals = _totals(union_all([unchanged, _label_events(events), user_deltas]))
        updated = _assign_partitions(
            union_all([stored_days.filter(~is_changed), days]), deltas, totals
        )
        tallies.rewrite(updated, [*weeks, _TOTALS])
    if len(user_partitions) >= _USER_PARTS:
        compact_user_partitions(tallies)


def compact_user_partitions(tallies: ParquetTable) -> None:
    """Sum the user partitions into one, dropping users with no remaining events."""
    tallies.recover()
    partitions = _list_user_partitions(tallies)
    if len(partitions) < 2:
        return
    stored = tallies.read_partitions(partitions)
    day_counts = _sum_amounts(stored, *_LABEL_USER_KEY, "activity_date", "watch_time")
    tallies.rewrite(day_counts.withColumn("part", _new_user_partition()), partitions)


def metric_from_tallies(tallies: ParquetTable, metric: Metric) -> DataFrame:
    """Compute an all-time metric from the `totals` partition."""
    has_date = col("activity_date").isNotNull()
    event_count = F.sum(when(has_date, col("amount")))
    watch_time = F.sum("watch_time")
    user_count = F.sum(when(has_date, 0).otherwise(col("amount")))
    measures = {
        "total_events": event_count,
        "play_count": event_count,
        "unique_users": user_count,
        "unique_viewers": user_count,
        "total_watch_time": watch_time,
        "avg_watch_time": watch_time / event_count,
    }
    return (
        tallies.read_partitions([_TOTALS])
        .filter(col("dataset") == metric.name)
        .groupBy(col("label").alias(*metric.key))
        .agg(*(measures[name].alias(name) for name in metric.schema.names[1:]))
    )


def _list_user_partitions(tallies: ParquetTable) -> list[str]:
    return [
        partition for partition in tallies.partitions() if partition.startswith(_USERS)
    ]


def _new_user_partition() -> Column:
    return lit(_USERS + uuid.uuid4().hex)


def _overwrite_tallies(
    tallies: ParquetTable, days: DataFrame, amounts: DataFrame
) -> None:
    day_counts = _sum_amounts(days, *_LABEL_USER_KEY)
    user_counts = _sum_amounts(day_counts.withColumn("amount", lit(1)), *_LABEL_KEY)
    tallies.overwrite(
        _assign_partitions(days, day_counts, union_all([_totals(amounts), user_counts]))
    )


def _label_events(events: DataFrame) -> DataFrame:
    """Return each event once per dataset that includes it, with its label and an `amount` of 1."""
    return union_all(
        metric.select(events).selectExpr(
            f"'{metric.name}' AS dataset",
            f"{metric.key[0]} AS label",
            *("user_id", "activity_date", "watch_time", "1L AS amount"),
        )
        for metric in ALL_TIME_METRICS
    )


def _days(events: DataFrame) -> DataFrame:
    """Return one row with an `amount` of 1 per distinct dataset, label, user and date."""
    return _label_events(events).filter(has_user()).drop("watch_time").distinct()


def _sum_amounts(rows: DataFrame, *keys: str) -> DataFrame:
    return (
        rows.groupBy(*keys).agg(F.sum("amount").alias("amount")).filter("amount != 0")
    )


def _totals(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("amount", "watch_time"))
    return rows.groupBy(*_LABEL_KEY, "activity_date").agg(*sums).filter("amount != 0")


def _user_count_deltas(stored_day_counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return 1 for each user new to a label, and -1 for each with no active dates left for it.

    The stored counts are scanned without a shuffle, unless the deltas are too large to broadcast.
    """
    before = join_null_safe(
        stored_day_counts, broadcast_if_small(deltas), _LABEL_USER_KEY, "left_semi"
    )
    return (
        union_all([before.withColumn("before", col("amount")), deltas])
        .groupBy(*_LABEL_USER_KEY)
        .agg(expr("int(sum(amount) > 0) - int(coalesce(sum(before), 0) > 0) AS amount"))
    )


def _assign_partitions(
    days: DataFrame, day_counts: DataFrame, totals: DataFrame
) -> DataFrame:
    week = concat(lit(_WEEK), week_start(col("activity_date")))
    return union_all(
        [
            days.drop("watch_time").withColumn("part", week),
            day_counts.withColumn("part", _new_user_partition()),
            totals.withColumn("part", lit(_TOTALS)),
        ]
    )
