"""Audience analytics: active users, retention and watch time distribution.

Events are pre-aggregated to one row per user and day or week. This bounds per-user window
partitions by the date range, even under skew such as one account having a third of all events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    try_divide,
    unix_date,
    zeroifnull,
)

from watchlake.functions.dates import WEEK_DAYS, week_start
from watchlake.functions.events import has_user, is_play, is_identified_play
from watchlake.functions.numbers import is_finite, sum_if, uniform_hash
from watchlake.operators.overlap import overlapping_sets
from watchlake.operators.ranking import most_frequent, with_position

MONTH_DAYS = 30


def compute_rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users and stickiness (DAU/MAU) for each date.

    Each user is counted once per date, via their most recent active day, so an active day spans
    the dates until the user's next one. Spans are aggregated before the explode to avoid fanning
    out per-user rows.
    """
    next_active_date = lead("activity_date").over(
        Window.partitionBy("user_id").orderBy("activity_date")
    )
    span = least(datediff(next_active_date, "activity_date"), lit(MONTH_DAYS))
    age = col("age")
    return (
        events.select("user_id", "activity_date")
        .distinct()
        .withColumn("span", span)
        .groupBy("activity_date", "span")
        .agg(count("user_id").alias("users"))
        .withColumn("age", expr("explode(sequence(0, span - 1))"))
        .groupBy(date_add("activity_date", age).alias("activity_date"))
        .agg(
            sum_if(age == 0, "users").alias("dau"),
            sum_if(age < WEEK_DAYS, "users").alias("wau"),
            F.sum("users").alias("mau"),
            (F.min(age) == 0).alias("has_events"),
        )
        .filter("has_events")
        .selectExpr(
            "activity_date", "dau", "wau", "mau", "try_divide(dau, mau) AS stickiness"
        )
    )


def compute_growth_accounting(events: DataFrame) -> DataFrame:
    """Count each week's new, retained and returning users, and those lapsed from the prior week."""
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    gap_days = datediff("week_start", lag("week_start").over(user_window))
    weekly_counts = (
        _get_active_weeks(events)
        .withColumn("away", gap_days)
        .groupBy("week_start")
        .agg(
            count("*").alias("active_users"),
            count_if(isnull("away")).alias("new_users"),
            count_if(col("away") == WEEK_DAYS).alias("retained_users"),
            count_if(col("away") > WEEK_DAYS).alias("returning_users"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar week.
    prev_week_window = Window.orderBy(unix_date("week_start")).rangeBetween(
        -WEEK_DAYS, -WEEK_DAYS
    )
    lapsed_users = zeroifnull(F.sum("active_users").over(prev_week_window)) - col(
        "retained_users"
    )
    return weekly_counts.withColumn("lapsed_users", lapsed_users)


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    cohort_week = F.min("week_start").over(Window.partitionBy("user_id"))
    weeks_since = (datediff("week_start", "cohort_week") / WEEK_DAYS).cast("int")
    return (
        _get_active_weeks(events)
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .selectExpr(
            "cohort_week",
            "weeks_since",
            "cohort_users",
            "active_users",
            "active_users / cohort_users AS retention",
        )
    )


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Build one row per user: lifetime, longest streak, viewing totals, top device and region."""
    user_events = events.filter(has_user())
    title_counts = (
        events.filter(is_identified_play())
        .groupBy("user_id")
        .agg(count_distinct("content_id").alias("titles_played"))
    )
    return (
        _compute_lifetime_stats(user_events)
        .join(title_counts, "user_id", "left")
        .fillna({"titles_played": 0})
        .join(_compute_user_mode(user_events, "device"), "user_id")
        .join(_compute_user_mode(user_events, "region"), "user_id")
    )


def compute_watch_deciles(events: DataFrame) -> DataFrame:
    """Bucket viewers into deciles by descending watch time and compute each decile's share of it."""
    viewer_totals = (
        events.filter(is_play() & has_user() & is_finite("watch_time"))
        .groupBy("user_id")
        .agg(count("*").alias("plays"), F.sum("watch_time").alias("seconds"))
    )
    deciles = (
        with_position(viewer_totals, [F.round("seconds", 2).desc(), "user_id"])
        .groupBy(expr("int(10 * position DIV total_rows) + 1 AS decile"))
        .agg(
            count("*").alias("users"),
            F.sum("plays").alias("plays"),
            F.sum("seconds").alias("watch_seconds"),
        )
    )
    # Unpartitioned windows are safe here: there are at most ten rows.
    total = F.sum("watch_seconds").over(Window.partitionBy())
    running_total = F.sum("watch_seconds").over(Window.orderBy("decile"))
    return deciles.withColumns(
        {
            "watch_share": try_divide("watch_seconds", total),
            "cumulative_share": try_divide(running_total, total),
        }
    )


def cube(events: DataFrame) -> DataFrame:
    """Aggregate distinct users, events and watch time for every subset of week, region and device.

    Events are pre-aggregated per user because the cube expands its input eightfold.
    """
    dimensions = ("week_start", "region", "device")
    return (
        events.withColumn("week_start", week_start("activity_date"))
        .groupBy(*dimensions, "user_id")
        .agg(count("*").alias("events"), F.sum("watch_time").alias("seconds"))
        .cube(*dimensions)
        .agg(
            count_distinct("user_id").alias("unique_users"),
            F.sum("events").alias("total_events"),
            F.sum("seconds").alias("total_watch_time"),
        )
    )


def compute_device_overlap(events: DataFrame) -> DataFrame:
    """Compute shared user counts and Jaccard similarity for pairs of device types.

    Device is free text and can have high cardinality within one account, so an account's pairs
    are generated in blocks.
    """
    device_users = (
        events.filter(has_user())
        .selectExpr("device AS set_id", "user_id AS member")
        .distinct()
    )
    return (
        overlapping_sets(device_users, min_shared=1)
        .toDF("device_a", "device_b", "users_a", "users_b", "shared_users")
        .withColumn(
            "jaccard", expr("shared_users / (users_a + users_b - shared_users)")
        )
    )


def sample_users(events: DataFrame, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a sample of users. Sampling is hash-based, so it is deterministic."""
    return events.filter(has_user() & (uniform_hash(seed, "user_id") < rate))


def _get_active_weeks(events: DataFrame) -> DataFrame:
    week = week_start("activity_date").alias("week_start")
    return events.filter(has_user()).select("user_id", week).distinct()


def _compute_lifetime_stats(events: DataFrame) -> DataFrame:
    """Aggregate each user's events by day, then by streak of consecutive days, then overall."""
    activity_aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("events").alias("events"),
        F.sum("active_days").alias("active_days"),
    ]
    play_aggs = [F.sum(name).alias(name) for name in ("plays", "play_seconds")]
    day_number = row_number().over(
        Window.partitionBy("user_id").orderBy("activity_date")
    )
    return (
        events.groupBy("user_id", "activity_date")
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("events"),
            lit(1).alias("active_days"),
            count_if(is_play()).alias("plays"),
            sum_if(is_play(), "watch_time").alias("play_seconds"),
        )
        .withColumn("streak", date_sub("activity_date", day_number))
        .groupBy("user_id", "streak")
        .agg(*activity_aggs, *play_aggs)
        .groupBy("user_id")
        .agg(*activity_aggs, F.max("active_days").alias("longest_streak"), *play_aggs)
    )


def _compute_user_mode(events: DataFrame, column: str) -> DataFrame:
    value_counts = events.groupBy("user_id", column).agg(count("*").alias("events"))
    return value_counts.groupBy("user_id").agg(
        most_frequent(column, "events").alias(f"main_{column}")
    )
