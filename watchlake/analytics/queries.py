"""Query entry points that run reports and analyses against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from watchlake.analytics import (
    affinity,
    audience,
    behaviour,
    content,
    regions,
    reports,
    sketches,
)
from watchlake.operators.metrics import (
    DAU,
    DEVICE_DISTRIBUTION,
    REGION_ENGAGEMENT,
    WATCH_TIME_PER_CONTENT,
)
from watchlake.operators.rows import join_null_safe
from watchlake.plans.scratch_lakes import (
    create_lake_with_metrics,
    read_old_and_new_records,
)
from watchlake.sources.inputs import read_archive, read_events, read_run_log
from watchlake.sources.scratch import checkpoint, materialize


def dau_last_30_days(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 31)
) -> DataFrame:
    """Return recent daily active users and events per user.

    Includes all dates from 30 days before `as_of` onwards.
    """
    return reports.get_recent_dau(DAU.compute(read_events(spark, data_dir)), as_of)


def top_content_by_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 titles by total watch time.

    Only play events are included. Plays with a null `content_id` are ranked as one group.
    """
    return reports.get_top_content(
        WATCH_TIME_PER_CONTENT.compute(read_events(spark, data_dir))
    )


def region_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily regional engagement by week.

    Weeks start on Monday. `weekly_users` counts a user once for each active day; see
    `engagement_cube` for distinct users.
    """
    return reports.compute_weekly_region_engagement(
        REGION_ENGAGEMENT.compute(read_events(spark, data_dir))
    )


def device_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device type's share of all events."""
    device_distribution = checkpoint(
        DEVICE_DISTRIBUTION.compute(read_events(spark, data_dir))
    )
    return reports.compute_device_shares(device_distribution)


def peak_usage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users by hour of day."""
    return reports.compute_usage_by_hour(read_events(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event volume and mean watch time between weekends and weekdays."""
    return reports.compute_usage_by_day_type(read_events(spark, data_dir))


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics, register them as SQL views and query the four dashboard panels."""
    create_lake_with_metrics(spark, data_dir).register_views()
    return reports.query_dashboard_panels(spark)


def run_history_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 run log entries."""
    return reports.get_latest_runs(read_run_log(spark, data_dir))


def run_layer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly failure counts, median duration and throughput for each layer.

    Duration and throughput only include successful runs with a valid duration.
    """
    return reports.compute_layer_health(read_run_log(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for each date.

    Uses trailing windows of 7 and 30 calendar days, including the current date. `stickiness` is
    the DAU/MAU ratio.
    """
    return audience.compute_rolling_active_users(read_events(spark, data_dir))


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week.

    Shows whether a change in weekly active users is driven by acquisition or retention.
    """
    return audience.compute_growth_accounting(read_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each cohort of new users.

    A user's cohort is the week of their first event. Users count in every week they are active,
    even after a period of inactivity.
    """
    return audience.compute_cohort_retention(read_events(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of lifetime metrics per user.

    `longest_streak` counts consecutive active days. The main device and region are those with the
    most events.
    """
    return audience.build_user_profiles(read_events(spark, data_dir))


def user_watch_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each viewer decile's share of total watch time.

    Decile 1 contains the viewers with the most watch time. Infinite watch times are excluded.
    """
    return audience.compute_watch_deciles(read_events(spark, data_dir))


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, events and watch time by week, region and device, with all subtotals.

    A null dimension marks a subtotal over that column. Distinct user counts are not additive, so
    they are computed separately at each level.
    """
    return audience.cube(read_events(spark, data_dir))


def device_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience overlap for each pair of device types.

    `jaccard` is the number of users on both devices divided by the number on either.
    """
    return audience.compute_device_overlap(read_events(spark, data_dir))


def user_panel_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Materialize all events for a deterministic sample of users and return per-user metrics.

    Sampling users rather than events keeps sessions and retention intact for notebook work.
    """
    sampled_events = materialize(
        audience.sample_users(read_events(spark, data_dir), rate, seed)
    )
    return sampled_events.groupBy("user_id").agg(
        count("*").alias("events"),
        count_distinct("activity_date").alias("active_days"),
        F.sum("watch_time").alias("total_watch_time"),
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's events with a 30-minute inactivity timeout.

    A session may span midnight and multiple devices. `session_no` starts at 1 for each user.
    """
    return behaviour.sessionise_events(read_events(spark, data_dir))


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each step of the search, play, like, share funnel.

    The steps must occur in order on the same day. Other events may occur between them.
    """
    return behaviour.compute_daily_funnel(read_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions between consecutive event types within a session.

    `probability` is conditional on the source event type. Events in the same second are ordered
    by event type.
    """
    return behaviour.compute_event_transitions(read_events(spark, data_dir))


def play_search_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each play to a preceding search, if any.

    Uses the same user's latest search in the 30 minutes up to the play (last-touch attribution)
    to measure how much viewing is driven by search.
    """
    return behaviour.attribute_plays(read_events(spark, data_dir))


def burst_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 30 events in a one-minute sliding window.

    This rate indicates bot traffic, which inflates all event counts. The window may start at any
    event.
    """
    return behaviour.detect_bursts(read_events(spark, data_dir))


def region_activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's daily event count with the same weekday in the previous four weeks.

    A count below half the median is a drop, and one above twice the median is a spike. Days with
    insufficient history or too low a baseline are unrated.
    """
    return regions.detect_activity_anomalies(read_events(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per region and day.

    A play is active for its watch time and may span midnight. Used for delivery capacity planning.
    """
    return regions.compute_peak_concurrency(read_events(spark, data_dir))


def content_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's event counts by type and its skip and reaction rates."""
    return content.compute_event_mix(read_events(spark, data_dir))


def trending_content_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 trending titles per region and week.

    Titles are ranked by the increase in plays over the previous calendar week.
    """
    return content.find_trending_titles(read_events(spark, data_dir))


def content_watch_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact watch time percentiles for each title.

    Zeros represent missing values and would bias the percentiles downwards, so they are excluded
    and counted separately.
    """
    return content.compute_watch_percentiles(read_events(spark, data_dir))


def content_coviewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's top 10 related titles by audience similarity.

    A pair must share at least three viewers. Used for related-title recommendations.
    """
    return affinity.find_related_titles(read_events(spark, data_dir))


def content_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score titles by PageRank on the title transition graph.

    A transition is a user's play of one title followed by their play of another. `score` sums
    to 1 across all titles.
    """
    return affinity.compute_title_pagerank(read_events(spark, data_dir))


def content_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles that are frequently played in sequence, such as episodes of a series.

    Two titles are connected if at least two, and at least 10%, of one's outgoing transitions lead
    to the other. Each cluster is identified by its minimum `content_id`.
    """
    return affinity.cluster_titles(read_events(spark, data_dir))


def frequent_content_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of played titles as candidates for bundles.

    The minimum support is five viewers and 2% of all viewers.
    """
    return affinity.find_frequent_itemsets(read_events(spark, data_dir))


def approx_active_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize user sketches per day and region, then roll them up to longer periods.

    Daily distinct user counts are not additive, but sketches are mergeable. Event counts are exact.
    """
    daily_sketches = materialize(
        sketches.build_daily_user_sketches(read_events(spark, data_dir))
    )
    return sketches.roll_up_user_sketches(daily_sketches)


def approx_content_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize per-title viewer sketches from the old records, then merge in the new records.

    A cheaper alternative to `content_totals_merge` when an error of about 1% is acceptable.
    """
    old_records, new_records = read_old_and_new_records(spark, data_dir)
    stored_sketches = materialize(sketches.build_viewer_sketches(old_records))
    updated_sketches = materialize(
        sketches.update_viewer_sketches(stored_sketches, new_records)
    )
    viewers_before = sketches.estimate_viewers(stored_sketches, "viewers_before")
    viewers_after = sketches.estimate_viewers(updated_sketches, "viewers_after")
    return (
        join_null_safe(viewers_after, viewers_before, ["content_id"], "left")
        .fillna({"viewers_before": 0})
        .select("content_id", "viewers_before", "viewers_after")
    )


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate watch time quantiles per device and region.

    Only plays with a valid watch time are included.
    """
    return sketches.estimate_watch_time_quantiles(read_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and titles that appear in roughly 0.5% or more of archived rows.

    These are the hot keys that skew joins and distort averages.
    """
    return sketches.find_heavy_hitters(read_archive(spark, data_dir))


def approx_similar_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate nearest neighbour by watch history for viewers of at least five titles.

    The match is almost always optimal or near-optimal. The metrics for each pair are exact.
    """
    return affinity.find_similar_viewers(read_events(spark, data_dir))
