"""User behaviour analytics: sessions, funnels, event transitions and burst detection."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from watchlake.functions.dates import (
    MINUTE_SECONDS,
    from_epoch_seconds,
    to_epoch_seconds,
)
from watchlake.functions.events import SESSION_GAP_SECONDS, has_user, is_play
from watchlake.functions.numbers import sum_if
from watchlake.operators.rows import repeat_rows, union_all
from watchlake.operators.sequences import (
    session_time_bucket,
    with_overlapping_blocks,
    with_previous,
    with_session_no,
)
from watchlake.sources.scratch import materialize


def build_user_timelines(events: DataFrame) -> DataFrame:
    """Filter to events with a user ID and add the event time in epoch seconds as `second`."""
    return events.filter(has_user()).withColumn("second", to_epoch_seconds("event_ts"))


def sessionise_events(
    events: DataFrame, max_gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per user session, splitting on gaps longer than `max_gap` seconds.

    Events are pre-aggregated into time buckets, which are then merged into sessions. Distinct
    device and title counts are not additive across buckets, so each bucket's distinct values are
    joined to its session separately.
    """
    bucketed_events = build_user_timelines(events).select(
        "*", session_time_bucket(max_gap)
    )
    bucket_stats = bucketed_events.groupBy("user_id", "slot").agg(
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        count("*").alias("events"),
        count_if(is_play()).alias("plays"),
        sum_if(is_play(), "watch_time").alias("play_seconds"),
    )
    session_buckets = materialize(with_session_no(bucket_stats, "user_id", max_gap))
    distinct_values = (
        bucketed_events.withColumn("title", _played_title())
        .unpivot(["user_id", "slot"], ["device", "title"], "kind", "value")
        .dropna()
        .distinct()
        .join(session_buckets, ["user_id", "slot"])
        .select("user_id", "session_no", "kind", "value")
        .distinct()
    )
    return (
        union_all([session_buckets, distinct_values])
        .groupBy("user_id", "session_no")
        .agg(
            from_epoch_seconds(F.min("first_second")).alias("session_start"),
            from_epoch_seconds(F.max("last_second")).alias("session_end"),
            F.sum("events").alias("events"),
            count_if(col("kind") == "device").alias("devices"),
            F.sum("plays").alias("plays"),
            F.sum("play_seconds").alias("play_seconds"),
            count_if(col("kind") == "title").alias("titles"),
        )
    )


def compute_daily_funnel(events: DataFrame) -> DataFrame:
    """Count daily users at each funnel step: search, play, like, share, in strict time order.

    Greedily matching the earliest eligible timestamp at each step finds a valid sequence if one
    exists. The collected sets hold one day's distinct seconds, so they have at most 86,400 entries.
    """

    def event_ts_sql(event_type: str) -> str:
        return (
            f"if(user_id IS NOT NULL AND event_type = '{event_type}', event_ts, NULL)"
        )

    return (
        events.groupBy("activity_date", "user_id")
        .agg(
            expr(f"min({event_ts_sql('search')}) AS searched"),
            expr(f"collect_set({event_ts_sql('play')}) AS plays"),
            expr(f"collect_set({event_ts_sql('like')}) AS likes"),
            expr(f"max({event_ts_sql('share')}) AS last_share"),
        )
        .withColumn("played", expr("array_min(filter(plays, ts -> ts > searched))"))
        .withColumn("liked", expr("array_min(filter(likes, ts -> ts > played))"))
        .withColumn("shared", expr("if(last_share > liked, last_share, NULL)"))
        .groupBy("activity_date")
        .agg(
            *(
                count(step).alias(step)
                for step in ("searched", "played", "liked", "shared")
            )
        )
    )


def compute_event_transitions(
    events: DataFrame, max_gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute the count, probability and mean gap of event type transitions within sessions."""
    event_counts = (
        build_user_timelines(events)
        .filter("event_type IS NOT NULL")
        .groupBy("user_id", "second", "event_type")
        .agg(count("*").alias("copies"))
    )
    # N same-type events in one second yield one inbound transition and N - 1 zero-gap self-loops.
    transitions = with_previous(event_counts, "user_id", "event_type").selectExpr(
        "event_type AS to_type",
        """stack(2, previous.event_type, second - previous.second, 1L, event_type, 0L, copies - 1)
           AS (from_type, gap, moves)""",
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_type"))
    return (
        transitions.filter((col("gap") <= max_gap) & (col("moves") > 0))
        .groupBy("from_type", "to_type")
        .agg(F.sum("moves").alias("transitions"), F.sum("gap").alias("gaps"))
        .select(
            "from_type",
            "to_type",
            "transitions",
            (col("transitions") / total_outgoing).alias("probability"),
            (col("gaps") / col("transitions")).alias("avg_gap_sec"),
        )
    )


def attribute_plays(
    events: DataFrame, lookback_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Attribute each play to the user's latest search in the preceding `lookback_seconds`, if any.

    Implements an as-of join with a window that forward-fills the latest search time. Duplicate
    plays are aggregated into one row before the window and expanded again afterwards.
    """
    event_counts = (
        events.filter(is_play() | (has_user() & (col("event_type") == "search")))
        .withColumns(
            {"second": to_epoch_seconds("event_ts"), "content_id": _played_title()}
        )
        .groupBy("user_id", "second", "event_type", "content_id")
        .agg(count("*").alias("copies"))
    )
    latest_search = F.max(when(~is_play(), col("second"))).over(_user_block_window())
    plays = (
        with_overlapping_blocks(event_counts, look_back=lookback_seconds)
        .filter(col("is_original") | ~is_play())
        .withColumn("wait", col("second") - latest_search)
        .filter(is_play())
        .select("user_id", "content_id", "second", "wait", "copies")
    )
    wait_seconds = when(col("wait") <= lookback_seconds, col("wait"))
    return repeat_rows(plays, col("copies")).select(
        "user_id",
        "content_id",
        from_epoch_seconds(col("second")).alias("play_ts"),
        from_epoch_seconds(col("second") - wait_seconds).alias("search_ts"),
        wait_seconds.alias("wait_sec"),
    )


def compute_peak_rates(
    events: DataFrame, window_seconds: int = MINUTE_SECONDS
) -> DataFrame:
    """Compute each user's peak sliding-window event count, its earliest start and total events."""
    event_counts = (
        build_user_timelines(events)
        .groupBy("user_id", "second")
        .agg(count("*").alias("events"))
    )
    sliding_window = _user_block_window().rangeBetween(0, window_seconds - 1)
    return (
        with_overlapping_blocks(event_counts, look_ahead=window_seconds - 1)
        .withColumn("rate", F.sum("events").over(sliding_window))
        .filter("is_original")
        .groupBy("user_id")
        .agg(
            F.max("rate").alias("peak_events"),
            from_epoch_seconds(expr("min(struct(-rate, second)).second")).alias(
                "peak_start"
            ),
            F.sum("events").alias("total_events"),
        )
    )


def detect_bursts(
    events: DataFrame, window_seconds: int = MINUTE_SECONDS, min_events: int = 30
) -> DataFrame:
    """Return accounts with at least `min_events` events in any window of `window_seconds`."""
    return compute_peak_rates(events, window_seconds).filter(
        col("peak_events") >= min_events
    )


def _user_block_window() -> WindowSpec:
    return Window.partitionBy("user_id", "block").orderBy("second")


def _played_title() -> Column:
    return when(is_play(), col("content_id"))
