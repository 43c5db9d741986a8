"""Content engagement analytics: event mix, trending titles and watch time percentiles."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    unix_date,
    zeroifnull,
)

from watchlake.functions.dates import WEEK_DAYS, week_start
from watchlake.functions.events import REACTION_TYPES, has_title, is_play
from watchlake.operators.ranking import top_k, values_at_ranks
from watchlake.operators.rows import join_null_safe

PERCENTILES = (50, 90, 99)

_COUNTED_TYPES = ("play", "pause", "stop", "skip", *REACTION_TYPES)


def compute_event_mix(events: DataFrame) -> DataFrame:
    """Compute each title's event counts by type and its skip and reaction rates per play."""
    event_type = col("event_type")
    return (
        events.filter(has_title())
        .groupBy("content_id")
        .agg(
            *(
                count_if(event_type == name).alias(f"{name}s")
                for name in _COUNTED_TYPES
            ),
            (count("*") - count_if(event_type.isin(*_COUNTED_TYPES))).alias(
                "other_events"
            ),
        )
        .selectExpr(
            "*",
            "try_divide(skips, plays) AS skip_rate",
            "try_divide(likes + shares + comments, plays) AS reaction_rate",
        )
    )


def find_trending_titles(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top titles per region and week by week-over-week increase in plays."""
    previous_week_window = (
        Window.partitionBy("region", "content_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-WEEK_DAYS, -WEEK_DAYS)
    )
    trending_titles = (
        events.filter(is_play() & has_title())
        .groupBy(
            "region", week_start("activity_date").alias("week_start"), "content_id"
        )
        .agg(count("*").alias("plays"))
        .withColumn(
            "previous_plays", zeroifnull(F.sum("plays").over(previous_week_window))
        )
        .withColumn("gain", col("plays") - col("previous_plays"))
        .filter("gain > 0")
    )
    return top_k(
        trending_titles, ["region", "week_start"], [desc("gain"), "content_id"], top_n
    ).select(
        "region", "week_start", "place", "content_id", "plays", "previous_plays", "gain"
    )


def compute_watch_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact nearest-rank watch time percentiles per title, excluding zero-filled values."""
    plays = events.filter(is_play())
    has_watch_time = col("watch_time") > 0
    play_counts = plays.groupBy("content_id").agg(
        count_if(~has_watch_time).alias("zero_plays"),
        count_if(has_watch_time).alias("timed_plays"),
    )
    ranks = {f"p{percentile}": _nearest_rank(percentile) for percentile in PERCENTILES}
    percentile_values = values_at_ranks(
        plays.filter(has_watch_time), ["content_id"], "watch_time", ranks
    )
    return join_null_safe(play_counts, percentile_values, ["content_id"], "left")


def _nearest_rank(percentile: int) -> Callable[[Column], Column]:
    return lambda row_count: ceil(row_count * percentile / 100)
