"""Watch time imputation from a play's title, device and user."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, greatest, least, lit, log, when

from watchlake.functions.events import is_play, is_timed_play
from watchlake.operators.rows import join_null_safe
from watchlake.sources.scratch import materialize

# Factors in fitting order, each with a pseudo-count of average plays that is added to the observed
# plays. This shrinks the factor of a rare value towards no effect.
_FACTORS = {"device": 20, "content_id": 3, "user_id": 20}


def impute_watch_time(events: DataFrame, cutoff: date) -> DataFrame:
    """Train on timed plays up to `cutoff` and return all other plays with estimated watch times.

    Watch time is modelled as a baseline multiplied by one factor each for device, title and user.
    Unseen values have no effect. Each factor is the mean log residual after the preceding factors,
    so fitting takes one aggregation per factor. Plays are pre-aggregated by all three, so a shared
    account contributes one row per title and device.
    """
    plays = events.filter(is_play())
    is_training = is_timed_play() & (col("activity_date") <= cutoff)
    log_watch_time = when(is_training, log("watch_time"))
    play_stats = materialize(
        plays.groupBy(*_FACTORS).agg(
            count(log_watch_time).alias("plays"),
            F.sum(log_watch_time).alias("total"),
            F.min(log_watch_time).alias("shortest"),
            F.max(log_watch_time).alias("longest"),
        )
    )
    statistics = ("try_divide(sum(total), sum(plays))", "min(shortest)", "max(longest)")
    mean_log_time, min_log_time, max_log_time = play_stats.selectExpr(
        *(f"coalesce({statistic}, 0)" for statistic in statistics)
    ).first()

    play_stats = play_stats.withColumn("fitted", lit(mean_log_time))
    for factor, prior_plays in _FACTORS.items():
        effect = expr(
            f"sum(total - plays * fitted) / (sum(plays) + {prior_plays}) AS effect"
        )
        play_stats = _apply_effects(
            play_stats, materialize(play_stats.groupBy(factor).agg(effect)), factor
        )

    targets = join_null_safe(plays.filter(~is_training), play_stats, list(_FACTORS))
    estimate = exp(greatest(lit(min_log_time), least("fitted", lit(max_log_time))))
    return targets.select(
        "user_id",
        "content_id",
        "device",
        "event_ts",
        "watch_time",
        estimate.alias("estimated_watch_time"),
    )


def _apply_effects(play_stats: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    fitted = expr("fitted + coalesce(effect, 0)")
    return (
        play_stats.join(effects, factor, "left")
        .withColumn("fitted", fitted)
        .drop("effect")
    )
