"""Random forest account classifier trained on the support team's manual reviews."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    expr,
    floor,
    get,
    lit,
    lower,
    max_by,
    stddev,
    struct,
    when,
    zeroifnull,
)

from watchlake.analytics.behaviour import build_user_timelines
from watchlake.functions.dates import HOUR_SECONDS
from watchlake.functions.events import SESSION_GAP_SECONDS, has_user
from watchlake.functions.numbers import uniform_hash
from watchlake.operators.sequences import with_previous
from watchlake.sources.scratch import materialize

VERDICTS = ("genuine", "script", "shared")

# Minimum number of inter-event intervals in an hour for its timing statistics to be meaningful.
_MIN_INTERVALS = 5
# Fill value when an account has too few events to compute a feature; exceeds all real values.
_MISSING_SENTINEL = 99.0


def classify_accounts(
    events: DataFrame, reviews: DataFrame, holdout_fraction: float = 0.2
) -> DataFrame:
    """Return each account's predicted `verdict`, class probabilities and manual `review`.

    The label is the account's latest review with a valid verdict. A `holdout_fraction` of accounts,
    selected by hash, is excluded from training for evaluation. Suspicious accounts are reviewed
    more often, so the probabilities overestimate their prevalence. If there are no reviews, every
    account is classified as genuine.
    """
    features = (
        _volume_features(events)
        .join(_timing_features(events), "user_id")
        .fillna(_MISSING_SENTINEL)
    )
    accounts = materialize(
        features.join(_get_latest_verdicts(reviews), "user_id", "left")
        .withColumn("held_out", uniform_hash(0, "user_id") < holdout_fraction)
        .withColumn("label", array_position(lit(list(VERDICTS)), col("review")) - 1)
    )
    assembler = VectorAssembler(inputCols=features.columns[1:], outputCol="features")
    examples = assembler.transform(accounts)
    training = examples.filter("review IS NOT NULL AND NOT held_out")
    if training.filter("label > 0").isEmpty():
        scored = examples.withColumn("shares", array(lit(1.0)))
    else:
        classifier = RandomForestClassifier(
            numTrees=40, maxDepth=8, minInstancesPerNode=2, seed=0
        )
        scored = classifier.fit(training).transform(examples)
        scored = scored.withColumn("shares", vector_to_array("probability"))
    predicted_index = expr("int(array_position(shares, array_max(shares))) - 1")
    return scored.select(
        "user_id",
        get(lit(list(VERDICTS)), predicted_index).alias("verdict"),
        *(
            zeroifnull(get("shares", i)).alias(f"p_{name}")
            for i, name in enumerate(VERDICTS)
        ),
        "review",
        "held_out",
    )


def _get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    latest = max_by(lower("verdict"), struct("review_date", "review_id")).alias(
        "review"
    )
    return (
        reviews.filter(lower("verdict").isin(*VERDICTS)).groupBy("user_id").agg(latest)
    )


def _volume_features(events: DataFrame) -> DataFrame:
    """Compute activity volume and diversity features for each account."""
    feature_exprs = {
        "events": "count(*)",
        "events_per_day": "count(*) / count(DISTINCT activity_date)",
        "regions": "count(DISTINCT region)",
        "devices": "count(DISTINCT device)",
        "kinds": "count(DISTINCT event_type) / ln(count(*) + 1)",
        "title_variety": "count(DISTINCT content_id) / count(*)",
        "play_share": "count_if(event_type = 'play') / count(*)",
    }
    aggregates = (expr(sql).alias(name) for name, sql in feature_exprs.items())
    return events.filter(has_user()).groupBy("user_id").agg(*aggregates)


def _timing_features(events: DataFrame) -> DataFrame:
    """Compute each account's minimum hourly interval statistics and region/device change counts.

    Statistics are hourly because only some of an account's sessions may be scripted. Changes within
    and between sessions are counted separately because a real user may travel, but not mid-session.
    """
    timeline = build_user_timelines(events).selectExpr(
        "user_id", "second", "struct(region, device) AS at"
    )
    transitions = with_previous(timeline.distinct(), "user_id", "at").selectExpr(
        "*",
        f"second - previous.second <= {SESSION_GAP_SECONDS} AS in_visit",
        "if(in_visit, log1p(second - previous.second), NULL) AS pause",
    )
    change_counts = {
        f"{name}_changes_{scope}": expr(
            f"count_if(at.{name} != previous.at.{name} AND {condition})"
        )
        for name in ("region", "device")
        for scope, condition in (("within", "in_visit"), ("between", "NOT in_visit"))
    }
    has_enough_intervals = F.count("pause") >= _MIN_INTERVALS
    hourly_stats = transitions.groupBy(
        "user_id", floor(col("second") / HOUR_SECONDS)
    ).agg(
        when(has_enough_intervals, stddev("pause")).alias("irregularity"),
        when(has_enough_intervals, avg("pause")).alias("pace"),
        *(count.alias(name) for name, count in change_counts.items()),
    )
    return hourly_stats.groupBy("user_id").agg(
        *(F.min(name).alias(name) for name in ("irregularity", "pace")),
        *(F.sum(name).alias(name) for name in change_counts),
    )
