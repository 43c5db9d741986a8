"""Behavioural segmentation using k-means on each user's event volume and event type mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, log1p

from watchlake.functions.events import BROWSING_TYPES, has_user, is_play, is_reaction
from watchlake.session import map_concurrently
from watchlake.sources.scratch import materialize

FEATURES = ("log_events", "play_share", "browse_share", "social_share")


def segment_users(
    events: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each user's features and assigned segment.

    Features are standardised so that they carry equal weight. K-means can converge to a poor local
    optimum, so it is run with `num_runs` different seeds and the lowest-cost model is used.
    """
    users = materialize(_build_user_features(events))
    if users.select(*FEATURES).distinct().count() < 2:
        return users.withColumn("segment", lit(0))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(
        users
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    models = map_concurrently(
        users.sparkSession,
        lambda seed: KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        ).fit(scaled),
        range(num_runs),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select("user_id", *FEATURES, "segment")


def _build_user_features(events: DataFrame) -> DataFrame:
    total = count("*")
    return (
        events.filter(has_user())
        .groupBy("user_id")
        .agg(
            log1p(total).alias("log_events"),
            (count_if(is_play()) / total).alias("play_share"),
            (count_if(col("event_type").isin(*BROWSING_TYPES)) / total).alias(
                "browse_share"
            ),
            (count_if(is_reaction()) / total).alias("social_share"),
        )
    )
