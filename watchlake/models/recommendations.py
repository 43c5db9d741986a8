"""Title recommendations by matrix factorisation of user-title interactions.

The model is ALS for implicit feedback (Hu, Koren and Volinsky, 2008). It trains on all
interactions in linear time, without generating pairs of titles for each user.
"""

from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from watchlake.analytics.affinity import get_user_title_pairs
from watchlake.operators.inner_products import top_k_items
from watchlake.operators.ranking import with_position
from watchlake.session import task_count
from watchlake.sources.scratch import materialize


def recommend(
    events: DataFrame,
    cutoff: date,
    titles: int = 10,
    rank: int = 10,
    iterations: int = 8,
) -> DataFrame:
    """Return the top unplayed titles for each user with at least one play, as of `cutoff`.

    `rank` is the number of latent factors per user and title.
    """
    interactions = materialize(
        get_user_title_pairs(events.filter(col("activity_date") <= cutoff))
    )
    if interactions.isEmpty():
        return interactions.selectExpr(
            "user_id", "0 AS place", "content_id", "0D AS score"
        )
    users = _index_values(interactions, "user_id", "user")
    items = _index_values(interactions, "content_id", "item")
    indexed = interactions.join(users, "user_id").join(items, "content_id")
    ratings = materialize(indexed.selectExpr("user", "item", "1 AS rating"))
    als = ALS(rank=rank, maxIter=iterations, regParam=0.05, implicitPrefs=True, seed=0)
    model = als.setNumBlocks(task_count(events.sparkSession)).fit(ratings)
    return (
        top_k_items(model.userFactors, model.itemFactors, ratings, titles)
        .join(users, "user")
        .join(items, "item")
        .select("user_id", "place", "content_id", "score")
    )


def _index_values(df: DataFrame, value_col: str, index_col: str) -> DataFrame:
    """Map each distinct value of `value_col` to an integer ID, as required by ALS."""
    positions = with_position(df.select(value_col).distinct(), [value_col])
    return materialize(positions.selectExpr(value_col, f"int(position) AS {index_col}"))
