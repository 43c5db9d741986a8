"""Default data mixing recipe for corpora without manually assigned source weights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, lit

from watchlake.operators.ranking import with_position

# (weight, schedule) of each tier: the largest tier decays over training, the middle tier peaks
# halfway, and the smallest is upweighted at the end.
TIERS = (
    (5.0, [1.3, 1.0, 0.7]),
    (2.0, [0.6, 1.4, 0.6]),
    (1.0, [0.2, 0.6, 2.6]),
)


def build_tiered_recipe(documents: DataFrame, source: str = "source") -> DataFrame:
    """(source, weight, schedule): the sources by code point, null last, take the tiers in turn."""
    sources_df = documents.select(col(source).alias("source")).distinct()
    tier_index = (col("position") % len(TIERS)).cast("int")
    weights, schedules = (
        array(*map(lit, values)) for values in zip(*TIERS, strict=True)
    )
    return with_position(sources_df, [asc_nulls_last("source")]).select(
        "source",
        weights[tier_index].alias("weight"),
        schedules[tier_index].alias("schedule"),
    )
