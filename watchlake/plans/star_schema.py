"""A daily fact table with four dimensions, for dashboards that need more detail than Gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from watchlake.functions.events import is_play
from watchlake.operators.ranking import with_position
from watchlake.operators.rows import join_null_safe
from watchlake.schemas import schema_of
from watchlake.session import map_concurrently
from watchlake.sources.parquet_table import ParquetTable, get_partition_values
from watchlake.sources.scratch import Workspace

# Maps each dimension's natural key column to its surrogate key column.
DIMENSIONS = {
    "user_id": "user_key",
    "content_id": "content_key",
    "device": "device_key",
    "region": "region_key",
}
_FACT_SCHEMA = schema_of(
    **dict.fromkeys(DIMENSIONS.values(), LongType()),
    total_events=LongType(),
    plays=LongType(),
    total_watch_time=DoubleType(),
    activity_date=DateType(),
)


class StarSchema:
    """Star schema at the grain of date, user, title, device and region, with stable surrogate keys.

    Null is a regular dimension member. New members get sequential keys after the current maximum.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.facts = ParquetTable(
            spark, f"{base_path}/facts", _FACT_SCHEMA, "activity_date"
        )
        self.dimensions = {
            natural_key: ParquetTable(
                spark,
                f"{base_path}/{natural_key}",
                schema_of(**{surrogate_key: LongType(), natural_key: StringType()}),
            )
            for natural_key, surrogate_key in DIMENSIONS.items()
        }

    def load(self, events: DataFrame) -> int:
        """Overwrite the fact partitions for the dates in `events`; return the fact row count.

        `events` must contain all events for those dates. Dimension members are written before
        the facts that reference them, so a load can be safely retried at any point.
        """
        spark = events.sparkSession
        with Workspace(spark) as workspace:
            aggregates = workspace.save(
                events.groupBy("activity_date", *DIMENSIONS).agg(
                    count("*").alias("total_events"),
                    count_if(is_play()).alias("plays"),
                    F.sum("watch_time").alias("total_watch_time"),
                )
            )
            map_concurrently(
                spark,
                lambda natural_key: self._add_members(natural_key, aggregates),
                DIMENSIONS,
            )
            facts = aggregates
            for natural_key, dimension in self.dimensions.items():
                facts = join_null_safe(facts, dimension.read(), [natural_key]).drop(
                    natural_key
                )
            self.facts.recover()
            return self.facts.rewrite(
                facts, get_partition_values(aggregates, "activity_date")
            )

    def read(self) -> DataFrame:
        """Return the fact table joined to all dimensions."""
        facts = self.facts.read()
        for natural_key, surrogate_key in DIMENSIONS.items():
            facts = facts.join(self.dimensions[natural_key].read(), surrogate_key)
        return facts.select("activity_date", *DIMENSIONS, *_FACT_SCHEMA.names[:-1])

    def _add_members(self, natural_key: str, aggregates: DataFrame) -> None:
        dimension = self.dimensions[natural_key]
        surrogate_key = DIMENSIONS[natural_key]
        max_key = dimension.read().agg(F.max(surrogate_key)).first()[0] or 0
        new_members = aggregates.select(natural_key).subtract(
            dimension.read().select(natural_key)
        )
        numbered_members = with_position(new_members, [natural_key])
        dimension.append(
            numbered_members.withColumn(surrogate_key, col("position") + max_key + 1)
        )
