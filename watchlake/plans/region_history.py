"""SCD Type 2 history of each user's region, with support for late-arriving events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, trunc
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from watchlake.functions.events import has_user
from watchlake.functions.parsing import UNKNOWN
from watchlake.operators.ranking import most_frequent
from watchlake.plans.silver import append_to_silver
from watchlake.schemas import schema_of
from watchlake.sources.parquet_table import ParquetTable, in_partitions

_DAILY_REGIONS_SCHEMA = schema_of(
    user_id=StringType(),
    activity_date=DateType(),
    region=StringType(),
    month=DateType(),
)
_VERSIONS_SCHEMA = schema_of(
    user_id=StringType(),
    version=IntegerType(),
    region=StringType(),
    valid_from=DateType(),
    valid_to=DateType(),
    active_days=LongType(),
)


class RegionHistory:
    """Tracks each user's most frequent region per day, starting a new version when it changes.

    Daily regions are also stored, so past versions can be recomputed without rereading old events.
    """

    def __init__(self, silver: ParquetTable, base_path: str) -> None:
        self._silver = silver
        self._days = ParquetTable(
            silver.spark, f"{base_path}/days", _DAILY_REGIONS_SCHEMA, "month"
        )
        self._versions = ParquetTable(
            silver.spark, f"{base_path}/versions", _VERSIONS_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return all versions. `valid_to` is the next version's start date, or null if current."""
        return self._versions.read()

    def take_in(self, records: DataFrame) -> None:
        """Load raw records into Silver and recompute the affected users' versions. Idempotent."""
        self._update_days(append_to_silver(self._silver, records))
        affected_users = records.select("user_id").distinct()
        self._versions.recover()
        unchanged_df = self._versions.read().join(
            affected_users, "user_id", "left_anti"
        )
        recomputed_df = _versions(
            self._days.read().join(affected_users, "user_id", "left_semi")
        )
        self._versions.rewrite(unchanged_df.unionByName(recomputed_df))

    def _update_days(self, dates: list[str]) -> None:
        months = {f"{day[:-2]}01" for day in dates}
        daily_regions = (
            self._silver.read_partitions(dates)
            .filter(has_user() & (col("region") != UNKNOWN))
            .groupBy("user_id", "activity_date", "region")
            .agg(count("*").alias("events"))
            .groupBy("user_id", "activity_date")
            .agg(most_frequent("region", "events").alias("region"))
            .withColumn("month", trunc("activity_date", "month"))
        )
        unchanged_df = self._days.read_partitions(months).filter(
            ~in_partitions("activity_date", dates)
        )
        self._days.rewrite(unchanged_df.unionByName(daily_regions), months)


def _versions(daily_regions: DataFrame) -> DataFrame:
    """Collapse each user's consecutive active days in the same region into versions.

    Window partitions stay small because each user has at most one row per day.
    """
    user_window = Window.partitionBy("user_id").orderBy("activity_date")
    region_changed = ~col("region").eqNullSafe(lag("region").over(user_window))
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("user_id").orderBy("version")
    )
    return (
        daily_regions.withColumn("moves", region_changed)
        .withColumn("version", count_if("moves").over(user_window).cast("int"))
        .groupBy("user_id", "version", "region")
        .agg(
            F.min("activity_date").alias("valid_from"), count("*").alias("active_days")
        )
        .withColumn("valid_to", next_valid_from)
    )
