"""The four Gold metrics computed from cleaned events.

Spark computes distinct counts by deduplicating map-side and then shuffling on both the grouping
key and the user id, so neither a hot group nor a hot user causes task skew.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from watchlake.functions.events import is_play
from watchlake.operators.rows import union_all
from watchlake.schemas import schema_of

# Event columns required to compute the metrics.
METRIC_INPUTS = (
    "activity_date",
    "user_id",
    "event_type",
    "device",
    "region",
    "watch_time",
    "content_id",
)

# SQL aggregate expression for each measure.
MEASURES = {
    "total_events": "count(*)",
    "play_count": "count(*)",
    "unique_users": "count(DISTINCT user_id)",
    "unique_viewers": "count(DISTINCT user_id)",
    "total_watch_time": "sum(watch_time)",
    "avg_watch_time": "avg(watch_time)",
}


@dataclass(frozen=True, eq=False)
class Metric:
    """A Gold dataset definition: grouping key, output schema and optional event filter.

    `schema` lists the key columns first, followed by the measures.
    """

    name: str
    key: tuple[str, ...]
    schema: StructType
    selects: Callable[[DataFrame], DataFrame] | None = None

    @property
    def table_name(self) -> str:
        """The dataset's SQL table name."""
        return f"gold_{self.name}"

    @property
    def is_daily(self) -> bool:
        """Whether each row aggregates events from a single date."""
        return "activity_date" in self.key

    def select(self, events: DataFrame) -> DataFrame:
        """Apply the metric's event filter, if any."""
        return self.selects(events) if self.selects else events

    def compute(self, events: DataFrame) -> DataFrame:
        """Filter the events and aggregate the measures by the metric's key."""
        measures = [name for name in self.schema.names if name not in self.key]
        grouped = self.select(events).groupBy(*self.key)
        return grouped.agg(*(expr(f"{MEASURES[name]} AS {name}") for name in measures))


DAU = Metric(
    name="dau",
    key=("activity_date",),
    schema=schema_of(
        activity_date=DateType(), unique_users=LongType(), total_events=LongType()
    ),
)

WATCH_TIME_PER_CONTENT = Metric(
    name="watch_time_per_content",
    key=("content_id",),
    schema=schema_of(
        content_id=StringType(),
        total_watch_time=DoubleType(),
        avg_watch_time=DoubleType(),
        play_count=LongType(),
        unique_viewers=LongType(),
    ),
    selects=lambda events: events.filter(is_play()),
)

REGION_ENGAGEMENT = Metric(
    name="region_engagement",
    key=("activity_date", "region"),
    schema=schema_of(
        activity_date=DateType(),
        region=StringType(),
        unique_users=LongType(),
        total_events=LongType(),
        total_watch_time=DoubleType(),
    ),
)

DEVICE_DISTRIBUTION = Metric(
    name="device_distribution",
    key=("device",),
    schema=schema_of(
        device=StringType(),
        total_events=LongType(),
        unique_users=LongType(),
        total_watch_time=DoubleType(),
        avg_watch_time=DoubleType(),
    ),
)

METRICS = (DAU, WATCH_TIME_PER_CONTENT, REGION_ENGAGEMENT, DEVICE_DISTRIBUTION)

STACKED_COLUMNS = (
    "dataset",
    "activity_date",
    "label",
    "total_events",
    "unique_users",
    "total_watch_time",
    "avg_watch_time",
)

_STACKED_NAMES = {
    "content_id": "label",
    "region": "label",
    "device": "label",
    "play_count": "total_events",
    "unique_viewers": "unique_users",
}


def stack_metrics(
    datasets: Mapping[Metric, DataFrame], *extra_columns: str
) -> DataFrame:
    """Union Gold datasets into one long table, filling missing measures with null."""
    return union_all(
        df.withColumnsRenamed(_STACKED_NAMES).withColumn("dataset", lit(metric.name))
        for metric, df in datasets.items()
    ).selectExpr(*STACKED_COLUMNS, *extra_columns)
