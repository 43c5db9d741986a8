"""Route incoming records by lateness so that each category can be processed separately."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_dt_interval, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType

from watchlake.functions.parsing import parse_timestamp
from watchlake.schemas import BRONZE_SCHEMA, extend_schema
from watchlake.sources.parquet_table import ParquetTable
from watchlake.streaming.job import StreamJob

_ROUTED_SCHEMA = extend_schema(BRONZE_SCHEMA, route=StringType())
_UNREADABLE = "unreadable"


class LateEventRouter(StreamJob):
    """Writes each Bronze row, unchanged, to the on_time, late, future or unreadable partition.

    The route depends only on the row's event time and ingestion time, and the file sink
    guarantees exactly-once writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        late_after: timedelta = timedelta(hours=72),
    ) -> None:
        super().__init__(spark, base_path)
        self._late_after = late_after
        self._routes = ParquetTable(
            spark, f"{base_path}/routes", _ROUTED_SCHEMA, "route"
        )

    def read(self) -> DataFrame:
        """Return all routed rows, including the `route` column."""
        return self._routes.read()

    def summary(self) -> DataFrame:
        """Return the row count and event time range per ingestion batch and route."""
        event_ts = when(col("route") != _UNREADABLE, parse_timestamp("timestamp"))
        return (
            self.read()
            .withColumn("event_ts", event_ts)
            .groupBy(col("_ingestion_ts").alias("ingestion_ts"), "route")
            .agg(
                count("*").alias("row_count"),
                F.min("event_ts").alias("oldest_ts"),
                F.max("event_ts").alias("newest_ts"),
            )
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        ingestion_ts = col("_ingestion_ts").try_cast("timestamp_ntz")
        delay = col("delay")
        route = (
            when(delay.isNull(), _UNREADABLE)
            .when(delay < _interval(timedelta(0)), "future")
            .when(delay > _interval(self._late_after), "late")
            .otherwise("on_time")
        )
        routed_df = (
            stream_df.withColumn("delay", ingestion_ts - parse_timestamp("timestamp"))
            .withColumn("route", route)
            .select(*_ROUTED_SCHEMA.names)
        )
        writer = routed_df.writeStream.format("parquet").partitionBy("route")
        return writer.option("path", self._routes.path)


def _interval(duration: timedelta) -> Column:
    return make_dt_interval(secs=lit(duration.total_seconds()))
