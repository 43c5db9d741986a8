"""Running aggregates of cleaned events, held in Spark's state store and mirrored to a table.

Spark aggregates each batch map-side before updating the state, so hot keys do not cause skew.
"""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_if,
    desc,
    expr,
    row_number,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from watchlake.functions.events import has_user, is_play
from watchlake.functions.numbers import sum_if
from watchlake.operators.ranking import top_k
from watchlake.operators.rows import upsert
from watchlake.schemas import schema_of
from watchlake.sources.parquet_table import ParquetTable, get_partition_values
from watchlake.streaming.job import StreamJob


class RunningAggregate(StreamJob):
    """A streaming aggregation whose updated rows are upserted into a table after each batch.

    Each updated row holds the full aggregate for its key, so retrying a batch is idempotent. By
    default a batch rewrites the partitions it affects.
    """

    uses_state_store = True
    schema: ClassVar[StructType]
    key: ClassVar[tuple[str, ...]]
    partition_by: ClassVar[str | None] = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = ParquetTable(
            spark, f"{folder}/table", self.schema, self.partition_by
        )

    def read(self) -> DataFrame:
        """Read the table as of the last batch."""
        return self._table.read()

    @abstractmethod
    def _aggregate(self, events_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation, with columns matching `schema`."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def _upsert(self, updates_df: DataFrame, _batch_id: int) -> None:
        table = self._table
        # Cache the batch, since a second action on it would update the state a second time.
        updates_df.persist()
        try:
            partitions = get_partition_values(updates_df, self.partition_by)
            table.rewrite(
                upsert(table.read_partitions(partitions), updates_df, self.key),
                partitions,
            )
        finally:
            updates_df.unpersist()


class RegionWindows(RunningAggregate):
    """Events and plays per region in one-hour windows that slide every 15 minutes."""

    schema = schema_of(
        region=StringType(),
        window_start=TimestampNTZType(),
        window_end=TimestampNTZType(),
        events=LongType(),
        plays=LongType(),
        play_seconds=DoubleType(),
        month=DateType(),
    )
    key = ("region", "window_start")
    partition_by = "month"

    def read(self) -> DataFrame:
        """Read all windows, without the `month` partition column."""
        return super().read().drop("month")

    def _aggregate(self, events_df: DataFrame) -> DataFrame:
        return (
            events_df.groupBy("region", window("event_ts", "60 minutes", "15 minutes"))
            .agg(
                count("*").alias("events"),
                count_if(is_play()).alias("plays"),
                sum_if(is_play(), "watch_time").alias("play_seconds"),
            )
            .selectExpr(
                "* EXCEPT (window)",
                "window.start AS window_start",
                "window.end AS window_end",
                "trunc(date(window.start), 'month') AS month",
            )
        )


class UserLatestState(RunningAggregate):
    """Each user's event count, first event time, and latest event's time, type, device and region.

    A batch appends rows only for updated users. The event count increases with each update, so
    readers deduplicate by taking a user's highest count. Periodic compaction removes older rows.
    """

    batches_per_compaction = 64
    schema = schema_of(
        user_id=StringType(),
        events=LongType(),
        first_ts=TimestampNTZType(),
        last_ts=TimestampNTZType(),
        last_event_type=StringType(),
        last_device=StringType(),
        last_region=StringType(),
    )
    key = ("user_id",)

    def read(self) -> DataFrame:
        """Return the latest row for each user."""
        return top_k(self._table.read(), self.key, [desc("events")], 1).drop("place")

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self._table.append(updates_df)
        if (batch_id + 1) % self.batches_per_compaction == 0:
            self._table.rewrite(self.read())

    def _aggregate(self, events_df: DataFrame) -> DataFrame:
        latest = """max(struct(event_ts AS last_ts, event_type AS last_event_type,
                               device AS last_device, region AS last_region)) AS latest"""
        return (
            events_df.filter(has_user())
            .groupBy("user_id")
            .agg(
                count("*").alias("events"),
                F.min("event_ts").alias("first_ts"),
                expr(latest),
            )
            .select("user_id", "events", "first_ts", "latest.*")
        )


class ContentLeaderboard(StreamJob):
    """The top titles by watch time. State holds all titles' totals, so any can reach the top N."""

    uses_state_store = True
    schema = schema_of(
        place=IntegerType(),
        content_id=StringType(),
        total_watch_time=DoubleType(),
        play_count=LongType(),
    )

    def __init__(self, spark: SparkSession, folder: str, titles: int = 10) -> None:
        super().__init__(spark, folder)
        self._titles = titles
        self._board = ParquetTable(spark, f"{folder}/board", self.schema)

    def read(self) -> DataFrame:
        """Read the leaderboard as of the last batch."""
        return self._board.read().orderBy("place")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        totals_df = (
            stream_df.filter(is_play())
            .groupBy("content_id")
            .agg(
                F.sum("watch_time").alias("total_watch_time"),
                count("*").alias("play_count"),
            )
        )
        return totals_df.writeStream.outputMode("complete").foreachBatch(
            self._replace_board
        )

    def _replace_board(self, totals_df: DataFrame, _batch_id: int) -> None:
        order_by = [desc("total_watch_time"), asc_nulls_last("content_id")]
        top_titles_df = totals_df.orderBy(*order_by).limit(self._titles)
        rank = row_number().over(Window.orderBy(*order_by))
        self._board.recover()
        self._board.rewrite(top_titles_df.withColumn("place", rank))
