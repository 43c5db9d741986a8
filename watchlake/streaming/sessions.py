"""Streaming sessionization in which late events extend or merge existing sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, explode, nullif, to_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from watchlake.analytics.behaviour import build_user_timelines
from watchlake.functions.dates import to_epoch_seconds, week_start, weeks_within
from watchlake.functions.events import SESSION_GAP_SECONDS
from watchlake.operators.rows import broadcast_if_small
from watchlake.operators.sequences import session_time_bucket, with_session_no
from watchlake.schemas import schema_of
from watchlake.sources.parquet_table import ParquetTable, get_partition_values
from watchlake.sources.scratch import Workspace
from watchlake.streaming.job import StreamJob

_SESSIONS_SCHEMA = schema_of(
    user_id=StringType(),
    session_start=TimestampNTZType(),
    session_end=TimestampNTZType(),
    events=LongType(),
    total_watch_time=DoubleType(),
    week=StringType(),
)


class UserSessions(StreamJob):
    """Merges each micro-batch into the stored sessions that are close in event time.

    Sessions are partitioned by week, or by first and last week if they span a week boundary.
    Each batch rewrites the partitions near its events and recomputes sessions only for its own
    users. The table is the only state.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, max_gap: int = SESSION_GAP_SECONDS
    ) -> None:
        super().__init__(spark, base_path)
        self._max_gap = max_gap
        self._table = ParquetTable(
            spark, f"{base_path}/sessions", _SESSIONS_SCHEMA, "week"
        )

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self._table.read().drop("week")

    def merge_batch(self, events_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's events into the table, skipping batches that were already applied."""
        batch_label = f"batch-{batch_id}"
        self._table.recover()
        if self._table.has_applied(batch_label):
            return
        weeks = get_partition_values(
            events_df, explode(weeks_within("event_ts", self._max_gap))
        )
        partitions = [
            partition
            for partition in self._table.partitions()
            if any(
                min(partition.split("_")) <= week <= max(partition.split("_"))
                for week in weeks
            )
        ]
        existing_df = self._table.read_partitions(partitions)
        with Workspace(self.spark) as workspace:
            partial_sessions_df = workspace.save(self._fragments(events_df))
            users_df = broadcast_if_small(
                partial_sessions_df.select("user_id").distinct()
            )
            affected_df = existing_df.join(users_df, "user_id", "left_semi").drop(
                "week"
            )
            merged_df = self._join_up(affected_df.unionByName(partial_sessions_df))
            updated_df = merged_df.withColumn("week", _week_partition_key())
            unaffected_df = existing_df.join(users_df, "user_id", "left_anti")
            self._table.rewrite(
                updated_df.unionByName(unaffected_df), partitions, batch_label
            )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.merge_batch)

    def _fragments(self, events_df: DataFrame) -> DataFrame:
        """Pre-aggregate a batch's events into one partial session per user and time bucket."""
        return (
            build_user_timelines(events_df)
            .groupBy("user_id", session_time_bucket(self._max_gap))
            .agg(
                F.min("event_ts").alias("session_start"),
                F.max("event_ts").alias("session_end"),
                count("*").alias("events"),
                F.sum("watch_time").alias("total_watch_time"),
            )
            .drop("slot")
        )

    def _join_up(self, sessions_df: DataFrame) -> DataFrame:
        intervals_df = sessions_df.withColumns(
            {
                "first_second": to_epoch_seconds("session_start"),
                "last_second": to_epoch_seconds("session_end"),
            }
        )
        return (
            with_session_no(intervals_df, "user_id", self._max_gap)
            .groupBy("user_id", "session_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("events").alias("events"),
                F.sum("total_watch_time").alias("total_watch_time"),
            )
            .drop("session_no")
        )


def _week_partition_key() -> Column:
    first_week, last_week = (
        week_start(to_date(name)) for name in ("session_start", "session_end")
    )
    return concat_ws("_", first_week, nullif(last_week, first_week))
