"""Exact daily active users over a stream, with a per-batch cost that depends only on the batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter

from watchlake.operators.metrics import DAU
from watchlake.sources.parquet_table import ParquetTable
from watchlake.streaming.job import StreamJob


class DailyActiveUsers(StreamJob):
    """Maintains a table of daily user and event counts, updating past days as late events arrive.

    The state has one row per day and user, plus one per day for the event total. It uses an
    aggregation rather than `dropDuplicates`, which does no map-side aggregation and would send
    all events of a shared account to one task.
    """

    uses_state_store = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = ParquetTable(spark, f"{folder}/table", DAU.schema)

    def read(self) -> DataFrame:
        """Read the table as of the last batch."""
        return self._table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # In a stream this is the batch's start time, which Spark checkpoints and reuses on a retry.
        batch_ts = current_timestamp().alias("batch")
        grouping_keys = expr(
            "stack(2, true, NULL, false, user_id) AS (is_whole_day, user_id)"
        )
        state_df = (
            stream_df.select("activity_date", grouping_keys, batch_ts)
            .groupBy("activity_date", "is_whole_day", "user_id")
            .agg(
                count("*").alias("events"),
                (F.min("batch") == F.max("batch")).alias("is_new"),
            )
        )
        return state_df.writeStream.outputMode("update").foreachBatch(self._upsert_days)

    def _upsert_days(self, updated_state_df: DataFrame, batch_id: int) -> None:
        """Add each updated day's new users to its stored count and replace its event total."""
        label = f"batch-{batch_id}"
        self._table.recover()
        if self._table.has_applied(label):
            # The table is up to date; consume the whole batch so the state store commits too.
            updated_state_df.write.format("noop").mode("append").save()
            return
        updates_df = updated_state_df.selectExpr(
            "activity_date",
            "bigint(is_new AND user_id IS NOT NULL) AS unique_users",
            "if(is_whole_day, events, 0) AS total_events",
        )
        daily_totals_df = (
            self._table.read()
            .unionByName(updates_df)
            .groupBy("activity_date")
            .agg(
                F.sum("unique_users").alias("unique_users"),
                F.max("total_events").alias("total_events"),
            )
        )
        self._table.rewrite(daily_totals_df, label=label)
