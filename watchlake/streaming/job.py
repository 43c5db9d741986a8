"""Base class for streaming jobs, covering the job folder, checkpointing and query startup."""

import threading
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from watchlake.session import SHUFFLE_PARTITIONS, temporary_settings

# Unless the session overrides these, state is kept in RocksDB on executor disks, so it can exceed
# executor memory, and is backed by changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config at startup, so temporary overrides must not overlap.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and the matching output tables in one folder."""

    uses_state_store: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one.

        The query stops after processing all available data, unless a trigger `interval` (such as
        "5 minutes") is given. The number of state partitions is fixed on the first start and
        defaults to the session's number of shuffle partitions.
        """
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_SETTINGS.items()
        }
        if state_partitions and self.uses_state_store:
            settings[SHUFFLE_PARTITIONS] = str(state_partitions)
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _START_LOCK, temporary_settings(self.spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, state_partitions=state_partitions).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored output."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""
