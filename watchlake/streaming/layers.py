"""Streaming jobs that load raw records into the lake's layers."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from watchlake.plans.bronze import with_ingestion_ts
from watchlake.plans.incremental import update_layers
from watchlake.plans.silver import append_to_silver
from watchlake.schemas import BRONZE_SCHEMA
from watchlake.sources.lake import Lake
from watchlake.sources.scratch import materialize
from watchlake.sources.task_sizes import tune_task_sizes
from watchlake.streaming.job import StreamJob


class FileRefresh(StreamJob):
    """Processes each new file from `stream_landing_files` through Bronze, Silver and Gold.

    Spark commits a batch only after Gold is written. Retries are idempotent: the batch overwrites
    its own Bronze folder, and the merge finds its events already in Silver. Affected date
    partitions are rewritten, since compaction cannot run while a stream is writing.
    """

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake.spark, f"{lake.root}/streams/file_refresh")
        self._lake = lake

    def read(self) -> DataFrame:
        """Return the lake's metrics and layer sizes."""
        return self._lake.overview()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        bronze = self._lake.bronze
        bronze.recover()
        if bronze.is_complete():
            # Skip files already loaded by batch ingestion, which writes to the Bronze root folder.
            ingested_df = self.spark.read.schema(BRONZE_SCHEMA).parquet(
                f"{bronze.path}/*.parquet"
            )
            ingested_files_df = materialize(
                ingested_df.select("_source_file").distinct()
            )
            stream_df = stream_df.join(ingested_files_df, "_source_file", "left_anti")
        return stream_df.writeStream.foreachBatch(self._refresh)

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        lake = self._lake
        batch_table = replace(
            lake.bronze, path=f"{lake.bronze.path}/drop-{batch_id:08d}"
        )
        batch_table.overwrite(with_ingestion_ts(batch_df))
        tune_task_sizes(self.spark, batch_table.path)
        update_layers(lake, batch_table.read(), rewrite_dates=True)


class SilverCleaner(StreamJob):
    """Cleans and deduplicates a stream of raw records into Silver.

    Batches are deduplicated against Silver itself, which catches duplicates however late they
    arrive and avoids copying every record into a state store. The trade-off is that each batch
    reads the date partitions it affects, which suits batches that are minutes or hours apart.
    """

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake.spark, f"{lake.root}/streams/silver_cleaner")
        self._lake = lake

    def read(self) -> DataFrame:
        """Read the events in Silver."""
        return self._lake.events()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._append)

    def _append(self, batch_df: DataFrame, _batch_id: int) -> None:
        append_to_silver(self._lake.silver, batch_df)
