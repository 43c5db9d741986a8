"""Replay a stored table through a streaming job, for backfills or restart testing."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from watchlake.session import task_count
from watchlake.sources.deliveries import (
    DELIVERY,
    deliver,
    assign_deliveries,
    split_evenly,
)
from watchlake.sources.files import FileSystemClient
from watchlake.sources.parquet_table import get_partition_values
from watchlake.sources.scratch import create_scratch_folder
from watchlake.sources.task_sizes import tune_task_sizes
from watchlake.streaming.job import StreamJob

# Each batch targets one file per task; this lower bound avoids small files.
_MIN_FILE_ROWS = 30_000
# A row group cannot be split across tasks, so a single task would load all of a larger file.
_MAX_FILE_ROWS = 250_000
# Every state partition commits files in every batch, so small tables should use few partitions.
_ROWS_PER_STATE_PARTITION = 100_000


def replay(
    source_df: DataFrame, job: StreamJob, batches: int = 3, runs: int = 2
) -> None:
    """Stream a Parquet table through a job in stored order, in about `batches` micro-batches.

    The batches are split across `runs` job runs, each resuming where the previous one stopped.
    """
    spark = source_df.sparkSession
    scratch_path = create_scratch_folder(spark, "replay")
    staging_path = f"{scratch_path}/held"
    input_path = f"{scratch_path}/feed"
    row_count = source_df.count()
    num_tasks = task_count(spark)
    rows_per_file = min(
        max(row_count // (batches * num_tasks), _MIN_FILE_ROWS), _MAX_FILE_ROWS
    )
    _stage_deliveries(
        assign_deliveries(source_df, batches), staging_path, rows_per_file
    )
    tune_task_sizes(spark, staging_path)
    state_partitions = min(num_tasks, 2 + row_count // _ROWS_PER_STATE_PARTITION)

    for deliveries in filter(
        None, split_evenly(FileSystemClient(spark).subfolders(staging_path), runs)
    ):
        run_df = spark.read.schema(source_df.schema).parquet(
            *(f"{staging_path}/{name}" for name in deliveries)
        )
        files_per_batch = math.ceil(len(run_df.inputFiles()) / len(deliveries))
        deliver(spark, staging_path, deliveries, input_path)
        reader = spark.readStream.schema(source_df.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        job.catch_up(
            reader.parquet(input_path, recursiveFileLookup=True), state_partitions
        )


def _stage_deliveries(df: DataFrame, staging_path: str, rows_per_file: int) -> None:
    """Write one directory per delivery, avoiding the per-task sort of a single partitioned write."""
    for delivery_id in get_partition_values(df, DELIVERY):
        delivery_df = df.filter(col(DELIVERY) == int(delivery_id)).drop(DELIVERY)
        delivery_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{staging_path}/{DELIVERY}={delivery_id}"
        )
