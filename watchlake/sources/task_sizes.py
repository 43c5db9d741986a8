"""Helpers that keep task sizes bounded as a table of raw records grows.

A record takes about a dozen bytes in Parquet, but several hundred in a sort or an aggregation.
Spark sizes tasks by bytes on disk, so its defaults would give one task gigabytes of rows.
"""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

from watchlake.session import SHUFFLE_PARTITIONS
from watchlake.sources.files import FileSystemClient
from watchlake.sources.scratch import materialize

SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_TASK_BYTES = {SCAN_BYTES: 8 * 2**20, SHUFFLE_BYTES: 16 * 2**20}
# Approximate ratio of a record's shuffle size to its size in Parquet.
_SHUFFLE_EXPANSION_FACTOR = 4
# A task needs about 600 MB to sort this many records.
_MAX_TASK_ROWS = 2_000_000
_COPY_FILE_ROWS = 250_000


def tune_task_sizes(spark: SparkSession, path: str) -> None:
    """Configure the session to process the table at `path` with more tasks instead of larger ones.

    Spark reads these settings only at execution time, so they are left set on the session. Settings
    that already give smaller tasks are preserved. Does nothing if the table fits in one task.
    """
    table_bytes = FileSystemClient(spark).size(path)
    if table_bytes <= _TASK_BYTES[SCAN_BYTES]:
        return
    for key, max_bytes in _TASK_BYTES.items():
        if _parse_byte_size(spark.conf.get(key)) > max_bytes:
            spark.conf.set(key, max_bytes)
    num_partitions = math.ceil(
        table_bytes * _SHUFFLE_EXPANSION_FACTOR / _TASK_BYTES[SHUFFLE_BYTES]
    )
    if num_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS, spark.conf.get(SHUFFLE_PARTITIONS))
    ):
        spark.conf.set(INITIAL_PARTITIONS, num_partitions)


def limit_rows_per_task(rows: DataFrame, path: str) -> DataFrame:
    """Return `rows`, a scan of the table at `path`, with a bounded row count per task.

    A Parquet row group cannot be split across tasks, whatever `tune_task_sizes` sets, and a typical
    128 MB group holds ten million records. If a task would exceed the limit, the rows are copied to
    small scratch files. Unlike a repartition, which buffers a task's rows, the copy streams them.
    """
    if FileSystemClient(rows.sparkSession).size(path) <= _TASK_BYTES[SCAN_BYTES]:
        return rows
    if _get_max_rows_per_task(rows) <= _MAX_TASK_ROWS:
        return rows
    return materialize(rows, _COPY_FILE_ROWS)


def _get_max_rows_per_task(rows: DataFrame) -> int:
    """Return the row count of a scan's largest task. Only columns used in filters are decoded."""
    task_counts_df = (
        rows.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return task_counts_df.agg(zeroifnull(F.max("count"))).first()[0]


def _parse_byte_size(value: str) -> int:
    """Parse a size string such as `128MB` into bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", value.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
