"""Compaction of the small files that frequent appends create in a partitioned table."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr

from watchlake.sources.parquet_table import (
    FILE_NUMBER,
    ParquetTable,
    in_partitions,
    get_partition_values,
)
from watchlake.sources.scratch import materialize

log = logging.getLogger(__name__)

MIN_FILE_ROWS = 500_000
MAX_FILE_ROWS = 1_000_000


def compact(
    table: ParquetTable, min_rows: int = MIN_FILE_ROWS, max_rows: int = MAX_FILE_ROWS
) -> list[str]:
    """Rewrite partitions with too many or oversized files, and return their partition values.

    Afterwards no file exceeds `max_rows`, and a partition has at most `ceil(rows / min_rows)`
    files. Rows are assigned to output files by their position in the input files, so a large
    partition is split evenly across tasks even if all its rows are identical. An interruption
    loses no data: readers use the staged copy until the table's next write completes the rewrite.
    """
    if not 0 < min_rows <= max_rows:
        raise ValueError("min_rows must be positive and at most max_rows")
    table.recover()
    df = table.read().selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row_in_file"
    )
    files = materialize(
        _find_files_to_compact(df, table.partition_by, min_rows, max_rows)
    )
    partitions = get_partition_values(files, table.partition_by)
    if partitions:
        with_file_number = (
            df.filter(in_partitions(table.partition_by, partitions))
            .join(files.drop(table.partition_by), "_file")
            .withColumn(
                FILE_NUMBER, expr("(_rows_before + _row_in_file) DIV _new_file_rows")
            )
            .select(*table.schema.names, FILE_NUMBER)
        )
        replace(table, max_rows_per_file=max_rows).rewrite(with_file_number, partitions)
    log.info("%d partitions of %s compacted", len(partitions), table.path)
    return partitions


def _find_files_to_compact(
    df: DataFrame, partition_col: str, min_rows: int, max_rows: int
) -> DataFrame:
    """Return the files to compact, with their row offsets and the target rows per output file."""
    window = Window.partitionBy(partition_col)
    partition_rows = F.sum("file_rows").over(window)
    has_too_many_files = count("*").over(window) > ceil(partition_rows / min_rows)
    has_oversized_file = F.max("file_rows").over(window) > max_rows
    row_offset = F.sum("file_rows").over(window.orderBy("_file")) - col("file_rows")
    return (
        df.groupBy(partition_col, "_file")
        .agg(count("*").alias("file_rows"))
        .select(
            partition_col,
            "_file",
            row_offset.alias("_rows_before"),
            ceil(partition_rows / ceil(partition_rows / max_rows)).alias(
                "_new_file_rows"
            ),
            (has_too_many_files | has_oversized_file).alias("untidy"),
        )
        .filter("untidy")
        .drop("untidy")
    )
