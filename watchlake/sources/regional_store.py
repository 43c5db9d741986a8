"""Cleaned events partitioned by date and region, for queries that need only a few regions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, when
from pyspark.sql.types import StringType

from watchlake.schemas import EVENTS_SCHEMA, extend_schema
from watchlake.sources.files import FileSystemClient
from watchlake.sources.parquet_table import read_folders

# Region names that any file system accepts and that Spark reads back unchanged from a path.
_PORTABLE_NAME = r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,63}\z"

_STORED_SCHEMA = extend_schema(EVENTS_SCHEMA, _odd_region=StringType())


def write_by_date_and_region(events_df: DataFrame, path: str) -> None:
    """Overwrite `path` with the events, partitioned by date and then by region.

    A region that is not a safe folder name (empty, padded, very long, non-ASCII) is partitioned
    by its SHA-256 digest, and the original value is stored in `_odd_region`.
    """
    region = col("region")
    encoded_df = events_df.withColumns(
        {
            "region": _folder_name(region),
            "_odd_region": when(~_is_portable(region), region),
        }
    )
    encoded_df.hint("rebalance", "activity_date", "region").write.parquet(
        path,
        mode="overwrite",
        partitionBy=["activity_date", "region"],
        compression="snappy",
    )


def read_by_date_and_region(
    spark: SparkSession,
    path: str,
    start_date: date,
    end_date: date,
    regions: Sequence[str],
) -> DataFrame:
    """Read events for the given regions and inclusive date range, pruning all other partitions."""
    min_partition, max_partition = (
        f"activity_date={day.isoformat()}" for day in (start_date, end_date)
    )
    date_folders = [
        f"{path}/{name}"
        for name in FileSystemClient(spark).subfolders(path)
        if min_partition <= name <= max_partition
    ]
    region_filter = col("region").isin(
        [_folder_name(lit(region)) for region in regions]
    )
    return (
        read_folders(spark, path, date_folders, _STORED_SCHEMA)
        .filter(region_filter)
        .withColumn("region", coalesce("_odd_region", "region"))
        .select(*EVENTS_SCHEMA.names)
    )


def _is_portable(region: Column) -> Column:
    return region.rlike(_PORTABLE_NAME)


def _folder_name(region: Column) -> Column:
    digest = concat(lit("sha256."), sha2(region, 256))
    return when(_is_portable(region), region).otherwise(digest)
