"""Index of the event dates in each ingestion batch, used to look up a date without a full scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from watchlake.operators.cleaning import silver_partition_date, read_values
from watchlake.sources.lake import Lake
from watchlake.sources.parquet_table import in_partitions, get_partition_values


def index_batches(lake: Lake) -> None:
    """Update the index, reading only batches that are new or whose row count has changed."""
    index = lake.batch_dates
    bronze = lake.bronze.read()
    index.recover()
    indexed_counts = index.read().groupBy("_ingestion_ts").agg(F.sum("records"))
    bronze_counts = bronze.groupBy("_ingestion_ts").count()
    stale_batches = get_partition_values(
        bronze_counts.subtract(indexed_counts), "_ingestion_ts"
    )
    if stale_batches:
        is_stale = col("_ingestion_ts").isin(stale_batches)
        entries = (
            read_values(bronze.filter(is_stale))
            .groupBy("_ingestion_ts", silver_partition_date().alias("activity_date"))
            .agg(count("*").alias("records"))
        )
        index.rewrite(index.read().filter(~is_stale).unionByName(entries))


def get_batch_dates(lake: Lake, ingestion_ts: str) -> list[str]:
    """Return the event dates of an indexed batch."""
    entries = lake.batch_dates.read().filter(col("_ingestion_ts") == ingestion_ts)
    return get_partition_values(entries, "activity_date")


def read_batches_for_dates(lake: Lake, dates: Sequence[str]) -> DataFrame:
    """Read the indexed batches with events on `dates`; predicate pushdown skips the others."""
    entries = lake.batch_dates.read().filter(in_partitions("activity_date", dates))
    batches = get_partition_values(entries, "_ingestion_ts")
    return lake.records().filter(col("_ingestion_ts").isin(batches))
