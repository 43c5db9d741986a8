"""Bronze layer: raw records, stored exactly as they were delivered."""

import logging
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from watchlake.functions.dates import utc_now
from watchlake.sources.csv_files import (
    list_landing_files,
    read_landing_files,
    read_export,
)
from watchlake.sources.lake import Lake
from watchlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Split a backfill into several writes so that no query plan has to list all of its files.
_FILES_PER_WRITE = 10_000


def ingest_bronze(lake: Lake, ingestion_ts: str | None = None) -> int:
    """Overwrite Bronze with all landing files and return the number of rows written."""
    return replace_archive(
        lake, read_landing_files(lake.spark, lake.landing), ingestion_ts
    )


def replace_archive(
    lake: Lake, records: DataFrame, ingestion_ts: str | None = None
) -> int:
    """Overwrite Bronze with `records`, which must have `_source_file`, and return the row count.

    The write is staged, so a failure leaves existing data intact. Files from a withdrawn batch keep
    its ingestion timestamp and so stay withdrawn; a corrected file needs a new name.
    """
    batch = with_ingestion_ts(records, ingestion_ts)
    if lake.withdrawn.is_complete():
        original_ts = F.min("_ingestion_ts").alias("_former_ts")
        withdrawn_files = lake.withdrawn.read().groupBy("_source_file").agg(original_ts)
        batch = batch.join(withdrawn_files, "_source_file", "left").withColumn(
            "_ingestion_ts", coalesce("_former_ts", "_ingestion_ts")
        )
    lake.bronze.recover()
    if lake.batch_dates.exists():
        lake.batch_dates.overwrite(lake.batch_dates.read().limit(0))
    # An initial load has no existing data to protect, so skip the extra staging write.
    write = lake.bronze.rewrite if lake.bronze.exists() else lake.bronze.overwrite
    rows_written = write(batch)
    log.info("bronze: %d rows written", rows_written)
    return rows_written


def ingest_new_files(lake: Lake, ingestion_ts: str | None = None) -> int:
    """Append new landing files to Bronze as one batch, for an incremental load to pick up.

    Files are selected by name, so those already ingested are not opened.
    """
    ingested = lake.bronze.read().select("_source_file").distinct()
    new_files = list_landing_files(lake.spark, lake.landing).join(
        ingested, "_source_file", "left_anti"
    )
    paths = (path for (path,) in materialize(new_files).toLocalIterator())
    batch = with_ingestion_ts(
        read_landing_files(lake.spark, lake.landing), ingestion_ts
    )
    rows_written = 0
    while chunk := list(islice(paths, _FILES_PER_WRITE)):
        rows_written += lake.bronze.append(
            batch.filter(col("_source_file").isin(chunk))
        )
    log.info("bronze: %d rows added", rows_written)
    return rows_written


def ingest_export(lake: Lake, path: str, ingestion_ts: str | None = None) -> int:
    """Append `export_records` output, which may contain multiline values, as one batch."""
    records = read_export(lake.spark, path, with_lineage=True)
    return lake.bronze.append(with_ingestion_ts(records, ingestion_ts))


def with_ingestion_ts(records: DataFrame, ingestion_ts: str | None = None) -> DataFrame:
    """Add the batch's ingestion timestamp as an ISO-8601 string, defaulting to the current time."""
    return records.withColumn(
        "_ingestion_ts", lit(ingestion_ts or utc_now().isoformat())
    )
