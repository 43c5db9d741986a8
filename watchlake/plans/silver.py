"""Silver layer: cleaned, typed events partitioned by date."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from watchlake.operators.cleaning import (
    clean,
    cleaning_counters,
    deduplicate_records,
    silver_partition_date,
    read_values,
    to_events,
    without_known,
)
from watchlake.sources.lake import Lake
from watchlake.sources.parquet_table import (
    ParquetTable,
    in_partitions,
    get_partition_values,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Counts of rows read, dropped and written, and of values filled, in a Silver build."""

    bronze_rows: int
    duplicate_rows: int
    unparseable_rows: int
    negative_rows: int
    silver_rows: int
    filled_device: int
    filled_region: int
    filled_watch_time: int


def build_silver(lake: Lake) -> CleaningReport:
    """Overwrite Silver with cleaned Bronze records, collecting counts in the same pass."""
    if lake.bronze.is_unfinished():
        raise FileNotFoundError(f"there is no finished archive at {lake.bronze.path}")
    records = read_values(deduplicate_records(lake.records_in_small_tasks()))
    counters = cleaning_counters()
    observation = Observation()
    rows_written = lake.silver.overwrite(
        to_events(records.observe(observation, *counters))
    )
    if rows_written and observation.get["silver_rows"] == rows_written:
        counts = observation.get
    else:
        # Recompute the counts: Spark discards observed metrics for a stage with no output, and
        # double-counts rows that it recomputes after losing an executor.
        counts = records.agg(*counters).first().asDict()
    report = CleaningReport(**counts)
    log.info("silver: %s", report)
    return report


def merge_into_silver(silver: ParquetTable, records: DataFrame) -> list[str]:
    """Merge raw records into Silver by rewriting the affected partitions; return their dates.

    Duplicates always share a date, so neither other partitions nor Bronze need to be read. The
    merge is idempotent.
    """
    affected_dates = get_affected_dates(records)
    existing_events = silver.read_partitions(affected_dates)
    silver.rewrite(
        existing_events.unionByName(without_known(clean(records), existing_events)),
        affected_dates,
    )
    log.info("silver: %d dates rewritten", len(affected_dates))
    return affected_dates


def append_to_silver(silver: ParquetTable, records: DataFrame) -> list[str]:
    """Append only events not already in Silver, as new files, and return the affected dates.

    Late-arriving events spread each batch over weeks of partitions, so this writes far less than
    `merge_into_silver`. The resulting small files require periodic compaction.
    """
    affected_dates = get_affected_dates(records)
    rows_written = silver.append(
        without_known(clean(records), silver.read_partitions(affected_dates))
    )
    log.info("silver: %d events added to %d dates", rows_written, len(affected_dates))
    return affected_dates


def get_affected_dates(records: DataFrame) -> list[str]:
    """Return the partition dates of the raw records that pass validation."""
    return get_partition_values(read_values(records), silver_partition_date())


def clean_records_for_dates(records: DataFrame, dates: list[str]) -> DataFrame:
    """Return cleaned events for `dates`. Other dates are filtered out before the shuffle."""
    return clean(records).filter(in_partitions("activity_date", dates))
