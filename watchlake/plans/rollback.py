"""Rollback of a bad ingestion batch from Silver and Gold."""

import logging

from pyspark.sql.functions import col, lit

from watchlake.functions.dates import utc_now
from watchlake.plans.batch_index import (
    get_batch_dates,
    index_batches,
    read_batches_for_dates,
)
from watchlake.plans.gold import update_gold
from watchlake.plans.silver import clean_records_for_dates
from watchlake.schemas import LINEAGE_FIELDS
from watchlake.sources.lake import Lake
from watchlake.sources.task_sizes import limit_rows_per_task

log = logging.getLogger(__name__)


def roll_back_batch(lake: Lake, ingestion_ts: str) -> list[str]:
    """Remove a batch from Silver and Gold and return the rewritten dates.

    The affected date partitions are rebuilt from the remaining batches, so events also delivered
    by another batch are retained. The batch stays in Bronze, but it and its files are recorded in
    `lake.withdrawn` so that later builds, full refreshes and rollbacks do not reintroduce it.
    """
    batch_records = lake.bronze.read().filter(col("_ingestion_ts") == ingestion_ts)
    batch_files = batch_records.select(*LINEAGE_FIELDS).distinct()
    lake.withdrawn.append(
        batch_files.withColumn("withdrawn_at", lit(utc_now().isoformat()))
    )
    index_batches(lake)
    affected_dates = get_batch_dates(lake, ingestion_ts)
    if affected_dates:
        lake.silver.recover()
        records = limit_rows_per_task(
            read_batches_for_dates(lake, affected_dates), lake.bronze.path
        )
        lake.silver.rewrite(
            clean_records_for_dates(records, affected_dates), affected_dates
        )
        update_gold(lake, affected_dates)
    log.info("batch %s withdrawn from %d dates", ingestion_ts, len(affected_dates))
    return affected_dates
