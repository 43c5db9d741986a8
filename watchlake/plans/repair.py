"""Recovery of quarantined records with fixable timestamp formatting errors."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace, struct, trim, xxhash64

from watchlake.operators.cleaning import (
    BAD_TIMESTAMP,
    EVENT_IDENTITY,
    read_values,
    to_events,
    without_known,
)
from watchlake.operators.ranking import top_k
from watchlake.operators.rows import broadcast_if_small
from watchlake.plans.gold import update_gold
from watchlake.plans.silver import get_affected_dates
from watchlake.schemas import LINEAGE_FIELDS
from watchlake.sources.lake import Lake
from watchlake.sources.scratch import Workspace

log = logging.getLogger(__name__)


def repair_timestamp(column: str) -> Column:
    """Strip surrounding spaces, a trailing `Z` and fractional seconds, without rounding."""
    return regexp_replace(trim(column), r"(\.[0-9]++)?Z?\z", "")


def replay_quarantine(lake: Lake) -> int:
    """Repair quarantined timestamps, load the recovered events and return their count.

    A record is removed from quarantine only if it produces a new event. Bronze is not modified,
    so after a Silver rebuild the quarantine must be rebuilt and replayed.
    """
    quarantined_df = lake.quarantine.read_partitions([BAD_TIMESTAMP])
    repaired_df = quarantined_df.withColumn("original", struct("*")).withColumn(
        "timestamp", repair_timestamp("timestamp")
    )
    affected_dates = get_affected_dates(repaired_df)
    valid_events = to_events(read_values(repaired_df))
    with Workspace(lake.spark) as workspace:
        events = workspace.save(
            top_k(valid_events, EVENT_IDENTITY, [*LINEAGE_FIELDS, "original"], 1)
        )
        duplicate_candidates = _find_duplicate_candidates(
            lake.silver.read_partitions(affected_dates), events
        )
        recovered_events = workspace.save(
            without_known(events, duplicate_candidates), events
        )
        recovered_count = lake.silver.append(recovered_events)
        update_gold(lake, affected_dates)
        if recovered_count:
            remaining_df = quarantined_df.exceptAll(
                recovered_events.select("original.*")
            )
            lake.quarantine.rewrite(remaining_df, [BAD_TIMESTAMP])
    log.info(
        "quarantine: %d events recovered on %d dates",
        recovered_count,
        len(affected_dates),
    )
    return recovered_count


def _find_duplicate_candidates(
    existing_events: DataFrame, events: DataFrame
) -> DataFrame:
    """Return existing rows whose key hash matches a row in `events`.

    If there are few hashes, they are broadcast to avoid shuffling Silver.
    """
    key_hash = xxhash64("event_ts", "user_id", "content_id")
    event_hashes = broadcast_if_small(
        events.select(key_hash.alias("digest")).distinct()
    )
    return existing_events.join(event_hashes, key_hash == col("digest"), "left_semi")
