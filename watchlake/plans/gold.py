"""Gold layer: the four stored metric datasets."""

import logging
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from watchlake.operators.metrics import METRICS, Metric
from watchlake.operators.rows import upsert
from watchlake.plans.all_time import (
    ALL_TIME_METRICS,
    build_tallies,
    metric_from_tallies,
    rebuild_tallies,
    update_tallies,
)
from watchlake.session import map_concurrently
from watchlake.sources.lake import Lake
from watchlake.sources.parquet_table import in_partitions

log = logging.getLogger(__name__)


def build_gold(lake: Lake, events: DataFrame | None = None) -> dict[str, int]:
    """Overwrite all datasets from the given events, or from Silver; return their row counts.

    A build from Silver also stores the tallies used by later incremental loads.
    """
    if events is None and not lake.silver.is_complete():
        raise FileNotFoundError(f"there is no complete Silver at {lake.silver.path}")
    source = lake.events() if events is None else events
    steps = [partial(build_metric, lake, metric, source) for metric in METRICS]
    if events is None:
        steps.append(partial(build_tallies, lake.tallies, source))
    row_counts = map_concurrently(lake.spark, call, steps)
    return {
        metric.name: count for metric, count in zip(METRICS, row_counts, strict=False)
    }


def build_metric(lake: Lake, metric: Metric, events: DataFrame) -> int:
    """Overwrite one dataset and return its row count."""
    rows_written = lake.gold[metric].overwrite(metric.compute(events))
    log.info("gold: %d rows written to %s", rows_written, metric.name)
    return rows_written


def update_gold(lake: Lake, dates: list[str]) -> None:
    """Update Gold after the Silver partitions for `dates` have changed or been deleted.

    No other Silver partition is read, unless a dataset is missing and has to be built. Daily
    datasets recompute those dates, and all-time datasets are derived from the updated tallies.
    """
    events = lake.silver.read_partitions(dates)

    def update_daily(metric: Metric) -> None:
        table = lake.gold[metric]
        table.recover()
        if not table.is_complete():
            build_metric(lake, metric, lake.events())
        elif dates:
            unchanged = table.read().filter(~in_partitions("activity_date", dates))
            table.rewrite(unchanged.unionByName(metric.compute(events)))

    def update_all_time() -> None:
        lake.tallies.recover()
        if not lake.tallies.is_complete():
            build_tallies(lake.tallies, lake.events())
        elif dates:
            silver_dates = set(lake.silver.partitions())
            most_dates_changed = (
                len(silver_dates.intersection(dates)) > len(silver_dates) / 2
            )
            update = rebuild_tallies if most_dates_changed else update_tallies
            update(lake.tallies, events, dates)
        map_concurrently(
            lake.spark,
            lambda metric: lake.gold[metric].overwrite(
                metric_from_tallies(lake.tallies, metric)
            ),
            ALL_TIME_METRICS,
        )

    daily_updates = [
        partial(update_daily, metric) for metric in METRICS if metric.is_daily
    ]
    map_concurrently(lake.spark, call, [update_all_time, *daily_updates])


def upsert_metric(lake: Lake, metric: Metric, events: DataFrame) -> int:
    """Compute a metric from `events` and upsert the result into its dataset by primary key.

    `events` must contain every event, old or new, for each key it covers, e.g. complete dates for
    a daily dataset. The upsert is then idempotent.
    """
    table = lake.gold[metric]
    table.recover()
    return table.rewrite(upsert(table.read(), metric.compute(events), metric.key))
