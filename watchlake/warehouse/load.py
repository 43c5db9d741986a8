"""Load the stored Gold datasets and the run log into the warehouse."""

import logging

from watchlake.operators.metrics import METRICS, Metric
from watchlake.session import map_concurrently
from watchlake.sources.lake import Lake
from watchlake.warehouse.definitions import GOLD_TABLES, RUNS_TABLE, Warehouse

log = logging.getLogger(__name__)


def load_warehouse(lake: Lake, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the four metric tables and return the number of rows loaded per table.

    Rows that violate a null or length constraint are quarantined unchanged in the lake's
    `set_aside` tables, so one invalid device name does not keep a whole metric off the dashboards.
    """

    def load_metric(metric: Metric) -> tuple[str, int]:
        table = GOLD_TABLES[metric]
        if not lake.gold[metric].is_complete():
            raise FileNotFoundError(f"the {metric.name} dataset has not been built")
        df = lake.gold[metric].read().withColumn("violation", table.violation())
        loaded_count = warehouse.replace(
            table, df.filter("violation IS NULL").drop("violation")
        )
        quarantined_count = lake.set_aside[metric].overwrite(
            df.filter("violation IS NOT NULL")
        )
        log.info(
            "%s: %d rows loaded, %d set aside",
            table.name,
            loaded_count,
            quarantined_count,
        )
        return table.name, loaded_count

    return dict(map_concurrently(lake.spark, load_metric, METRICS))


def publish_run_log(lake: Lake, warehouse: Warehouse) -> int:
    """Load the lake's run log into the warehouse so it can be queried alongside the metrics."""
    return warehouse.replace(RUNS_TABLE, lake.run_log.read())
