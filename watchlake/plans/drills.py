"""Recovery drills: inject a failure into a job in a scratch lake and report how it recovers.

They demonstrate on a team's own data and cluster that a failure causes no data loss or duplicates.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import IntegerType, LongType, StringType

from watchlake.operators.metrics import DAU
from watchlake.plans.faults import InjectedFailure, with_failing_silver
from watchlake.plans.incremental import load_increment, get_pending_increment
from watchlake.plans.refresh import refresh, resume
from watchlake.plans.run_log import FAILED
from watchlake.plans.scratch_lakes import (
    create_lake_at_high_water_mark,
    create_lake_with_landing_files,
)
from watchlake.schemas import schema_of
from watchlake.sources.inputs import read_run_log
from watchlake.sources.parquet_table import from_records
from watchlake.warehouse.connect import session_warehouse
from watchlake.warehouse.embedded import EmbeddedWarehouse, build_in_memory_url

_RESTART_REPORT_SCHEMA = schema_of(
    run_no=IntegerType(),
    status=StringType(),
    new_rows=LongType(),
    appended_rows=LongType(),
    mark=StringType(),
    silver_rows=LongType(),
    gold_events=LongType(),
)


def incremental_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail an incremental load right after its append, restart it, then run it once more.

    Returns one row per run: the row count above the high-water mark and the resulting lake state.
    """
    lake = create_lake_at_high_water_mark(spark, data_dir)
    pending = get_pending_increment(lake)
    report = []
    for run_no, target in enumerate([with_failing_silver(lake), lake, lake], start=1):
        new_rows = pending.rows
        try:
            status = load_increment(target).status
        except InjectedFailure:
            status = FAILED
        pending = get_pending_increment(lake)
        report.append(
            {
                "run_no": run_no,
                "status": status,
                "new_rows": new_rows,
                "appended_rows": lake.increments.read().count(),
                "mark": pending.mark,
                "silver_rows": lake.silver.read().count(),
                "gold_events": lake.gold[DAU]
                .read()
                .agg(F.sum("total_events"))
                .first()[0]
                or 0,
            }
        )
    return from_records(spark, report, _RESTART_REPORT_SCHEMA)


def full_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a full refresh during the Silver write, then resume it from the stored Bronze data.

    Returns the run log, with each row's attempt number.
    """
    lake = create_lake_with_landing_files(spark, data_dir)
    with session_warehouse(spark) as warehouse:
        with suppress(InjectedFailure):
            refresh(with_failing_silver(lake), warehouse)
        resumed_run_ids = [run.run_id for run in resume(lake, warehouse)]
    attempt = when(col("run_id").isin(resumed_run_ids), 2).otherwise(1).alias("attempt")
    return lake.run_log.read().select(attempt, "layer", "status", "rows_processed")


def full_refresh_warehouse_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh against an unavailable warehouse.

    Returns the rows that the run added to a copy of the run log.
    """
    lake = create_lake_with_landing_files(spark, data_dir)
    lake.run_log.overwrite(read_run_log(spark, data_dir))
    runs = refresh(lake, EmbeddedWarehouse(spark, build_in_memory_url(create=False)))
    new_entries = lake.run_log.read().filter(
        col("run_id").isin([run.run_id for run in runs])
    )
    return new_entries.select(
        "layer", "run_id", "status", "rows_processed", "duration_sec", "notes"
    )
