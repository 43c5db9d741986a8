"""Test the full refresh of a small CSV file against hand-computed results."""

import math
from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.comparison import (
    assert_same_rows,
    connect,
    list_parquet_files,
    collect_sorted_rows,
)
from tests.made_up import write_landing_csv
from watchlake.operators.metrics import DAU, DEVICE_DISTRIBUTION, WATCH_TIME_PER_CONTENT
from watchlake.plans.bronze import ingest_bronze
from watchlake.plans.drills import full_refresh_warehouse_outage
from watchlake.plans.faults import InjectedFailure, with_failing_silver
from watchlake.plans.refresh import refresh, resume
from watchlake.plans.rollback import roll_back_batch
from watchlake.plans.run_log import RunLog
from watchlake.plans.silver import CleaningReport, build_silver
from watchlake.quality.layers import SchemaMismatch, check_constraints, reconcile
from watchlake.quality.records import compute_cleaning_stats
from watchlake.schemas import LINEAGE_FIELDS
from watchlake.sql_files import load_sql
from watchlake.warehouse.definitions import GOLD_TABLES
from watchlake.warehouse.embedded import EmbeddedWarehouse, build_in_memory_url

# Synthetic test data with intentional data quality issues.
CSV_LINES = [
    "u01,play,2025-01-15 14:30:00,mobile,NA,10.5,c1",
    "u01,play,2025-01-15 14:30:00,mobile,NA,10.5,c1",
    "u01,play,15/01/2025 14:30:00,mobile,NA,10.5,c1",
    "u02,play,2025-01-15T14:30:00,,EU,,c1",
    "u02,play,2025-01-15T14:30:00,,EU,,c1",
    'u03,stop,01-15-2025 14:30:00,"",,-5.0,c2',
    "u04,play,garbage,mobile,NA,1.0,c2",
    "u05,play,2025-01-18 00:00:00,tablet,MEA,NaN,c2",
    "u06,play,2025-01-19 23:59:59,tablet,MEA,abc,c3",
    "u07,play,2025-02-30 10:00:00,tablet,MEA,1,c3",
    "u08,like,2025-01-15 14:30:00.5,tablet,MEA,1,c3",
    "u09,like, 2025-01-15 14:30:00,tablet,MEA,1,c3",
    "u10,play,05/04/2025 08:00:00,  ,LATAM,-0.0,c3",
    "u11,play,05-04-2025 08:00:00,desktop,APAC,Infinity,c4",
    ',login,2025-01-20 09:00:00,"","",7200,',
    "u12,play,01-15-2025 14:30:00,smart_tv,,20,c1",
]


@pytest.fixture(autouse=True)
def dropped_file(lake):
    write_landing_csv(lake.landing, "activity.csv", *CSV_LINES)


def _summarise_runs(runs):
    return [(run.layer, run.status, run.rows_processed) for run in runs]


def test_full_refresh_produces_expected_rows_in_each_layer(spark, lake):
    runs = refresh(lake, EmbeddedWarehouse(spark), ingestion_ts="2025-06-01T02:00:00")

    expected_counts = {"bronze": 16, "silver": 9, "gold": 24, "warehouse": 24}
    assert _summarise_runs(runs) == [
        (layer, "success", count) for layer, count in expected_counts.items()
    ]
    assert _summarise_runs(
        lake.run_log.read().orderBy("run_id").collect()
    ) == _summarise_runs(runs)
    [(ingestion_ts, source_file)] = (
        lake.bronze.read().select(*LINEAGE_FIELDS).distinct().collect()
    )
    assert ingestion_ts == "2025-06-01T02:00:00"
    assert source_file.endswith(f"{lake.landing}/activity.csv")
    assert collect_sorted_rows(
        lake.events().filter("user_id = 'u06'").drop("user_id", "event_type")
    ) == [
        ("tablet", "MEA", 0.0, "c3", 23, 1, "Sunday", True)
        + (datetime(2025, 1, 19, 23, 59, 59), date(2025, 1, 19))
    ]
    assert collect_sorted_rows(lake.gold[DAU].read()) == [
        (date(2025, 1, 15), 3, 4),
        (date(2025, 1, 18), 1, 1),
        (date(2025, 1, 19), 1, 1),
        (date(2025, 1, 20), 0, 1),
        (date(2025, 4, 5), 1, 1),
        (date(2025, 5, 4), 1, 1),
    ]
    assert collect_sorted_rows(lake.gold[WATCH_TIME_PER_CONTENT].read()) == [
        ("c1", 41.0, 10.25, 4, 3),
        ("c2", 0.0, 0.0, 1, 1),
        ("c3", 0.0, 0.0, 2, 2),
        ("c4", math.inf, math.inf, 1, 1),
    ]
    assert collect_sorted_rows(lake.gold[DEVICE_DISTRIBUTION].read()) == [
        ("  ", 1, 1, 0.0, 0.0),
        ("desktop", 1, 1, math.inf, math.inf),
        ("mobile", 2, 1, 21.0, 10.5),
        ("smart_tv", 1, 1, 20.0, 20.0),
        ("tablet", 2, 2, 0.0, 0.0),
        ("unknown", 2, 1, 7200.0, 3600.0),
    ]


def test_silver_reports_counts_and_writes_one_snappy_file_per_date(lake):
    ingest_bronze(lake)
    report = build_silver(lake)

    assert report == CleaningReport(16, 2, 4, 1, 9, 2, 2, 3)
    assert asdict(report) == compute_cleaning_stats(lake.bronze.read()).first().asDict()
    files = list_parquet_files(lake.silver.path)
    assert len(files) == len({path.parent for path in files}) == 6
    assert all(path.name.endswith(".snappy.parquet") for path in files)


def test_second_refresh_overwrites_all_layers(lake):
    refresh(lake, None)
    write_landing_csv(lake.landing, "activity.csv", CSV_LINES[0])

    assert [run.rows_processed for run in refresh(lake, None)] == [1, 1, 4]
    assert collect_sorted_rows(lake.gold[DAU].read()) == [(date(2025, 1, 15), 1, 1)]
    assert collect_sorted_rows(lake.run_log.read().select("run_id")) == [
        (run_id,) for run_id in range(1, 7)
    ]


def test_refresh_stops_on_failure_and_resumes_from_failed_layer(lake):
    with pytest.raises(InjectedFailure):
        refresh(with_failing_silver(lake), None)
    assert list_parquet_files(lake.silver.path) == set()
    assert not lake.gold[DAU].is_complete()

    bronze_files = list_parquet_files(lake.bronze.path)
    Path(lake.landing, "activity.csv").write_text("")
    assert _summarise_runs(resume(lake, None)) == [
        ("silver", "success", 9),
        ("gold", "success", 24),
    ]
    assert list_parquet_files(lake.bronze.path) == bronze_files
    assert resume(lake, None) == []


def test_java_literal_watch_times_default_to_zero_without_dropping_rows(lake):
    literals = ("5d", "10f", "-3d", "0x1p3")
    lines = [f"u1,play,2025-01-15 14:30:00,tv,EU,{literal},c1" for literal in literals]
    write_landing_csv(lake.landing, "activity.csv", *lines)
    ingest_bronze(lake)
    assert build_silver(lake) == CleaningReport(4, 0, 0, 0, 4, 0, 0, 4)
    assert collect_sorted_rows(lake.events().select("watch_time")) == [(0.0,)] * 4


def test_failed_ingestion_preserves_existing_bronze_data(lake):
    ingest_bronze(lake)
    Path(lake.landing, "broken.csv.gz").write_text("spoilt on purpose for the test")
    with pytest.raises(Exception, match="broken.csv.gz"):
        ingest_bronze(lake)
    assert build_silver(lake).bronze_rows == len(CSV_LINES)


def test_silver_build_rejects_incomplete_bronze_table(lake):
    Path(lake.landing, "broken.csv.gz").write_text("spoilt on purpose for the test")
    with pytest.raises(Exception, match="broken.csv.gz"):
        ingest_bronze(lake)
    with pytest.raises(FileNotFoundError, match="no finished archive"):
        build_silver(lake)


def test_resumes_run_killed_without_log_entry(lake, monkeypatch):
    original_recording = RunLog.recording

    def exit_before_silver(run_log, layer):
        if layer == "silver":
            raise SystemExit
        return original_recording(run_log, layer)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(RunLog, "recording", exit_before_silver)
        refresh(lake, None)
    assert _summarise_runs(lake.run_log.read().collect()) == [("bronze", "success", 16)]
    assert _summarise_runs(resume(lake, None)) == [
        ("silver", "success", 9),
        ("gold", "success", 24),
    ]


def test_rolled_back_batch_stays_excluded_after_full_refresh(lake):
    refresh(lake, None, ingestion_ts="2025-06-01T02:00:00")
    roll_back_batch(lake, "2025-06-01T02:00:00")
    write_landing_csv(lake.landing, "corrected.csv", CSV_LINES[0])
    assert [run.rows_processed for run in refresh(lake, None)] == [17, 1, 4]


@pytest.mark.parametrize("layer", ["silver", "gold"])
def test_refresh_fails_when_upstream_layer_is_missing(lake, layer):
    with pytest.raises(FileNotFoundError):
        refresh(lake, None, [layer])
    assert _summarise_runs(lake.run_log.read().collect()) == [(layer, "failed", None)]


def test_warehouse_outage_is_logged_and_load_is_retried_on_resume(spark, lake):
    failed_run = refresh(
        lake, EmbeddedWarehouse(spark, build_in_memory_url(create=False))
    )[-1]
    assert (failed_run.status, failed_run.rows_processed) == ("failed", None)
    assert "not found" in failed_run.notes

    warehouse = EmbeddedWarehouse(spark)
    assert _summarise_runs(resume(lake, warehouse)) == [("warehouse", "success", 24)]
    assert collect_sorted_rows(warehouse.read(GOLD_TABLES[DAU])) == collect_sorted_rows(
        lake.gold[DAU].read()
    )


def test_outage_drill_logs_four_new_runs(spark, awkward_dir):
    runs = full_refresh_warehouse_outage(spark, awkward_dir).collect()
    with connect(awkward_dir) as connection:
        existing_run_ids = {
            run_id
            for (run_id,) in connection.sql("SELECT run_id FROM run_log").fetchall()
        }
        baseline_runs = connection.sql(load_sql("plans", "full_refresh_restart"))
        successful_runs = baseline_runs.filter(
            "status = 'success' AND layer != 'warehouse'"
        ).fetchall()

    assert_same_rows(
        _summarise_runs(runs),
        [*(row[1:] for row in successful_runs), ("warehouse", "failed", None)],
    )
    assert len({run.run_id for run in runs} - existing_run_ids) == 4
    assert all(run.duration_sec >= 0 for run in runs)
    assert [run.layer for run in runs if run.notes] == ["warehouse"]


def test_quality_checks_detect_corrupted_layers(lake):
    refresh(lake, None)
    dau_table = lake.gold[DAU]
    dau_table.append(dau_table.read().filter("activity_date = '2025-01-18'"))
    lake.silver.rewrite(lake.silver.read().filter("user_id = 'u01'"), ["2025-01-15"])

    unbalanced_df = reconcile(lake).filter("NOT balanced").select("activity_date")
    assert collect_sorted_rows(unbalanced_df) == [
        (date(2025, 1, 15),),
        (date(2025, 1, 18),),
    ]
    assert collect_sorted_rows(check_constraints(lake).filter("NOT loadable")) == [
        ("dau", 7, 0, 0, 1, False)
    ]

    lake.spark.range(1).write.mode("append").parquet(dau_table.path)
    with pytest.raises(SchemaMismatch):
        check_constraints(lake)
