"""Tests that incremental loads, streaming and rollbacks all match a full rebuild."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    collect_sorted_rows,
)
from tests.made_up import (
    create_bronze_df,
    generate_edge_case_tables,
    write_landing_csv,
    make_bronze_record,
    write_test_tables,
)
from watchlake.operators.cleaning import clean
from watchlake.operators.metrics import (
    DAU,
    METRICS,
    REGION_ENGAGEMENT,
    WATCH_TIME_PER_CONTENT,
    stack_metrics,
)
from watchlake.plans import all_time, incremental
from watchlake.plans.batch_index import index_batches, read_batches_for_dates
from watchlake.plans.bronze import ingest_new_files
from watchlake.plans.content_totals import ContentTotals
from watchlake.plans.drills import incremental_load_restart
from watchlake.plans.faults import FailingTable, InjectedFailure, with_failing_silver
from watchlake.plans.gold import build_gold, build_metric, upsert_metric
from watchlake.plans.incremental import load_increment, get_pending_increment
from watchlake.plans.marks import INITIAL_HIGH_WATER_MARK
from watchlake.plans.queries import incremental_load
from watchlake.plans.refresh import refresh
from watchlake.plans.rollback import roll_back_batch
from watchlake.plans.silver import (
    build_silver,
    clean_records_for_dates,
    merge_into_silver,
    get_affected_dates,
)
from watchlake.sources.csv_files import stream_landing_files
from watchlake.sources.parquet_table import ParquetTable
from watchlake.sql_files import load_sql
from watchlake.streaming.layers import FileRefresh

FIRST, SECOND, THIRD = (f"2025-04-0{day}T02:00:00" for day in (1, 2, 3))

OLD_RECORDS = [
    make_bronze_record("u1", "2025-03-01 10:00:00", FIRST),
    make_bronze_record("u1", "2025-03-02 10:00:00", FIRST),
    make_bronze_record("u2", "2025-03-03 10:00:00", FIRST, device=None),
]
NEW_RECORDS = [
    make_bronze_record("u1", "2025-03-02 10:00:00", SECOND),
    make_bronze_record("u2", "2025-03-03 10:00:00", SECOND, device=""),
    make_bronze_record("u2", "03/03/2025 10:00:00", SECOND, device=None),
    make_bronze_record("u3", "2025-03-04 10:00:00", SECOND, content_id=None),
    make_bronze_record("u4", "2025-03-01 10:00:00", SECOND, watch_time="-1"),
]


def _append_to_bronze(lake, records):
    lake.bronze.append(create_bronze_df(lake.spark, records))


def _assert_equals_rebuild(lake, records=None):
    events_df = clean(
        lake.records() if records is None else create_bronze_df(lake.spark, records)
    )
    assert collect_sorted_rows(lake.silver.read()) == collect_sorted_rows(events_df)
    rebuilt_df = stack_metrics(
        {metric: metric.compute(events_df) for metric in METRICS}
    )
    assert_same_rows(
        collect_sorted_rows(stack_metrics(lake.metrics())),
        collect_sorted_rows(rebuilt_df),
    )


def _with_failing_gold(lake):
    failing_table = FailingTable(lake.spark, lake.gold[DAU].path, DAU.schema)
    return replace(lake, gold={**lake.gold, DAU: failing_table})


def test_incremental_loads_of_random_batches_match_full_rebuild(lake):
    rng = random.Random(1)
    records = [
        {**row, "_ingestion_ts": rng.choice([FIRST, SECOND, THIRD])}
        for row in generate_edge_case_tables()["activity_bronze"]
    ]
    assert get_pending_increment(lake).mark == INITIAL_HIGH_WATER_MARK
    for batch_ts in (FIRST, SECOND, THIRD):
        batch_records = [row for row in records if row["_ingestion_ts"] == batch_ts]
        _append_to_bronze(lake, batch_records)
        assert load_increment(lake).rows_processed == len(batch_records)
        assert get_pending_increment(lake).mark == batch_ts

    _assert_equals_rebuild(lake)
    assert collect_sorted_rows(lake.increments.read()) == collect_sorted_rows(
        lake.bronze.read()
    )


def test_incremental_load_does_not_read_unaffected_partitions(lake, monkeypatch):
    monkeypatch.setattr(all_time, "_USER_PARTS", 1)
    _append_to_bronze(lake, OLD_RECORDS)
    load_increment(lake)
    [unaffected_file] = list_parquet_files(
        f"{lake.silver.path}/activity_date=2025-03-01"
    )
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_text("spoilt on purpose for the test")
    _append_to_bronze(lake, NEW_RECORDS)
    load_increment(lake)

    unaffected_file.write_bytes(original_bytes)
    _assert_equals_rebuild(lake)
    assert (
        sum(partition.startswith("users-") for partition in lake.tallies.partitions())
        == 1
    )


def test_incremental_query_does_not_rebuild_silver(spark, tmp_path, monkeypatch):
    checkpoints = [{"last_ingestion_ts": FIRST, "updated_at": FIRST}]
    data_dir = write_test_tables(
        tmp_path,
        activity_bronze=OLD_RECORDS + NEW_RECORDS,
        load_checkpoints=checkpoints,
    )
    monkeypatch.delattr(incremental, "build_silver")
    assert incremental_load(spark, data_dir).count() == len(NEW_RECORDS)


def test_date_lookup_pushes_down_batch_filter(lake, capsys):
    _append_to_bronze(lake, OLD_RECORDS)
    index_batches(lake)
    _append_to_bronze(lake, NEW_RECORDS)
    index_batches(lake)
    records_df = read_batches_for_dates(lake, ["2025-03-04"])
    records_df.explain("formatted")
    assert f"EqualTo(_ingestion_ts,{SECOND})" in capsys.readouterr().out
    assert records_df.count() == len(NEW_RECORDS)


def test_load_without_new_rows_writes_nothing(lake):
    _append_to_bronze(lake, OLD_RECORDS)
    load_increment(lake)
    files_before = list_parquet_files(lake.root)
    assert load_increment(lake).status == "skipped"
    assert list_parquet_files(lake.root) == files_before


@pytest.mark.parametrize("sabotage", [with_failing_silver, _with_failing_gold])
def test_next_run_recovers_failed_load_and_includes_new_records(lake, sabotage):
    _append_to_bronze(lake, OLD_RECORDS)
    load_increment(lake)
    _append_to_bronze(lake, NEW_RECORDS)
    with pytest.raises(InjectedFailure):
        load_increment(sabotage(lake))
    assert get_pending_increment(lake).mark == FIRST

    _append_to_bronze(lake, [make_bronze_record("u5", "2025-03-05 10:00:00", THIRD)])
    assert load_increment(lake).rows_processed == len(NEW_RECORDS) + 1
    _assert_equals_rebuild(lake)
    assert collect_sorted_rows(lake.increments.read()) == collect_sorted_rows(
        lake.bronze.read()
    )


def test_restart_drill_fails_first_run_even_without_valid_new_rows(spark, tmp_path):
    data_dir = write_test_tables(
        tmp_path, activity_bronze=[make_bronze_record("u1", "never", FIRST)]
    )
    statement = load_sql("plans", "incremental_load_restart")
    assert_matches_sql(incremental_load_restart(spark, data_dir), statement, data_dir)


def test_silver_merge_is_idempotent_and_preserves_unaffected_partitions(spark, lake):
    lake.silver.overwrite(clean(create_bronze_df(spark, OLD_RECORDS)))
    unaffected_files = list_parquet_files(
        f"{lake.silver.path}/activity_date=2025-03-01"
    )
    for _ in range(2):
        dates = merge_into_silver(lake.silver, create_bronze_df(spark, NEW_RECORDS))
        assert dates == ["2025-03-02", "2025-03-03", "2025-03-04"]
        assert collect_sorted_rows(lake.silver.read()) == collect_sorted_rows(
            clean(create_bronze_df(spark, OLD_RECORDS + NEW_RECORDS))
        )
    assert unaffected_files and unaffected_files <= list_parquet_files(lake.silver.path)


def test_metric_upsert_is_idempotent(spark, lake):
    bronze_df = create_bronze_df(spark, OLD_RECORDS + NEW_RECORDS)
    build_metric(lake, REGION_ENGAGEMENT, clean(create_bronze_df(spark, OLD_RECORDS)))
    updated_df = clean_records_for_dates(
        bronze_df, get_affected_dates(create_bronze_df(spark, NEW_RECORDS))
    )
    for _ in range(2):
        upsert_metric(lake, REGION_ENGAGEMENT, updated_df)
        stored_df = lake.gold[REGION_ENGAGEMENT].read()
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            REGION_ENGAGEMENT.compute(clean(bronze_df))
        )


def test_content_totals_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    totals = ContentTotals(spark, str(tmp_path))
    assert totals.merge(create_bronze_df(spark, OLD_RECORDS)) == 3
    rows_before = collect_sorted_rows(totals.read())

    original_overwrite = ParquetTable.overwrite

    def fail_on_totals_write(table, df):
        if "/totals/" in table.path:
            raise InjectedFailure
        return original_overwrite(table, df)

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(ParquetTable, "overwrite", fail_on_totals_write)
        totals.merge(create_bronze_df(spark, NEW_RECORDS))
    assert collect_sorted_rows(totals.read()) == rows_before

    expected_df = WATCH_TIME_PER_CONTENT.compute(
        clean(create_bronze_df(spark, OLD_RECORDS + NEW_RECORDS))
    )
    assert [totals.merge(create_bronze_df(spark, NEW_RECORDS)) for _ in range(2)] == [
        3,
        0,
    ]
    assert collect_sorted_rows(totals.read()) == collect_sorted_rows(expected_df)


def test_rolled_back_batches_remain_excluded(lake):
    third_batch = [make_bronze_record("u6", "2025-03-03 11:00:00", THIRD)]
    _append_to_bronze(lake, OLD_RECORDS + NEW_RECORDS + third_batch)
    build_silver(lake)
    build_gold(lake)
    bronze_files = list_parquet_files(lake.bronze.path)
    unaffected_files = list_parquet_files(
        f"{lake.silver.path}/activity_date=2025-03-01"
    )

    roll_back_batch(lake, SECOND)
    _assert_equals_rebuild(lake, OLD_RECORDS + third_batch)
    assert lake.silver.partition_folders(["2025-03-04"]) == []
    roll_back_batch(lake, THIRD)
    _assert_equals_rebuild(lake, OLD_RECORDS)
    assert unaffected_files <= list_parquet_files(lake.silver.path)
    assert list_parquet_files(lake.bronze.path) == bronze_files
    assert build_silver(lake).silver_rows == len(OLD_RECORDS)


def test_files_are_ingested_exactly_once_across_batch_and_streaming_jobs(spark, lake):
    def write_file(index):
        write_landing_csv(
            lake.landing,
            f"{index}.csv",
            f"u{index},play,2025-03-01 10:00:00,tv,EU,1,c1",
        )

    write_file(1)
    refresh(lake, None)
    assert load_increment(lake).status == "skipped"
    write_file(2)
    FileRefresh(lake).catch_up(stream_landing_files(spark, lake.landing))
    write_file(3)
    assert ingest_new_files(lake) == 1
    load_increment(lake)
    FileRefresh(lake).catch_up(stream_landing_files(spark, lake.landing))

    assert collect_sorted_rows(lake.bronze.read().select("user_id")) == [
        ("u1",),
        ("u2",),
        ("u3",),
    ]
    _assert_equals_rebuild(lake)


def test_micro_batch_retry_after_gold_failure_creates_no_duplicates(spark, lake):
    write_landing_csv(lake.landing, "1.csv", "u1,play,2025-03-01 10:00:00,tv,EU,1,c1")
    FileRefresh(lake).catch_up(stream_landing_files(spark, lake.landing))
    write_landing_csv(lake.landing, "2.csv", "u2,play,2025-03-01 10:00:00,tv,EU,1,c1")
    with pytest.raises(StreamingQueryException):
        FileRefresh(_with_failing_gold(lake)).catch_up(
            stream_landing_files(spark, lake.landing)
        )

    FileRefresh(lake).catch_up(stream_landing_files(spark, lake.landing))
    assert lake.bronze.read().count() == 2
    assert lake.silver.is_complete()
    _assert_equals_rebuild(lake)

    files_before = list_parquet_files(lake.root)
    FileRefresh(lake).catch_up(stream_landing_files(spark, lake.landing))
    assert list_parquet_files(lake.root) == files_before
