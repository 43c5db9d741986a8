"""Test file and table storage: exact round trips and lossless recovery from interrupted rewrites."""

import math
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    list_parquet_files,
    collect_sorted_rows,
)
from tests.made_up import write_landing_csv, make_event, create_events_df
from watchlake.plans.bronze import with_ingestion_ts, ingest_export
from watchlake.plans.compaction import compact
from watchlake.plans.faults import InjectedFailure
from watchlake.plans.queries import silver_compaction
from watchlake.schemas import EVENTS_SCHEMA, RAW_SCHEMA, RAW_FIELDS
from watchlake.session import SHUFFLE_PARTITIONS, task_count, temporary_settings
from watchlake.sources import csv_files
from watchlake.sources.inputs import read_events, read_landing_lines
from watchlake.sources.parquet_table import ParquetTable, from_records
from watchlake.sources.regional_store import (
    read_by_date_and_region,
    write_by_date_and_region,
)
from watchlake.sources.scratch import Workspace, materialize, get_shared_folder
from watchlake.sql_files import load_sql

MONDAY, TUESDAY = "2025-03-03", "2025-03-04"


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with four small files of identical rows for Monday and one file for Tuesday."""
    events_table = ParquetTable(
        spark, str(tmp_path / "events"), EVENTS_SCHEMA, "activity_date"
    )
    events_table.append(create_events_df(spark, [make_event("u2", TUESDAY)]))
    for num_rows in (1, 2, 3, 44):
        events_table.append(
            create_events_df(spark, [make_event("u1", MONDAY)] * num_rows)
        )
    return events_table


def _fail_compaction_after_delete(table, monkeypatch):
    def delete_partition_and_fail(*_, **__):
        shutil.rmtree(Path(table.path, f"activity_date={MONDAY}"))
        raise InjectedFailure

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(ParquetTable, "_write", delete_partition_and_fail)
        compact(table)


@pytest.mark.parametrize(("min_rows", "max_rows"), [(100, 200), (10, 20), (7, 7)])
def test_compaction_respects_row_limits_and_preserves_data(table, min_rows, max_rows):
    rows = collect_sorted_rows(table.read())
    untouched_files = list_parquet_files(f"{table.path}/activity_date={TUESDAY}")

    assert compact(table, min_rows, max_rows) == [MONDAY]
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in list_parquet_files(table.path) - untouched_files
    ]
    assert sum(row_counts) == 50
    assert max(row_counts) <= max_rows
    assert len(row_counts) <= math.ceil(50 / min_rows)
    assert collect_sorted_rows(table.read()) == rows
    assert compact(table, min_rows, max_rows) == []
    assert list_parquet_files(f"{table.path}.journal") == set()


def test_interrupted_compaction_keeps_rows_readable_and_completes_on_next_write(
    spark, table, monkeypatch
):
    new_df = create_events_df(spark, [make_event("u3", MONDAY)])
    before = collect_sorted_rows(table.read())
    after = collect_sorted_rows(table.read().unionByName(new_df))
    _fail_compaction_after_delete(table, monkeypatch)
    assert collect_sorted_rows(table.read()) == before
    with pytest.raises(RuntimeError, match="recovered first"):
        table.rewrite(new_df, [MONDAY])

    table.append(new_df)
    table.recover()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(table.path))
        == after
    )
    assert list_parquet_files(f"{table.path}.journal") == set()


def test_journal_is_cleaned_up_after_failed_and_completed_rewrites(table):
    with pytest.raises(Exception, match="on purpose"):
        table.rewrite(
            table.read().filter("assert_true(hour < 0, 'on purpose') IS NULL")
        )
    for label in ("first", "second"):
        table.rewrite(table.read(), label=label)
    assert table.has_applied("second")
    assert [path.name for path in Path(f"{table.path}.journal").glob("[!.]*")] == [
        "LAST_LABEL"
    ]


def test_overwrite_discards_interrupted_rewrite(spark, table, monkeypatch):
    replacement_df = create_events_df(spark, [make_event("u3", MONDAY)])
    _fail_compaction_after_delete(table, monkeypatch)

    table.overwrite(replacement_df)
    table.recover()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(replacement_df)


def test_silver_compaction_preserves_rows_in_one_file_per_date(spark, awkward_dir):
    statement = """SELECT activity_date, count(*), count(DISTINCT user_id), sum(watch_time), 1
                   FROM activity_history GROUP BY activity_date"""
    with connect(awkward_dir) as connection:
        expected = connection.sql(statement).fetchall()
    assert_same_rows(
        collect_sorted_rows(silver_compaction(spark, awkward_dir)), expected
    )


def test_regional_store_round_trips_all_regions_and_prunes_partitions(
    spark, awkward_dir, tmp_path
):
    events_df = read_events(spark, awkward_dir)
    regions = [row.region for row in events_df.select("region").distinct().collect()]
    write_by_date_and_region(events_df, str(tmp_path))
    assert collect_sorted_rows(
        read_by_date_and_region(spark, str(tmp_path), date.min, date.max, regions)
    ) == collect_sorted_rows(events_df)

    day = date(2024, 12, 22)
    for path in list_parquet_files(tmp_path) - list_parquet_files(
        tmp_path / f"activity_date={day}" / "region=NA"
    ):
        path.write_text("spoilt on purpose for the test")
    expected_df = events_df.filter(
        (events_df.activity_date == day) & (events_df.region == "NA")
    )
    assert collect_sorted_rows(
        read_by_date_and_region(spark, str(tmp_path), day, day, ["NA"])
    ) == collect_sorted_rows(expected_df)


# Generate strings from characters that have special meaning in CSV dialects.
special_text_strategy = st.text('",\\\r\n\t #\x00\ufeff\u2028é\U0001f600a', max_size=6)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(*[st.none() | special_text_strategy] * 7), min_size=20, max_size=40
    )
)
@example(rows=[(None,) * 7, ("",) * 7, RAW_FIELDS])
@example(rows=[('""', "null", "NA", "\r\n", " ", "\\", "x" * 99_999)])
def test_csv_export_round_trips_records(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("export") / "csv")
    records = [dict(zip(RAW_FIELDS, row, strict=True)) for row in rows]
    csv_files.export_records(from_records(spark, records, RAW_SCHEMA), path)
    expected = [tuple(value or None for value in row) for row in rows]
    assert_same_rows(collect_sorted_rows(csv_files.read_export(spark, path)), expected)


def test_splitting_landing_files_into_chunks_preserves_records(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path / "landing")
    csv_files.restore_files(read_landing_lines(spark, awkward_dir), path, max_lines=20)
    assert len(list(Path(path).glob("*/piece=*"))) > 20
    paths_df = csv_files.list_landing_files(spark, path)
    assert paths_df.count() == len(csv_files.list_restored_files(spark, path)) < 20

    batch_df = with_ingestion_ts(
        csv_files.read_landing_files(spark, path), "2025-05-17T02:00:00"
    )
    source_file_col = csv_files.restored_file_name("_source_file").alias("_source_file")
    records_df = batch_df.select(*RAW_FIELDS, "_ingestion_ts", source_file_col)
    assert_matches_sql(records_df, load_sql("plans", "bronze_ingest"), awkward_dir)


def test_wide_csv_lines_are_truncated_to_seven_fields(spark, tmp_path):
    write_landing_csv(
        tmp_path, "wide.csv", "a," * 30_000, '"b,""c""",,' + '"d",' * 30_000
    )
    records_df = csv_files.read_landing_files(spark, str(tmp_path)).select(*RAW_FIELDS)
    assert collect_sorted_rows(records_df) == [("a",) * 7, ('b,"c"', None, *"ddddd")]


def test_export_with_multiline_values_can_be_reingested(spark, lake, tmp_path):
    records_df = from_records(
        spark, [dict.fromkeys(RAW_FIELDS, "two\nlines")], RAW_SCHEMA
    )
    csv_files.export_records(records_df, str(tmp_path / "export"))
    ingest_export(lake, str(tmp_path / "export"))
    assert collect_sorted_rows(
        lake.bronze.read().select(*RAW_FIELDS)
    ) == collect_sorted_rows(records_df)


def test_workspace_deletes_intermediate_tables_and_keeps_result(spark):
    def is_stored(files):
        return Path(files[0].removeprefix("file:")).exists()

    with Workspace(spark) as workspace:
        first_df = workspace.save(spark.range(3))
        second_df = workspace.save(first_df.filter("id > 0"), first_df)
        result_df = workspace.result(second_df.filter("id > 1"))
        files = [df.inputFiles() for df in (first_df, second_df, result_df)]
        assert list(map(is_stored, files)) == [False, True, True]
    assert list(map(is_stored, files)) == [False, False, True]


def test_task_count_uses_default_parallelism_as_lower_bound(spark):
    for shuffle_partitions, expected in (
        ("20000", 20_000),
        ("1", spark.sparkContext.defaultParallelism),
    ):
        with temporary_settings(spark, {SHUFFLE_PARTITIONS: shuffle_partitions}):
            assert task_count(spark) == expected


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_shared_folder_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    folder = get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert checkpoint_dirs == [folder]
    assert Path(folder).parent == tmp_path
