"""Tests that large inputs get more tasks, not larger ones, even in a single-partition session."""

import random
from base64 import b64encode
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_matches_sql
from tests.made_up import (
    generate_edge_case_tables,
    write_landing_csv,
    make_bronze_record,
    write_test_tables,
)
from watchlake.catalogue import discover_queries
from watchlake.plans.incremental import load_increment
from watchlake.plans.rollback import roll_back_batch
from watchlake.plans.scratch_lakes import create_lake_at_high_water_mark
from watchlake.schemas import RAW_FIELDS
from watchlake.session import SHUFFLE_PARTITIONS, temporary_settings
from watchlake.sources import task_sizes
from watchlake.sources.csv_files import stream_landing_files
from watchlake.sources.inputs import read_archive, read_archive_in_small_tasks
from watchlake.sources.task_sizes import (
    INITIAL_PARTITIONS,
    SCAN_BYTES,
    SHUFFLE_BYTES,
    tune_task_sizes,
)
from watchlake.sql_files import load_sql
from watchlake.streaming import replay
from watchlake.streaming.layers import FileRefresh, SilverCleaner
from watchlake.streaming.routing import LateEventRouter

ROWS = 600
ROWS_PER_TASK = 400
NOON = "2025-03-01 12:00:00"
BATCH = "2025-03-02T02:00:00"

SINGLE_TASK_CONF = {
    SCAN_BYTES: "128MB",
    SHUFFLE_BYTES: "64m",
    SHUFFLE_PARTITIONS: "1",
    INITIAL_PARTITIONS: "1",
    "spark.sql.files.minPartitionNum": "1",
}


@pytest.fixture(autouse=True)
def one_task(spark):
    with temporary_settings(spark, SINGLE_TASK_CONF):
        yield


@pytest.fixture(scope="module")
def titles():
    """Generate 18 MB of random, incompressible text."""
    rng = random.Random(0)
    return [b64encode(rng.randbytes(22_500)).decode() for _ in range(ROWS)]


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory, titles):
    records = [
        make_bronze_record("u1", NOON, BATCH, content_id=title) for title in titles
    ]
    return write_test_tables(tmp_path_factory.mktemp("bulky"), activity_bronze=records)


@pytest.fixture(scope="module")
def row_group_dir(tmp_path_factory, titles):
    """Write Bronze as one large row group, with nulls and duplicates across batches and files."""
    tables = generate_edge_case_tables()
    tables["activity_bronze"] += [
        make_bronze_record(title, NOON, BATCH) for title in titles
    ]
    return write_test_tables(tmp_path_factory.mktemp("row_group"), **tables)


@pytest.fixture
def few_rows_per_task(monkeypatch):
    monkeypatch.setattr(task_sizes, "_MAX_TASK_ROWS", ROWS_PER_TASK)
    monkeypatch.setattr(task_sizes, "_COPY_FILE_ROWS", ROWS_PER_TASK // 2)


@pytest.fixture
def folded_task_rows(spark, monkeypatch):
    """Capture the input rows per partition of every groupBy on the full set of raw fields."""
    dataframe_cls = type(spark.range(0))
    partition_sizes = []
    original_group_by = dataframe_cls.groupBy

    def group_by_spy(df, *keys):
        if {key for key in keys if isinstance(key, str)} == set(RAW_FIELDS):
            partition_counts = original_group_by(df, spark_partition_id()).count()
            partition_sizes.extend(size for _, size in partition_counts.collect())
        return original_group_by(df, *keys)

    monkeypatch.setattr(dataframe_cls, "groupBy", group_by_spy)
    return partition_sizes


def test_tuning_skips_small_tables_and_never_increases_task_size(spark, bulky_dir):
    for name in ("run_log.parquet", "missing"):
        tune_task_sizes(spark, f"{bulky_dir}/{name}")
    assert {key: spark.conf.get(key) for key in SINGLE_TASK_CONF} == SINGLE_TASK_CONF
    spark.conf.set(SCAN_BYTES, "1m")
    tune_task_sizes(spark, bulky_dir)
    assert spark.conf.get(SCAN_BYTES) == "1m"
    assert int(spark.conf.get(SHUFFLE_BYTES)) == 16 * 2**20
    assert int(spark.conf.get(INITIAL_PARTITIONS)) == 5


def test_large_landing_file_is_cleaned_by_multiple_tasks(spark, lake, titles):
    write_landing_csv(
        lake.landing,
        "large.csv",
        *(f"u1,play,{NOON},tv,EU,1,{title}" for title in titles),
    )
    FileRefresh(lake).catch_up(stream_landing_files(spark, lake.landing))
    assert lake.bronze.read().rdd.getNumPartitions() >= 3
    assert lake.events().count() == ROWS


def test_large_replay_batch_is_cleaned_by_multiple_tasks(
    spark, lake, bulky_dir, monkeypatch
):
    job = SilverCleaner(lake)
    task_counts, original_append = [], job._append

    def append_spy(records, batch_id):
        task_counts.append(records.rdd.getNumPartitions())
        original_append(records, batch_id)

    monkeypatch.setattr(job, "_append", append_spy)
    replay.replay(
        spark.read.parquet(f"{bulky_dir}/activity_bronze.parquet"), job, batches=1
    )
    assert min(task_counts) >= 3
    assert job.read().count() == ROWS


def test_replay_limits_rows_per_file(spark, bulky_dir, tmp_path, monkeypatch):
    job = LateEventRouter(spark, str(tmp_path))
    files, original_deliver = [], replay.deliver

    def deliver_spy(session, staging_dir, *args):
        files.extend(session.read.parquet(staging_dir).inputFiles())
        original_deliver(session, staging_dir, *args)

    monkeypatch.setattr(replay, "deliver", deliver_spy)
    monkeypatch.setattr(replay, "_MAX_FILE_ROWS", ROWS // 6)
    replay.replay(
        spark.read.parquet(f"{bulky_dir}/activity_bronze.parquet"), job, batches=1
    )
    assert len(files) == 6
    assert [(row.route, row.row_count) for row in job.summary().collect()] == [
        ("on_time", ROWS)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "rejected_rows_quarantine",
        "batch_quality_gate",
        "late_arrival_report",
        "silver_clean",
        "source_file_lineage",
        "dau_restatements",
        "gold_constraint_check",
    ],
)
def test_large_bronze_table_is_scanned_by_multiple_tasks(spark, bulky_dir, name):
    sc = spark.sparkContext
    job_group = f"task sizes of {name}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        discover_queries()[name](spark, bulky_dir).write.format("noop").mode(
            "append"
        ).save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    scan_stage_id = min(
        tracker.getJobInfo(min(tracker.getJobIdsForGroup(job_group))).stageIds
    )
    assert tracker.getStageInfo(scan_stage_id).numTasks >= 3


def test_bronze_table_with_small_row_groups_is_read_in_place(spark, row_group_dir):
    original_df = read_archive(spark, row_group_dir)
    assert (
        read_archive_in_small_tasks(spark, row_group_dir).inputFiles()
        == original_df.inputFiles()
    )


@pytest.mark.usefixtures("few_rows_per_task")
def test_splitting_large_row_group_preserves_all_rows(spark, row_group_dir):
    original_df = read_archive(spark, row_group_dir)
    split_df = read_archive_in_small_tasks(spark, row_group_dir)
    assert len(split_df.inputFiles()) > len(original_df.inputFiles())
    assert split_df.schema == original_df.schema
    assert Counter(split_df.collect()) == Counter(original_df.collect())


@pytest.mark.usefixtures("few_rows_per_task")
@pytest.mark.parametrize(
    ("name", "package", "statement"),
    [
        ("batch_quality_gate", "quality", "batch_quality_gate"),
        ("late_arrival_report", "quality", "late_arrival_report"),
        ("silver_clean", "plans", "silver_build"),
        ("silver_build", "plans", "silver_build"),
        ("dedup_exact", "plans", "dedup_exact"),
        ("silver_touched_dates_merge", "plans", "silver_touched_dates_merge"),
        ("quality_counters", "quality", "quality_counters"),
        ("surviving_duplicates", "quality", "surviving_duplicates"),
        ("layer_reconciliation", "quality", "layer_reconciliation"),
        ("source_file_lineage", "quality", "source_file_lineage"),
        ("dau_restatements", "quality", "dau_restatements"),
        ("gold_constraint_check", "quality", "gold_constraint_check"),
    ],
)
def test_large_row_group_is_deduplicated_in_small_tasks(
    spark, row_group_dir, folded_task_rows, name, package, statement
):
    result = discover_queries()[name](spark, row_group_dir)
    assert max(folded_task_rows) <= ROWS_PER_TASK
    assert_matches_sql(result, load_sql(package, statement), row_group_dir)


@pytest.mark.usefixtures("few_rows_per_task")
def test_incremental_load_and_rollback_split_large_row_group(
    spark, tmp_path, titles, folded_task_rows
):
    next_batch = "2025-03-03T02:00:00"
    records = [
        *(make_bronze_record(title, NOON, BATCH) for title in titles),
        make_bronze_record("u1", NOON, next_batch),
    ]
    lake = create_lake_at_high_water_mark(
        spark, write_test_tables(tmp_path, activity_bronze=records)
    )
    load_increment(lake)
    assert lake.events().count() == ROWS + 1
    roll_back_batch(lake, next_batch)
    assert lake.events().count() == ROWS
    assert max(folded_task_rows) <= ROWS_PER_TASK
