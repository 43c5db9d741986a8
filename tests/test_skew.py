"""Test that no single task reads all the rows of a hot key.

One third of the rows belong to one user, one third are duplicates of a single row, and the
rest refer to one title. The queries run in a separate Spark application, with size thresholds
scaled down to match the tables. Per-task metrics come from that application's event log.
"""

import json
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from datetime import date
from multiprocessing import get_context
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import count, lit

from tests.conftest import SPARK_CONF
from watchlake.catalogue import discover_queries
from watchlake.operators.cleaning import read_values, to_events
from watchlake.operators.rows import with_group_aggregates
from watchlake.schemas import BRONZE_SCHEMA, EVENTS_SCHEMA
from watchlake.session import build_session
from watchlake.sources.synthetic import SyntheticFeed

ONE_THIRD_ROWS = 40_000

SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def _group_sizes(spark, _data_dir):
    skewed_df = spark.range(3 * ONE_THIRD_ROWS).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id)"
    )
    return with_group_aggregates(skewed_df, ["key"], count("*"))


QUERIES = {"group_sizes": _group_sizes} | {
    name: discover_queries()[name]
    for name in (
        "silver_build",
        "gold_build",
        "dau_restatements",
        "user_sessions",
        "user_profiles",
        "engagement_funnel",
        "event_transitions",
        "burst_accounts",
        "play_search_attribution",
        "peak_concurrent_plays",
        "content_watch_percentiles",
        "device_audience_overlap",
        "content_coviewing",
        "content_recommendations",
        "watch_time_imputation",
        "stream_daily_active_users",
        "stream_user_latest_state",
        "stream_user_sessions",
        "stream_play_reactions",
    )
}


def _write_skewed_tables(spark: SparkSession, folder: Path) -> None:
    def generate(**options):
        return SyntheticFeed(
            rows=ONE_THIRD_ROWS, days=30, last_day=date(2025, 1, 20), **options
        ).records(spark)

    base_record = {
        **generate(seed=3).first().asDict(),
        "event_type": "play",
        "watch_time": "60.0",
    }
    duplicates_df = spark.range(ONE_THIRD_ROWS).select(
        *(lit(text).alias(name) for name, text in base_record.items())
    )
    raw_df = (
        generate(seed=1, users=1)
        .union(generate(seed=2, users=2_000, titles=1))
        .union(duplicates_df)
    )
    bronze_df = raw_df.withColumns(
        {"_ingestion_ts": lit("2025-01-21T02:00:00"), "_source_file": lit("all.csv")}
    ).repartition(8)
    bronze_df.select(*BRONZE_SCHEMA.names).write.parquet(
        str(folder / "activity_bronze.parquet")
    )
    events_df = to_events(read_values(bronze_df)).select(*EVENTS_SCHEMA.names)
    events_df.write.parquet(str(folder / "activity_history.parquet"))


def _run_queries(folder: Path, log_folder: Path) -> None:
    event_log_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session(
        "local[8]", SPARK_CONF | SCALED_DOWN_CONF | event_log_conf
    ) as spark:
        _write_skewed_tables(spark, folder)
        for name, query in QUERIES.items():
            spark.sparkContext.setLocalProperty("query", name)
            query(spark, str(folder)).write.format("noop").mode("append").save()


@pytest.fixture(scope="module")
def most_shuffled_rows_in_a_task(tmp_path_factory):
    """Return, per query, the maximum shuffle rows read and rows written by any shuffle-reading task."""
    log_folder = tmp_path_factory.mktemp("events")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(
            _run_queries, tmp_path_factory.mktemp("skewed"), log_folder
        ).result()

    [log_path] = log_folder.glob("local-*")
    query_by_stage = {}
    max_rows_read = Counter()
    max_rows_written = Counter()
    for event in map(json.loads, log_path.read_text().splitlines()):
        if event["Event"] == "SparkListenerJobStart":
            query_by_stage |= dict.fromkeys(
                event["Stage IDs"], event["Properties"].get("query")
            )
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            query = query_by_stage[event["Stage ID"]]
            metrics = event["Task Metrics"]
            if rows_read := metrics["Shuffle Read Metrics"]["Total Records Read"]:
                rows_written = metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                rows_written += metrics["Output Metrics"]["Records Written"]
                max_rows_read[query] = max(max_rows_read[query], rows_read)
                max_rows_written[query] = max(max_rows_written[query], rows_written)
    return max_rows_read, max_rows_written


@pytest.mark.parametrize("name", QUERIES)
def test_hot_key_is_distributed_across_tasks(most_shuffled_rows_in_a_task, name):
    max_rows_read, max_rows_written = most_shuffled_rows_in_a_task
    assert 0 < max_rows_read[name] < ONE_THIRD_ROWS / 2
    assert max_rows_written[name] < ONE_THIRD_ROWS / 2
