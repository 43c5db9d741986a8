"""Test that query plans prune unneeded data and avoid operators that do not scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from watchlake.analytics import queries as analytics
from watchlake.catalogue import discover_queries
from watchlake.operators.cleaning import clean
from watchlake.operators.metrics import DAU, WATCH_TIME_PER_CONTENT
from watchlake.plans.marks import split_at_high_water_mark
from watchlake.plans.silver import clean_records_for_dates
from watchlake.session import temporary_settings
from watchlake.sources.inputs import read_archive, read_events
from watchlake.sources.parquet_table import in_partitions

ANALYSIS_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.split(".")[1] in ("analytics", "quality", "models")
}


def _get_query_plan(df: DataFrame) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def _steps(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", _get_query_plan(df), re.MULTILINE)


def test_metrics_prune_columns_and_push_down_filters(spark, sample_dir):
    events_df = read_events(spark, sample_dir)
    assert "ReadSchema: struct<user_id:string,activity_date:date>" in _get_query_plan(
        DAU.compute(events_df)
    )
    assert "EqualTo(event_type,play)" in _get_query_plan(
        WATCH_TIME_PER_CONTENT.compute(events_df)
    )


def test_date_and_high_water_mark_filters_are_pushed_down(spark, sample_dir):
    recent_df = analytics.dau_last_30_days(spark, sample_dir)
    assert "GreaterThanOrEqual(activity_date,2025-01-01)" in _get_query_plan(recent_df)
    _, new_df = split_at_high_water_mark(read_archive(spark, sample_dir), "2025-04")
    assert "GreaterThan(_ingestion_ts,2025-04)" in _get_query_plan(new_df)


def test_date_filters_prune_silver_partitions(spark, awkward_dir, lake):
    lake.silver.overwrite(clean(read_archive(spark, awkward_dir)))
    day = date(2025, 3, 9)
    filtered_df = lake.events().where(in_partitions("activity_date", [day.isoformat()]))
    for day_df in (filtered_df, lake.events(day, day)):
        assert re.search(
            f"PartitionFilters: .*{day}", _get_query_plan(DAU.compute(day_df))
        )
        assert [row.activity_date for row in DAU.compute(day_df).collect()] == [day]


def test_cleaning_filters_and_partially_deduplicates_before_single_shuffle(
    spark, sample_dir
):
    operators = _steps(
        clean_records_for_dates(read_archive(spark, sample_dir), ["2025-03-09"])
    )
    assert operators[:5] == [
        "Scan",
        "Filter",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert not {"Exchange", "Filter"} & set(operators[5:])


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in _steps(
        analytics.top_content_by_watch_time(spark, sample_dir)
    )
    trending_plan = _get_query_plan(
        analytics.trending_content_by_region(spark, sample_dir)
    )
    assert "row_number(), 10, Partial" in trending_plan


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_query_requires_no_broadcast_cross_join_or_python_udf(spark, awkward_dir, name):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        operators = _steps(ANALYSIS_QUERIES[name](spark, awkward_dir))
    assert not [
        op for op in operators if re.search("Broadcast|Cartesian|Python|Pandas", op)
    ]
