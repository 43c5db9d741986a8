"""Test that each query with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, connect
from watchlake.catalogue import discover_queries
from watchlake.sql_files import has_sql, load_sql

QUERIES = discover_queries()

# Alternative implementations, mapped to the batch job whose result they must match.
EQUIVALENT_QUERIES = {
    "silver_clean": "silver_build",
    "stream_silver_clean": "silver_build",
    "stream_daily_active_users": "gold_dau",
    "incremental_file_refresh": "full_refresh",
}

# Sort columns for each ordered report.
SORT_KEYS = {
    "gold_dau": ["activity_date"],
    "gold_watch_time_per_content": ["content_id"],
    "gold_region_engagement": ["activity_date", "region"],
    "gold_device_distribution": ["total_events"],
    "dau_last_30_days": ["activity_date"],
    "top_content_by_watch_time": ["content_id"],
    "region_weekly_summary": ["week_start", "region"],
    "device_market_share": ["total_events"],
    "peak_usage_hours": ["hour"],
    "run_history_latest": ["run_id"],
}


def _resolve_sql_file(name: str) -> tuple[str, str]:
    reference_name = EQUIVALENT_QUERIES.get(name, name)
    return QUERIES[reference_name].__module__.split(".")[1], reference_name


QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(*_resolve_sql_file(name))]


@pytest.fixture(scope="module", params=["awkward_dir", "empty_dir", "sample_dir"])
def comparisons(spark, request):
    """Run the selected comparisons on one dataset concurrently, since each alone leaves cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_sql(*_resolve_sql_file(name)), data_dir
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in selected_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", SORT_KEYS)
def test_report_sort_order_matches_reference_sql(spark, awkward_dir, name):
    columns = SORT_KEYS[name]
    with connect(awkward_dir) as connection:
        expected = (
            connection.sql(load_sql(*_resolve_sql_file(name)))
            .select(*columns)
            .fetchall()
        )
    rows = QUERIES[name](spark, awkward_dir).collect()
    assert [tuple(row[column] for column in columns) for row in rows] == expected


@pytest.mark.parametrize(
    "name",
    sorted(set(QUERIES) - set(QUERIES_WITH_SQL) - {"full_refresh_warehouse_outage"}),
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
