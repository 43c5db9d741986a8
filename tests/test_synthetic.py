"""Tests that synthetic data is deterministic and has the configured distributions and error rates."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tests.comparison import collect_sorted_rows
from watchlake.functions.parsing import detect_timestamp_format
from watchlake.operators.cleaning import clean
from watchlake.quality.records import compute_cleaning_stats
from watchlake.schemas import RAW_SCHEMA
from watchlake.session import temporary_settings
from watchlake.sources.synthetic import EVENT_WEIGHTS, FORMAT_WEIGHTS, SyntheticFeed

ROWS = 100_000
END_DATE = date(2025, 3, 31)


@pytest.fixture(scope="module")
def records(spark):
    return SyntheticFeed(rows=ROWS, last_day=END_DATE).records(spark)


def test_records_depend_on_seed_but_not_partitioning(spark):
    feed = SyntheticFeed(rows=300, seed=1, last_day=END_DATE)
    with temporary_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        differently_partitioned = collect_sorted_rows(feed.records(spark))
    assert collect_sorted_rows(feed.records(spark)) == differently_partitioned
    assert (
        collect_sorted_rows(SyntheticFeed(rows=300, last_day=END_DATE).records(spark))
        != differently_partitioned
    )


def test_errors_are_injected_at_configured_rates(records):
    counts = compute_cleaning_stats(records).first()
    rates = {
        "duplicate_rows": 0.01,
        "unparseable_rows": 0,
        "negative_rows": 0.005,
        "filled_device": 0.01,
        "filled_region": 0.005,
        "filled_watch_time": 0.02,
    }
    assert {name: counts[name] / ROWS for name in rates} == pytest.approx(
        rates, rel=0.15
    )
    assert counts.bronze_rows - counts.duplicate_rows == ROWS


def test_event_types_and_timestamp_formats_match_weights(records):
    def get_percentages(column):
        return {
            name: 100 * count / ROWS
            for name, count in records.groupBy(column).count().collect()
        }

    assert get_percentages("event_type") == pytest.approx(EVENT_WEIGHTS, rel=0.07)
    assert get_percentages(detect_timestamp_format("timestamp")) == pytest.approx(
        FORMAT_WEIGHTS, rel=0.07
    )


def test_values_span_expected_ranges(records):
    events = clean(records)

    def get_bounds(column):
        return events.agg(F.min(column), F.max(column)).first()

    assert records.schema.simpleString() == RAW_SCHEMA.simpleString()
    assert get_bounds("activity_date") == (date(2025, 1, 1), END_DATE)
    assert get_bounds("content_id") == ("content_0001", "content_0500")
    watched_events = events.filter("watch_time > 0")
    avg_watch_time, max_watch_time = watched_events.agg(
        avg("watch_time"), F.max("watch_time")
    ).first()
    assert avg_watch_time == pytest.approx(300, rel=0.02)
    assert max_watch_time <= 7_200
