"""Test parsing of timestamps and numbers from raw strings."""

import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType

from tests.made_up import BAD_TIMESTAMPS
from watchlake.functions.dates import from_epoch_seconds, to_epoch_seconds
from watchlake.functions.numbers import exceeds_share, reaches_share, rounded_quotient
from watchlake.functions.parsing import format_timestamp, parse_seconds, parse_timestamp
from watchlake.schemas import schema_of
from watchlake.sources.parquet_table import from_records

PYTHON_FORMATS = {
    "standard": "%Y-%m-%d %H:%M:%S",
    "day_first": "%d/%m/%Y %H:%M:%S",
    "iso": "%Y-%m-%dT%H:%M:%S",
    "month_first": "%m-%d-%Y %H:%M:%S",
}
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

timestamp_strategy = st.datetimes(datetime(1000, 1, 1)).map(
    lambda ts: ts.replace(microsecond=0)
)


def _create_text_df(spark, texts):
    return from_records(
        spark, [{"text": text} for text in texts], schema_of(text=StringType())
    )


def _collect_column(df, column):
    return [row[0] for row in df.select(column).collect()]


@pytest.mark.parametrize("name", PYTHON_FORMATS)
@settings(max_examples=5, deadline=None, derandomize=True)
@given(drawn=st.lists(timestamp_strategy, min_size=30, max_size=30))
def test_timestamp_parsing_and_formatting_match_python(spark, name, drawn):
    expected = [DST_GAP_TIMESTAMP, *drawn]
    texts = [ts.strftime(PYTHON_FORMATS[name]) for ts in expected]
    parsed_df = _create_text_df(spark, texts).withColumn(
        "moment", parse_timestamp("text")
    )
    assert _collect_column(parsed_df, "moment") == expected
    assert _collect_column(parsed_df, format_timestamp(col("moment"), name)) == texts
    assert (
        _collect_column(parsed_df, from_epoch_seconds(to_epoch_seconds("moment")))
        == expected
    )


def test_malformed_timestamps_parse_to_null(spark):
    # Intentionally malformed test data.
    texts = [
        *BAD_TIMESTAMPS,
        "2025-03-09 24:00:00",
        "2025-03-09 23:59:60",
        "29/02/2025 10:00:00",
        "13-01-2025 10:00:00",
        "2025/03/09 10:00:00",
        "２０２５-03-09 10:00:00",
    ]
    assert _collect_column(_create_text_df(spark, texts), parse_timestamp("text")) == [
        None
    ] * len(texts)


def test_parse_seconds_handles_valid_and_invalid_watch_times(spark):
    expected = {
        " 1.5 ": 1.5,
        "1.5e2": 150.0,
        "Infinity": math.inf,
        "+Infinity": math.inf,
        "-Infinity": -math.inf,
        "NaN": None,
        "1,5": None,
        "3 sec": None,
        "5d": None,
        "10f": None,
        "-3d": None,
        "0x1p3": None,
        "": None,
        None: None,
    }
    assert _collect_column(
        _create_text_df(spark, expected), parse_seconds("text")
    ) == list(expected.values())


@pytest.mark.parametrize(
    ("part", "whole", "quotient", "exceeds", "reaches"),
    [
        (7, 100, 0.07, False, True),
        (201, 200, 1.01, True, True),
        (1, 15, 0.07, False, False),
        (7 * 10**14 + 1, 10**16, 0.07, True, True),
        (1, 0, None, True, True),
    ],
)
def test_ratio_rounding_and_threshold_checks_are_exact(
    spark, part, whole, quotient, exceeds, reaches
):
    schema = schema_of(part=LongType(), whole=LongType())
    count_cols = (col("part"), col("whole"))
    result_df = from_records(spark, [{"part": part, "whole": whole}], schema).select(
        rounded_quotient(*count_cols),
        exceeds_share(*count_cols, 0.07),
        reaches_share(*count_cols, 0.07),
    )
    assert tuple(result_df.first()) == (quotient, exceeds, reaches)
