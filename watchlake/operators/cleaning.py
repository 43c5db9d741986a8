"""Clean raw records into events: deduplicate, parse, validate, fill nulls, add calendar columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, isnull, struct, to_date, when

from watchlake.functions.dates import calendar_columns
from watchlake.functions.parsing import (
    DATE_TEXT_LENGTH,
    is_missing,
    fill_unknown,
    parse_seconds,
    parse_timestamp,
)
from watchlake.operators.rows import join_null_safe
from watchlake.schemas import LINEAGE_FIELDS, RAW_FIELDS, SILVER_SCHEMA

DUPLICATE = "duplicate"
BAD_TIMESTAMP = "bad_timestamp"
NEGATIVE_WATCH_TIME = "negative_watch_time"

# Raw fields ordered for fast sorting. Spark first compares an eight-byte prefix of the leading
# sort key, which distinguishes watch times but not user ids.
RECORD_SORT_KEY = ("watch_time", *(name for name in RAW_FIELDS if name != "watch_time"))

# Deduplication key: two Silver rows match on it if and only if their raw records were identical.
EVENT_IDENTITY = (
    "event_ts",
    "user_id",
    "event_type",
    "device",
    "region",
    "watch_time",
    "content_id",
    "_spelling",
)

# Canonical watch time format. No two strings in this format parse to the same number.
_CANONICAL_SECONDS_PATTERN = r"\A(0|[1-9]\d{0,8})\.\d[1-9]?\z"


def clean(records: DataFrame) -> DataFrame:
    """Transform raw records into Silver rows."""
    return to_events(read_values(deduplicate_records(records))).selectExpr(
        *SILVER_SCHEMA.names
    )


def without_known(events: DataFrame, known: DataFrame) -> DataFrame:
    """Return the Silver rows in `events` with no `EVENT_IDENTITY` match in `known`."""
    return join_null_safe(
        events, known.select(*EVENT_IDENTITY), EVENT_IDENTITY, "left_anti"
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return one row per distinct raw record, with its occurrence count in `copies`.

    Records are compared as strings before parsing, so the same timestamp in two formats gives two
    records. Duplicates are combined map-side, so even a heavily duplicated record does not skew
    the shuffle.
    """
    return records.groupBy(*RAW_FIELDS).agg(expr("count(*) AS copies"))


def get_first_deliveries(archive: DataFrame) -> DataFrame:
    """Return each distinct raw record with the lineage of its earliest batch and file."""
    earliest_lineage = F.min(struct(*LINEAGE_FIELDS)).alias("first")
    return (
        archive.groupBy(*RECORD_SORT_KEY)
        .agg(earliest_lineage)
        .select(*RAW_FIELDS, "first.*")
    )


def read_values(records: DataFrame) -> DataFrame:
    """Add `event_ts` and `watch_seconds`, each null if the raw value cannot be parsed."""
    return records.withColumns(
        {
            "event_ts": parse_timestamp("timestamp"),
            "watch_seconds": parse_seconds("watch_time"),
        }
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a row from `read_values`, or null if it is valid."""
    return expr(
        f"CASE WHEN event_ts IS NULL THEN '{BAD_TIMESTAMP}' "
        f"WHEN watch_seconds < 0 THEN '{NEGATIVE_WATCH_TIME}' END"
    )


def silver_partition_date() -> Column:
    """Return the Silver partition date for a row from `read_values`, or null if it is rejected."""
    return when(rejection_reason().isNull(), to_date("event_ts"))


def fill_missing_categories(records: DataFrame) -> DataFrame:
    """Fill missing device and region values with 'unknown'."""
    return records.withColumns(
        {name: fill_unknown(name) for name in ("device", "region")}
    )


def to_events(records: DataFrame) -> DataFrame:
    """Convert valid rows from `read_values` to events, passing extra columns through."""
    derived_columns = {
        "_spelling": _raw_format_signature(),
        "watch_time": expr("coalesce(watch_seconds, 0)"),
        **calendar_columns("event_ts"),
    }
    events = fill_missing_categories(
        records.filter(rejection_reason().isNull()).withColumns(derived_columns)
    )
    return events.drop("timestamp", "watch_seconds")


def cleaning_counters() -> list[Column]:
    """Return aggregates that count input, dropped, valid and filled rows.

    Apply them to the output of `read_values(deduplicate_records(...))`.
    """
    reason = rejection_reason()
    is_valid = reason.isNull()
    return [
        expr("coalesce(sum(copies), 0) AS bronze_rows"),
        expr("coalesce(sum(copies - 1), 0) AS duplicate_rows"),
        count_if(reason == BAD_TIMESTAMP).alias("unparseable_rows"),
        count_if(reason == NEGATIVE_WATCH_TIME).alias("negative_rows"),
        count_if(is_valid).alias("silver_rows"),
        count_if(is_valid & is_missing("device")).alias("filled_device"),
        count_if(is_valid & is_missing("region")).alias("filled_region"),
        count_if(is_valid & isnull("watch_seconds")).alias("filled_watch_time"),
    ]


def _raw_format_signature() -> Column:
    """Encode a record's raw date string, null/empty flags and any non-canonical watch time.

    The column has low cardinality within a date, so it compresses very well in Parquet.
    """
    missing_flags = ", ".join(
        f"CASE WHEN {name} IS NULL THEN 'n' WHEN {name} = '' THEN 'e' ELSE '.' END"
        for name in ("device", "region", "watch_time")
    )
    noncanonical_seconds = (
        f"if(watch_time NOT RLIKE r'{_CANONICAL_SECONDS_PATTERN}', watch_time, '')"
    )
    return expr(
        f"concat(left(timestamp, {DATE_TEXT_LENGTH}), {missing_flags}, {noncanonical_seconds})"
    )
