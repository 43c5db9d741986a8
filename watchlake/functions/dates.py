"""Date and timezone-naive timestamp arithmetic, independent of the Spark session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, transform, trunc

MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
WEEK_DAYS = 7

# Ordered to match Spark's 1-based `dayofweek`.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the lake."""
    return datetime.now(UTC).replace(tzinfo=None)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before `date`."""
    return trunc(date, "week")


def weeks_within(column: str, seconds: int) -> Column:
    """Return the start dates (Mondays) of all weeks overlapping `column` +/- `seconds`."""
    first_week_sql, last_week_sql = (
        f"unix_date(trunc(date(`{column}` {sign} INTERVAL {seconds} SECONDS), 'week'))"
        for sign in "-+"
    )
    epoch_days = expr(f"sequence({first_week_sql}, {last_week_sql}, {WEEK_DAYS})")
    return transform(epoch_days, lambda day: date_from_unix_date(day))


def to_epoch_seconds(column: str) -> Column:
    """Convert a timezone-naive timestamp column to whole seconds since 1970-01-01 00:00:00."""
    return expr(f"cast(`{column}` - {_EPOCH} AS bigint)")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timezone-naive timestamp (the inverse of `to_epoch_seconds`)."""
    return expr(_EPOCH) + seconds.cast("interval second")


def calendar_columns(column: str) -> dict[str, Column]:
    """Return calendar attributes of a timezone-naive timestamp, keyed by output column name."""
    day_of_week_sql = f"dayofweek(`{column}`)"
    day_names_sql = ", ".join(f"'{name}'" for name in DAY_NAMES)
    return {
        "hour": expr(f"hour(`{column}`)"),
        "day_of_week": expr(day_of_week_sql),
        "day_name": expr(f"elt({day_of_week_sql}, {day_names_sql})"),
        "is_weekend": expr(f"{day_of_week_sql} IN (1, 7)"),
        "activity_date": expr(f"date(`{column}`)"),
    }
