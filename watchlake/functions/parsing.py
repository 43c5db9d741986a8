"""Strict parsers for raw string fields. Invalid input returns null instead of raising an error.

Each parser takes the name of a string column.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract, regexp_replace

# Timestamp formats sent by clients. A string can match at most one of them.
TIMESTAMP_FORMATS = {
    "standard": "yyyy-MM-dd HH:mm:ss",
    "day_first": "dd/MM/yyyy HH:mm:ss",
    "iso": "yyyy-MM-dd'T'HH:mm:ss",
    "month_first": "MM-dd-yyyy HH:mm:ss",
}
# Length of the date and separator preceding the time, which is the same in every format.
DATE_TEXT_LENGTH = len("yyyy-MM-dd ")
UNKNOWN = "unknown"

# Matches a decimal number or infinity. A plain cast would also accept Java literals such as `5d`.
_NUMBER_PATTERN = r"\A\s*[+-]?((\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|Infinity)\s*\z"


def parse_timestamp(column: str) -> Column:
    """Parse a string in any supported format as wall-clock time (`timestamp_ntz`).

    A regex detects the format and a single cast validates the values. This is several times
    faster than trying each format in turn, which throws a JVM exception per failed attempt, and
    it is independent of the session time zone.
    """
    iso_sql = _build_format_case_sql(
        column, lambda name: _build_iso_text_sql(column, name)
    )
    return expr(f"try_cast({iso_sql} AS timestamp_ntz)")


def format_timestamp(timestamp: Column, format_name: str) -> Column:
    """Invert `parse_timestamp`. Avoids `date_format`, which would shift times in a DST gap."""
    template = _format_template(format_name)
    for group, field in enumerate(("yyyy", "MM", "dd", "HH:mm:ss"), start=1):
        template = template.replace(field, f"${group}")
    return regexp_replace(timestamp.cast("string"), r"(\d+)-(\d+)-(\d+) (.+)", template)


def detect_timestamp_format(column: str) -> Column:
    """Return the name of the matching format, without validating the date and time values."""
    return expr(_build_format_case_sql(column, lambda name: f"'{name}'"))


def parse_leading_date(column: str) -> Column:
    """Parse the `yyyy-MM-dd` prefix of a string as a date."""
    return regexp_extract(column, r"\A\d{4}-\d\d-\d\d", 0).try_cast("date")


def parse_seconds(column: str) -> Column:
    """Parse a decimal number or signed `Infinity` as a double. NaN returns null."""
    return expr(
        f"if(`{column}` RLIKE r'{_NUMBER_PATTERN}', try_cast(`{column}` AS double), NULL)"
    )


def is_missing(column: str) -> Column:
    """Check whether a string is null or empty. Whitespace does not count as missing."""
    return expr(f"coalesce(`{column}` = '', true)")


def fill_unknown(column: str) -> Column:
    """Replace null or empty strings with 'unknown'."""
    return expr(f"coalesce(nullif(`{column}`, ''), '{UNKNOWN}')")


def _format_template(format_name: str) -> str:
    """Return the format without quotes, so that its offsets line up with a matching string."""
    return TIMESTAMP_FORMATS[format_name].replace("'", "")


def _build_format_case_sql(column: str, build_result: Callable[[str], str]) -> str:
    """Build a CASE expression that evaluates `build_result(name)` for the matching format."""
    branches = []
    for name in TIMESTAMP_FORMATS:
        pattern = re.sub("[yMdHms]", r"\\d", _format_template(name))
        branches.append(
            rf"WHEN `{column}` RLIKE r'\A{pattern}\z' THEN {build_result(name)}"
        )
    return f"CASE {' '.join(branches)} END"


def _build_iso_text_sql(column: str, format_name: str) -> str:
    """Build SQL that rearranges a string in the given format into year-month-day order."""
    template = _format_template(format_name)
    if template.startswith("yyyy-MM-dd"):
        return f"`{column}`"
    year, month, day, time = (
        f"substr(`{column}`, {template.index(field) + 1}, {len(field)})"
        for field in ("yyyy", "MM", "dd", "HH:mm:ss")
    )
    return f"concat({year}, '-', {month}, '-', {day}, ' ', {time})"
