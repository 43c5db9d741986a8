"""Line-level structural validation of landing CSV files before ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    replace,
    trim,
    when,
)

from watchlake.schemas import CSV_HEADER, RAW_FIELDS

LINE_KINDS = ("blank", "header", "short", "long", "good")


def validate_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count its remaining lines by kind.

    All lines are counted in one pass and the first is subtracted afterwards, which avoids
    shuffling all of a file's lines to a single task.
    """
    kind_codes = {kind: lit(index) for index, kind in enumerate(LINE_KINDS)}
    text = col("line_text")
    field_count = _field_count("line_text")
    kind = (
        when(trim(text) == "", kind_codes["blank"])
        .when(text == CSV_HEADER, kind_codes["header"])
        .when(field_count == len(RAW_FIELDS), kind_codes["good"])
        .when(field_count < len(RAW_FIELDS), kind_codes["short"])
        .otherwise(kind_codes["long"])
    )
    first_kind = min_by("kind", "line_no")
    body_counts = [
        (count_if(col("kind") == code) - (first_kind == code).cast("long")).alias(
            f"{name}_lines"
        )
        for name, code in kind_codes.items()
    ]
    return (
        lines.withColumn("kind", kind)
        .groupBy("file_name")
        .agg(
            (first_kind == kind_codes["header"]).alias("header_ok"),
            (count("*") - 1).alias("body_lines"),
            *body_counts,
        )
    )


def _field_count(column: str) -> Column:
    """Count fields as unquoted commas plus one. An unclosed quote runs to the end of the line."""
    unquoted = regexp_replace(column, r'"[^"]*(?:"|\z)', "")
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1
