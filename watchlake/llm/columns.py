"""Column helpers, including nesting of input columns to avoid name collisions in operators."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest of a text for use as a join key, treating null as empty."""
    return unhex(sha2(null_to_empty(text), 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a loop."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array of counts in O(log n) passes.

    Appending to an accumulator instead would copy it once for every element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda total, i: combine(coalesce(get(acc, i - stride), lit(0)), total)
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), length(F.bin(size(array))) - 1)
        return aggregate(levels, array.cast("array<int>"), scan_step)

    return let(values, scan)


def with_row_order(df: DataFrame, name: str) -> DataFrame:
    """Add a sort key that preserves input order, or write order for rows read from files.

    Spark reads a directory's largest files first, so write order must come from names and offsets.
    """
    file_name = substring_index(input_file_name(), "/", -1)
    file_order = (length(file_name), file_name, input_file_block_start())
    row_id = monotonically_increasing_id()
    try:
        return df.withColumn(name, struct(*file_order, row_id))
    except AnalysisException:
        # Rows derived from multiple tables have no single input file.
        return df.withColumn(name, row_id)


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_columns` without name collisions."""
    return df.select(struct("*").alias("row"), *_alias_columns(temp_columns))


def unnest_columns(df: DataFrame, *names: str, **result_columns: Column) -> DataFrame:
    """Expand the `row` struct and append result columns, replacing inputs of the same name."""
    result_columns = {name: col(name) for name in names} | result_columns
    replaced = {name.lower() for name in result_columns}
    passthrough = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    # Use two selects so a passthrough column isn't confused with a temporary one of the same name.
    result_df = df.select("row", *_alias_columns(result_columns))
    return result_df.select(
        *(col("row")[name].alias(name) for name in passthrough), *result_columns
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
