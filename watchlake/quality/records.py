"""Profiling, cleaning statistics and rejected-row detection for raw records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, explode, expr, lit, row_number, xxhash64

from watchlake.operators.cleaning import (
    DUPLICATE,
    RECORD_SORT_KEY,
    clean,
    cleaning_counters,
    deduplicate_records,
    rejection_reason,
    read_values,
)
from watchlake.operators.ranking import most_frequent
from watchlake.operators.rows import repeat_rows, union_all
from watchlake.schemas import BRONZE_SCHEMA, LINEAGE_FIELDS, RAW_FIELDS
from watchlake.sources.scratch import materialize


def compute_cleaning_stats(archive: DataFrame) -> DataFrame:
    """Return one row counting the records that each cleaning stage drops or repairs."""
    return read_values(deduplicate_records(archive)).agg(*cleaning_counters())


def find_rejected_rows(archive: DataFrame) -> DataFrame:
    """Return every archive row that cleaning drops, with its lineage and rejection `reason`.

    A record's first occurrence is rejected only if its values are invalid; all other copies are
    duplicates. Identical rows are aggregated before ranking, so the window sees one row per file
    regardless of the number of copies.
    """
    arrival_window = Window.partitionBy(*RECORD_SORT_KEY).orderBy(*LINEAGE_FIELDS)
    occurrences = (
        _find_rejection_candidates(archive)
        .groupBy(*BRONZE_SCHEMA.names)
        .agg(count("*").alias("copies"))
        .withColumn("firsts", (row_number().over(arrival_window) == 1).cast("long"))
    )
    rejection_counts = (
        read_values(occurrences)
        .withColumn("fault", rejection_reason())
        .selectExpr(
            *BRONZE_SCHEMA.names,
            f"stack(2, '{DUPLICATE}', copies - firsts, fault, firsts) AS (reason, rejected)",
        )
        .filter("reason IS NOT NULL")
    )
    return repeat_rows(rejection_counts, col("rejected")).select(
        *BRONZE_SCHEMA.names, "reason"
    )


def find_format_duplicates(archive: DataFrame) -> DataFrame:
    """Find events duplicated in Silver because their raw records were formatted differently."""
    event_key = (
        "user_id",
        "event_type",
        "device",
        "region",
        "watch_time",
        "content_id",
        "event_ts",
    )
    return (
        clean(archive)
        .groupBy(*event_key)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )


def profile_columns(archive: DataFrame) -> DataFrame:
    """Profile each raw column: missing values, padding, exact cardinality, max length and mode."""
    value_counts = (
        archive.unpivot([], list(RAW_FIELDS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("copies"))
    )
    # Add a zero count for each column so that it gets a row even if the archive is empty.
    zero_counts = archive.sparkSession.range(1).select(
        explode(lit(list(RAW_FIELDS))).alias("column_name"), lit(0).alias("copies")
    )
    return (
        union_all([value_counts, zero_counts])
        .groupBy("column_name")
        .agg(
            expr("sum(if(value IS NULL, copies, 0)) AS null_rows"),
            expr("sum(if(value = '', copies, 0)) AS empty_rows"),
            expr(
                "sum(if(value LIKE ' %' OR value LIKE '% ', copies, 0)) AS padded_rows"
            ),
            expr("count(value) AS distinct_values"),
            expr("max(length(value)) AS max_length"),
            most_frequent("value", "copies").alias("top_value"),
            expr("max(if(value IS NULL, NULL, copies)) AS top_rows"),
        )
    )


def _find_rejection_candidates(archive: DataFrame) -> DataFrame:
    """Return all copies of the few records that may be duplicated or invalid.

    Duplicates are detected by record hash. A collision only adds a valid record to the candidates.
    """
    hashed = archive.withColumn("digest", xxhash64(*RAW_FIELDS))
    duplicate_hashes = materialize(hashed.groupBy("digest").count().filter("count > 1"))
    return (
        read_values(hashed.join(duplicate_hashes, "digest", "left"))
        .filter(col("count").isNotNull() | rejection_reason().isNotNull())
        .select(*BRONZE_SCHEMA.names)
    )
