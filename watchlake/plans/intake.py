"""Header-based ingestion of landing CSV files with differing schemas."""

import logging
import time
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_remove,
    btrim,
    coalesce,
    col,
    explode,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    transform,
)
from pyspark.sql.types import StringType, StructField, StructType

from watchlake.plans.bronze import replace_archive
from watchlake.schemas import BRONZE_SCHEMA, RAW_FIELDS
from watchlake.sources.csv_files import list_landing_files, read_lines, split_fields
from watchlake.sources.lake import Lake
from watchlake.sources.parquet_table import ParquetTable
from watchlake.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_EXTRA_COLUMNS = 1_000


@dataclass(frozen=True)
class IntakeResult:
    """Summary of an ingestion run. The schema of `bronze` includes the extra columns."""

    bronze: ParquetTable
    rows: int
    held_files: int
    seconds: float


def check_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each CSV file's header `columns`, `missing` raw fields and `extra` columns.

    Column names are lowercased and inner non-alphanumeric characters are replaced with
    underscores. An empty file is reported as missing every field.
    """
    headers = (
        read_lines(spark, path, skip_headers=False)
        .filter("in_first_block")
        .withColumn("place", monotonically_increasing_id())
        .groupBy("_source_file")
        .agg(min_by("line", "place").alias("header"))
    )
    column_names = transform(
        split_fields(coalesce(lower("header"), lit(""))),
        lambda name: btrim(regexp_replace(name, r"[^\p{L}\p{N}]+", "_"), lit("_")),
    )
    required_fields = lit(list(RAW_FIELDS))
    return (
        list_landing_files(spark, path)
        .join(headers, "_source_file", "left")
        .select("_source_file", column_names.alias("columns"))
        .withColumn("missing", array_except(required_fields, "columns"))
        .withColumn("extra", array_remove(array_except("columns", required_fields), ""))
    )


def ingest_by_header(lake: Lake, ingestion_ts: str | None = None) -> IntakeResult:
    """Overwrite Bronze with the files whose headers contain all raw fields, in any order or case.

    Extra columns are also ingested and are null for files that lack them. A file with a missing
    field is skipped entirely and recorded in `lake.held_files`.
    """
    start_time = time.monotonic()
    headers = materialize(check_headers(lake.spark, lake.landing))
    held_file_count = lake.held_files.overwrite(headers.filter("size(missing) > 0"))
    valid_headers = headers.filter("size(missing) = 0")
    extra_columns = _extra_columns(valid_headers)

    lines = read_lines(lake.spark, lake.landing).join(valid_headers, "_source_file")
    column_exprs = (
        f"nullif(get(fields, int(array_position(columns, '{name}')) - 1), '') AS `{name}`"
        for name in (*RAW_FIELDS, *extra_columns)
    )
    parsed_lines = lines.withColumn("fields", split_fields(col("line")))
    records = parsed_lines.selectExpr(*column_exprs, "_source_file")
    schema = StructType(
        [*BRONZE_SCHEMA, *(StructField(name, StringType()) for name in extra_columns)]
    )
    bronze = replace(lake.bronze, schema=schema)
    row_count = replace_archive(replace(lake, bronze=bronze), records, ingestion_ts)
    elapsed = time.monotonic() - start_time
    log.info(
        "intake: %d rows archived and %d files held back in %.1f s",
        row_count,
        held_file_count,
        elapsed,
    )
    return IntakeResult(bronze, row_count, held_file_count, elapsed)


def _extra_columns(headers: DataFrame) -> list[str]:
    rows = headers.select(explode("extra")).distinct().take(MAX_EXTRA_COLUMNS + 1)
    if len(rows) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the dropped files name more than {MAX_EXTRA_COLUMNS} extra columns"
        )
    return sorted(name for (name,) in rows)
