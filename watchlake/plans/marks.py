"""High-water mark tracking: the latest ingestion timestamp processed into Silver and Gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from watchlake.functions.dates import utc_now
from watchlake.sources.parquet_table import ParquetTable

# Default for a lake that has never been loaded.
INITIAL_HIGH_WATER_MARK = "1970-01-01T00:00:00"


def high_water_mark(marks: DataFrame) -> str:
    """Return the maximum saved high-water mark, or the initial value if none exists."""
    max_ts = marks.agg(F.max("last_ingestion_ts")).first()[0]
    return INITIAL_HIGH_WATER_MARK if max_ts is None else max_ts


def save_high_water_mark(marks: ParquetTable, ingestion_ts: str) -> None:
    """Record that all batches through `ingestion_ts` are processed, along with the update time."""
    marks.append_record(
        last_ingestion_ts=ingestion_ts, updated_at=utc_now().isoformat()
    )


def split_at_high_water_mark(
    archive: DataFrame, high_water_mark: str
) -> tuple[DataFrame, DataFrame]:
    """Split Bronze into (old, new) rows. Parquet statistics let each skip the other's files."""
    is_new = col("_ingestion_ts") > high_water_mark
    return archive.filter(~is_new), archive.filter(is_new)


def get_latest_ingestion_ts(archive: DataFrame) -> str | None:
    """Return the ingestion timestamp of the latest batch, or None if the archive is empty."""
    return archive.agg(F.max("_ingestion_ts")).first()[0]
