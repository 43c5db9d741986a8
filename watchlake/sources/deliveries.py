"""Replay stored data to a job in batches to simulate its original arrival."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from watchlake.sources.files import FileSystemClient

DELIVERY = "delivery"


def assign_deliveries(df: DataFrame, num_deliveries: int) -> DataFrame:
    """Assign the rows of a Parquet scan to deliveries 0 to `num_deliveries` - 1, in stored order.

    The assignment depends only on a row's index in its file, so task retries are deterministic.
    """
    row_index = col("_metadata.row_index")
    max_file_rows = (df.select(F.max(row_index)).first()[0] or 0) + 1
    return df.withColumn(DELIVERY, floor(row_index * num_deliveries / max_file_rows))


def split_evenly(names: Sequence[str], num_chunks: int) -> list[Sequence[str]]:
    """Split `names` into contiguous chunks of near-equal size, rounding each boundary up."""
    boundaries = [-(-len(names) * i // num_chunks) for i in range(num_chunks + 1)]
    return [
        names[start:end] for start, end in zip(boundaries, boundaries[1:], strict=False)
    ]


def deliver(
    spark: SparkSession, held: str, subfolders: Sequence[str], feed: str
) -> None:
    """Move subfolders from the staging folder `held` to `feed`, the folder that a job watches."""
    fs = FileSystemClient(spark)
    for name in subfolders:
        fs.move(f"{held}/{name}", f"{feed}/{name}")
