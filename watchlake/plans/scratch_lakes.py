"""Starting points for running a job on a data folder without writing to that folder."""

from pyspark.sql import DataFrame, SparkSession

from watchlake.operators.cleaning import clean
from watchlake.plans.gold import build_gold
from watchlake.plans.marks import high_water_mark, split_at_high_water_mark
from watchlake.plans.silver import build_silver
from watchlake.sources import inputs
from watchlake.sources.csv_files import restore_files
from watchlake.sources.lake import Lake


def create_lake_with_landing_files(spark: SparkSession, data_dir: str) -> Lake:
    """An empty lake whose drop folder holds the data folder's landing lines as CSV files."""
    lake = Lake.in_scratch(spark)
    restore_files(inputs.read_landing_lines(spark, data_dir), lake.landing)
    return lake


def create_lake_at_high_water_mark(spark: SparkSession, data_dir: str) -> Lake:
    """A lake over the data folder's archive, with Silver and Gold built up to its saved mark."""
    lake = Lake.in_scratch(spark, bronze=inputs.archive_path(data_dir))
    lake.marks.overwrite(inputs.read_load_marks(spark, data_dir))
    old, _ = read_old_and_new_records(spark, data_dir)
    lake.silver.overwrite(clean(old))
    build_gold(lake)
    return lake


def create_lake_with_metrics(spark: SparkSession, data_dir: str) -> Lake:
    """A lake whose Gold is built from the data folder's history of clean events."""
    lake = Lake.in_scratch(spark)
    build_gold(lake, inputs.read_events(spark, data_dir))
    return lake


def create_lake_from_archive(spark: SparkSession, data_dir: str) -> Lake:
    """A lake with Silver and Gold built from the data folder's whole archive."""
    lake = Lake.in_scratch(spark, bronze=inputs.archive_path(data_dir))
    build_silver(lake)
    build_gold(lake)
    return lake


def read_old_and_new_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """The data folder's archive, split at its saved high-water mark."""
    mark = high_water_mark(inputs.read_load_marks(spark, data_dir))
    return split_at_high_water_mark(
        inputs.read_archive_in_small_tasks(spark, data_dir), mark
    )
