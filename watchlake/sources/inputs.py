"""Readers for a data folder, which stores the service's tables as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from watchlake import schemas
from watchlake.sources.task_sizes import tune_task_sizes, limit_rows_per_task


def archive_path(data_dir: str) -> str:
    """Return the path of the raw archive in a data folder."""
    return f"{data_dir}/activity_bronze.parquet"


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records with their ingestion timestamp and source file.

    Reading a large archive lowers the session's task sizes; see `tune_task_sizes`.
    """
    tune_task_sizes(spark, archive_path(data_dir))
    return spark.read.schema(schemas.BRONZE_SCHEMA).parquet(archive_path(data_dir))


def read_archive_in_small_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive with limited rows per task, for memory-bound jobs such as deduplication."""
    return limit_rows_per_task(read_archive(spark, data_dir), archive_path(data_dir))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history of cleaned, typed events."""
    return spark.read.schema(schemas.EVENTS_SCHEMA).parquet(
        f"{data_dir}/activity_history.parquet"
    )


def read_trial_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned, typed events of free-trial accounts."""
    return spark.read.schema(schemas.EVENTS_SCHEMA).parquet(
        f"{data_dir}/trial_activity.parquet"
    )


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account reviews recorded by support staff."""
    return spark.read.schema(schemas.ACCOUNT_REVIEWS_SCHEMA).parquet(
        f"{data_dir}/account_reviews.parquet"
    )


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contents of the landing CSV files, one row per line."""
    return spark.read.schema(schemas.LANDING_LINES_SCHEMA).parquet(
        f"{data_dir}/landing_lines.parquet"
    )


def read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run log, which has one row per past run of a layer."""
    return spark.read.schema(schemas.RUN_LOG_SCHEMA).parquet(
        f"{data_dir}/run_log.parquet"
    )


def read_load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the high-water marks saved by previous incremental loads."""
    return spark.read.schema(schemas.LOAD_MARKS_SCHEMA).parquet(
        f"{data_dir}/load_checkpoints.parquet"
    )
