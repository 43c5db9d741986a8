"""Data quality checks exposed as queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from watchlake.operators.cleaning import clean
from watchlake.operators.metrics import METRIC_INPUTS
from watchlake.plans.gold import build_gold
from watchlake.plans.scratch_lakes import create_lake_from_archive
from watchlake.quality import batches, csv_structure, layers, records
from watchlake.sources.inputs import (
    read_archive,
    read_archive_in_small_tasks,
    read_landing_lines,
)
from watchlake.sources.lake import Lake
from watchlake.sources.scratch import materialize


def csv_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and line structure of each landing file.

    Lines after the first are classified as blank, a repeated header or, by field count, as short,
    long or good. This catches truncated or malformed files before ingestion.
    """
    return csv_structure.validate_files(read_landing_lines(spark, data_dir))


def quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive rows that cleaning drops or repairs.

    Returns one row. Each archive row is counted once, as duplicate, unparseable, negative or
    kept. The `filled_` counts cover kept rows only.
    """
    return records.compute_cleaning_stats(read_archive_in_small_tasks(spark, data_dir))


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the archive rows that cleaning drops, partitioned by reason, and return them.

    Together with Silver, these rows account for the whole archive, so every row is traceable.
    """
    quarantine = Lake.in_scratch(spark).quarantine
    quarantine.overwrite(records.find_rejected_rows(read_archive(spark, data_dir)))
    return quarantine.read()


def surviving_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that the metrics count more than once.

    Deduplication compares raw text, so an event sent in two timestamp formats remains two rows.
    `copies` is the number of distinct raw representations.
    """
    return records.find_format_duplicates(read_archive_in_small_tasks(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column of the archive.

    Reports null, empty and padded counts, exact cardinality, maximum length and the most frequent
    value, which help detect drift in the source data.
    """
    return records.profile_columns(read_archive(spark, data_dir))


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's quality issues and whether it stays within the thresholds.

    A row is a duplicate if its record already appears in the same batch or an earlier one. A
    failing batch is a candidate for rollback.
    """
    return batches.check_batch_quality(read_archive_in_small_tasks(spark, data_dir))


def timestamp_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timestamp formats used in each batch.

    `ambiguous_rows` counts rows where swapping day and month gives a different valid date, so a
    client that mixed them up would go undetected.
    """
    return batches.audit_timestamps(read_archive(spark, data_dir))


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's contribution and flag files with only redelivered records.

    A record is attributed to the earliest batch that contains it, with ties broken by file name.
    """
    return batches.trace_file_lineage(read_archive_in_small_tasks(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival lag in days for each region.

    `cumulative_share` shows after how many days a date's metrics are complete enough to trust.
    """
    return batches.compute_arrival_lags(read_archive_in_small_tasks(spark, data_dir))


def dau_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how later batches restated each day's user and event counts.

    Returns one row per date and contributing batch, which explains why a figure differs from a
    previously reported one.
    """
    return batches.compute_restatements(read_archive_in_small_tasks(spark, data_dir))


def gold_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the archive and validate it against the warehouse table definitions.

    Returns one row per dataset. A dataset that is not `loadable` has rows that a load would
    reject or fail on.
    """
    lake = Lake.in_scratch(spark)
    events = clean(read_archive_in_small_tasks(spark, data_dir))
    build_gold(lake, materialize(events.select(*METRIC_INPUTS)))
    return layers.check_constraints(lake)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake from the archive and reconcile row counts across its layers by date.

    A date is `balanced` if its archive rows are all duplicates, rejects or Silver rows, and both
    daily Gold datasets count exactly those Silver rows.
    """
    return layers.reconcile(create_lake_from_archive(spark, data_dir))
