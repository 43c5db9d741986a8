"""Batch jobs exposed as queries: each runs against a data directory and returns its output.

The data directory is read-only. Jobs write to a scratch lake in the shared directory.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    when,
    zeroifnull,
)

from watchlake.operators import cleaning
from watchlake.operators.metrics import (
    DAU,
    DEVICE_DISTRIBUTION,
    REGION_ENGAGEMENT,
    WATCH_TIME_PER_CONTENT,
    Metric,
    stack_metrics,
)
from watchlake.plans.bronze import ingest_bronze
from watchlake.plans.compaction import MAX_FILE_ROWS, MIN_FILE_ROWS, compact
from watchlake.plans.content_totals import ContentTotals, compute_growth
from watchlake.plans.erasure import find_dormant_accounts, erase_accounts
from watchlake.plans.gold import build_gold, build_metric, upsert_metric
from watchlake.plans.incremental import load_increment
from watchlake.plans.marks import get_latest_ingestion_ts
from watchlake.plans.refresh import refresh
from watchlake.plans.region_history import RegionHistory
from watchlake.plans.repair import replay_quarantine
from watchlake.plans.rollback import roll_back_batch
from watchlake.plans.scratch_lakes import (
    create_lake_from_archive,
    create_lake_at_high_water_mark,
    create_lake_with_landing_files,
    create_lake_with_metrics,
    read_old_and_new_records,
)
from watchlake.plans.silver import append_to_silver, build_silver, merge_into_silver
from watchlake.plans.star_schema import StarSchema
from watchlake.quality.records import find_rejected_rows
from watchlake.schemas import EVENTS_SCHEMA, RAW_FIELDS
from watchlake.sources.csv_files import export_records, read_export, restored_file_name
from watchlake.sources.deliveries import DELIVERY, assign_deliveries
from watchlake.sources.inputs import (
    archive_path,
    read_archive,
    read_archive_in_small_tasks,
    read_events,
)
from watchlake.sources.lake import Lake
from watchlake.sources.parquet_table import ParquetTable
from watchlake.sources.regional_store import (
    read_by_date_and_region,
    write_by_date_and_region,
)
from watchlake.sources.scratch import checkpoint, materialize, create_scratch_folder
from watchlake.warehouse.connect import session_warehouse
from watchlake.warehouse.definitions import GOLD_TABLES
from watchlake.warehouse.load import load_warehouse


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the landing CSV files through every layer and return the lake overview.

    The result contains every Gold row in the long format of `gold_build`, plus one row each with
    the Bronze and Silver row counts, so the layers are easy to reconcile.
    """
    lake = create_lake_with_landing_files(spark, data_dir)
    with session_warehouse(spark) as warehouse:
        refresh(lake, warehouse)
    return lake.overview()


def bronze_ingest(
    spark: SparkSession, data_dir: str, ingestion_ts: str = "2025-05-17T02:00:00"
) -> DataFrame:
    """Ingest the landing CSV files and return Bronze, with file names instead of full paths.

    Headers and blank lines are skipped, and empty or missing fields become null. The data is
    otherwise unchanged, so any downstream layer can be rebuilt from Bronze.
    """
    lake = create_lake_with_landing_files(spark, data_dir)
    ingest_bronze(lake, ingestion_ts)
    return lake.bronze.read().withColumn(
        "_source_file", restored_file_name("_source_file")
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the deduplication step; return distinct raw records with occurrence counts."""
    return cleaning.deduplicate_records(read_archive_in_small_tasks(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Bronze record with its parsed timestamp and watch time."""
    return cleaning.read_values(read_archive(spark, data_dir).select(*RAW_FIELDS))


def fill_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze records with missing device and region values filled in."""
    return cleaning.fill_missing_categories(
        read_archive(spark, data_dir).select(*RAW_FIELDS)
    )


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the Bronze records and return the events without writing them."""
    return cleaning.clean(read_archive_in_small_tasks(spark, data_dir)).select(
        *EVENTS_SCHEMA.names
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from Bronze and return the stored events.

    Drops duplicates and rows with unparseable timestamps or negative watch times, fills missing
    values and adds calendar columns. These rows are the input to every metric and analysis.
    """
    lake = Lake.in_scratch(spark, bronze=archive_path(data_dir))
    build_silver(lake)
    return lake.events()


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four Gold metrics from the event history and return them in long format.

    `dataset` identifies the metric and `label` holds its region, device or title. For titles,
    `total_events` and `unique_users` are the play and viewer counts.
    """
    return stack_metrics(create_lake_with_metrics(spark, data_dir).metrics())


def gold_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return daily active user and event counts."""
    return _build_and_read_metric(spark, data_dir, DAU).orderBy("activity_date")


def gold_watch_time_per_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return watch time, plays and viewers per title, by descending watch time."""
    metric_df = _build_and_read_metric(spark, data_dir, WATCH_TIME_PER_CONTENT)
    return metric_df.orderBy(desc("total_watch_time"), "content_id")


def gold_region_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return users, events and watch time per day and region."""
    return _build_and_read_metric(spark, data_dir, REGION_ENGAGEMENT).orderBy(
        "activity_date", "region"
    )


def gold_device_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return events, users and watch time per device, by descending event count."""
    metric_df = _build_and_read_metric(spark, data_dir, DEVICE_DISTRIBUTION)
    return metric_df.orderBy(desc("total_events"), "device")


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Gold metrics into the warehouse twice and return the rows of its tables.

    Rows whose key is null or too long are rejected. The second load demonstrates idempotency:
    rows are replaced rather than appended.
    """
    lake = create_lake_with_metrics(spark, data_dir)
    with session_warehouse(spark) as warehouse:
        load_warehouse(lake, warehouse)
        load_warehouse(lake, warehouse)
        loaded_metrics = {
            metric: warehouse.read(table) for metric, table in GOLD_TABLES.items()
        }
        return materialize(stack_metrics(loaded_metrics))


def warehouse_set_aside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Gold metrics into the warehouse and return rejected rows with their violations."""
    lake = create_lake_with_metrics(spark, data_dir)
    with session_warehouse(spark) as warehouse:
        load_warehouse(lake, warehouse)
    return stack_metrics(
        {metric: table.read() for metric, table in lake.set_aside.items()}, "violation"
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load twice, as a scheduler would, and return the processed rows.

    The layers are first built up to the saved high-water mark. The first run reads Bronze rows
    ingested after it, updates the affected dates and advances the mark. The second is a no-op.
    """
    lake = create_lake_at_high_water_mark(spark, data_dir)
    load_increment(lake)
    load_increment(lake)
    return lake.increments.read()


def silver_touched_dates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the old records, merge in the new ones and report changes per date.

    A date partition is rewritten and flagged as `touched` if it receives a valid new row, even a
    duplicate of an existing one. Files in all other partitions are unchanged.
    """
    old_records, new_records = read_old_and_new_records(spark, data_dir)
    silver = Lake.in_scratch(spark).silver
    silver.overwrite(cleaning.clean(old_records))
    counts_before = checkpoint(silver.read().groupBy("activity_date").count())
    affected_dates = merge_into_silver(silver, new_records)
    return (
        _aggregate_daily_stats(silver.read())
        .join(counts_before, "activity_date", "left")
        .select(
            "activity_date",
            zeroifnull("count").alias("rows_before"),
            col("row_count").alias("rows_after"),
            col("unique_users").alias("users_after"),
            col("total_watch_time").alias("watch_time_after"),
            col("activity_date").cast("string").isin(affected_dates).alias("touched"),
        )
    )


def region_engagement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build region engagement from old records, upsert the new ones and report changes per key.

    Late-arriving events change past dates, so the affected dates are recomputed from their
    Silver partitions. `change_type` is inserted, updated or unchanged.
    """
    old_records, new_records = read_old_and_new_records(spark, data_dir)
    lake = Lake.in_scratch(spark)
    target = lake.gold[REGION_ENGAGEMENT]
    key_columns = list(REGION_ENGAGEMENT.key)
    lake.silver.overwrite(cleaning.clean(old_records))
    build_metric(lake, REGION_ENGAGEMENT, lake.events())
    counts_before = checkpoint(
        target.read().selectExpr(*key_columns, "total_events AS events_before")
    )
    affected_events = lake.silver.read_partitions(
        append_to_silver(lake.silver, new_records)
    )
    upsert_metric(lake, REGION_ENGAGEMENT, affected_events)
    change_type = (
        when(isnull("events_before"), "inserted")
        .when(col("events_before") != col("total_events"), "updated")
        .otherwise("unchanged")
    )
    joined_df = target.read().join(counts_before, key_columns, "left")
    return joined_df.withColumn("change_type", change_type).drop("events_before")


def content_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new plays into the existing per-title totals; return the totals and their growth.

    Redelivered plays and returning viewers are not double-counted, so totals match a full rebuild.
    """
    old_records, new_records = read_old_and_new_records(spark, data_dir)
    totals = ContentTotals(spark, create_scratch_folder(spark, "content-totals"))
    totals.merge(old_records)
    totals_before = totals.read()
    totals.merge(new_records)
    return compute_growth(totals_before, totals.read())


def batch_rollback(
    spark: SparkSession, data_dir: str, batch: str | None = None
) -> DataFrame:
    """Build a lake, roll back a batch (the latest by default) and report changes per date.

    This reverts a bad batch without a full rebuild. Events also delivered by another batch are
    retained, and dates with no remaining events report zero counts.
    """
    lake = create_lake_from_archive(spark, data_dir)

    def compute_daily_counts(suffix: str) -> DataFrame:
        column_mapping = {
            "total_events": f"rows_{suffix}",
            "unique_users": f"users_{suffix}",
        }
        return DAU.compute(lake.events()).withColumnsRenamed(column_mapping)

    counts_before = checkpoint(compute_daily_counts("before"))
    if batch is None:
        batch = get_latest_ingestion_ts(lake.bronze.read())
    roll_back_batch(lake, batch)
    return (
        counts_before.join(compute_daily_counts("after"), "activity_date", "left")
        .fillna(0)
        .select(
            "activity_date", "rows_before", "rows_after", "users_before", "users_after"
        )
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, replay its quarantine with repaired timestamps and report changes per date.

    The repair strips padding, a trailing `Z` and fractional seconds. Records that are still
    unparseable, have a negative watch time or now duplicate another event remain quarantined.
    """
    lake = create_lake_from_archive(spark, data_dir)
    lake.quarantine.overwrite(find_rejected_rows(lake.records()))
    counts_before = checkpoint(lake.silver.read().groupBy("activity_date").count())
    replay_quarantine(lake)
    aggregations = (
        count("*").alias("rows_after"),
        F.sum("watch_time").alias("watch_time_after"),
    )
    return (
        lake.events()
        .groupBy("activity_date")
        .agg(*aggregations)
        .join(lake.gold[DAU].read(), "activity_date")
        .join(counts_before, "activity_date", "left")
        .selectExpr(
            "activity_date",
            "coalesce(count, 0) AS rows_before",
            "rows_after",
            "unique_users AS users_after",
            "watch_time_after",
        )
    )


def user_erasure(
    spark: SparkSession, data_dir: str, since: str = "2025-04-02"
) -> DataFrame:
    """Erase accounts not seen in any batch from `since` onward and return the lake overview.

    IDs that differ only in ASCII case or surrounding spaces are treated as the same account.
    Every layer ends up as if these accounts had never existed.
    """
    lake = Lake.in_scratch(spark)
    lake.bronze.overwrite(read_archive(spark, data_dir))
    build_silver(lake)
    build_gold(lake)
    erase_accounts(lake, find_dormant_accounts(lake.bronze.read(), since))
    return lake.overview()


def user_region_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 user region history, built to the high-water mark and then updated.

    Late-arriving events may split, shift or merge versions; the result matches a full rebuild.
    """
    lake = Lake.in_scratch(spark)
    history = RegionHistory(lake.silver, f"{lake.root}/region_history")
    for records in read_old_and_new_records(spark, data_dir):
        history.take_in(records)
    return history.read()


def star_schema_load(
    spark: SparkSession, data_dir: str, first_run_until: date = date(2025, 1, 17)
) -> DataFrame:
    """Load the events into a star schema in two runs; return facts joined to their dimensions.

    Existing users, titles, devices and regions keep their surrogate keys. Members added in the
    second run get higher keys.
    """
    events = read_events(spark, data_dir)
    star_schema = StarSchema(spark, create_scratch_folder(spark, "star"))
    star_schema.load(events.filter(col("activity_date") <= first_run_until))
    star_schema.load(events.filter(col("activity_date") > first_run_until))
    return star_schema.read()


def silver_compaction(
    spark: SparkSession,
    data_dir: str,
    appends: int = 4,
    min_rows: int = MIN_FILE_ROWS,
    max_rows: int = MAX_FILE_ROWS,
) -> DataFrame:
    """Append the events in several batches, compact, and return stats and file counts per date.

    Frequent loads produce many small files, which slow down reads.
    """
    table = ParquetTable(
        spark, Lake.in_scratch(spark).silver.path, EVENTS_SCHEMA, "activity_date"
    )
    events = assign_deliveries(read_events(spark, data_dir), appends)
    for delivery in range(appends):
        table.append(events.filter(col(DELIVERY) == delivery))
    compact(table, min_rows, max_rows)
    compacted_events = table.read().withColumn(
        "opens_file", col("_metadata.row_index") == 0
    )
    return _aggregate_daily_stats(
        compacted_events, count_if("opens_file").alias("file_count")
    )


def silver_date_region_slice(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 12, 20),
    last: date = date(2025, 1, 5),
    regions: Sequence[str] = ("NA", "EU"),
) -> DataFrame:
    """Write the events by date and region, then read back the given date range and regions.

    The date range is inclusive and regions must match exactly. Only matching files are scanned.
    """
    path = f"{create_scratch_folder(spark, 'regional')}/events"
    write_by_date_and_region(read_events(spark, data_dir), path)
    return read_by_date_and_region(spark, path, first, last, regions)


def raw_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw Bronze records to CSV and read them back.

    The round trip is lossless, except that empty strings become null, so the files can be shared
    or re-ingested with `ingest_export`.
    """
    path = f"{create_scratch_folder(spark, 'export')}/csv"
    export_records(read_archive(spark, data_dir), path)
    return read_export(spark, path)


def _build_and_read_metric(
    spark: SparkSession, data_dir: str, metric: Metric
) -> DataFrame:
    lake = Lake.in_scratch(spark)
    build_metric(lake, metric, read_events(spark, data_dir))
    return lake.gold[metric].read()


def _aggregate_daily_stats(events: DataFrame, *more: Column) -> DataFrame:
    return events.groupBy("activity_date").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("unique_users"),
        F.sum("watch_time").alias("total_watch_time"),
        *more,
    )
