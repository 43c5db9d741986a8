"""Storage layout of a lake's tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from watchlake import schemas
from watchlake.operators.metrics import METRICS, Metric, stack_metrics
from watchlake.operators.rows import union_all
from watchlake.sources.parquet_table import ParquetTable, get_partition_values
from watchlake.sources.scratch import create_scratch_folder
from watchlake.sources.task_sizes import tune_task_sizes, limit_rows_per_task


@dataclass(frozen=True)
class Lake:
    """The landing folder, Bronze, Silver and Gold layers, and control tables of one deployment."""

    spark: SparkSession
    root: str
    landing: str
    bronze: ParquetTable
    silver: ParquetTable
    gold: Mapping[Metric, ParquetTable]
    tallies: ParquetTable
    set_aside: Mapping[Metric, ParquetTable]
    held_files: ParquetTable
    quarantine: ParquetTable
    increments: ParquetTable
    marks: ParquetTable
    withdrawn: ParquetTable
    batch_dates: ParquetTable
    run_log: ParquetTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        *,
        landing: str | None = None,
        bronze: str | None = None,
        silver: str | None = None,
        gold: str | None = None,
    ) -> Self:
        """Return the lake under `root`, optionally overriding the landing and layer paths."""
        gold = gold or f"{root}/gold"
        return cls(
            spark=spark,
            root=root,
            landing=landing or f"{root}/landing",
            bronze=ParquetTable(
                spark, bronze or f"{root}/bronze", schemas.BRONZE_SCHEMA
            ),
            silver=ParquetTable(
                spark,
                silver or f"{root}/silver",
                schemas.SILVER_SCHEMA,
                "activity_date",
            ),
            gold={
                metric: ParquetTable(spark, f"{gold}/{metric.name}", metric.schema)
                for metric in METRICS
            },
            tallies=ParquetTable(
                spark, f"{root}/tallies", schemas.TALLIES_SCHEMA, "part"
            ),
            set_aside={
                metric: ParquetTable(
                    spark,
                    f"{root}/set_aside/{metric.name}",
                    schemas.extend_schema(metric.schema, violation=StringType()),
                )
                for metric in METRICS
            },
            held_files=ParquetTable(
                spark, f"{root}/held_files", schemas.HELD_FILES_SCHEMA
            ),
            quarantine=ParquetTable(
                spark, f"{root}/quarantine", schemas.QUARANTINE_SCHEMA, "reason"
            ),
            increments=ParquetTable(spark, f"{root}/increments", schemas.BRONZE_SCHEMA),
            marks=ParquetTable(spark, f"{root}/marks", schemas.LOAD_MARKS_SCHEMA),
            withdrawn=ParquetTable(
                spark, f"{root}/withdrawn", schemas.WITHDRAWN_BATCHES_SCHEMA
            ),
            batch_dates=ParquetTable(
                spark, f"{root}/batch_dates", schemas.BATCH_DATES_SCHEMA
            ),
            run_log=ParquetTable(spark, f"{root}/run_log", schemas.RUN_LOG_SCHEMA),
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession, *, bronze: str | None = None) -> Self:
        """Create an empty, application-scoped lake, optionally using an archive as Bronze."""
        return cls.at(spark, create_scratch_folder(spark, "lake"), bronze=bronze)

    def records(self) -> DataFrame:
        """Read the raw records in Bronze, excluding withdrawn batches."""
        tune_task_sizes(self.spark, self.bronze.path)
        archive = self.bronze.read()
        if not self.withdrawn.is_complete():
            return archive
        withdrawn_batches = get_partition_values(self.withdrawn.read(), "_ingestion_ts")
        return archive.filter(~archive["_ingestion_ts"].isin(withdrawn_batches))

    def records_in_small_tasks(self) -> DataFrame:
        """Read `records` with limited rows per task, for memory-bound jobs like deduplication."""
        return limit_rows_per_task(self.records(), self.bronze.path)

    def events(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read the cleaned events in Silver, pruning partitions outside the inclusive range."""
        events = self.silver.read().drop("_spelling")
        if start_date is not None:
            events = events.filter(events.activity_date >= start_date)
        if end_date is not None:
            events = events.filter(events.activity_date <= end_date)
        return events

    def metrics(self) -> dict[Metric, DataFrame]:
        """Read every Gold dataset, keyed by metric."""
        return {metric: table.read() for metric, table in self.gold.items()}

    def overview(self) -> DataFrame:
        """Return all Gold rows in long format, plus a row count each for Bronze and Silver."""
        row_counts = [
            table.read().selectExpr(f"'{layer}' AS dataset", "count(*) AS total_events")
            for layer, table in (("bronze", self.bronze), ("silver", self.silver))
        ]
        return union_all([stack_metrics(self.metrics()), *row_counts])

    def register_views(self) -> None:
        """Register each Gold dataset as a temp view under its warehouse name, e.g. `gold_dau`."""
        for metric, df in self.metrics().items():
            df.createOrReplaceTempView(metric.table_name)
