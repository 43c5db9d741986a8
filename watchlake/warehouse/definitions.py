"""Warehouse table schemas and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when
from pyspark.sql.types import StructType

from watchlake.operators.metrics import METRICS
from watchlake.schemas import RUN_LOG_SCHEMA

# Maximum length of each text column, in Unicode code points. Unlisted columns are unbounded.
TEXT_LIMITS: Mapping[str, int] = {
    "content_id": 20,
    "region": 10,
    "device": 20,
    "layer": 10,
    "status": 20,
}


@dataclass(frozen=True)
class TableDefinition:
    """The schema, primary key and nullable columns of a warehouse table."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()

    def has_null(self) -> Column:
        """Return a predicate matching rows that violate a NOT NULL constraint."""
        required_cols = (
            name for name in self.schema.names if name not in self.nullable
        )
        return _any_of([f"{name} IS NULL" for name in required_cols])

    def is_too_long(self) -> Column:
        """Return a predicate matching rows that exceed a text column's maximum length."""
        varchar_cols = (name for name in self.schema.names if name in TEXT_LIMITS)
        return _any_of(
            [f"length({name}) > {TEXT_LIMITS[name]}" for name in varchar_cols]
        )

    def violation(self) -> Column:
        """Return each row's constraint violation, or null if the row is valid."""
        return when(self.has_null(), "null_value").when(self.is_too_long(), "too_long")


GOLD_TABLES = {
    metric: TableDefinition(metric.table_name, metric.schema, metric.key)
    for metric in METRICS
}

RUNS_TABLE = TableDefinition(
    "pipeline_runs",
    RUN_LOG_SCHEMA,
    key=("run_id",),
    nullable=("run_timestamp", "rows_processed", "duration_sec", "notes"),
)


class Warehouse(Protocol):
    """Interface for warehouse backends. No connection is opened before the first method call."""

    def replace(self, table: TableDefinition, df: DataFrame) -> int:
        """Create the table if it does not exist, overwrite its rows and return the row count."""

    def read(self, table: TableDefinition) -> DataFrame:
        """Read the table as a DataFrame."""


def _any_of(conditions: list[str]) -> Column:
    return expr(f"({' OR '.join(conditions) or 'false'}) IS TRUE")
