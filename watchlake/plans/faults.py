"""Fault injection for the recovery drills."""

from dataclasses import replace
from typing import NoReturn

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, spark_partition_id

from watchlake.sources.lake import Lake
from watchlake.sources.parquet_table import ParquetTable


class InjectedFailure(RuntimeError):
    """A failure deliberately injected by a drill, as opposed to an unexpected error."""


class FailingTable(ParquetTable):
    """A table that can be read, but whose writes fail."""

    def overwrite(self, df: DataFrame) -> NoReturn:
        """Start a real write and fail its tasks, forcing Spark to abort it."""
        reason = "the write was made to fail"
        failing_assertion = assert_true(spark_partition_id() < 0, reason)
        try:
            super().overwrite(df.filter(failing_assertion.isNull()))
        except (PySparkException, Py4JJavaError) as error:
            if reason not in str(error):
                raise
        raise InjectedFailure(reason)

    def append(self, df: DataFrame) -> NoReturn:
        """Fail before anything is written."""
        raise InjectedFailure(f"the run was stopped before it added to {self.path}")

    def rewrite(self, *_args: object, **_kwargs: object) -> NoReturn:
        """Fail before anything is staged."""
        raise InjectedFailure(f"the run was stopped before it rewrote {self.path}")


def with_failing_silver(lake: Lake) -> Lake:
    """Return a view of the same lake in which writes to Silver fail."""
    silver = lake.silver
    failing_silver = FailingTable(
        silver.spark, silver.path, silver.schema, silver.partition_by
    )
    return replace(lake, silver=failing_silver)
