"""A Parquet table with an explicit schema, and the write modes the jobs use."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchlake.sources.files import FileSystemClient
from watchlake.sources.journal import RewriteJournal, StagedRewrite

# A DataFrame with this extra column is written as one file per partition and file number.
FILE_NUMBER = "_file_number"


def get_partition_values(df: DataFrame, column: Column | str) -> list[str]:
    """Collect a partition column's distinct non-null values as sorted strings, one per folder."""
    values = (
        df.select(column).toDF("value").distinct().selectExpr("string(value)").collect()
    )
    return sorted(value for (value,) in values if value is not None)


def in_partitions(column: str, values: Collection[str]) -> Column:
    """Build a partition-pruning filter for values returned by `get_partition_values`."""
    return col(column).cast("string").isin(list(values))


def from_records(
    spark: SparkSession, records: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata records without starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_folders(
    spark: SparkSession, base_path: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read `folders` of the table at `base_path`; return an empty DataFrame if none are given."""
    if not folders:
        return from_records(spark, [], schema)
    df = spark.read.schema(schema).option("basePath", base_path).parquet(*folders)
    return _select_schema_columns(df, schema)


@dataclass(frozen=True)
class ParquetTable:
    """A Snappy-compressed Parquet table, optionally partitioned by `partition_by`.

    A table that has not been written yet reads as empty. Only one writer at a time is supported,
    and every DataFrame write returns the number of rows written.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    max_rows_per_file: int = 20_000_000

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return self._files.exists(self.path)

    def is_complete(self) -> bool:
        """Return whether the table exists and its last overwrite completed."""
        return self._files.exists(f"{self.path}/_SUCCESS")

    def is_unfinished(self) -> bool:
        """Return whether the table is missing or was truncated by an interrupted overwrite.

        Files written by another tool count as finished even without a `_SUCCESS` marker.
        """
        if self.is_complete() or self._journal.pending():
            return False
        return (
            self._files.exists(f"{self.path}/_temporary")
            or not self.read().inputFiles()
        )

    def read(self) -> DataFrame:
        """Read all rows, including those of a staged rewrite that has not been applied yet."""
        pending = self._journal.pending()
        if pending is None:
            return self._read_in_place()
        staged_df = _select_schema_columns(pending.rows, self.schema)
        if pending.partitions is None:
            return staged_df
        unchanged_df = self._read_in_place().where(
            ~in_partitions(self.partition_by, pending.partitions)
        )
        return unchanged_df.unionByName(staged_df)

    def read_partitions(self, values: Collection[str]) -> DataFrame:
        """Read the given partitions without listing the others. For the table's writer only."""
        self.recover()
        return read_folders(
            self.spark, self.path, self.partition_folders(values), self.schema
        )

    def partitions(self) -> list[str]:
        """List the partition values that have a folder."""
        prefix = f"{self.partition_by}="
        names = self._files.subfolders(self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partition_folders(self, values: Collection[str]) -> list[str]:
        """Return the existing folders for the given partition values."""
        paths = (f"{self.path}/{self.partition_by}={value}" for value in values)
        return [path for path in paths if self._files.exists(path)]

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the whole table. `df` must not be derived from this table."""
        self.recover()
        return self._write(df, "overwrite")

    def append(self, df: DataFrame) -> int:
        """Append rows as new files."""
        self.recover()
        return self._write(df, "append")

    def append_record(self, **values: object) -> None:
        """Append a single metadata record."""
        self.append(from_records(self.spark, [values], self.schema))

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        label: str | None = None,
    ) -> int:
        """Replace some partitions, or the whole table, with rows that may be derived from them.

        Spark's overwrite deletes the old files before committing the new ones, so a failure in
        between would lose data. The rows are therefore staged next to the table first, and
        `recover` completes an interrupted rewrite from the staged copy. Call `recover` before
        reading the rows to be rewritten.

        A listed partition that receives no rows is truncated. If a rewrite must not be applied
        twice, pass a `label` and check it with `has_applied`.
        """
        if self._journal.pending():
            raise RuntimeError(
                f"an interrupted rewrite of {self.path} has to be recovered first"
            )
        return self._put_in_place(self._journal.stage(df, partitions, label))

    def recover(self) -> None:
        """Complete a rewrite that was fully staged but interrupted before it was applied."""
        if rewrite := self._journal.pending():
            self._put_in_place(rewrite)

    def has_applied(self, label: str) -> bool:
        """Return whether the most recently applied labelled rewrite had this label."""
        return self._journal.has_closed(label)

    @cached_property
    def _files(self) -> FileSystemClient:
        return FileSystemClient(self.spark)

    @cached_property
    def _journal(self) -> RewriteJournal:
        return RewriteJournal(self.spark, f"{self.path.rstrip('/')}.journal")

    def _read_in_place(self) -> DataFrame:
        if not self.exists():
            return from_records(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        df = reader.parquet(self.path, recursiveFileLookup=self.partition_by is None)
        return _select_schema_columns(df, self.schema)

    def _write(self, df: DataFrame, mode: str, partition_mode: str = "static") -> int:
        if FILE_NUMBER in df.columns:
            df = df.repartition(self.partition_by, FILE_NUMBER)
        elif self.partition_by:
            # Rebalance to avoid small files while splitting partitions too large for one task.
            df = df.hint("rebalance", self.partition_by)
        # Count rows in the write stage, where Spark counts a retried task only once.
        observation = Observation()
        df = _select_schema_columns(df, self.schema).observe(
            observation, expr("count(*) AS rows")
        )
        options = {
            "compression": "snappy",
            "maxRecordsPerFile": self.max_rows_per_file,
            "partitionOverwriteMode": partition_mode,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        df.write.options(**options).parquet(self.path, mode, self.partition_by)
        return observation.get["rows"]

    def _put_in_place(self, rewrite: StagedRewrite) -> int:
        """Apply a staged rewrite to the table. Every step is idempotent."""
        if rewrite.partitions is None:
            rows_written = self._write(rewrite.rows, "overwrite")
        else:
            rows_written = self._write(
                rewrite.rows, "overwrite", partition_mode="dynamic"
            )
            written_partitions = get_partition_values(rewrite.rows, self.partition_by)
            for value in set(rewrite.partitions) - set(written_partitions):
                self._overwrite_with_nothing(value)
        self._journal.close(rewrite)
        return rows_written

    def _overwrite_with_nothing(self, partition_value: str) -> None:
        """Truncate one partition. Dynamic overwrite only replaces partitions that receive rows."""
        if not self.partition_folders([partition_value]):
            return
        view = f"table_{uuid.uuid4().hex}"
        reader = self.spark.read.schema(self.schema).option(
            "partitionOverwriteMode", "static"
        )
        reader.parquet(self.path).createTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {view} PARTITION ({self.partition_by} = {{value}}) "
                "SELECT * FROM {nothing}",
                value=partition_value,
                nothing=from_records(self.spark, [], self.schema).drop(
                    self.partition_by
                ),
            )
        finally:
            self.spark.catalog.dropTempView(view)


def _select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(*(f"`{name}`" for name in schema.names))
