"""A table of numbered entries that provides idempotent appends for steps that may be retried."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchlake.sources.files import FileSystemClient
from watchlake.sources.parquet_table import ParquetTable, read_folders

_ENTRY_PREFIX = "entry="


@dataclass(frozen=True)
class Ledger:
    """A table partitioned by the number of the step that wrote each row.

    A retried step overwrites its own entry and reads only earlier ones, so it sees the same
    state as its first attempt and adds its rows exactly once.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None

    def entry(self, entry_number: int) -> ParquetTable:
        """Return the table that holds one step's rows."""
        path = f"{self.path}/{_ENTRY_PREFIX}{entry_number}"
        return ParquetTable(self.spark, path, self.schema, self.partition_by)

    def latest(self) -> int | None:
        """Return the number of the latest fully written entry, or None if there is none."""
        return next(
            (n for n in reversed(self._numbers()) if self.entry(n).is_complete()), None
        )

    def read(
        self, before: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read all entries, or those numbered below `before`, optionally only in `partitions`."""
        entries = [
            self.entry(n) for n in self._numbers() if before is None or n < before
        ]
        if partitions is None:
            folders = [entry.path for entry in entries]
        else:
            folders = [
                path
                for entry in entries
                for path in entry.partition_folders(partitions)
            ]
        return read_folders(self.spark, self.path, folders, self.schema)

    def _numbers(self) -> list[int]:
        names = FileSystemClient(self.spark).subfolders(self.path)
        return sorted(int(name.removeprefix(_ENTRY_PREFIX)) for name in names)
