"""Scratch space on shared storage, and lineage truncation that survives executor loss."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from watchlake.session import is_local_mode, temporary_settings
from watchlake.sources.files import FileSystemClient

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Active saves are reference-counted per session; its config is restored when the last one ends.
_ACTIVE_SAVE_COUNTS: Counter[SparkSession] = Counter()
_CONF_RESTORE_STACKS: dict[SparkSession, ExitStack] = {}
_ACTIVE_SAVES_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-process session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="watchlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


class OwnedTempFolder:
    """A uniquely named temporary folder created by this run. Cleanup deletes only this folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = FileSystemClient(spark).resolve(self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = OwnedTempFolder(spark, get_shared_folder(spark), prefix)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame, max_rows_per_file: int | None = None) -> DataFrame:
    """Write rows to a scratch table and read them back.

    Use this for a result with several consumers: it is computed once, each consumer prunes columns,
    and the planner knows its actual size when choosing between a broadcast and a shuffle.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "table")
    write_options = (
        {"maxRecordsPerFile": max_rows_per_file} if max_rows_per_file else {}
    )
    rows.write.options(**write_options).mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Workspace:
    """Manages the scratch tables of a multi-step job, deleting each once it is superseded.

    Exiting the `with` block deletes the remaining tables, except those returned by `result`,
    which last until the application exits. This bounds a job's disk usage by its largest step.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, OwnedTempFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def save(self, rows: DataFrame, *superseded: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete the step's shuffle files and the superseded tables."""
        folder = OwnedTempFolder(self._spark, get_shared_folder(self._spark), "table")
        folder.remove_at_exit()
        with _shuffle_cleanup_enabled(self._spark):
            rows.write.mode("append").parquet(folder.path)
        table = self._spark.read.schema(rows.schema).parquet(folder.path)
        self._folders[table] = folder
        self.release(*superseded)
        return table

    def result(self, rows: DataFrame) -> DataFrame:
        """Return `rows` as a table that outlives the workspace, saving it first if needed."""
        table = rows if rows in self._folders else self.save(rows)
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `save`. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint, preserving partitioning and row order.

    This also preserves the planner's size estimate, which a loop of self-joins would square on
    every iteration; use `materialize` in such loops.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each query. Thread-safe."""
    with _ACTIVE_SAVES_LOCK:
        if not _ACTIVE_SAVE_COUNTS[spark]:
            _CONF_RESTORE_STACKS[spark] = ExitStack()
            _CONF_RESTORE_STACKS[spark].enter_context(
                temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)
            )
        _ACTIVE_SAVE_COUNTS[spark] += 1
    try:
        yield
    finally:
        with _ACTIVE_SAVES_LOCK:
            _ACTIVE_SAVE_COUNTS[spark] -= 1
            if not _ACTIVE_SAVE_COUNTS[spark]:
                del _ACTIVE_SAVE_COUNTS[spark]
                _CONF_RESTORE_STACKS.pop(spark).close()
