"""A write-ahead journal that stages a table's new rows so an interrupted rewrite can be resumed."""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchlake.sources.files import FileSystemClient
from watchlake.sources.scratch import OwnedTempFolder

# Staging folders created by this process and not yet committed, keyed by path.
_STAGED_COPIES: dict[str, OwnedTempFolder] = {}


@dataclass(frozen=True)
class StagedRewrite:
    """Staged rows that will overwrite `partitions`, or the whole table if it is None."""

    folder: str
    rows: DataFrame
    partitions: list[str] | None
    label: str | None


class RewriteJournal:
    """A journal stored next to a table. A PENDING file in a subfolder marks a pending rewrite.

    A run deletes only the staging folders it created. A folder orphaned by a killed run is marked
    CLOSED once its rewrite is committed, and can then be deleted manually.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._path = path

    def stage(
        self, df: DataFrame, partitions: Collection[str] | None, label: str | None
    ) -> StagedRewrite:
        """Stage a rewrite, which remains pending until it is closed."""
        folder = OwnedTempFolder(self._spark, self._path, "rewrite")
        try:
            df.write.parquet(f"{folder.path}/rows")
        except BaseException:
            folder.remove()
            raise
        _STAGED_COPIES[folder.path] = folder
        manifest = {
            "schema": df.schema.jsonValue(),
            "partitions": None if partitions is None else sorted(partitions),
            "label": label,
        }
        self._files.create_text(f"{folder.path}/PENDING", json.dumps(manifest))
        return self._load(folder.path)

    def pending(self) -> StagedRewrite | None:
        """Return the fully staged but uncommitted rewrite, if there is one."""
        for name in self._files.subfolders(self._path):
            if self._files.exists(f"{self._path}/{name}/PENDING"):
                return self._load(f"{self._path}/{name}")
        return None

    def close(self, rewrite: StagedRewrite) -> None:
        """Mark a rewrite as closed and delete its staging folder if this process created it."""
        if rewrite.label:
            self._files.write_text(f"{self._path}/LAST_LABEL", rewrite.label)
        self._files.move(f"{rewrite.folder}/PENDING", f"{rewrite.folder}/CLOSED")
        if owned_folder := _STAGED_COPIES.pop(rewrite.folder, None):
            owned_folder.remove()

    def has_closed(self, label: str) -> bool:
        """Return whether `label` matches the most recently closed labelled rewrite."""
        return self._files.read_text(f"{self._path}/LAST_LABEL") == label

    def _load(self, folder: str) -> StagedRewrite:
        manifest = json.loads(self._files.read_text(f"{folder}/PENDING"))
        reader = self._spark.read.schema(StructType.fromJson(manifest.pop("schema")))
        return StagedRewrite(folder, reader.parquet(f"{folder}/rows"), **manifest)
