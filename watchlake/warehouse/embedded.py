"""A warehouse for local mode, backed by the embedded Derby engine that ships with Spark.

It opens no port and is only visible to the current process, so it cannot be used on a cluster.
"""

import math
import sys
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from watchlake.warehouse.definitions import TEXT_LIMITS, TableDefinition
from watchlake.warehouse.jdbc import JdbcSettings, JdbcWarehouse

URL_PREFIX = "jdbc:derby:"

# Derby does not support infinite doubles, so the largest finite magnitudes serve as sentinels.
_INFINITY_SENTINELS = {math.inf: sys.float_info.max, -math.inf: -sys.float_info.max}


def build_in_memory_url(*, create: bool = True) -> str:
    """Build the URL of a new in-memory database. If `create` is false, connecting always fails."""
    return f"{URL_PREFIX}memory:{uuid.uuid4().hex};create={str(create).lower()}"


class EmbeddedWarehouse(JdbcWarehouse):
    """A Derby warehouse with PostgreSQL semantics for long text, trailing spaces and infinity."""

    # Executors cannot be lost in local mode, and DISTINCT would ignore trailing spaces.
    _select_staged = "SELECT"

    def __init__(self, spark: SparkSession, url: str | None = None) -> None:
        """Use the Derby database at `url`, defaulting to a new in-memory database."""
        settings = JdbcSettings(
            url or build_in_memory_url(), "org.apache.derby.jdbc.EmbeddedDriver"
        )
        super().__init__(spark, settings)
        self._is_own = url is None
        self._catalog_lock = threading.Lock()
        # Without this, Derby writes a log file into the working directory.
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )

    def replace(self, table: TableDefinition, df: DataFrame) -> int:
        """Overwrite the table's rows, encoding infinite values as sentinels."""
        return super().replace(
            table, df.replace(_INFINITY_SENTINELS, subset=_get_double_columns(table))
        )

    def read(self, table: TableDefinition) -> DataFrame:
        """Read the table, decoding sentinels back to infinite values."""
        sentinel_to_infinity = {
            sentinel: value for value, sentinel in _INFINITY_SENTINELS.items()
        }
        return (
            super()
            .read(table)
            .replace(sentinel_to_infinity, subset=_get_double_columns(table))
        )

    def drop_if_own(self) -> None:
        """Drop the in-memory database if this instance created it."""
        if self._is_own:
            jvm = self._spark._jvm
            url = self.settings.url.replace("create=", "drop=")
            # Derby signals a successful drop by raising an exception.
            with suppress(Py4JJavaError):
                getattr(jvm, self.settings.jdbc_class)().connect(
                    url, jvm.java.util.Properties()
                )

    def _text_type(self, max_length: int | None) -> str:
        """Double the VARCHAR length: Derby counts UTF-16 code units, up to two per code point."""
        return f"VARCHAR({2 * max_length})" if max_length else "CLOB"

    def _key(self, table: TableDefinition) -> list[str]:
        """Add text lengths to the primary key, since Derby comparisons ignore trailing spaces."""
        length_cols = {
            f"{name}_length": name for name in table.key if name in TEXT_LIMITS
        }
        generated_cols_ddl = [
            f"{length_col} INT NOT NULL GENERATED ALWAYS AS (LENGTH({name}))"
            for length_col, name in length_cols.items()
        ]
        return [
            *generated_cols_ddl,
            f"PRIMARY KEY ({', '.join([*table.key, *length_cols])})",
        ]

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Serialize transactions, since concurrent table creation deadlocks on Derby's catalog."""
        with self._catalog_lock, super()._transaction() as statement:
            yield statement


def _get_double_columns(table: TableDefinition) -> list[str]:
    return [
        column.name
        for column in table.schema
        if isinstance(column.dataType, DoubleType)
    ]
