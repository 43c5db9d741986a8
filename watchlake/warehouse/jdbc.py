"""A warehouse backed by a SQL database such as PostgreSQL, accessed over JDBC."""

import math
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructField

from watchlake.warehouse.definitions import TEXT_LIMITS, TableDefinition

_SQL_TYPES = {
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}
_ROWS_PER_ROUND_TRIP = 10_000


@dataclass(frozen=True)
class JdbcSettings:
    """JDBC connection settings, including the limit on concurrent connections per table."""

    url: str
    jdbc_class: str = "org.postgresql.Driver"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    max_connections: int = 8

    def credentials(self) -> dict[str, str]:
        """Return the user and password as connection properties, omitting unset values."""
        properties = {"user": self.user, "password": self.password}
        return {name: value for name, value in properties.items() if value is not None}


class JdbcWarehouse:
    """Replaces table contents atomically while preserving table definitions."""

    # Deduplicate staged rows, since a task retried after committing inserts its rows twice.
    _select_staged = "SELECT DISTINCT"

    def __init__(self, spark: SparkSession, settings: JdbcSettings) -> None:
        self._spark = spark
        self.settings = settings

    def replace(self, table: TableDefinition, df: DataFrame) -> int:
        """Load a staging table from the executors, then replace the target rows in one transaction.

        Spark's overwrite mode would either drop the table along with its keys, or truncate it
        before the new rows are known to satisfy its constraints.
        """
        staging_table = f"{table.name}_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(table.schema.names)
        with self._transaction() as statement:
            df = df.toDF(
                *(_normalize_identifier(statement, name) for name in df.columns)
            )
            if not _has_table(statement, table.name):
                statement.execute(self.create_statement(table))
            statement.execute(
                f"CREATE TABLE {staging_table} ({', '.join(self._columns(table))})"
            )
        try:
            writer = df.write.format("jdbc").options(**self._options(staging_table))
            writer.option("numPartitions", self.settings.max_connections).save(
                mode="append"
            )
            with self._transaction() as statement:
                statement.executeLargeUpdate(f"DELETE FROM {table.name}")
                return statement.executeLargeUpdate(
                    f"INSERT INTO {table.name} ({columns}) "
                    f"{self._select_staged} {columns} FROM {staging_table}"
                )
        finally:
            with self._transaction() as statement:
                statement.execute(f"DROP TABLE {staging_table}")

    def read(self, table: TableDefinition) -> DataFrame:
        """Read the table in parallel range partitions. Filters are pushed down to the database."""
        options = self._options(table.name) | self._ranges(table)
        df = self._spark.read.format("jdbc").options(**options).load()
        return df.toDF(*map(str.lower, df.columns)).select(*table.schema.names)

    def create_statement(self, table: TableDefinition) -> str:
        """Build the CREATE TABLE statement, including column types, lengths and the primary key."""
        return f"CREATE TABLE {table.name} ({', '.join(self._columns(table) + self._key(table))})"

    def _columns(self, table: TableDefinition) -> list[str]:
        return [
            f"{column.name} {self._sql_type(column)}"
            + ("" if column.name in table.nullable else " NOT NULL")
            for column in table.schema
        ]

    def _key(self, table: TableDefinition) -> list[str]:
        return [f"PRIMARY KEY ({', '.join(table.key)})"]

    def _sql_type(self, column: StructField) -> str:
        if isinstance(column.dataType, StringType):
            return self._text_type(TEXT_LIMITS.get(column.name))
        return _SQL_TYPES[column.dataType.simpleString()]

    def _text_type(self, max_length: int | None) -> str:
        return f"VARCHAR({max_length})" if max_length else "TEXT"

    def _options(self, table_name: str) -> dict[str, object]:
        return {
            "url": self.settings.url,
            "driver": self.settings.jdbc_class,
            "dbtable": table_name,
            "batchsize": _ROWS_PER_ROUND_TRIP,
            "fetchsize": _ROWS_PER_ROUND_TRIP,
            "preferTimestampNTZ": True,
            **self.settings.credentials(),
        }

    def _ranges(self, table: TableDefinition) -> dict[str, object]:
        """Return JDBC options that partition a read on the table's first date or bigint column.

        The partition count never exceeds the number of round trips needed to fetch all rows.
        """
        column = next(
            c.name for c in table.schema if isinstance(c.dataType, DateType | LongType)
        )
        bounds_sql = (
            f"SELECT MIN({column}), MAX({column}), COUNT({column}) FROM {table.name}"
        )
        with self._transaction() as statement, closing(
            statement.executeQuery(bounds_sql)
        ) as result:
            result.next()
            lower_bound = result.getString(1)
            upper_bound = result.getString(2)
            row_count = result.getLong(3)
            partition_col = _normalize_identifier(statement, column)
        if not row_count:
            return {}
        return {
            "partitionColumn": partition_col,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": min(
                self.settings.max_connections,
                math.ceil(row_count / _ROWS_PER_ROUND_TRIP),
            ),
        }

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        jvm = self._spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.settings.credentials().items():
            properties.setProperty(name, value)
        connection = getattr(jvm, self.settings.jdbc_class)().connect(
            self.settings.url, properties
        )
        if connection is None:
            raise ValueError(
                f"{self.settings.jdbc_class} does not serve the warehouse's URL"
            )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _normalize_identifier(statement: JavaObject, name: str) -> str:
    """Convert an unquoted lowercase identifier to the case in which the database stores it."""
    stores_uppercase = (
        statement.getConnection().getMetaData().storesUpperCaseIdentifiers()
    )
    return name.upper() if stores_uppercase else name


def _has_table(statement: JavaObject, name: str) -> bool:
    connection = statement.getConnection()
    metadata = connection.getMetaData()
    normalized_name = _normalize_identifier(statement, name)
    with closing(
        metadata.getTables(None, connection.getSchema(), normalized_name, None)
    ) as matches:
        return matches.next()
