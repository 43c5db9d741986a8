"""A warehouse backed by Spark catalog tables, for clusters without an external database."""

from pyspark.sql import DataFrame, SparkSession

from watchlake.warehouse.definitions import TEXT_LIMITS, TableDefinition


class CatalogWarehouse:
    """Stores Parquet tables in a single catalog database.

    Spark enforces VARCHAR lengths; primary keys are only recorded as table properties.
    """

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        self._spark = spark
        self._database = database
        self._location = location

    def replace(self, table: TableDefinition, df: DataFrame) -> int:
        """Create the table if it does not exist, overwrite its rows and return the row count."""
        columns_ddl = ", ".join(
            (
                f"{column.name} VARCHAR({TEXT_LIMITS[column.name]})"
                if column.name in TEXT_LIMITS
                else f"{column.name} {column.dataType.simpleString()}"
            )
            for column in table.schema
        )
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {{location}}",
            location=self._location,
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({columns_ddl}) USING parquet "
            f"TBLPROPERTIES (primary_key = '{','.join(table.key)}')"
        )
        df.select(*table.schema.names).write.insertInto(
            self._name(table), overwrite=True
        )
        return self.read(table).count()

    def read(self, table: TableDefinition) -> DataFrame:
        """Read the table as a DataFrame."""
        return self._spark.table(self._name(table))

    def _name(self, table: TableDefinition) -> str:
        return f"{self._database}.{table.name}"
