"""Select the warehouse backend from the caller's settings."""

import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from watchlake.session import is_local_mode
from watchlake.sources.scratch import create_scratch_folder
from watchlake.warehouse.catalog import CatalogWarehouse
from watchlake.warehouse.definitions import Warehouse
from watchlake.warehouse.embedded import URL_PREFIX, EmbeddedWarehouse
from watchlake.warehouse.jdbc import JdbcSettings, JdbcWarehouse

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.watchlake.warehouse."


def settings_from_session(spark: SparkSession) -> JdbcSettings | None:
    """Read JDBC settings from `spark.watchlake.warehouse.{url,jdbc_class,user,password}`."""
    names = ("url", "jdbc_class", "user", "password")
    values = {name: spark.conf.get(SETTING_PREFIX + name, None) for name in names}
    configured = {name: value for name, value in values.items() if value is not None}
    return JdbcSettings(**configured) if "url" in configured else None


def settings_from_environment(
    environment: Mapping[str, str] = os.environ,
) -> JdbcSettings | None:
    """Read PostgreSQL settings from PG_HOST, PG_PORT, PG_DATABASE, PG_USER and PG_PASSWORD."""
    if "PG_HOST" not in environment:
        return None
    address = f"{environment['PG_HOST']}:{environment.get('PG_PORT', '5432')}"
    return JdbcSettings(
        url=f"jdbc:postgresql://{address}/{environment.get('PG_DATABASE', '')}",
        user=environment.get("PG_USER"),
        password=environment.get("PG_PASSWORD"),
    )


def open_warehouse(spark: SparkSession, settings: JdbcSettings) -> Warehouse:
    """Return the warehouse backend that matches the JDBC URL in `settings`."""
    if settings.url.startswith(URL_PREFIX):
        return EmbeddedWarehouse(spark, settings.url)
    return JdbcWarehouse(spark, settings)


def get_configured_warehouse(spark: SparkSession) -> Warehouse | None:
    """Return the configured warehouse, if any, preferring session config over the environment."""
    settings = settings_from_session(spark) or settings_from_environment()
    return open_warehouse(spark, settings) if settings else None


@contextmanager
def session_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield the configured warehouse, or warn and fall back to a temporary one dropped on exit."""
    if configured_warehouse := get_configured_warehouse(spark):
        yield configured_warehouse
    elif is_local_mode(spark):
        log.warning(
            "no warehouse is configured; loading a throw-away database in memory"
        )
        temp_warehouse = EmbeddedWarehouse(spark)
        try:
            yield temp_warehouse
        finally:
            temp_warehouse.drop_if_own()
    else:
        log.warning(
            "no warehouse is configured; loading throw-away tables that enforce no keys"
        )
        database = f"watchlake_{uuid.uuid4().hex}"
        try:
            yield CatalogWarehouse(
                spark, database, create_scratch_folder(spark, "warehouse")
            )
        finally:
            spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
