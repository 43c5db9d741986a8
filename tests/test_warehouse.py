"""Tests that warehouse loads preserve table definitions, are atomic and honour settings."""

import math
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from tests.comparison import collect_sorted_rows
from tests.made_up import make_event, create_events_df
from watchlake.analytics import reports
from watchlake.operators.metrics import DAU, DEVICE_DISTRIBUTION, REGION_ENGAGEMENT
from watchlake.plans.gold import build_gold
from watchlake.plans.run_log import RunLog
from watchlake.session import temporary_settings
from watchlake.sources.parquet_table import from_records
from watchlake.warehouse.catalog import CatalogWarehouse
from watchlake.warehouse.connect import (
    SETTING_PREFIX,
    session_warehouse,
    settings_from_environment,
)
from watchlake.warehouse.definitions import GOLD_TABLES, RUNS_TABLE
from watchlake.warehouse.embedded import EmbeddedWarehouse
from watchlake.warehouse.jdbc import JdbcSettings, JdbcWarehouse
from watchlake.warehouse.load import load_warehouse, publish_run_log

DAY = date(2025, 3, 3)


@pytest.fixture
def database(spark):
    """Return a standard JDBC warehouse backed by an in-process database."""
    return JdbcWarehouse(spark, EmbeddedWarehouse(spark).settings)


def _create_dau_df(spark, *user_counts):
    rows = [
        {"activity_date": DAY, "unique_users": count, "total_events": 9}
        for count in user_counts
    ]
    return from_records(spark, rows, DAU.schema)


@pytest.mark.parametrize("kind", ["embedded", "catalog"])
def test_edge_case_rows_are_loaded_unchanged_or_rejected(spark, lake, tmp_path, kind):
    valid_devices = ["tv", "tv ", "TV", "", "\U0001f4fa" * 20]
    events = [
        make_event("u1", "2025-03-03", device=name, watch_time=math.inf)
        for name in valid_devices
    ]
    invalid_event = make_event(
        "u1", "2025-03-03", device="d" * 21, region="r" * 11, content_id=None
    )
    build_gold(lake, create_events_df(spark, [*events, invalid_event]))
    warehouse = {
        "embedded": EmbeddedWarehouse(spark),
        "catalog": CatalogWarehouse(spark, "dashboards", str(tmp_path / "catalog")),
    }[kind]

    for _ in range(2):
        assert load_warehouse(lake, warehouse) == {
            "gold_dau": 1,
            "gold_watch_time_per_content": 1,
            "gold_region_engagement": 1,
            "gold_device_distribution": 5,
        }
    loaded_df = warehouse.read(GOLD_TABLES[DEVICE_DISTRIBUTION])
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        DEVICE_DISTRIBUTION.compute(create_events_df(spark, events))
    )
    assert {
        row.event_pct for row in reports.compute_device_shares(loaded_df).collect()
    } == {20.0}
    violations = [
        [row.violation for row in table.read().collect()]
        for table in lake.set_aside.values()
    ]
    assert violations == [[], ["null_value"], ["too_long"], ["too_long"]]


def test_primary_key_survives_reloads_and_failed_load_leaves_table_unchanged(
    spark, database
):
    table = GOLD_TABLES[DAU]
    database.replace(table, _create_dau_df(spark, 1))
    database.replace(table, _create_dau_df(spark, 2))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.replace(table, _create_dau_df(spark, 3, 4))
    assert collect_sorted_rows(database.read(table)) == [(DAY, 2, 9)]


def test_load_deduplicates_rows_from_task_retries(spark, database):
    assert database.replace(GOLD_TABLES[DAU], _create_dau_df(spark, 1, 1)) == 1


def test_load_and_read_work_in_case_sensitive_session(spark, database):
    with temporary_settings(spark, {"spark.sql.caseSensitive": "true"}):
        database.replace(GOLD_TABLES[DAU], _create_dau_df(spark, 1))
        assert collect_sorted_rows(database.read(GOLD_TABLES[DAU])) == [(DAY, 1, 9)]


def test_missing_gold_does_not_truncate_warehouse(spark, lake, database):
    database.replace(GOLD_TABLES[DAU], _create_dau_df(spark, 1))
    with pytest.raises(FileNotFoundError):
        load_warehouse(lake, database)
    assert database.read(GOLD_TABLES[DAU]).count() == 1


def test_ddl_includes_types_lengths_and_primary_key(database):
    assert database.create_statement(GOLD_TABLES[REGION_ENGAGEMENT]) == (
        "CREATE TABLE gold_region_engagement (activity_date DATE NOT NULL, "
        "region VARCHAR(10) NOT NULL, unique_users BIGINT NOT NULL, total_events BIGINT NOT NULL, "
        "total_watch_time DOUBLE PRECISION NOT NULL, PRIMARY KEY (activity_date, region))"
    )


def test_run_log_is_published_to_warehouse(spark, lake):
    with RunLog(lake.run_log).recording("bronze") as run:
        run.rows_processed = 3
    warehouse = EmbeddedWarehouse(spark)
    assert publish_run_log(lake, warehouse) == 1
    assert collect_sorted_rows(warehouse.read(RUNS_TABLE)) == collect_sorted_rows(
        lake.run_log.read()
    )


def test_session_warehouse_uses_spark_conf(spark, database):
    jdbc_conf = {
        "url": database.settings.url,
        "jdbc_class": database.settings.jdbc_class,
    }
    with temporary_settings(
        spark, {SETTING_PREFIX + key: value for key, value in jdbc_conf.items()}
    ):
        with session_warehouse(spark) as warehouse:
            warehouse.replace(GOLD_TABLES[DAU], _create_dau_df(spark, 1))
    assert collect_sorted_rows(database.read(GOLD_TABLES[DAU])) == [(DAY, 1, 9)]


def test_session_warehouse_uses_environment_variables(spark, monkeypatch):
    # Dummy host; no connection is opened.
    monkeypatch.setenv("PG_HOST", "db.test")
    with session_warehouse(spark) as warehouse:
        assert warehouse.settings.url.startswith("jdbc:postgresql://db.test")


def test_embedded_fallback_is_logged_and_dropped_on_exit(spark, monkeypatch, caplog):
    monkeypatch.delenv("PG_HOST", raising=False)
    with session_warehouse(spark) as warehouse:
        warehouse.replace(GOLD_TABLES[DAU], _create_dau_df(spark, 1))
    assert "no warehouse is configured" in caplog.text
    reopened = EmbeddedWarehouse(
        spark, warehouse.settings.url.removesuffix(";create=true")
    )
    with pytest.raises(Exception, match="not found"):
        reopened.read(GOLD_TABLES[DAU])


def test_large_table_is_read_by_multiple_tasks(spark, database):
    dau_df = spark.range(10_001).selectExpr(
        "date_from_unix_date(int(id)) AS activity_date",
        "id AS unique_users",
        "id AS total_events",
    )
    database.replace(GOLD_TABLES[DAU], dau_df)
    loaded_df = database.read(GOLD_TABLES[DAU])
    assert loaded_df.selectExpr("spark_partition_id()").distinct().count() == 2
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(dau_df)


def test_postgresql_settings_are_read_from_environment():
    # Dummy host and credentials.
    environment = {
        "PG_HOST": "db.test",
        "PG_DATABASE": "dw",
        "PG_USER": "me",
        "PG_PASSWORD": "pw",
    }
    settings = settings_from_environment(environment)
    assert settings == JdbcSettings(
        "jdbc:postgresql://db.test:5432/dw", user="me", password="pw"
    )
    assert "pw" not in repr(settings)
    assert settings_from_environment({}) is None
