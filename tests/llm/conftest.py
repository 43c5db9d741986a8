"""Spark settings that let small tables exercise batch and partition boundaries."""

import pytest

from watchlake.session import temporary_settings


@pytest.fixture
def many_seams(spark):
    """Use tiny Arrow batches and disable AQE coalescing so that shuffles span multiple tasks."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with temporary_settings(spark, settings):
        yield
