"""Row count reconciliation and warehouse constraint checks for a lake's stored layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, to_date, zeroifnull

from watchlake.operators.cleaning import (
    deduplicate_records,
    rejection_reason,
    read_values,
)
from watchlake.operators.metrics import DAU, METRICS, REGION_ENGAGEMENT, Metric
from watchlake.operators.rows import union_all
from watchlake.session import map_concurrently
from watchlake.sources.lake import Lake
from watchlake.warehouse.definitions import GOLD_TABLES


class SchemaMismatch(ValueError):
    """Raised when a stored dataset's schema differs from that of its warehouse table."""


def reconcile(lake: Lake) -> DataFrame:
    """Return each layer's row count per date and whether every archived row is accounted for.

    Records with an unparseable timestamp are grouped under a null date.
    """
    bronze = read_values(deduplicate_records(lake.records_in_small_tasks())).select(
        to_date("event_ts").alias("activity_date"),
        col("copies").alias("bronze_rows"),
        (col("copies") - 1).alias("duplicate_rows"),
        rejection_reason().isNotNull().cast("long").alias("rejected_rows"),
    )
    silver = lake.silver.read().selectExpr("activity_date", "1L AS silver_rows")
    gold = [
        lake.gold[metric].read().selectExpr("activity_date", f"total_events AS {name}")
        for metric, name in ((DAU, "dau_events"), (REGION_ENGAGEMENT, "region_events"))
    ]
    layer_counts = union_all([bronze, silver, *gold])
    count_columns = [name for name in layer_counts.columns if name != "activity_date"]
    balanced = expr("""bronze_rows = duplicate_rows + rejected_rows + silver_rows
           AND dau_events = silver_rows AND region_events = silver_rows""")
    return (
        layer_counts.groupBy("activity_date")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .withColumn("balanced", balanced)
    )


def check_constraints(lake: Lake) -> DataFrame:
    """Count NOT NULL, length and primary key violations for each Gold dataset.

    Raises `SchemaMismatch` if the stored columns or types differ from the table definition.
    """
    return union_all(
        map_concurrently(
            lake.spark, lambda metric: _check_metric_constraints(lake, metric), METRICS
        )
    )


def _check_metric_constraints(lake: Lake, metric: Metric) -> DataFrame:
    table = GOLD_TABLES[metric]
    # Infer the schema from the files, since applying the declared one would hide mismatches.
    stored = lake.spark.read.parquet(lake.gold[metric].path, mergeSchema=True)
    actual = stored.schema.simpleString()
    expected = table.schema.simpleString()
    if actual != expected:
        raise SchemaMismatch(
            f"{metric.name} is stored as {actual} but defined as {expected}"
        )
    counts_by_key = stored.groupBy(*table.key).agg(
        count("*").alias("copies"),
        count_if(table.has_null()).alias("with_null"),
        count_if(table.is_too_long()).alias("too_long"),
    )
    return counts_by_key.selectExpr(
        f"'{metric.name}' AS dataset",
        "coalesce(sum(copies), 0) AS row_count",
        "coalesce(sum(with_null), 0) AS null_rows",
        "coalesce(sum(too_long), 0) AS too_long_rows",
        "count_if(copies > 1) AS duplicate_keys",
    ).withColumn("loadable", expr("null_rows + too_long_rows + duplicate_keys = 0"))
