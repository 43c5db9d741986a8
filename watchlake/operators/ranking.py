"""Ranking, top-k and exact order statistics that avoid sorting a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    log2,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from watchlake.operators.rows import join_null_safe
from watchlake.sources.scratch import checkpoint

_BUCKETS_PER_DOUBLING = 1_024


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `place`.

    Spark also applies the limit map-side, so a skewed group shuffles only `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by smallest value."""
    return expr(
        f"min(if({value_col} IS NULL, NULL, struct(-{count_col}, {value_col}))).{value_col}"
    )


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each row's 0-based `position` in the global sort order, and `total_rows`.

    Rows are range-partitioned, sorted and counted in parallel; only the per-partition counts go to
    a single task. Checkpoints keep the sampled input and the generated row IDs stable.
    """
    sorted_df = checkpoint(
        checkpoint(df)
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    running_window = Window.orderBy("_range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("rows"), F.min("_id").alias("first_id"))
        .select(
            "_range",
            (F.sum("rows").over(running_window) - col("rows") - col("first_id")).alias(
                "_offset"
            ),
            F.sum("rows").over(full_window).alias("total_rows"),
        )
    )
    return (
        sorted_df.join(offsets, "_range")
        .withColumn("position", col("_id") + col("_offset"))
        .drop("_range", "_id", "_offset")
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact order statistics of a positive column: one row per group, one column per rank.

    Each function in `ranks` maps the group size to a 1-based rank. A fine-grained histogram
    locates the ranks, and only the buckets that contain one are sorted.
    """
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
        .withColumn("band", floor(log2(value_col) * _BUCKETS_PER_DOUBLING))
    )
    window = Window.partitionBy(*keys)
    histogram = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("band_size"))
        .withColumn("group_size", F.sum("band_size").over(window))
        .withColumn(
            "below", F.sum("band_size").over(window.orderBy("band")) - col("band_size")
        )
    )
    bucket_ranks = {
        name: rank_fn(col("group_size")) - col("below")
        for name, rank_fn in ranks.items()
    }
    contains_rank = reduce(
        or_, (rank.between(1, col("band_size")) for rank in bucket_ranks.values())
    )
    running_count = F.sum("copies").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    return (
        join_null_safe(value_counts, histogram.filter(contains_rank), [*keys, "band"])
        .withColumn("reached", running_count)
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(col("reached") >= rank, col(value_col))).alias(name)
                for name, rank in bucket_ranks.items()
            )
        )
    )
