"""DataFrame helpers for unions, null-safe joins and row replication."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from watchlake.session import task_count

MAX_BROADCAST_ROWS = 500_000

_MAX_INLINE_COPIES = 8
_MIN_BLOCK_ROWS = 1_024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on `keys`, keeping the left key columns.

    Unless one side is broadcast, both are reshuffled. This lets adaptive query execution split a
    skewed key, which it cannot do when a plain join reuses an aggregation's partitioning.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without moving a group to one task, as a window would."""
    return join_null_safe(df, df.groupBy(*keys).agg(*aggregates), keys)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows`. Use on narrow, cheap-to-count data."""
    return broadcast(df) if df.count() <= max_rows else df


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `target` with `changes` applied, inserting new keys and replacing matching rows.

    Keys must be non-null. A full outer join reads `changes` once; an anti join plus a union would
    compute it twice.
    """
    value_cols = ", ".join(f"`{name}`" for name in target.columns if name not in keys)
    old = target.selectExpr(*keys, f"struct({value_cols}) AS old")
    new = changes.selectExpr(*keys, f"struct({value_cols}) AS new")
    latest = old.join(new, list(keys), "full").selectExpr(
        *keys, "coalesce(new, old) AS latest"
    )
    return latest.selectExpr(*keys, "latest.*")


def repeat_rows(
    df: DataFrame, times: Column, position_col: str = "position"
) -> DataFrame:
    """Repeat each row `times` times, numbering the copies from 1 in `position_col`.

    Small counts are exploded without a shuffle. Larger counts are split into blocks and
    repartitioned first, so a row with a huge count causes neither a huge array nor a straggler.
    """
    with_counts = df.withColumn("_times", times.cast("long"))
    inline_copies = with_counts.filter(
        col("_times").between(1, _MAX_INLINE_COPIES)
    ).withColumn(position_col, expr("explode(sequence(1L, _times))"))
    blocks = (
        with_counts.filter(col("_times") > _MAX_INLINE_COPIES)
        .withColumn("_length", expr(f"greatest({_MIN_BLOCK_ROWS}, ceil(sqrt(_times)))"))
        .withColumn("_start", expr("explode(sequence(1L, _times, _length))"))
    )
    positions = expr("explode(sequence(_start, least(_start + _length - 1, _times)))")
    block_copies = repartition_for_fanout(blocks, *df.columns, "_start").withColumn(
        position_col, positions
    )
    return inline_copies.unionByName(block_copies.drop("_length", "_start")).drop(
        "_times"
    )


def repartition_for_fanout(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across all cores before a fan-out step.

    Adaptive query execution sizes tasks by input bytes and would coalesce such small inputs into
    one task; an explicit partition count prevents that.
    """
    return df.repartition(task_count(df.sparkSession), *columns)
