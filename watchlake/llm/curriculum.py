"""Mix data sources to target weights, following a curriculum that varies over training.

A source's *schedule* is a piecewise linear function giving its relative weight at evenly spaced
time points from the start of training to the end. It is scaled to integrate to the source's token
target, so its integral up to any time is the source's cumulative token demand. Documents are
ordered by a seeded hash, and that order repeats on every pass. Inverting the cumulative demand at
a document's token offset gives its scheduled time, and the cumulative demand of all sources at
that time is its position in the training order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    element_at,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from watchlake.llm.columns import unnest_columns, nest_columns
from watchlake.operators.rows import join_null_safe
from watchlake.session import task_count
from watchlake.sources.scratch import materialize

_RANGES_PER_TASK = 16


def plan_curriculum(
    documents: DataFrame,
    recipe: DataFrame,
    size: str = "size",
    source: str = "source",
    key: str = "doc_id",
    budget_share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, `target`, `taken` and `positions` (one entry per time a row is sampled).

    `recipe` has one row per source with `source`, `weight` and `schedule`, an array of two or more
    weights with the same length in every row. The budget, `budget_share` of all tokens, is
    allocated by weight. Each target is capped at `max_passes` times the source's size, and the
    excess is redistributed to the other sources.

    Documents are never split, so each source ends up within half a document of its target. Null is
    a valid source, sources missing from the recipe get no tokens, and rows with a null or zero
    size are never sampled. Duplicate rows are scheduled separately. The result is deterministic
    given the keys, sizes and `seed`.

    Each source is split into hash ranges that are pre-aggregated, so no task sorts a whole source.
    """
    range_bits = (_RANGES_PER_TASK * task_count(documents.sparkSession)).bit_length()
    hashed_df = nest_columns(
        documents,
        source=col(source),
        size=greatest(col(size).cast("long"), lit(0)),
        lot=xxhash64(lit(seed), key, size),
    ).withColumn("stretch", shiftright("lot", 64 - range_bits))
    ranges_df = materialize(
        hashed_df.groupBy("source", "stretch").agg(F.sum("size").alias("tokens"))
    )
    sizes_df = ranges_df.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    demands_df = _compute_source_demands(sizes_df, recipe, budget_share, max_passes)

    source_window = Window.partitionBy("source").orderBy("stretch")
    range_offset = F.sum("tokens").over(source_window) - col("tokens")
    offsets_df = join_null_safe(
        ranges_df.withColumn("earlier", range_offset), demands_df, ["source"]
    )
    # The join and the window share one non-null key, so rows are shuffled only once.
    range_key = struct("source", "stretch")
    range_window = (
        Window.partitionBy("place")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoints_df = (
        hashed_df.select("row", "size", "lot", range_key.alias("place"))
        .join(offsets_df.withColumn("place", range_key), "place", "left")
        .withColumn(
            "middle",
            col("earlier") + F.sum("size").over(range_window) - col("size") / 2,
        )
    )

    pass_offsets = array(
        *(col("middle") + col("source_size") * n for n in range(max_passes))
    )
    sampled_offsets = F.filter(
        pass_offsets, lambda tokens: (tokens < col("target")) & (col("size") > 0)
    )
    times = transform(
        sampled_offsets,
        lambda tokens: _invert_cumulative_demand(tokens, col("rates"), col("due_by")),
    )
    rates, cumulative = _total_demand(demands_df)
    positions = transform(
        times, lambda time: _cumulative_demand_at(time, rates, cumulative)
    )
    return unnest_columns(
        midpoints_df.withColumn("positions", positions),
        "source_size",
        "target",
        taken=col("size") * F.size("positions"),
        positions=col("positions"),
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Return one row per sample with a zero-based `pass_number`, globally sorted by `position`."""
    samples_df = nest_columns(plan, positions=col("positions")).select(
        "row", posexplode("positions").alias("pass_number", "position")
    )
    return (
        unnest_columns(samples_df, "pass_number", "position")
        .drop("positions")
        .orderBy("position")
    )


def _compute_source_demands(
    sizes_df: DataFrame, recipe: DataFrame, budget_share: float, max_passes: int
) -> DataFrame:
    """Compute each source's `target`, plus `rates` and cumulative `due_by` per schedule point."""
    sources_df = materialize(
        join_null_safe(
            sizes_df, recipe.select("source", "weight", "schedule"), ["source"], "left"
        )
        .withColumn("weight", coalesce(col("weight").cast("double"), lit(0.0)))
        .withColumn("limit", col("source_size") * float(max_passes))
    )
    _validate_recipe(sources_df.filter("weight != 0"))
    tokens_per_weight = _tokens_per_weight(sources_df, budget_share)
    area = element_at(_integrate_schedule(col("schedule")), -1)
    return (
        sources_df.withColumn(
            "target", least("limit", col("weight") * tokens_per_weight)
        )
        .withColumn("scale", try_divide("target", area))
        .withColumn(
            "rates", transform("schedule", lambda weight: weight * col("scale"))
        )
        .withColumn("due_by", _integrate_schedule(col("rates")))
        .select("source", "source_size", "target", "rates", "due_by")
    )


def _validate_recipe(sources_df: DataFrame) -> None:
    is_valid = sources_df.selectExpr(
        """count(*) = count_if(weight > 0 AND size(schedule) > 1
                               AND array_min(schedule) >= 0 AND array_max(schedule) > 0)
           AND count(*) = count(DISTINCT struct(source))
           AND min(size(schedule)) <=> max(size(schedule))"""
    ).first()[0]
    if not is_valid:
        raise ValueError(
            "a recipe needs one row per source, no negative weight, and schedules of one length "
            "with two or more weights, not all 0"
        )


def _tokens_per_weight(sources_df: DataFrame, budget_share: float) -> float:
    """Compute tokens per unit weight by water-filling, redistributing capped sources' excess."""
    level = 0.0
    while True:
        is_capped = col("limit") <= col("weight") * level
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, col("limit")).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_level = sources_df.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _total_demand(demands_df: DataFrame) -> tuple[Column, Column]:
    """Sum `rates` and `due_by` across all sources and return them as array literals."""
    totals = (
        demands_df.select(posexplode(arrays_zip("rates", "due_by")))
        .groupBy("pos")
        .agg(F.sum("col.rates").alias("rate"), F.sum("col.due_by").alias("due"))
        .collect()
    )
    columns = ([row[name] for row in sorted(totals)] for name in ("rate", "due"))
    return tuple(lit(values).cast("array<double>") for values in columns)


def _integrate_schedule(rates: Column) -> Column:
    """Compute the cumulative trapezoidal integral of a schedule with unit spacing."""

    def integrate_up_to(rate: Column, index: Column) -> Column:
        total = aggregate(
            F.slice(rates, 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return total - (get(rates, 0) + rate) / 2

    return transform(rates, integrate_up_to)


def _cumulative_demand_at(time: Column, rates: Column, cumulative: Column) -> Column:
    """Return the cumulative token demand at the given time."""
    step = least(floor(time).cast("int"), F.size(rates) - 2)
    rate, elapsed = get(rates, step), time - step
    return get(cumulative, step) + elapsed * (
        rate + (get(rates, step + 1) - rate) * elapsed / 2
    )


def _invert_cumulative_demand(
    tokens: Column, rates: Column, cumulative: Column
) -> Column:
    """Invert `_cumulative_demand_at`, using a quadratic formula variant that handles zero slope."""
    step = (
        least(
            F.size(F.filter(cumulative, lambda demand: demand < tokens)),
            F.size(rates) - 1,
        )
        - 1
    )
    rate = get(rates, step)
    remaining = tokens - get(cumulative, step)
    discriminant = rate * rate + 2 * (get(rates, step + 1) - rate) * remaining
    elapsed = try_divide(2 * remaining, rate + sqrt(greatest(discriminant, lit(0.0))))
    return step + coalesce(elapsed, lit(0.0))
