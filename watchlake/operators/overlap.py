"""Exact set similarity joins by minimum overlap and by top-k Jaccard similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
)

from watchlake.operators.ranking import top_k
from watchlake.operators.rows import repartition_for_fanout, with_group_aggregates
from watchlake.sources.scratch import materialize

_SETS_PER_TILE = 256
# A set's heavy hitters are encoded as a bitmask in a single long.
_MASK_BITS = 62


def most_similar_sets(memberships: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return each set's top `k` matches as (set_a, place, set_b, shared, jaccard).

    Matches must share at least `min_shared` members. Joining on heavy hitters (members that occur
    in nearly all sets) would approach a cross join, so sets are joined only on their other members
    and grouped by heavy-hitter bitmask. Among a group's sets that share only heavy hitters with a
    given set, the smallest are the most similar, so only those are added as candidates. The result
    is exact; ties are broken by lowest `set_b`.
    """
    memberships = materialize(memberships)
    heavy_hitters = _find_heavy_hitters(memberships, k)
    sets = materialize(_sizes_and_masks(memberships, heavy_hitters))
    tail_memberships = memberships.filter(~col("member").isin(heavy_hitters))
    pairs = overlapping_sets(
        tail_memberships, max(1, min_shared - len(heavy_hitters))
    ).selectExpr("stack(2, set_a, set_b, set_b, set_a) AS (set_a, set_b)", "shared")
    if len(heavy_hitters) >= min_shared:
        pairs = pairs.unionByName(_heavy_hitter_candidates(sets, k, min_shared))
        pairs = pairs.groupBy("set_a", "set_b").agg(F.max("shared").alias("shared"))
    for side in "ab":
        pairs = pairs.join(
            sets.toDF(f"set_{side}", f"size_{side}", f"mask_{side}"), f"set_{side}"
        )
    scored = (
        pairs.withColumn("shared", expr("shared + bit_count(mask_a & mask_b)"))
        .filter(col("shared") >= min_shared)
        .selectExpr(
            "set_a", "set_b", "shared", "shared / (size_a + size_b - shared) AS jaccard"
        )
    )
    top_matches = top_k(scored, ["set_a"], [desc("jaccard"), "set_b"], k)
    return top_matches.select("set_a", "place", "set_b", "shared", "jaccard")


def overlapping_sets(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Find all pairs of sets that share at least `min_shared` members.

    Takes distinct (set_id, member) rows and returns (set_a, set_b, size_a, size_b, shared) with
    set_a < set_b.

    A self-join on member is quadratic for hot keys, such as a shared account. Prefix filtering
    avoids this without losing pairs: each set's `min_shared` - 1 most frequent members are
    deferred, and any qualifying pair still joins on its least frequent shared member. Deferred
    members are then checked only for the resulting candidate pairs.
    """
    with_frequencies = materialize(
        with_group_aggregates(memberships, ["member"], count("*").alias("load"))
    )
    if min_shared == 1:
        sizes = with_frequencies.groupBy("set_id").count()
        pairs = _count_prefix_overlaps(with_frequencies).withColumnRenamed(
            "met", "shared"
        )
        for side in "ab":
            pairs = pairs.join(sizes.toDF(f"set_{side}", f"size_{side}"), f"set_{side}")
        return pairs.select("set_a", "set_b", "size_a", "size_b", "shared")
    sets = materialize(_sizes_and_deferred_members(with_frequencies, min_shared - 1))
    prefixes = (
        with_frequencies.join(sets, "set_id")
        .filter("NOT array_contains(deferred, member)")
        .select(*with_frequencies.columns)
    )
    pairs = _count_prefix_overlaps(prefixes)
    for side in "ab":
        set_metadata = sets.toDF(f"set_{side}", f"size_{side}", f"deferred_{side}")
        pairs = pairs.join(set_metadata, f"set_{side}")
    return _add_deferred_members(pairs, with_frequencies).filter(
        col("shared") >= min_shared
    )


def _find_heavy_hitters(memberships: DataFrame, k: int) -> list:
    """Return the most frequent members, with a cutoff that minimises estimated candidate pairs."""
    frequencies = memberships.groupBy("member").agg(count("*").alias("load"))
    most_frequent = frequencies.orderBy(desc("load"), "member").take(_MASK_BITS)
    members = [row.member for row in most_frequent]
    cutoff_stats = (
        _sizes_and_masks(memberships, members)
        .withColumn("heavy", expr(f"explode(sequence(0, {len(members)}))"))
        .groupBy("heavy")
        .agg(count("*"), expr("count(DISTINCT mask & (shiftleft(1L, heavy) - 1))"))
        .collect()
    )
    costs = [
        (
            num_sets * num_groups * (k + 1)
            + sum(row.load**2 for row in most_frequent[cutoff:]),
            cutoff,
        )
        for cutoff, num_sets, num_groups in cutoff_stats
    ]
    return members[: min(costs, default=(0, 0))[1]]


def _sizes_and_masks(memberships: DataFrame, heavy_hitters: list) -> DataFrame:
    """Return (set_id, size, mask), where `mask` has one bit per heavy hitter."""
    position = (
        array_position(lit(heavy_hitters), col("member")) if heavy_hitters else lit(0)
    )
    return (
        memberships.withColumn("place", position.cast("int"))
        .groupBy("set_id")
        .agg(
            count("*").alias("size"), expr("bit_or(shiftleft(1L, place)) DIV 2 AS mask")
        )
    )


def _heavy_hitter_candidates(sets: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Pair each set with the smallest sets of every bitmask group sharing enough heavy hitters.

    Takes up to `k` + 1 sets per group to allow for dropping self-pairs.
    """
    mask_bits = (
        sets.selectExpr("mask AS set_id")
        .distinct()
        .withColumn("member", expr(f"explode(sequence(0, {_MASK_BITS - 1}))"))
        .filter("getbit(set_id, member) = 1")
    )
    self_pairs = sets.filter(bit_count("mask") >= min_shared).selectExpr(
        "mask", "mask AS other"
    )
    mask_pairs = overlapping_sets(mask_bits, min_shared).selectExpr(
        "stack(2, set_a, set_b, set_b, set_a) AS (mask, other)"
    )
    smallest_sets = top_k(sets, ["mask"], ["size", "set_id"], k + 1)
    candidates = mask_pairs.unionByName(self_pairs.distinct()).join(
        smallest_sets.selectExpr("mask AS other", "set_id AS set_b"), "other"
    )
    return (
        repartition_for_fanout(sets, "set_id")
        .join(materialize(candidates), "mask")
        .filter("set_id != set_b")
        .selectExpr("set_id AS set_a", "set_b", "0L AS shared")
    )


def _sizes_and_deferred_members(memberships: DataFrame, num_deferred: int) -> DataFrame:
    """Return (set_id, size, deferred) for sets with more than `num_deferred` members."""
    most_frequent = top_k(
        memberships, ["set_id"], [desc("load"), "member"], num_deferred
    )
    deferred = most_frequent.groupBy("set_id").agg(
        collect_list("member").alias("deferred")
    )
    sizes = (
        memberships.groupBy("set_id")
        .agg(count("*").alias("size"))
        .filter(col("size") > num_deferred)
    )
    return sizes.join(deferred, "set_id", "left").selectExpr(
        "set_id", "size", "coalesce(deferred, array()) AS deferred"
    )


def _count_prefix_overlaps(prefixes: DataFrame) -> DataFrame:
    """Return (set_a, set_b, met), where `met` counts the members in both sets' prefixes.

    Members that still occur in many sets are salted into tiles to spread the join across tasks.
    """
    num_tiles = f"ceil(load / {_SETS_PER_TILE})"
    salted = prefixes.selectExpr(
        "member", f"pmod(xxhash64(set_id), {num_tiles}) AS tile", "set_id AS set_a"
    )
    replicated = prefixes.selectExpr(
        "member", f"explode(sequence(0L, {num_tiles} - 1)) AS tile", "set_id AS set_b"
    )
    join_keys = ["member", "tile"]
    return (
        repartition_for_fanout(salted, *join_keys)
        .join(repartition_for_fanout(replicated, *join_keys), join_keys)
        .filter("set_a < set_b")
        .groupBy("set_a", "set_b")
        .agg(count("*").alias("met"))
    )


def _add_deferred_members(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add shared deferred members to each pair's overlap count.

    A member deferred by only one set is looked up in the other set.
    """
    lookups = pairs.selectExpr(
        "*", "array_intersect(deferred_a, deferred_b) AS deferred_by_both"
    ).selectExpr(
        "set_a",
        "set_b",
        "size_a",
        "size_b",
        "deferred_a",
        "met + size(deferred_by_both) AS certain",
        "explode_outer(array_except(deferred_a || deferred_b, deferred_by_both)) AS member",
    )
    return (
        lookups.withColumn(
            "set_id", expr("if(array_contains(deferred_a, member), set_b, set_a)")
        )
        .join(memberships, ["set_id", "member"], "left")
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg((F.max("certain") + count("load")).alias("shared"))
    )
