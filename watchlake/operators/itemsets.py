"""Frequent itemset mining by pattern growth, with one pass per itemset size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, sort_array

from watchlake.operators.rows import join_null_safe, repartition_for_fanout, union_all
from watchlake.sources.scratch import checkpoint, materialize


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return (items, baskets) for every itemset with a support count of at least `min_baskets`.

    `basket_items` must contain distinct (basket, item) rows.

    Each pass extends the frequent itemsets with co-occurring items that sort after them, and prunes
    each basket to the items that can extend an itemset further. This is FP-growth with conditional
    databases stored as rows. `pyspark.ml.fpm` builds each one as a tree in a single task, which
    runs out of memory on popular items.

    Only frequent items are collected per basket, so array size is bounded by the total row count
    divided by `min_baskets`, regardless of the largest basket's size.
    """
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    itemsets = [frequent_items.selectExpr("array(item) AS items", "baskets")]
    suffixes = (
        basket_items.join(frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .selectExpr("slice(rest, 1, 0) AS items", "rest", "1L AS baskets")
    )
    while True:
        suffixes = checkpoint(_merge_equal_suffixes(suffixes))
        if suffixes.isEmpty():
            return union_all(itemsets)
        projections = suffixes.selectExpr(
            "*", "posexplode(rest) AS (index, item)"
        ).selectExpr(
            "array_append(items, item) AS items",
            "slice(rest, index + 2, size(rest)) AS rest",
            "baskets",
        )
        extensions = materialize(
            projections.withColumn("item", explode("rest"))
            .groupBy("items", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_baskets)
        )
        itemsets.append(
            extensions.selectExpr("array_append(items, item) AS items", "baskets")
        )
        extension_items = extensions.groupBy("items").agg(
            collect_list("item").alias("useful")
        )
        suffixes = join_null_safe(projections, extension_items, ["items"]).selectExpr(
            "items", "sort_array(array_intersect(rest, useful)) AS rest", "baskets"
        )


def _merge_equal_suffixes(suffixes: DataFrame) -> DataFrame:
    """Drop suffixes too short to yield a new itemset and merge duplicates, summing their counts."""
    merged = (
        suffixes.filter("size(rest) > 1")
        .groupBy("items", "rest")
        .agg(F.sum("baskets").alias("baskets"))
    )
    return repartition_for_fanout(merged, "items", "rest")
