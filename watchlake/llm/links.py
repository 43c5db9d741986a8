"""Reduce a similarity join to link counts and connected components without materializing pairs.

The join compares items in *tiles*, and each pair belongs to exactly one tile. A tile emits one row
per linked item, so a dense cluster's output scales with its items per tile rather than its pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from watchlake.operators.graph import connected_components

TILE_RESULT_SCHEMA = "item long, links long, root long"


class TileLinks:
    """Accumulates the links in one tile as per-item counts and a spanning forest.

    Each item represents `copies` duplicate rows, and links to it are weighted by that count.
    """

    def __init__(self, item_ids: np.ndarray, copies: np.ndarray) -> None:
        self._items, self._copies = item_ids, copies
        self._links = np.zeros(len(item_ids), np.int64)
        self._roots = np.arange(len(item_ids))

    def add(self, row: int, neighbors: np.ndarray) -> None:
        """Link `row` to `neighbors`, which must be distinct and must not include `row`."""
        if len(neighbors) == 0:
            return
        self._links[row] += self._copies[neighbors].sum()
        self._links[neighbors] += self._copies[row]
        is_merged = np.zeros(len(self._roots), bool)
        is_merged[self._roots[neighbors]] = True
        self._roots[is_merged[self._roots]] = self._roots[row]

    def report(self) -> pa.Table:
        """Return one row per linked item, matching `TILE_RESULT_SCHEMA`."""
        columns = {
            "item": self._items,
            "links": self._links,
            "root": self._items[self._roots],
        }
        return pa.table(columns).filter(self._links > 0)


def with_connected_components(
    items_df: DataFrame, id_column: str, tile_results_df: DataFrame
) -> DataFrame:
    """Add each item's connected `component` and `n_links`, the link count of each of its copies.

    `items_df` must have a unique `id_column` and `copies`. `tile_results_df` must be materialized.
    """
    links_df = tile_results_df.groupBy(col("item").alias(id_column)).agg(
        F.sum("links").alias("links")
    )
    components_df = connected_components(
        tile_results_df.selectExpr("item AS source", "root AS target")
    )
    return (
        items_df.join(links_df, id_column, "left")
        .join(components_df.withColumnRenamed("node", id_column), id_column, "left")
        .withColumn("component", coalesce("component", id_column))
        .withColumn("n_links", expr("coalesce(links, 0) + copies - 1"))
        .drop("links")
    )
