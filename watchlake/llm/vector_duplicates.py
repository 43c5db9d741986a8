"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products.

A unit vector equals its int8 code times a scale, plus a quantisation error of known norm e. By
Cauchy-Schwarz, the scaled dot product of two codes is within e + e' + e e' of the cosine
similarity. Only pairs whose upper bound reaches the threshold are recomputed in double precision,
so the links match a brute-force search exactly.

Tiles that cannot contain a link are pruned. Each vector is a "resident" of its nearest pivot's
Voronoi cell, and is replicated as a "guest" to a higher-numbered cell only if it lies within the
link radius of the hyperplane between the two pivots. A label uses one pivot per block of vectors,
so a small label has one cell and no replication. Cells of any size are split into blocks, so a
large label or cluster is never processed by a single task.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from watchlake.llm import arrays, vectors
from watchlake.llm.links import TILE_RESULT_SCHEMA, TileLinks, with_connected_components
from watchlake.operators.rows import (
    join_null_safe,
    repartition_for_fanout,
    with_group_aggregates,
)
from watchlake.sources.scratch import Workspace

# Cap on the number of values in the pivot matrix, which is collected and sent to every task.
# Fewer pivots give larger cells but never change the result.
_PIVOT_VALUES = 1 << 20
_CHUNK_ROWS = 256
# Well above the rounding error of the double-precision calculations.
_TOLERANCE = 1e-9


def link_near_duplicates(
    embeddings: DataFrame,
    vector_col: str = "embedding",
    key_col: str = "vec_id",
    label_col: str = "label",
    threshold: float = 0.98,
    block_rows: int = 1_024,
) -> DataFrame:
    """Link rows that share a label and have a cosine similarity of at least `threshold`.

    Returns one row per input row: `vec_id` (from `key_col`), `n_links`, `component_id` (the minimum
    key in its connected component) and `kept` (whether that is its own key). Other columns are
    ignored.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Duplicate rows link to each other. Shorter vectors are zero-padded, and a
    null key is the minimum only if all keys in the component are null.
    """
    rows = embeddings.select(
        col(key_col).alias("vec_id"),
        col(label_col).alias("label"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    with Workspace(rows.sparkSession) as workspace:
        items = workspace.save(
            vectors.filter_valid_vectors(rows.filter("label IS NOT NULL"))
            .groupBy("label", "vector")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("least_id"))
            .withColumn("item", monotonically_increasing_id())
        )
        num_cells = ceil(count("*") / block_rows).alias("cells")
        label_stats = workspace.save(
            items.groupBy("label").agg(num_cells, expr("max(size(vector)) AS size"))
        )
        pivots = _select_pivots(items, label_stats)
        assign_cells = partial(_assign_cells, pivots=pivots, threshold=threshold)
        unassigned = join_null_safe(items, label_stats, ["label"]).select(
            "item", "vector", "cells"
        )
        assignments = workspace.save(
            unassigned.mapInArrow(
                assign_cells, "item long, cell long, is_guest boolean"
            )
        )
        tile_keys = ["label", "cell", "low", "high"]
        tile_members = _assign_tiles(
            assignments.join(items.select("item", "label"), "item"), block_rows
        ).join(items.select("item", "vector", "copies"), "item")
        link_tile = partial(_link_tile, dimensions=pivots.shape[1], threshold=threshold)
        tile_results = (
            repartition_for_fanout(tile_members, *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(lambda t: link_tile(t), TILE_RESULT_SCHEMA)
        )
        components = with_connected_components(
            items, "item", workspace.save(tile_results)
        )
        with_component_ids = with_group_aggregates(
            components, ["component"], F.min("least_id").alias("component_id")
        )
        link_results = workspace.result(
            with_component_ids.select("label", "vector", "n_links", "component_id")
        )
    return join_null_safe(rows, link_results, ["label", "vector"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept",
    )


class QuantisedVectors:
    """Unit vectors quantised to int8, with the norm of each vector's quantisation error."""

    def __init__(self, unit_vectors: np.ndarray) -> None:
        self._codes, self._steps = vectors.quantise(unit_vectors)
        self._errors = (
            np.linalg.norm(unit_vectors - self._codes * self._steps[:, None], axis=1)
            + _TOLERANCE
        )

    def upper_bounds(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return pairwise cosine similarity upper bounds for the vectors at these indices."""
        products = (
            vectors.upcast_codes(self._codes[rows])
            @ vectors.upcast_codes(self._codes[columns]).T
        )
        margins = np.outer(1 + self._errors[rows], 1 + self._errors[columns]) - 1
        return products * np.outer(self._steps[rows], self._steps[columns]) + margins


def _select_pivots(items: DataFrame, label_stats: DataFrame) -> np.ndarray:
    """Sample by hash one unit-length pivot per cell of the largest label, up to the size cap."""
    max_cells, dimensions = label_stats.selectExpr(
        "nvl(max(cells), 1)", "nvl(max(size), 1)"
    ).first()
    num_pivots = max(1, min(max_cells, _PIVOT_VALUES // dimensions))
    sampled_rows = items.select("vector").orderBy(xxhash64("vector")).take(num_pivots)
    pivot_vectors = pa.array(
        [row.vector for row in sampled_rows], pa.list_(pa.float64())
    )
    return _normalise_rows(vectors.to_padded_matrix(pivot_vectors, dimensions))


def _assign_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Assign each item to its nearest cell and any later cell of its label that may hold a match."""
    cell_ids = np.arange(len(pivots))
    radius = math.sqrt(max(2 - 2 * threshold, 0) + _TOLERANCE)
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_ROWS):
            items = batch.slice(start, _CHUNK_ROWS)
            similarities = (
                _normalise_rows(
                    vectors.to_padded_matrix(items["vector"], pivots.shape[1])
                )
                @ pivots.T
            )
            similarities[cell_ids >= items["cells"].to_numpy()[:, None]] = -np.inf
            nearest_cell = similarities.argmax(axis=1)
            pivot_distances = np.sqrt(
                2 - 2 * (pivots[nearest_cell] @ pivots.T) + _TOLERANCE
            )
            is_near = (
                similarities.max(axis=1, keepdims=True) - similarities
                <= radius * pivot_distances + _TOLERANCE
            )
            row, cell = np.nonzero(is_near & (cell_ids >= nearest_cell[:, None]))
            yield pa.record_batch(
                {
                    "item": items["item"].take(row),
                    "cell": cell,
                    "is_guest": cell != nearest_cell[row],
                }
            )


def _assign_tiles(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Explode each cell assignment into one row per tile that it belongs to.

    Guest blocks are numbered after resident blocks. A tile pairs the resident block `low` with a
    block `high`, where `high >= low`.
    """
    with_block_counts = with_group_aggregates(
        assignments,
        ["label", "cell"],
        expr(f"ceil(count_if(NOT is_guest) / {block_rows}) AS residents"),
        expr(f"ceil(count_if(is_guest) / {block_rows}) AS guests"),
    )
    block_pairs = with_block_counts.filter("residents > 0").selectExpr(
        *("item", "label", "cell"),
        "if(is_guest, residents + pmod(hash(item), guests), pmod(hash(item), residents)) AS block",
        "explode(sequence(0L, residents + if(is_guest, 0, guests) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )


def _link_tile(tile: pa.Table, dimensions: int, threshold: float) -> pa.Table:
    items, copies, block, low, high = arrays.columns_to_numpy(
        tile, "item", "copies", "block", "low", "high"
    )
    matrix = vectors.to_padded_matrix(tile["vector"].combine_chunks(), dimensions)
    norms = np.linalg.norm(matrix, axis=1)
    quantised = QuantisedVectors(_normalise_rows(matrix))
    links = TileLinks(items, copies)
    rows = np.flatnonzero(block == low)
    columns = np.flatnonzero(block == high)
    is_candidate = quantised.upper_bounds(rows, columns) >= threshold
    if low[0] == high[0]:
        is_candidate = np.triu(is_candidate, 1)
    for index in np.flatnonzero(is_candidate.any(axis=1)):
        row = rows[index]
        candidates = columns[is_candidate[index]]
        similarities = (
            matrix[candidates] @ matrix[row] / (norms[candidates] * norms[row])
        )
        links.add(row, candidates[similarities >= threshold])
    return links.report()


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
