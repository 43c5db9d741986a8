"""Best-fit packing of documents into training sequences of several allowed lengths.

Documents are split only if they exceed the maximum sequence length, as in Ding et al. (2024),
"Fewer Truncations Improve Language Modeling". The choice and later shrinking of bin sizes follows
Friesen and Langston (1986), "Variable Sized Bin Packing".
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from watchlake.llm import arrays
from watchlake.operators.ranking import with_position
from watchlake.operators.rows import repeat_rows, repartition_for_fanout
from watchlake.sources.scratch import materialize

# Cost in tokens of each allowed sequence length: a fixed overhead, the tokens themselves, and
# attention, which is quadratic in the length.
DEFAULT_COSTS = {
    size: 64 + size + size**2 / 65_536 for size in (512, 1024, 2048, 4096, 8192)
}

_PIECE_COLUMNS = ("doc_id", "copy", "start", "length")
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "capacity", "filled")

# Use enough range shards to preserve the sort order to within 1% of the rows, provided each shard
# still fills enough maximum-length sequences that padding in its last one is negligible.
_ORDER_STEPS = 100
_SHARD_SEQUENCES = 16


def pack_sequences(
    documents: DataFrame,
    size: str = "size",
    key: str = "doc_id",
    costs: Mapping[int, float] = DEFAULT_COSTS,
    shard_pieces: int = 50_000,
    order: str | None = None,
) -> DataFrame:
    """Pack all document tokens into sequences whose lengths are keys of `costs`.

    Returns one row per piece: `doc_id` (the value of `key`), `copy` (1-based among rows with the
    same key and size), the piece's `start` and `length` in its document, its `sequence_id` and
    `offset`, and that sequence's `capacity` and `filled` length. Other input columns are ignored.

    A document whose size is null or not positive gets one row of length 0 without a sequence.
    Duplicate rows and null keys are packed normally. Ties are broken by key for determinism.

    Pieces are hash-partitioned into shards of about `shard_pieces`, each with a representative
    length distribution and packed independently. Only keys and lengths are shuffled.

    If `order` names a column, shards are range-partitioned on it instead, and `copy` is numbered in
    that order. Sequence ids then increase, with gaps, across shards and by earliest piece within a
    shard, so documents are reordered only within their shard.
    """
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    max_length = max(costs)
    base_columns = col(key).alias("doc_id"), greatest(
        col(size).cast("long"), lit(0)
    ).alias("size")
    if order is None:
        pieces, shard_count = _shard_by_hash(
            documents.select(*base_columns), max_length, shard_pieces
        )
        strides = (shard_count, 1)
    else:
        doc_sizes = documents.select(*base_columns, col(order).alias("order"))
        pieces, piece_count = _shard_by_range(doc_sizes, max_length, shard_pieces)
        strides = (1, piece_count)

    empty_pieces = pieces.filter("length = 0").select(*_PIECE_COLUMNS)
    schema = StructType(
        [
            *empty_pieces.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    pack = partial(_pack_shard, costs=dict(costs), strides=strides)
    sharded = repartition_for_fanout(pieces.filter("length > 0"), "shard").groupBy(
        "shard"
    )
    packed = sharded.applyInArrow(lambda rows: pack(rows), schema)
    return packed.unionByName(empty_pieces, allowMissingColumns=True)


def pack_best_fit(
    lengths: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Return the bin id and offset of each item. `lengths` should be sorted in descending order.

    Each item goes into the open bin with the least free space that fits it. If none fits, a new bin
    is opened at the size with the lowest cost per usable token, given the tokens left to pack.
    """
    bin_ids, offsets, bin_loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            candidate_sizes = (size for size in sorted(costs) if size >= length)
            free_space = min(
                candidate_sizes,
                key=lambda size: costs[size] / min(size, remaining_tokens),
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bin_ids, offsets


def find_cheapest_capacity(token_count: int, costs: Mapping[int, float]) -> int:
    """Return the lowest-cost allowed sequence length that fits `token_count` tokens."""
    return min((costs[size], size) for size in costs if size >= token_count)[1]


def _shard_by_hash(
    doc_sizes: DataFrame, max_length: int, shard_pieces: int
) -> tuple[DataFrame, int]:
    """Return the document pieces with a hash-based `shard`, and the shard count."""
    copy_counts = materialize(
        doc_sizes.groupBy("doc_id", "size").agg(count("*").alias("copies"))
    )
    piece_count = copy_counts.agg(
        F.sum(col("copies") * ceil(col("size") / max_length))
    ).first()[0]
    shard_count = max(1, math.ceil((piece_count or 0) / shard_pieces))
    pieces = _split_into_pieces(
        repeat_rows(copy_counts, col("copies"), "copy"), max_length
    ).select(*_PIECE_COLUMNS)
    return (
        pieces.withColumn("shard", pmod(xxhash64("*"), lit(shard_count))),
        shard_count,
    )


def _shard_by_range(
    doc_sizes: DataFrame, max_length: int, shard_pieces: int
) -> tuple[DataFrame, int]:
    """Return the pieces with their row's sort `position` and range `shard`, and the piece count."""
    numbered = with_position(doc_sizes, ["order", "doc_id", "size"]).drop("order")
    totals = numbered.agg(F.sum(ceil(col("size") / max_length)), F.sum("size")).first()
    piece_count, token_count = (total or 0 for total in totals)
    min_shards = min(_ORDER_STEPS, token_count // (_SHARD_SEQUENCES * max_length))
    shard_count = max(1, min_shards, math.ceil(piece_count / shard_pieces))
    copy_number = row_number().over(
        Window.partitionBy("doc_id", "size").orderBy("position")
    )
    shard_id = expr(f"position * {shard_count} DIV total_rows")
    pieces = _split_into_pieces(
        numbered.withColumns({"copy": copy_number.cast("long"), "shard": shard_id}),
        max_length,
    )
    return pieces.select(*_PIECE_COLUMNS, "position", "shard"), piece_count


def _split_into_pieces(doc_sizes: DataFrame, max_length: int) -> DataFrame:
    starts = expr(f"explode(sequence(0L, greatest(size - 1, 0L), {max_length}))")
    length = expr(f"least(size - start, {max_length})")
    return doc_sizes.withColumn("start", starts).withColumn("length", length)


def _pack_shard(
    pieces: pa.Table, costs: Mapping[int, float], strides: tuple[int, int]
) -> pa.Table:
    """Pack one shard's pieces. `strides` holds the sequence id increments per bin and per shard."""
    shard_id = pieces["shard"][0].as_py()
    tie_breakers = [(name, "ascending") for name in ("doc_id", "copy", "start")]
    pieces = pieces.drop_columns("shard").sort_by(
        [("length", "descending"), *tie_breakers]
    )
    lengths = pieces["length"].to_pylist()
    bin_ids, offsets = map(np.array, pack_best_fit(lengths, costs))
    if "position" in pieces.column_names:
        bins_by_position = bin_ids[
            np.lexsort(arrays.columns_to_numpy(pieces, "start", "position"))
        ]
        first_piece_idx = np.unique(bins_by_position, return_index=True)[1]
        bin_ids = first_piece_idx.argsort().argsort()[bin_ids]
    bin_loads = np.bincount(bin_ids, lengths).astype(np.int64)
    capacities = np.array(
        [
            find_cheapest_capacity(token_count, costs)
            for token_count in bin_loads.tolist()
        ]
    )
    placement = (
        bin_ids * strides[0] + shard_id * strides[1],
        offsets,
        capacities[bin_ids],
        bin_loads[bin_ids],
    )
    return pa.table(
        [*pieces.select(_PIECE_COLUMNS).columns, *placement],
        [*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS],
    )
