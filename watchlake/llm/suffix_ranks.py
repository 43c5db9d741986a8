"""A sparse suffix array of a corpus, ranked by distributed prefix doubling.

Ranking every suffix would shuffle dozens of bytes per byte of text on every pass, so only the
suffixes in a *synchronising set* are ranked (Kempa and Kociumaka, 2019). Whether a position is
sampled depends on the next few bytes, its *seed*, and samples are at most `gap` apart. Identical
strings are therefore sampled at the same offsets, and no repeat is missed.

Ranking uses doubling with discarding (Dementiev et al., 2008). Spark sorts the suffixes by their
rank and that of the suffix 1, 2, 4, ... samples ahead; each run of equal pairs gets a new rank. A
suffix is discarded once it is unique, and is finished once its ranked prefix reaches the threshold.

In periodic text, nearly every position would be sampled. Samples whose full context matches an
earlier sample in the same text are therefore deduplicated before the first sort.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    least,
    lit,
    monotonically_increasing_id,
)

from watchlake.llm import arrays
from watchlake.operators.rows import union_all
from watchlake.sources.scratch import Workspace

_GRAM_BYTES = 8
# A suffix's windows are tracked in a bitmask that must fit in one signed long.
_MAX_GAP = 62
# Only periodic text has more seeds within the threshold. Ranking shorter prefixes for it avoids
# extra passes over a few rows; the flank comparison covers the remaining bytes.
_MAX_SEEDS = 8
_SUFFIX_SCHEMA = "text_id long, position int, member int, lead int, reach int"


@dataclass(frozen=True)
class SamplingConfig:
    """Suffix sampling parameters needed to find all repeats of `window` bytes."""

    window: int

    def __post_init__(self) -> None:
        if self.gap < 1:
            raise ValueError(f"repeats must be at least {_GRAM_BYTES + 3} bytes long")

    @property
    def gap(self) -> int:
        """The maximum sample spacing: every window has a sample in its first `gap` positions."""
        return min(_MAX_GAP, (self.window - _GRAM_BYTES) // 3)

    @property
    def seed(self) -> int:
        """The number of bytes that determine whether a position is sampled."""
        return self.gap + _GRAM_BYTES

    @property
    def threshold(self) -> int:
        """The minimum number of bytes from a window's first sample to the end of the window."""
        return self.window - self.gap + 1


def sample_suffixes(texts_df: DataFrame, sampling: SamplingConfig) -> DataFrame:
    """Sample the suffixes to rank from `texts_df` (text_id, text), each with its hashed `seed`.

    `member` is the sample's index within its text, `lead` is the number of bytes since the previous
    sample, and `reach` counts the seeds that end within the threshold. Where samples were
    deduplicated, `echoed` is the length of the repeated span that starts `lead` bytes before the
    suffix; otherwise it is 0.
    """
    return texts_df.select("text_id", "text").mapInArrow(
        partial(_sample_batches, sampling=sampling),
        f"{_SUFFIX_SCHEMA}, echoed int, seed long",
    )


def find_shared_prefixes(
    sampled_df: DataFrame, sampling: SamplingConfig, workspace: Workspace
) -> DataFrame:
    """Rank suffixes by prefix doubling, discarding those found to be unique.

    Releases the saved table `sampled_df` and returns a `workspace` table with `text_id`,
    `position`, `lead`, `rank` and `length`. Suffixes with the same rank share their first
    `length` bytes.
    """
    table, ranked_df = _rerank(sampled_df.drop("echoed"), ["seed"], workspace)
    workspace.release(sampled_df)
    ranked_df = ranked_df.withColumn("length", lit(sampling.seed))
    saved_tables, finished_dfs, depth = [table], [], 1
    while True:
        finished_dfs.append(ranked_df.filter(col("reach") <= depth))
        if table.filter(col("reach") > depth).isEmpty():
            return workspace.save(
                union_all(finished_dfs).drop("member", "reach"), *saved_tables
            )
        table, ranked_df = _rerank(
            _rank_pairs(ranked_df, depth), ["head", "tail", "distance"], workspace
        )
        saved_tables.append(table)
        depth *= 2


def _rank_pairs(ranked_df: DataFrame, depth: int) -> DataFrame:
    """Join each unfinished suffix, ranked over `depth` seeds, to the suffix after those seeds.

    In the last step the two overlap so that the prefix stops at the threshold. A suffix whose
    partner was discarded is also unique, so the inner join drops it.
    """
    heads_df = ranked_df.filter(col("reach") > depth).withColumn(
        "partner", col("member") + least(lit(depth), col("reach") - depth)
    )
    tails_df = ranked_df.filter(col("reach") >= depth).selectExpr(
        "text_id",
        "member AS partner",
        "rank AS tail",
        "position AS start",
        "length AS rest",
    )
    return heads_df.join(tails_df, ["text_id", "partner"]).selectExpr(
        *("text_id", "position", "member", "lead", "reach"),
        *("rank AS head", "tail", "start - position AS distance"),
        "start - position + rest AS length",
    )


def _rerank(
    suffixes_df: DataFrame, keys: Sequence[str], workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Sort by `keys`, rank the runs and drop unique rows. Return the table and its ranked view.

    Range partitioning includes the position, so long runs are split across partitions to avoid
    skew. Each partition keeps the keys of its first and last row, which are used to reconcile
    split runs to a single rank.
    """
    sorted_df = (
        suffixes_df.repartitionByRange(*keys, "text_id", "position")
        .sortWithinPartitions(*keys)
        .withColumn("rank", monotonically_increasing_id())
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in sorted_df.dtypes)
    table = workspace.save(sorted_df.mapInArrow(partial(_rank_runs, keys=keys), schema))
    min_rank = F.min("rank").over(Window.partitionBy(*keys))
    # At most two rows per partition, so this is small enough to broadcast.
    boundaries_df = (
        table.filter(col(keys[0]).isNotNull())
        .select("rank", min_rank.alias("least"))
        .distinct()
    )
    ranked_df = table.join(broadcast(boundaries_df), "rank", "left")
    return table, ranked_df.withColumn("rank", coalesce("least", "rank")).drop(
        "least", *keys
    )


def _rank_runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Assign each row the rank of the first row in its run of equal keys.

    The last row of each batch is carried over, since its run may continue in the next batch.
    """
    pending_row = None
    keep_pending = True
    is_first = True
    for batch in batches:
        rows = batch if pending_row is None else pa.concat_batches([pending_row, batch])
        starts, lengths = arrays.runs(*arrays.columns_to_numpy(rows, *keys))
        ranks = pa.array(np.repeat(rows["rank"].to_numpy()[starts], lengths))
        rows = rows.set_column(rows.num_columns - 1, rows.field("rank"), ranks)
        keep_mask = np.repeat(lengths > 1, lengths)
        keep_mask[0] |= keep_pending
        pending_row = rows.slice(len(rows) - 1)
        keep_pending = keep_mask[-1]
        output_rows = rows.slice(0, len(rows) - 1).filter(keep_mask[:-1])
        if is_first and len(output_rows):
            yield output_rows.slice(0, 1)
            output_rows = output_rows.slice(1)
            is_first = False
        yield _clear_keys(output_rows, keys)
    if pending_row is not None:
        yield pending_row


def _clear_keys(rows: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    columns = [
        pa.nulls(len(rows), field.type) if field.name in keys else rows[field.name]
        for field in rows.schema
    ]
    return pa.record_batch(columns, schema=rows.schema)


def _sample_batches(
    batches: Iterator[pa.RecordBatch], sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.iter_text_slices(batch["text"]):
            data, offsets = arrays.flatten_bytes(batch["text"][chunk])
            if len(data) >= sampling.seed:
                yield _members(batch["text_id"][chunk], data, offsets, sampling)


def _members(
    text_ids: pa.Array, data: np.ndarray, offsets: np.ndarray, sampling: SamplingConfig
) -> pa.RecordBatch:
    ngrams = np.ndarray(len(data) - _GRAM_BYTES + 1, "<u8", data, strides=1)
    starts = _synchronising_set(ngrams, sampling.gap)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    seed_fits = starts + sampling.seed <= offsets[text_indices + 1]
    starts = starts[seed_fits]
    text_indices = text_indices[seed_fits]
    index = np.arange(len(starts))
    text_ends = offsets[text_indices + 1]
    lead = starts - np.maximum(
        np.concatenate(([0], starts + 1))[:-1], offsets[text_indices]
    )
    max_seed_starts = np.minimum(starts + sampling.threshold, text_ends) - sampling.seed
    reach = np.minimum(
        np.searchsorted(starts, max_seed_starts, "right") - index, _MAX_SEEDS
    )
    seed_hashes = _compute_fingerprints(ngrams, starts, sampling.seed)

    # Only samples whose seed repeats within their text need a context comparison.
    text_salts = arrays.mix64(text_indices.view(np.uint64))
    window_starts = starts - lead
    window_fits = starts + sampling.window <= text_ends
    candidates = np.flatnonzero(
        _flag_duplicates(seed_hashes + text_salts)[0] & window_fits
    )
    left_hashes = _compute_fingerprints(
        ngrams, window_starts[candidates], sampling.seed
    )
    right_hashes = _compute_fingerprints(ngrams, starts[candidates], sampling.window)
    is_repeated, is_redundant = np.zeros((2, len(starts)), bool)
    is_repeated[candidates], is_redundant[candidates] = _flag_duplicates(
        arrays.mix64(left_hashes + lead[candidates].view(np.uint64))
        + right_hashes
        + text_salts[candidates]
    )
    run_starts, run_lengths = arrays.runs(is_repeated, text_indices)
    span_lengths = (
        starts[run_starts + run_lengths - 1]
        + sampling.window
        - window_starts[run_starts]
    )
    repeat_lengths = np.zeros(len(starts), np.int64)
    repeat_lengths[run_starts] = is_repeated[run_starts] * span_lengths
    # A redundant sample is still needed if it is within the `reach` of a non-redundant one.
    is_needed = index < np.maximum.accumulate(np.where(is_redundant, 0, index + reach))

    int_columns = {
        "position": starts - offsets[text_indices],
        "member": index - np.searchsorted(starts, offsets)[text_indices],
        "lead": lead,
        "reach": reach,
        "echoed": repeat_lengths,
    }
    return pa.record_batch(
        {"text_id": text_ids.take(text_indices)}
        | {name: values.astype(np.int32) for name, values in int_columns.items()}
        | {"seed": seed_hashes.view(np.int64)}
    ).filter(is_needed | (repeat_lengths > 0))


def _compute_fingerprints(
    ngrams: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - _GRAM_BYTES, _GRAM_BYTES), length - _GRAM_BYTES):
        hashes = arrays.mix64(hashes + ngrams[starts + offset])
    return hashes


def _flag_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and occurrences after the first."""
    _, first_indices, inverse, counts = np.unique_all(values)
    return counts[inverse] > 1, first_indices[inverse] < np.arange(len(values))


def _synchronising_set(ngrams: np.ndarray, gap: int) -> np.ndarray:
    """Return positions where the minimum hash of the next `gap` + 1 n-grams is first or last."""
    hashes = ((ngrams * arrays.GOLDEN_GAMMA) >> np.uint64(32)).astype(np.uint32)
    rolling_min, width = hashes, 1
    while width <= gap:
        step = min(width, gap + 1 - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    return np.flatnonzero(
        (rolling_min == hashes[:-gap]) | (rolling_min == hashes[gap:])
    )
