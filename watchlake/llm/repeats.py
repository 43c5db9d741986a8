"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

The task follows Lee et al. (2022), "Deduplicating Training Data Makes Language Models Better".
A *window* is a substring of the minimum length, assigned to the first sampled suffix that starts
inside it. Prefix doubling (`suffix_ranks`) groups suffixes that share a long prefix. The window
bytes on either side of that prefix are the suffix's *flanks*; comparing them within each group
gives the exact byte boundaries of every repeat.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    octet_length,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from watchlake.llm import arrays
from watchlake.llm.columns import (
    unnest_columns,
    nest_columns,
    let,
    null_to_empty,
    prefix_scan,
    text_digest,
)
from watchlake.llm.copies import deduplicate_texts
from watchlake.llm.suffix_ranks import (
    SamplingConfig,
    sample_suffixes,
    find_shared_prefixes,
)
from watchlake.sources.scratch import Workspace

_CONTEXT_SCHEMA = (
    "text_id long, first int, windows int, rank long, lead int, flanks binary"
)


def remove_repeated_substrings(
    documents: DataFrame, text: str = "text", min_bytes: int = 200
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    Adds `removed`, the maximal removed spans as end-exclusive (start, end) offsets into the UTF-8
    text, and `kept`, the remaining bytes. A span boundary may split a multi-byte character.

    All occurrences are removed, including repeats within one text, overlapping repeats and
    duplicate rows. Substrings never cross document boundaries and are matched against the original
    input. Null text is treated as empty, and texts shorter than `min_bytes` are kept whole. Seeds
    and flanks are compared by 64-bit fingerprints; collisions cannot cause false negatives.
    """
    sampling = SamplingConfig(min_bytes)
    with Workspace(documents.sparkSession) as workspace:
        eligible_df = documents.select(col(text).alias("text")).filter(
            octet_length("text") >= min_bytes
        )
        texts_df = workspace.save(
            deduplicate_texts(eligible_df).withColumn("size", octet_length("text"))
        )
        sampled_df = workspace.save(sample_suffixes(texts_df, sampling))
        self_repeats_df = workspace.save(
            sampled_df.filter("echoed > 0").selectExpr(
                "text_id", "position - lead AS start", "position - lead + echoed AS end"
            )
        )
        suffixes_df = find_shared_prefixes(sampled_df, sampling, workspace)
        metadata_df = workspace.save(texts_df.drop("text"))
        contexts_df = workspace.save(
            _build_suffix_contexts(texts_df, suffixes_df, min_bytes),
            texts_df,
            suffixes_df,
        )
        repeats_df = _find_repeated_spans(
            contexts_df, _find_unique_windows(contexts_df, workspace), min_bytes
        )
        spans_df = _merge_spans(repeats_df.unionByName(self_repeats_df))
        full_span_sql = "array(named_struct('start', 0, 'end', size))"
        removals_df = workspace.result(
            metadata_df.join(spans_df, "text_id", "left")
            .selectExpr("digest", f"if(copies > 1, {full_span_sql}, spans) AS removed")
            .filter("removed IS NOT NULL")
        )

    annotated_df = (
        nest_columns(documents, digest=text_digest(text))
        .join(removals_df, "digest", "left")
        .withColumn("removed", coalesce("removed", array()))
    )
    text_bytes = null_to_empty(col("row")[text]).cast("binary")
    remaining_bytes = let(text_bytes, lambda data: _remove_spans(data, col("removed")))
    return unnest_columns(annotated_df, "removed", kept=remaining_bytes)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside `spans`.

    `array_join` accepts only strings. The cast is safe because Spark does not validate the UTF-8.
    """
    segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], F.length(data)),
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "").cast("binary")


def _build_suffix_contexts(
    texts_df: DataFrame, suffixes_df: DataFrame, window: int
) -> DataFrame:
    """Return the `first` window offset, window count and `flanks` of each suffix with windows."""
    suffix = struct("position", "lead", "length", "rank")
    suffix_lists_df = suffixes_df.groupBy("text_id").agg(
        collect_list(suffix).alias("suffixes")
    )
    joined_df = texts_df.select("text_id", "text").join(suffix_lists_df, "text_id")
    return joined_df.mapInArrow(
        partial(_extract_context_bytes, window=window), _CONTEXT_SCHEMA
    )


def _extract_context_bytes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.iter_text_slices(batch["text"]):
            data, offsets = arrays.flatten_bytes(batch["text"][chunk])
            suffix_lists = batch["suffixes"][chunk]
            text_indices = arrays.parent_indices(
                suffix_lists.value_lengths().to_numpy()
            )
            position, lead, length, rank = (
                field.to_numpy() for field in suffix_lists.flatten().flatten()
            )
            first_start = position - lead
            last_start = np.minimum(
                position, np.diff(offsets)[text_indices] - window
            ).astype(np.int32)
            trail = np.maximum(last_start + window - position - length, 0)
            flank_starts = offsets[text_indices, None] + np.stack(
                (first_start, position + length), axis=1
            )
            flanks = data[
                arrays.concat_ranges(
                    flank_starts.ravel(), np.stack((lead, trail), axis=1).ravel()
                )
            ]
            contexts = {
                "text_id": batch["text_id"][chunk].take(text_indices),
                "first": first_start,
                "windows": last_start - first_start + 1,
                "rank": rank,
                "lead": lead,
                "flanks": arrays.to_binary_array(flanks, lead + trail),
            }
            yield pa.record_batch(contexts).filter(last_start >= first_start)


def _find_unique_windows(contexts_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (text_id, first, unique), where `unique` is a bitmask of the suffix's unique windows.

    Inside a repeat, all occurrences have the same flanks and collapse into one row. Only ranks
    with a context that occurs once, at repeat boundaries, are exploded into windows. Both steps
    are aggregations, so a passage shared by most documents is combined before the shuffle.
    """
    location_aggs = [F.min(name).alias(name) for name in ("text_id", "first")]
    grouped_contexts = contexts_df.groupBy("rank", "lead", "windows", "flanks")
    context_counts_df = workspace.save(
        grouped_contexts.agg(count("*").alias("uses"), *location_aggs)
    )
    window_counts_df = (
        context_counts_df.join(
            context_counts_df.filter("uses = 1").select("rank").distinct(),
            "rank",
            "left_semi",
        )
        .withColumn("shift", expr("explode(sequence(0, windows - 1))"))
        .withColumn(
            "rest", expr("substring(flanks, shift + 1, length(flanks) - windows + 1)")
        )
        .groupBy("rank", xxhash64(col("lead") - col("shift"), "rest"))
        .agg(F.sum("uses").alias("uses"), F.min("shift").alias("shift"), *location_aggs)
    )
    bitmask = expr("bit_or(shiftleft(1L, shift))").alias("unique")
    return workspace.save(
        window_counts_df.filter("uses = 1").groupBy("text_id", "first").agg(bitmask),
        context_counts_df,
    )


def _find_repeated_spans(
    contexts_df: DataFrame, unique_windows_df: DataFrame, window: int
) -> DataFrame:
    """Return (text_id, start, end), the byte range covered by each suffix's repeated windows.

    A suffix's windows overlap, so the range is contiguous from the first repeated one to the last.
    """
    return (
        contexts_df.join(unique_windows_df, ["text_id", "first"], "left")
        .withColumn(
            "repeated", expr("(shiftleft(1L, windows) - 1) & ~coalesce(`unique`, 0L)")
        )
        .filter("repeated != 0")
        .selectExpr(
            "text_id",
            "first + bit_count((repeated & -repeated) - 1) AS start",
            f"first + length(bin(repeated)) - 1 + {window} AS end",
        )
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each text and return (text_id, spans)."""
    return (
        spans_df.groupBy("text_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("covers"))
        .withColumn("ends", prefix_scan(col("covers.end"), greatest))
        .selectExpr(
            "text_id",
            """zip_with(
                   filter(covers.start, (start, i) -> coalesce(get(ends, i - 1) < start, true)),
                   filter(ends, (stop, i) -> coalesce(get(covers, i + 1).start > stop, true)),
                   (start, stop) -> named_struct('start', start, 'end', stop)
               ) AS spans""",
        )
    )
