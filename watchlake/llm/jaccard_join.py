"""Self-join documents on the Jaccard similarity of their word shingles.

Texts that share a MinHash band are candidate pairs. The rest of their signatures are compared
incrementally, pairs unlikely to reach the threshold are pruned early, and the remainder are
verified on their full shingle sets. This is BayesLSH-Lite (Satuluri and Parthasarathy, 2012).

Pairs are never materialized as rows. Texts with candidates are partitioned into size-bounded
blocks that colocate similar texts. A *tile* is the unit of work for one pair of blocks, and each
text is replicated to the tiles that pair its block with a candidate's block. This spreads skewed
buckets over many tasks and shuffles a text at most once per candidate and once per block.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    struct,
)

from watchlake.llm import arrays
from watchlake.llm.columns import (
    WORD_PATTERN,
    unnest_columns,
    nest_columns,
    text_digest,
)
from watchlake.llm.copies import deduplicate_texts
from watchlake.llm.links import TILE_RESULT_SCHEMA, TileLinks, with_connected_components
from watchlake.llm.shingles import ShingledTexts, SimilarityConfig
from watchlake.operators.ranking import top_k
from watchlake.operators.rows import (
    join_null_safe,
    repartition_for_fanout,
    with_group_aggregates,
)
from watchlake.sources.scratch import Workspace

# Each text counts as at least this many bytes, which bounds the number of texts per block.
_MIN_WEIGHT = 1_024


def jaccard_join(
    documents: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return one row per document with `doc_id` (the value of `key`), `class_id` and `n_links`.

    `n_links` counts the other rows that meet the similarity threshold, including identical texts
    and duplicate rows. `class_id` is the minimum key in the connected component, with nulls last.
    Texts that are null or have no words never match. Other input columns are ignored.
    """
    clusters_df = _cluster_texts(documents, text, key, similarity, block_bytes)
    digests_df = documents.select(
        col(key).alias("doc_id"), text_digest(text).alias("digest")
    )
    return digests_df.join(clusters_df, "digest", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0L) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Keep exactly one row with the minimum key per `jaccard_join` cluster, with all its columns.

    Rows with no words are not clustered; one is kept for each distinct key and text.
    """
    clusters_df = _cluster_texts(documents, text, key, similarity, block_bytes)
    # Join on both key and digest to avoid skew from large groups of identical texts.
    canonical_df = clusters_df.filter("is_keeper").selectExpr(
        "struct(class_id AS key, digest) AS identity"
    )
    join_key = struct(col(key).alias("key"), text_digest(text).alias("digest"))
    nested_df = nest_columns(documents, identity=join_key)
    has_words = col("row")[text].rlike(WORD_PATTERN).eqNullSafe(True)
    flagged_df = nested_df.join(
        canonical_df.withColumn("stays", lit(True)), "identity", "left"
    )
    return unnest_columns(
        top_k(
            flagged_df.filter(col("stays") | ~has_words), ["identity"], ["identity"], 1
        )
    )


def _cluster_texts(
    documents: DataFrame,
    text: str,
    key: str,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return (digest, class_id, n_links, is_keeper) for each distinct non-blank text."""
    non_blank_df = documents.select(
        col(key).alias("key"), col(text).alias("text")
    ).filter(col("text").rlike(WORD_PATTERN))
    weight = greatest(octet_length("text"), lit(_MIN_WEIGHT))
    with Workspace(documents.sparkSession) as workspace:
        deduplicated_df = deduplicate_texts(
            non_blank_df, F.min("key").alias("key")
        ).withColumn("weight", weight)
        texts_df = workspace.save(deduplicated_df)
        members_df = _find_shared_buckets(texts_df, similarity, workspace)
        candidate_blocks_df = _find_candidate_blocks(
            members_df, _assign_blocks(members_df, texts_df, block_bytes, workspace)
        )
        replicated_df = (
            texts_df.select("text_id", "text", "copies")
            .join(workspace.save(candidate_blocks_df), "text_id")
            .selectExpr("text_id", "text", "copies", "block", "explode(hosts) AS host")
            .selectExpr(
                "*", "least(block, host) AS low", "greatest(block, host) AS high"
            )
        )
        tiles = repartition_for_fanout(replicated_df, "low", "high").groupBy(
            "low", "high"
        )
        tile_results_df = workspace.save(
            tiles.applyInArrow(
                lambda tile: _find_tile_links(tile, similarity), TILE_RESULT_SCHEMA
            )
        )
        canonical = expr("min(struct(key IS NULL, key, digest)) AS first")
        clusters_df = with_connected_components(
            texts_df.drop("text"), "text_id", tile_results_df
        )
        return workspace.result(
            with_group_aggregates(clusters_df, ["component"], canonical).selectExpr(
                "digest",
                "first.key AS class_id",
                "n_links",
                "digest = first.digest AS is_keeper",
            )
        )


def _find_shared_buckets(
    texts_df: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return (bucket, text_id, leader) for multi-text LSH buckets; `leader` is the minimum ID."""
    compute_keys = partial(_compute_band_keys, similarity=similarity)
    keyed_df = texts_df.select("text_id", "text").mapInArrow(
        compute_keys, "bucket long, text_id long"
    )
    bands_df = workspace.save(keyed_df)
    shared_df = (
        bands_df.groupBy("bucket")
        .agg(F.min("text_id").alias("leader"), count("*").alias("texts"))
        .filter("texts > 1")
    )
    return workspace.save(
        join_null_safe(bands_df, shared_df.drop("texts"), ["bucket"]), bands_df
    )


def _assign_blocks(
    members_df: DataFrame, texts_df: DataFrame, block_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return (text_id, block), colocating texts with the same minimum leader where size allows."""
    leaders_df = members_df.groupBy("text_id").agg(F.min("leader").alias("leader"))
    weighted_df = workspace.save(
        leaders_df.join(texts_df.select("text_id", "weight"), "text_id")
    )
    num_blocks = max(
        1, math.ceil((weighted_df.agg(F.sum("weight")).first()[0] or 0) / block_bytes)
    )
    num_salts = ceil(F.sum("weight") / block_bytes).alias("parts")
    return with_group_aggregates(weighted_df, ["leader"], num_salts).selectExpr(
        "text_id",
        f"pmod(xxhash64(leader, pmod(xxhash64(text_id), parts)), {num_blocks}) AS block",
    )


def _find_candidate_blocks(members_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return (text_id, block, hosts), where `hosts` lists blocks sharing a bucket with the text."""
    assigned_df = members_df.join(blocks_df, "text_id")
    return (
        with_group_aggregates(
            assigned_df, ["bucket"], collect_set("block").alias("hosts")
        )
        .groupBy("text_id", "block")
        .agg(array_distinct(flatten(collect_list("hosts"))).alias("hosts"))
    )


def _compute_band_keys(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.iter_text_slices(batch["text"]):
            keys = ShingledTexts(batch["text"][chunk], similarity).band_keys
            text_ids = np.repeat(batch["text_id"][chunk].to_numpy(), similarity.bands)
            yield pa.record_batch(
                {"bucket": keys.ravel().view(np.int64), "text_id": text_ids}
            )


def _find_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Find, prune and verify the candidate pairs between the two blocks of a tile."""
    text_ids, copies, block, low, high = arrays.columns_to_numpy(
        tile, "text_id", "copies", "block", "low", "high"
    )
    texts = ShingledTexts(tile["text"].combine_chunks(), similarity)
    jaccard = _ExactJaccard(*texts.sets())
    links = TileLinks(text_ids, copies)
    high_rows = np.flatnonzero(block == high)
    high_keys = np.ascontiguousarray(texts.band_keys[high_rows].T)
    for row in np.flatnonzero(block == low):
        candidates = high_rows[(high_keys == texts.band_keys[row, :, None]).any(axis=0)]
        if low[0] == high[0]:
            candidates = candidates[candidates > row]
        candidates = prune_candidates(texts.signatures, row, candidates, similarity)
        if len(candidates):
            links.add(
                row,
                candidates[jaccard.between(row, candidates) >= similarity.threshold],
            )
    return links.report()


def prune_candidates(
    signatures: np.ndarray,
    row: int,
    candidates: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Compare signatures in rounds and return the candidates that may still meet the threshold."""
    matches = np.zeros(len(candidates), np.int64)
    for positions, min_matches in similarity.looks:
        if len(candidates) == 0:
            break
        matches += (
            signatures[candidates, positions] == signatures[row, positions]
        ).sum(axis=1)
        candidates = candidates[matches >= min_matches]
        matches = matches[matches >= min_matches]
    return candidates


class _ExactJaccard:
    """Computes exact Jaccard similarities between the shingle sets in one tile."""

    def __init__(self, shingle_ids: np.ndarray, sizes: np.ndarray) -> None:
        self._members = shingle_ids
        self._sizes = sizes
        self._bounds = arrays.lengths_to_offsets(sizes)
        self._is_own = np.zeros(shingle_ids.max() + 1, bool)

    def between(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity between `row` and each candidate."""
        shingles = self._members[self._bounds[row] : self._bounds[row + 1]]
        sizes = self._sizes[candidates]
        self._is_own[shingles] = True
        hits = self._is_own[
            self._members[arrays.concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._is_own[shingles] = False
        intersection = np.add.reduceat(
            hits, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return intersection / (len(shingles) + sizes - intersection)
