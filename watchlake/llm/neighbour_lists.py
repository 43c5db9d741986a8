"""Arrow kernels for the neighbour graph: score int8 codes and maintain each node's top neighbours.

A *neighbour list row* has a `node`, its `code`, its `neighbours` and their `scores` in descending
score order, and the `fresh` neighbours added by the last merge. A *candidate row* has no code and
holds potential neighbours to merge into the node's list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from watchlake.llm import arrays, vectors

CANDIDATE_SCHEMA = "node long, neighbours array<long>, scores array<float>"
NEIGHBOUR_LIST_SCHEMA = f"{CANDIDATE_SCHEMA}, code binary, fresh array<long>"

# Sentinel lower than any cosine similarity.
NO_SCORE = -2.0

_CODE_CHUNK_BYTES = 1 << 20


def introduce(
    batches: Iterator[pa.RecordBatch], offers: int
) -> Iterator[pa.RecordBatch]:
    """Run the NN-descent local join, comparing nodes pairwise within each `meeting` group.

    Yields each node's top `offers` candidates, including ties, that score above its `floor`.
    """
    for batch in arrays.rebatch_by_key(batches, "meeting"):
        nodes, thresholds, group_ids = arrays.columns_to_numpy(
            batch, "node", "floor", "meeting"
        )
        codes, norms = _decode(batch["code"])
        candidates = []
        for start, size in zip(*arrays.runs(group_ids), strict=True):
            group = slice(start, start + size)
            scores = codes[group] @ codes[group].T / (norms[group, None] * norms[group])
            np.fill_diagonal(scores, NO_SCORE)
            cutoffs = np.sort(scores, axis=1)[:, max(0, size - offers), None]
            row_idx, col_idx = np.nonzero(
                (scores >= cutoffs) & (scores > thresholds[group, None])
            )
            candidates.append(
                (start + row_idx, nodes[start + col_idx], scores[row_idx, col_idx])
            )
        yield _build_candidate_batch(
            nodes, *map(np.concatenate, zip(*candidates, strict=True))
        )


def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score each row's `links` against its query node and yield the candidates above `floor`."""
    for batch in batches:
        row_bytes = batch["links"].value_lengths().to_numpy() * len(
            batch["code"][0].as_py()
        )
        for chunk in arrays.iter_slices(row_bytes, _CODE_CHUNK_BYTES):
            nodes, thresholds = arrays.columns_to_numpy(batch[chunk], "node", "floor")
            links = batch["links"][chunk]
            row_idx = arrays.parent_indices(links.value_lengths().to_numpy())
            neighbours, neighbour_codes = links.flatten().flatten()
            (query_codes, query_norms), (codes, norms) = _decode(
                batch["code"][chunk]
            ), _decode(neighbour_codes)
            scores = np.einsum("ij,ij->i", query_codes[row_idx], codes) / (
                query_norms[row_idx] * norms
            )
            is_candidate = scores > thresholds[row_idx]
            yield _build_candidate_batch(
                nodes,
                row_idx[is_candidate],
                neighbours.to_numpy()[is_candidate],
                scores[is_candidate],
            )


def merge(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Merge each node's candidates into its list, keeping the top `size` distinct neighbours."""
    for batch in arrays.rebatch_by_key(batches, "node"):
        offsets = arrays.lengths_to_offsets(
            batch["neighbours"].value_lengths().to_numpy()
        )
        neighbours, scores = (
            batch[name].flatten().to_numpy() for name in ("neighbours", "scores")
        )
        list_rows = np.flatnonzero(batch["code"].is_valid())
        top_idx_per_node, new_neighbours = [], []
        for start, row_count, list_row in zip(
            *arrays.runs(batch["node"].to_numpy()), list_rows, strict=True
        ):
            start_offset = offsets[start]
            end_offset = offsets[start + row_count]
            unique_idx = (
                start_offset
                + np.unique(neighbours[start_offset:end_offset], return_index=True)[1]
            )
            top_idx = unique_idx[np.argsort(-scores[unique_idx], kind="stable")[:size]]
            existing = set(
                neighbours[offsets[list_row] : offsets[list_row + 1]].tolist()
            )
            top_idx_per_node.append(top_idx)
            new_neighbours.append(
                [node for node in neighbours[top_idx].tolist() if node not in existing]
            )
        selected_idx = np.concatenate(top_idx_per_node)
        lengths = np.array([len(top_idx) for top_idx in top_idx_per_node])
        yield pa.record_batch(
            {
                "node": batch["node"].take(list_rows),
                "neighbours": arrays.to_list_array(neighbours[selected_idx], lengths),
                "scores": arrays.to_list_array(scores[selected_idx], lengths),
                "code": batch["code"].take(list_rows),
                "fresh": pa.array(new_neighbours, pa.list_(pa.int64())),
            }
        )


def compare_blocks(
    batches: Iterator[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` distinct ids in a row's `members` for each query in its `asked` block.

    Scores are exact cosine similarities. Self-matches are excluded.
    """
    for batch in batches:
        for query_block, member_block in zip(
            batch["asked"], batch["members"], strict=True
        ):
            queries, members = query_block.values, member_block.values
            query_ids, member_ids = (
                block.field("id").to_numpy(zero_copy_only=False)
                for block in (queries, members)
            )
            scores = (
                _to_unit_vectors(queries, dimensions)
                @ _to_unit_vectors(members, dimensions).T
            )
            scores[query_ids[:, None] == member_ids] = NO_SCORE
            for _ in range(k):
                best_idx = scores.argmax(axis=1)
                row_idx = np.flatnonzero(
                    scores[np.arange(len(best_idx)), best_idx] > NO_SCORE
                )
                yield pa.record_batch(
                    {
                        "query_id": queries.field("id").take(row_idx),
                        "node": queries.field("node").take(row_idx),
                        "vec_id": members.field("id").take(best_idx[row_idx]),
                        "reached": members.field("node").take(best_idx[row_idx]),
                        "score": scores[row_idx, best_idx[row_idx]],
                    }
                )
                scores[member_ids[best_idx, None] == member_ids] = NO_SCORE


def _to_unit_vectors(block: pa.StructArray, dimensions: int) -> np.ndarray:
    norms = block.field("norm").to_numpy()
    return vectors.to_padded_matrix(block.field("vector"), dimensions) / norms[:, None]


def _decode(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    matrix = vectors.upcast_codes(arrays.binary_to_matrix(codes, np.int8))
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _build_candidate_batch(
    nodes: np.ndarray, row_idx: np.ndarray, neighbours: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    starts, lengths = arrays.runs(row_idx)
    return pa.record_batch(
        {
            "node": nodes[row_idx[starts]],
            "neighbours": arrays.to_list_array(neighbours, lengths),
            "scores": arrays.to_list_array(scores.astype(np.float32), lengths),
        }
    )
