"""Builders for small test corpora. All texts, names, addresses and credentials are synthetic."""

import math
import random
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "text_id",
    "copies",
    "found",
    "verdict",
    "lot",
    "vector",
    "features",
)

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate `num_words` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Create a documents DataFrame with conflicting columns. `doc_id` defaults to the row index."""
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    string_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return _create_df_with_conflicting_columns(
        spark, {"doc_id": ids, "text": pa.array(texts, pa.string()), **string_columns}
    )


def create_embeddings_df(
    spark: SparkSession, vectors: Sequence, **columns: Sequence
) -> DataFrame:
    """Create an embeddings DataFrame. `vec_id` defaults to the row index and `label` to 0."""
    embeddings = [None if vector is None else list(vector) for vector in vectors]
    table = {
        "vec_id": pa.array(columns.get("vec_id", range(len(embeddings))), pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float64())),
        "label": pa.array(columns.get("label", [0] * len(embeddings)), pa.int32()),
    }
    return _create_df_with_conflicting_columns(spark, table)


def collect_by_id(result_df: DataFrame) -> list:
    """Collect rows sorted by `doc_id`, asserting that the conflicting columns were preserved."""
    rows = sorted(result_df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    assert all(
        row[name] == "extra" for row in rows for name in (*CONFLICTING_COLUMNS, "a.b")
    )
    return rows


def brute_force_components(
    size: int, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return (node ID, degree, lowest ID in its connected component) for each of `size` nodes."""
    adjacency = np.zeros((size, size), bool)
    for i, j in zip(*np.triu_indices(size, 1), strict=True):
        adjacency[i, j] = adjacency[j, i] = has_edge(i, j)
    labels, previous_labels = np.arange(size), None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels
        labels = np.minimum(labels, np.where(adjacency, labels, size).min(axis=1))
    return list(
        zip(range(size), adjacency.sum(axis=1).tolist(), labels.tolist(), strict=True)
    )


def _create_df_with_conflicting_columns(
    spark: SparkSession, columns: dict[str, pa.Array]
) -> DataFrame:
    extra_columns = dict.fromkeys((*CONFLICTING_COLUMNS, "a.b"), lit("extra"))
    return spark.createDataFrame(pa.table(columns)).withColumns(extra_columns)
