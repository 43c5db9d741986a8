"""Embedding validation, conversion and int8 quantisation for the vector operators."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, forall, lit, sqrt, zip_with

from watchlake.llm import arrays

_MAX_INT8_CODE = 127


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of doubles, zero-padding the shorter one."""
    products = zip_with(left, right, lambda x, y: coalesce(x * y, lit(0.0)))
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows whose `vector` is non-null, non-zero and has only finite elements; add `norm`."""
    return (
        df.filter(forall("vector", lambda element: element.isNotNull()))
        .withColumn("norm", sqrt(dot("vector", "vector")))
        .filter((col("norm") > 0) & (col("norm") < math.inf))
    )


def to_padded_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix of doubles, zero-padding short rows."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[arrays.parent_indices(lengths), arrays.concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def quantise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise a matrix to int8, returning the codes and per-row scale factors."""
    scales = np.abs(matrix).max(axis=1) / _MAX_INT8_CODE
    return np.rint(matrix / scales[:, None]).astype(np.int8), scales


def upcast_codes(codes: np.ndarray) -> np.ndarray:
    """Cast codes to the narrowest float that keeps dot products exact, as BLAS has no int types."""
    return codes.astype(
        np.float32 if codes.shape[1] * _MAX_INT8_CODE**2 < 2**24 else np.float64
    )
