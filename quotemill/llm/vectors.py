"""Validate embedding columns and normalise embedding matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, exists, forall, lit, size


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and finite, so cosine similarity is defined."""
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    return coalesce(
        is_finite & exists(vector, lambda component: component != 0), lit(False)
    )


def infer_dimension(df: DataFrame) -> tuple[int, int]:
    """Return the most common dimension among valid ``embedding`` values and its row count."""
    valid_df = df.filter(is_valid_vector(col("embedding")))
    dimension_counts = valid_df.groupBy(size("embedding").alias("dimension")).count()
    return tuple(dimension_counts.orderBy(desc("count"), "dimension").first() or (0, 0))


def has_valid_embedding(dimension: int) -> Column:
    """Check that a row's ``embedding`` is a valid vector of the given dimension."""
    return is_valid_vector(col("embedding")) & (size("embedding") == dimension)


def normalise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise one or more vectors of equal dimension into a float64 matrix."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
