"""Quantized vectors and their exact inner products at any magnitude.

A vector is an array of integer-valued doubles, since the floor of a double is always representable
as a double; integers are exact up to 2**53. Shorter vectors are treated as zero-padded.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    forall,
    lit,
    raise_error,
    sqrt,
    transform,
    when,
    xxhash64,
)

# Scores that overflow a long are clamped to these bounds, so they still sort against other scores.
MAX_SCORE = np.iinfo(np.int64).max - 1
MIN_SCORE = -MAX_SCORE
NO_SCORE = MIN_SCORE - 1
# Distances are computed from differences of squares, losing up to half of a double's precision.
EPSILON = 1e-6


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if that is null or not finite."""

    def floor(x: Column) -> Column:
        is_integral = F.abs(x) >= 2.0**52
        return when(~is_integral, F.floor(x).cast("double")).when(
            F.abs(x) < float("inf"), x
        )

    return transform(transform(vector, lambda x: x.cast("double") * scale), floor)


def is_valid_vector(vector: Column) -> Column:
    """Check that the vector is non-null and all its components are non-null and finite."""
    return forall(vector, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert numeric lists to matrix rows, right-padding shorter lists with zeros."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def rough_products(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute pairwise floating-point inner products of the rows of ``first`` and ``second``."""
    num_dims = min(first.shape[1], second.shape[1])
    return (
        np.asarray(first[:, :num_dims], float)
        @ np.asarray(second[:, :num_dims], float).T
    )


def exact_products(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products as int64, using Python ints where doubles might round."""
    norms = [np.linalg.norm(matrix, axis=1) for matrix in (first, second)]
    approx_scores = rough_products(first, second)
    if norms[0].max(initial=0) * norms[1].max(initial=0) < 2.0**52:
        return approx_scores.astype(np.int64)
    needs_exact = np.outer(*norms) >= 2.0**52
    scores = np.where(needs_exact, 0, approx_scores).astype(np.int64)
    for i, j in zip(*np.nonzero(needs_exact)):
        score = sum(int(a) * int(b) for a, b in zip(first[i], second[j]))
        scores[i, j] = min(max(score, MIN_SCORE), MAX_SCORE)
    return scores


def augment_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Prepend the coordinate that brings each vector's norm up to ``radius``, or 0 if not needed.

    For augmented vectors, a larger inner product with a query means a smaller distance to it.
    Queries take the coordinate 0, which is what a radius of 0 produces.
    """
    residual = radius**2 - np.square(vectors, dtype=float).sum(axis=1)
    return np.column_stack([np.sqrt(np.maximum(residual, 0)), vectors])


def pairwise_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances between the rows of ``first`` and ``second``."""
    squared_norm_sums = np.square(first).sum(axis=1)[:, None] + np.square(second).sum(
        axis=1
    )
    return np.sqrt(np.maximum(squared_norm_sums - 2 * rough_products(first, second), 0))


def sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` distinct points by greedy farthest-point sampling."""
    indices = [0]
    min_distances = np.linalg.norm(points - points[0], axis=1)
    while len(indices) < count and min_distances.max() > 0:
        indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[indices[-1]], axis=1)
        )
    return points[indices]


def profile_vectors(df: DataFrame, sample_size: int) -> tuple[int, float, np.ndarray]:
    """Return the row count, the maximum ``vector`` norm, and a sample with at least one row."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    count, max_norm = df.agg(F.count("*"), sqrt(F.max(squared_norm))).first()
    if not count:
        return 0, 0.0, np.zeros((1, 0))
    sample = df.orderBy(xxhash64(*df.columns)).limit(sample_size).select("vector")
    return count, max_norm, to_padded_matrix(sample.toArrow()["vector"])


def check_score_overflow(score: Column) -> Column:
    """Return the score, or raise an error if it was clamped because of 64-bit overflow."""
    error = raise_error(
        "an inner product in the result exceeds 64 bits; use a smaller scale"
    )
    return when(F.abs(score) < MAX_SCORE, score).otherwise(error)
