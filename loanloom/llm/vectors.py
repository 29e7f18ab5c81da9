"""Utilities for validating embedding columns and processing them as NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import mode, xxhash64

_IS_FINITE_NONZERO = (
    "forall(embedding, x -> coalesce(abs(x) < double('inf'), FALSE)) "
    "AND exists(embedding, x -> x <> 0)"
)


def infer_dimension(vectors: DataFrame) -> int:
    """Return the most common dimension of finite, non-zero embeddings, or 1 if there are none."""
    lengths = vectors.where(_IS_FINITE_NONZERO).selectExpr("size(embedding) AS length")
    return lengths.agg(mode("length", deterministic=True)).first()[0] or 1


def is_valid_embedding(dim: int) -> str:
    """Return a SQL predicate for a finite, non-zero ``embedding`` of dimension ``dim``."""
    return f"coalesce(size(embedding) = {dim} AND {_IS_FINITE_NONZERO}, FALSE)"


def to_scaled_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert valid embeddings to a float64 matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    when squaring.
    """
    matrix = np.asarray(embeddings.flatten(), np.float64).reshape(-1, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / row_norms(matrix)[:, None]


def sample_unit_vectors(valid_df: DataFrame, dim: int, max_rows: int) -> np.ndarray:
    """Sample up to ``max_rows`` vectors by hash, then normalise and deduplicate them."""
    sample_df = (
        valid_df.orderBy(xxhash64("vec_id", "embedding"))
        .limit(max_rows)
        .select("embedding")
    )
    return np.unique(
        normalise_rows(
            to_scaled_matrix(sample_df.toArrow()["embedding"].combine_chunks(), dim)
        ),
        axis=0,
    )


def principal_axes(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and the orthonormal PCA axes, as columns in decreasing order of variance."""
    mean = sample.sum(axis=0) / max(len(sample), 1)
    _, axes = np.linalg.eigh((sample - mean).T @ (sample - mean))
    return mean, np.ascontiguousarray(axes[:, ::-1])
