"""Embedding validation and matrix utilities for the vector operators."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import bounded_sample


def validate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``vec_id``, renamed to ``id``, with its ``vector`` and L2 ``norm``.

    Both are null if the embedding is null, zero, or has a null or non-finite component. Rows are deduplicated
    by id, keeping the first valid vector in sort order. Rows with a null id are dropped.
    """
    is_float32 = (
        dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    norm = F.sqrt(
        F.aggregate(
            vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
    )
    with_norms = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        vector.alias("vector"),
        norm.alias("norm"),
    )
    valid_embedding = F.when(
        (F.col("norm") > 0) & (F.col("norm") < math.inf), F.struct("vector", "norm")
    )
    return (
        with_norms.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min(valid_embedding).alias("usable"))
        .select("id", "usable.*")
    )


def as_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert the vectors to rows of a float64 matrix, zero-padding those shorter than ``dim``."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    if len(values) == len(vectors) * dim:
        return values.reshape(len(vectors), dim)
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def sample_matrix(
    vectors: DataFrame, limit: int, n_vectors: int, dim: int
) -> np.ndarray:
    """Return a deterministic sample of up to ``limit`` of the ``n_vectors`` vectors, for training an index."""
    sample = (
        bounded_sample(vectors.select("id", "vector"), "id", limit, n_vectors)
        .toArrow()
        .sort_by("id")
    )
    return as_matrix(sample["vector"].combine_chunks(), dim)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    distances = left @ (-2 * right.T)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return distances
