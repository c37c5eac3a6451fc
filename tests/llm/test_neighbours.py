from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import neighbours, queries
from tallyhouse.llm.kd_tree import KdTree
from tallyhouse.llm.neighbours import chi_square_quantile, find_nearest_neighbours
from tests.llm.support import make_embeddings_df
from tests.support import rows


def compute_recall(results, matrix, query_ids, k):
    """Return recall@k, asserting that scores are exact and results are ranked by score."""
    matrix, hits = matrix.astype(np.float64), 0
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        query_rows = [row for row in results if row[0] == query_id]
        assert [rank for _, rank, _, _ in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(query_rows, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in query_rows] == pytest.approx(
            [scores[row[2]] for row in query_rows], rel=1e-12
        )
        hits += len(set(expected_ids) & {row[2] for row in query_rows})
    return hits / (k * len(query_ids))


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.99, 10, 23.209)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_leaf_bounding_box_distance_is_lower_bound_on_point_distance():
    points, query_points = np.split(
        np.random.default_rng(1).normal(size=(560, 3)), [512]
    )
    tree = KdTree(points, 5)
    box_distances = tree.gaps(query_points)
    assert np.bincount(tree.leaf_of(points)).tolist() == [16] * 32
    assert (
        box_distances[:, tree.leaf_of(points)]
        <= ((query_points[:, None] - points) ** 2).sum(axis=2) + 1e-12
    ).all()
    assert box_distances.argmin(axis=1).tolist() == tree.leaf_of(query_points).tolist()


def test_early_stopping_skips_most_vectors_when_neighbours_are_close(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(200, 32)), 20, axis=0) + 0.05 * rng.normal(
        size=(4000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    block = pa.record_batch(
        {
            "id": np.arange(4000),
            "vector": list(matrix),
            "floor": np.full(4000, -math.inf),
        }
    )
    original_verify = neighbours._Subtree._verify
    verified_counts = []

    def verify_spy(self, *args):
        verified_counts.append(args[-1].sum())
        return original_verify(self, *args)

    monkeypatch.setattr(neighbours._Subtree, "_verify", verify_spy)
    projection = neighbours._Projection(
        rng.normal(size=(33, 10)), 1.0, chi_square_quantile(0.99, 10)
    )
    results = neighbours._Subtree(projection, block).search(block.slice(0, 100), 5)
    assert (
        results["vec_id"].to_numpy() // 20 == results["query_id"].to_numpy() // 20
    ).all()
    assert sum(verified_counts) < 0.15 * 100 * 4000


def test_recall_with_varying_norms_and_many_duplicate_vectors(cluster_like_spark):
    rng = np.random.default_rng(3)
    matrix = (rng.normal(size=(900, 24)) * rng.uniform(0.2, 3, (900, 1))).astype(
        np.float32
    )
    matrix[::3] = 2 * rng.normal(size=24)
    embeddings_df = make_embeddings_df(cluster_like_spark, dict(enumerate(matrix)))
    results = rows(
        find_nearest_neighbours(
            embeddings_df,
            embeddings_df.filter("vec_id % 20 = 0"),
            10,
            block_rows=10,
            max_sample_rows=64,
        )
    )
    assert compute_recall(results, matrix, range(0, 900, 20), 10) >= 0.95


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = {
        1: None,
        2: [0, 0],
        3: [1, None],
        4: [math.nan, 1],
        5: [math.inf, 1],
        6: [],
        None: [9, 9],
    }
    embeddings_df = make_embeddings_df(
        spark,
        {0: [1, 0], 7: [-1, 5], 8: [2, 1], 9: [2, -1], 10: [3], **invalid_vectors},
    )
    embeddings_df = embeddings_df.withColumns(
        {name: F.lit("x") for name in ("id", "vector", "norm", "cell", "score")}
    )
    result_df = find_nearest_neighbours(
        embeddings_df.union(embeddings_df), embeddings_df.filter("vec_id < 7"), 20
    )
    assert rows(result_df) == [
        (0, 1, 10, 3.0),
        (0, 2, 8, 2.0),
        (0, 3, 9, 2.0),
        (0, 4, 7, -1.0),
    ]


@pytest.mark.parametrize("stored", [{}, {0: [1.0]}])
def test_returns_no_rows_without_candidates(spark, stored):
    result_df = find_nearest_neighbours(
        make_embeddings_df(spark, stored), make_embeddings_df(spark, {0: [1.0]}), 3
    )
    assert rows(result_df) == []
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_recall_on_sample_embeddings(spark, data_dir):
    embedding_rows = rows(
        queries.read_table(spark, f"{data_dir}/sf0.1", "embeddings"),
        "vec_id",
        "embedding",
    )
    matrix = np.array([vector for _, vector in embedding_rows])
    results = rows(queries.nearest_embeddings(spark, f"{data_dir}/sf0.1"))
    assert compute_recall(results, matrix, range(0, len(matrix), 20), 20) >= 0.95
