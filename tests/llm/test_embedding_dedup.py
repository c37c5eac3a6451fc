from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.embedding_dedup import link_similar_embeddings
from tallyhouse.llm.quantiser import Quantiser
from tallyhouse.llm.vectors import normalize_rows
from tests.llm.support import make_embeddings_df, brute_force_dedup_results
from tests.support import rows


@pytest.fixture(scope="module")
def matrix():
    """Generate unrelated vectors, clusters straddling the cosine threshold (one has a third of all rows) and exact duplicates."""
    rng = np.random.default_rng(1)
    centroids = np.repeat(
        rng.normal(size=(161, 48)), [1] * 100 + [4] * 60 + [200], axis=0
    )
    vectors = (centroids + 0.22 * rng.normal(size=centroids.shape)) * rng.uniform(
        0.1, 9, (len(centroids), 1)
    )
    return rng.permutation(np.vstack([vectors, vectors[::20], vectors[::40]])).astype(
        np.float32
    )


@pytest.fixture(scope="module")
def expected(matrix):
    return brute_force_dedup_results(
        dict(enumerate(normalize_rows(matrix.astype(np.float64)))),
        lambda a, b: a @ b >= 0.95,
    )


def test_exhaustive_probing_with_small_blocks_matches_brute_force(
    cluster_like_spark, matrix, expected
):
    df = make_embeddings_df(cluster_like_spark, dict(enumerate(matrix)))
    assert (
        rows(
            link_similar_embeddings(
                df, probe_sigmas=math.inf, block_rows=8, max_sample_rows=256
            )
        )
        == expected
    )


def test_default_probing_has_no_false_positives_and_high_recall(
    spark, matrix, expected
):
    actual = rows(
        link_similar_embeddings(make_embeddings_df(spark, dict(enumerate(matrix))))
    )
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(
        row == expected_row for row, expected_row in zip(actual, expected, strict=True)
    ) >= 0.99 * len(expected)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, placements):
    rng = np.random.default_rng(3)
    noise = np.repeat([0.05, 0.3], [800, 4])[:, None] * rng.normal(size=(804, 32))
    matrix = (rng.normal(size=32) + noise).astype(np.float32)
    unit_vectors = dict(enumerate(normalize_rows(matrix.astype(np.float64))))
    result_df = link_similar_embeddings(
        make_embeddings_df(spark, dict(enumerate(matrix))), block_rows=20
    )
    assert rows(result_df) == brute_force_dedup_results(
        unit_vectors, lambda a, b: a @ b >= 0.95
    )
    assert placements[-1] < 4 * len(matrix)


def test_distance_estimates_are_within_quantisation_error_and_prune_unrelated_vectors():
    train_vectors, indexed_vectors, query_vectors = np.split(
        normalize_rows(np.random.default_rng(2).normal(size=(3400, 64))), [3000, 3300]
    )
    quantiser = Quantiser.fit(train_vectors, lists=1, subspaces=8, seed=0)
    codes, errors = quantiser.encode(indexed_vectors - quantiser.centres)
    estimates = np.sqrt(
        quantiser.code_distances(codes, query_vectors - quantiser.centres)
    )
    assert codes.shape == (300, 8)
    assert (
        abs(
            estimates - np.linalg.norm(indexed_vectors[:, None] - query_vectors, axis=2)
        )
        <= errors[:, None] + 1e-5
    ).all()
    assert (estimates > math.sqrt(0.1) + errors[:, None]).mean() > 0.99


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        None,
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [math.inf, 1],
        [],
    ]
    df = make_embeddings_df(
        spark,
        dict(enumerate(invalid_vectors))
        | {-3: [1e30, 0], 20: [1e-30], 21: [-1, 0], None: [1, 0]},
    )
    df = df.withColumns(
        {name: F.lit("x") for name in ("id", "vector", "copies", "kept", "n_links")}
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    actual = rows(link_similar_embeddings(df.union(df)))
    assert actual == [
        (-3, 1, -3, True),
        *singletons,
        (20, 1, -3, False),
        (21, 0, 21, True),
    ]


def test_empty_input_returns_empty_result_with_expected_schema(spark):
    result_df = link_similar_embeddings(make_embeddings_df(spark, {}))
    assert rows(result_df) == []
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
