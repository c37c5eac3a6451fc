"""Approximate maximum inner product search (MIPS) using a few Gaussian random projections.

Adding one dimension reduces MIPS to Euclidean nearest neighbour search (Neyshabur and Srebro,
2015). Under m Gaussian projections, a squared distance is multiplied by a chi-square variable with m
degrees of freedom. Candidates are therefore verified in order of projected distance, stopping once a
better vector could only lie further away if that factor were improbably large (Sun, Wang, Qin, Zhang and Lin,
"SRS: solving c-approximate nearest neighbor queries in high dimensional Euclidean space with a tiny
index", 2014).

The top levels of the kd-tree partition the vectors into cells, and a task builds each cell's subtree. A query
searches its home cell first, then probes only the cells that the early termination test has not pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import split_by_rows, to_list_array
from tallyhouse.llm.blocks import (
    assign_probe_partitions,
    assign_member_partitions,
    search_blocks,
)
from tallyhouse.llm.frames import fingerprint
from tallyhouse.llm.kd_tree import KdTree
from tallyhouse.llm.vectors import (
    as_matrix,
    validate_embeddings,
    sample_matrix,
    squared_distances,
    normalize_rows,
)
from tallyhouse.operators.frames import create_empty_df
from tallyhouse.sinks.scratch import Scratch

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SAMPLED_ROWS_PER_CELL = 128
_LEAF_ROWS = 256
_QUERY_TILE_SIZE = 256
_ROUNDING_TOLERANCE = 1e-9


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    projections: int = 10,
    confidence: float = 0.99,
    block_rows: int = 65_536,
    max_sample_rows: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the exact inner product in double precision,
    ties are broken by the smaller id, and a query never matches its own id. Each true neighbour is found with
    probability at least ``confidence``. The top-level tree is fitted on at most ``max_sample_rows``
    vectors, but every vector is indexed, and each task holds at most roughly ``block_rows`` of them.

    Null vectors, zero vectors, vectors with a null or non-finite component and rows with a null id are
    dropped. Shorter vectors are zero-padded, rows are deduplicated by id, and other columns are ignored.
    With fewer than ``k`` candidates, all are returned. With no candidates or no queries, the result is empty.
    """
    spark = embeddings.sparkSession
    with Scratch(spark, "projections") as scratch:
        vectors = scratch.keep(
            _drop_excess_duplicates(
                validate_embeddings(embeddings).filter("norm > 0"), k + 1
            )
        )
        valid_queries = scratch.keep(
            validate_embeddings(queries).filter("norm > 0").select("id", "vector")
        )
        num_vectors, max_norm, dim = vectors.agg(
            F.count("*"), F.max("norm"), F.max(F.size("vector"))
        ).first()
        query_dim = valid_queries.agg(F.max(F.size("vector"))).first()[0]
        if not dim or not query_dim:
            return _select_top_k(
                create_empty_df(spark, StructType.fromDDL(_NEIGHBOUR_SCHEMA)), k
            )

        directions = np.random.default_rng(seed).standard_normal(
            (max(dim, query_dim) + 1, projections)
        )
        space = _Projection(
            directions, max_norm, chi_square_quantile(confidence, projections)
        )
        num_cells = min(
            max(math.sqrt(num_vectors) / 32, 1.5 * num_vectors / block_rows),
            max_sample_rows / 8,
        )
        depth = max(0, math.ceil(math.log2(num_cells)))
        sample = sample_matrix(
            vectors,
            min(_SAMPLED_ROWS_PER_CELL << depth, max_sample_rows),
            num_vectors,
            space.width,
        )
        top = KdTree(space.of_vectors(sample), depth)
        members = scratch.keep(
            _with_cells(
                vectors.select("id", "vector"),
                partial(_assign_member_cells, space, top),
                False,
            )
        )

        def search(query_df: DataFrame, at_home: bool) -> DataFrame:
            probes = _with_cells(
                query_df, partial(_assign_query_cells, space, top, at_home), True
            )
            rows = members.unionByName(probes, allowMissingColumns=True)
            blocks = assign_probe_partitions(
                assign_member_partitions(rows, F.lit(1), block_rows, scratch),
                F.lit(1),
                block_rows,
                scratch,
            )
            return search_blocks(
                blocks, partial(_search_block, space, k), _NEIGHBOUR_SCHEMA
            )

        home_matches = scratch.keep(
            _select_top_k(
                search(valid_queries.withColumn("floor", F.lit(-math.inf)), True), k
            )
        )
        min_scores = home_matches.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        other_matches = search(
            valid_queries.join(min_scores, "id", "left").fillna(-math.inf, ["floor"]),
            False,
        )
        return Scratch(spark, "neighbours").keep(
            _select_top_k(home_matches.drop("rank").unionByName(other_matches), k)
        )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    if not 0 < probability < 1:
        raise ValueError("The probability must lie between 0 and 1")

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _Projection:
    """Maps vectors and queries onto a unit sphere, where larger inner products are closer, then projects them."""

    directions: np.ndarray
    longest: float
    quantile: float

    @property
    def width(self) -> int:
        return len(self.directions) - 1

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return (
            np.column_stack(
                [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
            )
            @ self.directions
        )

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return normalize_rows(queries) @ self.directions[:-1]

    def reach(self, norms: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return the pruning bound: the squared projected distance beyond which ``min_scores`` are improbable."""
        return (
            self.quantile * (2 - 2 * min_scores / (self.longest * norms))
            + _ROUNDING_TOLERANCE
        )


def _drop_excess_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per vector. Ties are broken by id, so the rest can never be returned."""
    row_number = F.row_number().over(
        Window.partitionBy(fingerprint(F.col("vector"))).orderBy("id")
    )
    return (
        vectors.withColumn("place", row_number)
        .filter(F.col("place") <= max_copies)
        .drop("place")
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _with_cells(df: DataFrame, assign_cells, is_probe: bool) -> DataFrame:
    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("cell", assign_cells(batch))
            for batch in split_by_rows(batches, _QUERY_TILE_SIZE)
        )

    assigned = df.mapInArrow(
        add_cells, StructType([*df.schema, *StructType.fromDDL("cell array<bigint>")])
    )
    return assigned.withColumn("cell", F.explode("cell")).withColumn(
        "is_visitor", F.lit(is_probe)
    )


def _assign_member_cells(
    space: _Projection, top: KdTree, batch: pa.RecordBatch
) -> pa.ListArray:
    return to_list_array(
        top.leaf_of(space.of_vectors(as_matrix(batch["vector"], space.width))),
        [1] * len(batch),
    )


def _assign_query_cells(
    space: _Projection, top: KdTree, at_home: bool, batch: pa.RecordBatch
) -> pa.ListArray:
    queries = as_matrix(batch["vector"], space.width)
    projected = space.of_queries(queries)
    home_cells = top.leaf_of(projected)
    if at_home:
        return to_list_array(home_cells, [1] * len(batch))
    should_probe = (
        top.gaps(projected)
        <= space.reach(np.linalg.norm(queries, axis=1), batch["floor"].to_numpy())[
            :, None
        ]
    )
    should_probe[np.arange(len(batch)), home_cells] = False
    return to_list_array(np.nonzero(should_probe)[1], should_probe.sum(axis=1))


def _search_block(
    space: _Projection,
    k: int,
    members: pa.RecordBatch,
    visitors: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    subtree = _Subtree(space, members)
    return (
        subtree.search(batch, k) for batch in split_by_rows(visitors, _QUERY_TILE_SIZE)
    )


class _Subtree:
    """A kd-tree index over the projections of one block's vectors, which are sorted by id."""

    def __init__(self, space: _Projection, members: pa.RecordBatch) -> None:
        self._space = space
        self._ids = members["id"].to_numpy()
        self._vectors = as_matrix(members["vector"], space.width)
        self._projected = space.of_vectors(self._vectors)
        self._tree = KdTree(self._projected, (len(members) // _LEAF_ROWS).bit_length())
        leaves = self._tree.leaf_of(self._projected)
        self._leaf_rows = [
            np.flatnonzero(leaves == leaf) for leaf in range(self._tree.leaves)
        ]

    def search(self, batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query's top ``k`` matches that score at least its ``floor``.

        Leaves are scanned nearest first, doubling the number of leaves each round.
        """
        query_ids = batch["id"].to_numpy()
        min_scores = batch["floor"].to_numpy().copy()
        queries = as_matrix(batch["vector"], self._space.width)
        norms = np.linalg.norm(queries, axis=1)
        projected = self._space.of_queries(queries)
        leaf_distances = self._tree.gaps(projected)
        leaf_ranks = leaf_distances.argsort(axis=1, kind="stable").argsort(axis=1)

        top_k = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for round_idx in range(self._tree.leaves.bit_length()):
            bounds = self._space.reach(norms, min_scores)
            should_scan = ((leaf_ranks + 1) >> round_idx == 1) & (
                leaf_distances <= bounds[:, None]
            )
            if not should_scan.any():
                break
            candidates = [top_k]
            thresholds = min_scores - _ROUNDING_TOLERANCE * norms * self._space.longest
            for leaf in np.flatnonzero(should_scan.any(axis=0)):
                query_idx = np.flatnonzero(should_scan[:, leaf])
                vec_idx = self._leaf_rows[leaf]
                is_near = (
                    squared_distances(projected[query_idx], self._projected[vec_idx])
                    <= bounds[query_idx, None]
                )
                is_near &= query_ids[query_idx, None] != self._ids[vec_idx]
                candidates.append(
                    self._verify(queries, thresholds, query_idx, vec_idx, is_near)
                )
            top_k, ranks = _select_top_k_pairs(
                *map(np.concatenate, zip(*candidates, strict=True)), k
            )
            np.maximum.at(min_scores, top_k[0][ranks == k], top_k[2][ranks == k])
        return pa.record_batch(
            {
                "query_id": query_ids[top_k[0]],
                "vec_id": self._ids[top_k[1]],
                "score": top_k[2],
            }
        )

    def _verify(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        query_idx: np.ndarray,
        vec_idx: np.ndarray,
        is_near: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter candidate pairs with one matrix product, then rescore them pairwise so duplicates tie exactly."""
        is_candidate = is_near.any(axis=0)
        vec_idx = vec_idx[is_candidate]
        is_near = is_near[:, is_candidate]
        query_pos, vec_pos = np.nonzero(
            is_near
            & (
                queries[query_idx] @ self._vectors[vec_idx].T
                >= thresholds[query_idx, None]
            )
        )
        query_idx = query_idx[query_pos]
        vec_idx = vec_idx[vec_pos]
        scores = np.zeros(len(vec_idx))
        for start in range(0, len(vec_idx), 4096):
            chunk = slice(start, start + 4096)
            scores[chunk] = (
                queries[query_idx[chunk]] * self._vectors[vec_idx[chunk]]
            ).sum(axis=1)
        return query_idx, vec_idx, scores


def _select_top_k_pairs(
    query_idx: np.ndarray, vec_idx: np.ndarray, scores: np.ndarray, k: int
) -> tuple[tuple, np.ndarray]:
    """Return the top ``k`` pairs for each query, along with their ranks."""
    order = np.lexsort((vec_idx, -scores, query_idx))
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(
        query_idx[order], query_idx[order]
    )
    top_k_idx = order[ranks <= k]
    return (query_idx[top_k_idx], vec_idx[top_k_idx], scores[top_k_idx]), ranks[
        ranks <= k
    ]
