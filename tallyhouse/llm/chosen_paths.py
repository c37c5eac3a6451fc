"""Find candidate groups of similar sketches with the Chosen Path algorithm.

Each bucket is split on a few sampled tokens, and a sketch is assigned to the child bucket of every sampled
token it contains. With 1 / threshold tokens per split, a similar pair shares one child on average, while
dissimilar pairs are quickly separated. Small buckets are compared by brute force. A single run finds a pair
with a known probability, so runs are repeated until the target recall is reached (Christiani, Pagh and
Sivertsen, "Scalable and robust set similarity join", 2018).

Buckets are keyed by a hash of their path. All runs share the same shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import split_by_rows, rebatch_on_key_boundaries
from tallyhouse.llm.shingles import (
    SKETCH_SIZE,
    truncate_sketch_tokens,
    mix64,
    to_sketch_matrix,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sinks.scratch import Scratch

_SPLITS_PER_SHUFFLE = 3


@dataclass(frozen=True)
class ChosenPathConfig:
    """Settings for finding pairs with a similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``target_recall``; recall is higher for more
    similar pairs. Buckets of up to ``task_bucket`` sketches are split further within a single task, while
    larger ones need another shuffle. Splitting stops at ``small_bucket`` sketches or after ``max_depth``
    splits. Buckets are never truncated, so only ``threshold`` and ``target_recall`` affect the results.
    """

    threshold: float = 0.8
    target_recall: float = 0.999
    small_bucket: int = 32
    task_bucket: int = 10_000
    max_depth: int = 9

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.target_recall < 1
            and self.max_depth > 0
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], the target recall in (0, 1), and the depth above 0"
            )

    @property
    def least_agreement(self) -> int:
        """Minimum matching tokens for a sketch pair to be verified. Uses a tenth of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()), (1 - self.target_recall) / 10
            )
        )

    @property
    def runs(self) -> int:
        """Minimum number of runs needed to reach the target recall."""
        return next(
            num_runs
            for num_runs in count(1)
            if self.recall(num_runs) >= self.target_recall
        )

    def recall(self, num_runs: int) -> float:
        """Return a lower bound on recall at the threshold, from the chance of sharing a max-depth bucket in any run."""
        matches = np.arange(SKETCH_SIZE + 1)
        num_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_collision = np.ones(SKETCH_SIZE + 1)
        for _ in range(self.max_depth):
            p_child_miss = 1 - p_collision * matches / SKETCH_SIZE
            p_collision = 1 - p_child_miss**num_children * (
                1 - p_extra_child + p_extra_child * p_child_miss
            )
        return float(
            self._agreement_odds()
            @ ((1 - (1 - p_collision) ** num_runs) * (matches >= self.least_agreement))
        )

    def _agreement_odds(self) -> np.ndarray:
        p_match, size = self.threshold, SKETCH_SIZE
        return np.array(
            [
                math.comb(size, n) * p_match**n * (1 - p_match) ** (size - n)
                for n in range(size + 1)
            ]
        )

    def split(
        self, tokens: np.ndarray, rows: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign rows of ``tokens`` to their child buckets. Token sampling depends only on the path."""
        fanout = (1 / self.threshold + (mix64(paths) >> 11) / 2.0**53).astype(np.int64)
        child_idx = np.arange(fanout.sum()) - np.repeat(
            np.cumsum(fanout) - fanout, fanout
        )
        rows = np.repeat(rows, fanout)
        branches = mix64(np.repeat(paths, fanout) + child_idx.astype(np.uint64) + 1)
        return rows, mix64(
            branches ^ tokens[rows, (branches % SKETCH_SIZE).astype(np.int64)]
        )


def find_candidate_groups(
    sketches: DataFrame, search: ChosenPathConfig, scratch: Scratch
) -> DataFrame:
    """Return distinct (``id``, ``leader``) rows, where ids with similar sketches share a leader.

    ``sketches`` must be materialized and have ``id`` and ``sketch`` columns.
    """
    root_paths = F.transform(
        F.sequence(F.lit(1), F.lit(search.runs)), lambda run: F.xxhash64(run)
    )
    pending = sketches.select("id", "sketch", root_paths.alias("paths"))
    depth = 0
    groups = []
    with Scratch(sketches.sparkSession, "paths") as path_scratch:
        while True:
            splits = min(_SPLITS_PER_SHUFFLE, search.max_depth - depth)
            depth += splits
            bucketed = path_scratch.keep(
                pending.mapInArrow(
                    partial(_extend_paths, search, splits), "id bigint, path bigint"
                )
            )
            collisions = path_scratch.keep(
                _with_bucket_sizes(bucketed).filter("size > 1")
            )

            fits_task = F.col("size") <= search.task_bucket
            task_rows = collisions.filter(fits_task).join(
                sketches.withColumn("sketch", truncate_sketch_tokens(F.col("sketch"))),
                "id",
            )
            sorted_rows = (
                task_rows.select("path", "id", "sketch")
                .repartition("path")
                .sortWithinPartitions("path", "id")
            )
            groups.append(
                sorted_rows.mapInArrow(
                    partial(_cluster_buckets, search, depth), "id bigint, leader bigint"
                )
            )

            oversized = collisions.filter(~fits_task)
            if oversized.count() == 0:
                break
            if depth == search.max_depth:
                groups.append(oversized.select("id", "leader"))
                break
            pending = (
                oversized.groupBy("id")
                .agg(F.collect_list("path").alias("paths"))
                .join(sketches, "id")
            )
        return scratch.keep(union_all(groups).distinct())


def _with_bucket_sizes(bucketed: DataFrame) -> DataFrame:
    """Add each row's bucket ``size`` and ``leader`` with a single-shuffle window, or an aggregate and join for hot keys."""
    aggs = {"size": F.count("*"), "leader": F.min("id")}
    window_aggs = {
        name: agg.over(Window.partitionBy("path")) for name, agg in aggs.items()
    }
    hot_keys = HotKeys.find(bucketed, ["path"], row_id="id")
    if not hot_keys:
        return bucketed.withColumns(window_aggs)
    hot_rows, other_rows = hot_keys.split(bucketed)
    sizes = hot_rows.groupBy("path").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return other_rows.withColumns(window_aggs).unionByName(
        hot_keys.join(hot_rows, sizes, "inner")
    )


def _extend_paths(
    search: ChosenPathConfig, splits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_rows(batches, 2048):
        tokens = to_sketch_matrix(batch["sketch"].to_pylist())
        rows = np.repeat(
            np.arange(len(batch)), batch["paths"].value_lengths().to_numpy()
        )
        paths = batch["paths"].flatten().to_numpy().view(np.uint64)
        for _ in range(splits):
            rows, paths = search.split(tokens, rows, paths)
        yield pa.record_batch(
            {"id": batch["id"].to_numpy()[rows], "path": paths.view(np.int64)}
        )


def _cluster_buckets(
    search: ChosenPathConfig, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_matches = search.least_agreement
    for batch in rebatch_on_key_boundaries(batches, "path"):
        ids = batch["id"].to_numpy()
        tokens = to_sketch_matrix(batch["sketch"].to_pylist())
        memberships = set()
        for leaf in _leaves(
            search, tokens, batch["path"].to_numpy().view(np.uint64), depth
        ):
            for group in _group_by_sketch_similarity(tokens, leaf, min_matches):
                members = ids[group].tolist()
                memberships.update((member, members[0]) for member in members)
        yield pa.record_batch(
            list(np.array(list(memberships), np.int64).reshape(-1, 2).T),
            names=["id", "leader"],
        )


def _leaves(
    search: ChosenPathConfig, tokens: np.ndarray, paths: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """Split buckets until they are small, at max depth or homogeneous, and yield each leaf's row indices."""
    rows = np.arange(len(paths))
    while len(rows):
        order = np.lexsort((rows, paths))
        rows, paths = rows[order], paths[order]
        starts = np.flatnonzero(np.concatenate([[True], paths[1:] != paths[:-1]]))
        sizes = np.diff(starts, append=len(rows))

        adjacent_matches = np.count_nonzero(
            tokens[rows] == tokens[np.roll(rows, 1)], axis=1
        )
        adjacent_matches[starts] = 0
        is_homogeneous = (
            np.add.reduceat(adjacent_matches, starts)
            >= (sizes - 1) * search.least_agreement
        )
        is_leaf = (
            is_homogeneous
            | (sizes <= search.small_bucket)
            | (depth == search.max_depth)
        )
        for bucket in np.flatnonzero(is_leaf & (sizes > 1)):
            yield rows[starts[bucket] : starts[bucket] + sizes[bucket]]

        needs_split = np.repeat(~is_leaf, sizes)
        rows, paths = search.split(tokens, rows[needs_split], paths[needs_split])
        depth += 1


def _group_by_sketch_similarity(
    tokens: np.ndarray, rows: np.ndarray, min_matches: int
) -> Iterator[list[int]]:
    """Yield connected components of matching sketches by brute force, comparing only against ungrouped rows."""
    while len(rows) > 1:
        group, rows = [rows[0]], rows[1:]
        for row in group:
            is_match = (tokens[rows] == tokens[row]).sum(axis=1) >= min_matches
            group.extend(rows[is_match])
            rows = rows[~is_match]
            if len(rows) == 0:
                break
        if len(group) > 1:
            yield group
