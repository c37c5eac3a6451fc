"""Turn similarity links into one deduplication decision per row, without materializing the pairs.

Exact duplicates are grouped and represented by their smallest id (``class_id``). Each task emits only a link
count and one connected row (``anchor``) per linked row. A group of n near-duplicates therefore produces about
n rows per block instead of n squared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import BlockSearch, assign_probe_partitions, search_blocks
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sinks.scratch import Scratch

TALLY_SCHEMA = "id bigint, links bigint, anchor bigint"

_PANEL_ROWS = 15


def group_exact_duplicates(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``class_id`` and ``copies``: the smallest id and the row count for each ``fingerprint``.

    ``rows`` must be materialized and have a unique ``id``. A row with a null fingerprint forms its own group.
    """
    exact_groups = (
        rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("class_id"), F.count("*").alias("copies"))
    )
    return lookup_join(
        rows,
        scratch.keep(exact_groups.filter("copies > 1")),
        ["fingerprint"],
        row_id="id",
    ).withColumns(
        {
            "class_id": F.coalesce("class_id", "id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def count_links_by_block(
    rows: DataFrame,
    row_cost: Column,
    block_capacity: int,
    scratch: Scratch,
    *,
    find_core: BlockSearch,
    count_links: BlockSearch,
    with_content: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Use ``count_links`` to compare each cell member once with every other member and probe row (``is_visitor``).

    A cell that exceeds one block consists mostly of near-duplicates, and comparing them pairwise would take
    quadratic time. To avoid this, ``find_core`` first returns the ``id`` of each member within half the distance
    threshold of the centre of a small sample. By the triangle inequality these core members are all linked, so
    they are only compared with non-core rows. ``with_content`` adds any columns needed for the comparison.
    """
    sizes = (
        rows.filter("NOT is_visitor")
        .groupBy("cell")
        .agg(F.ceil(F.sum(row_cost) / block_capacity).alias("parts"))
    )
    oversized_cells, num_oversized = scratch.keep_counted(sizes.filter("parts > 1"))
    partitioned = rows.withColumn("piece", F.lit(0))
    core_link_counts = None
    if num_oversized:
        core_ids = search_blocks(
            with_content(_build_sample_blocks(rows, oversized_cells)),
            find_core,
            "id bigint",
        )
        core_flags = core_ids.selectExpr("id", "false AS is_visitor", "true AS in_core")
        flagged = scratch.keep(
            rows.join(core_flags, ["id", "is_visitor"], "left").fillna(
                False, ["in_core"]
            )
        )
        partitioned, core_link_counts = _partition_around_cores(
            flagged, row_cost / block_capacity, scratch
        )
    blocks = with_content(
        assign_probe_partitions(partitioned, row_cost, block_capacity, scratch)
    )
    return union_all(
        [search_blocks(blocks, count_links, TALLY_SCHEMA), core_link_counts]
    )


def should_compare_members(members: pa.RecordBatch) -> bool:
    """Return whether to self-join a block's members: only outside a core, and in the first probe partition (``lane``)."""
    return members["piece"][0].as_py() >= 0 and members["lane"][0].as_py() == 0


def _build_sample_blocks(rows: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    """Build blocks in which every member of an oversized cell probes the same small sample of that cell."""
    members = lookup_join(
        rows.filter("NOT is_visitor"),
        oversized_cells,
        ["cell"],
        row_id="id",
        how="inner",
    )
    row_number = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("id"))
    )
    samples = (
        members.withColumn("place", row_number)
        .filter(F.col("place") <= _PANEL_ROWS)
        .drop("place")
    )
    probes = members.withColumns(
        {"is_visitor": F.lit(True), "lane": F.pmod(F.xxhash64("id"), "parts")}
    )
    all_probe_partitions = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        samples.withColumn("lane", all_probe_partitions)
        .unionByName(probes)
        .withColumn("piece", F.lit(0))
    )


def _partition_around_cores(
    flagged: DataFrame, block_fraction: Column, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their cell partition (``piece``), and the link counts within each core.

    Core partitions have negative numbers. Each non-core member probes all partitions numbered below its own.
    """
    in_core = F.col("in_core")
    is_visitor = F.col("is_visitor")
    cell_stats = (
        flagged.filter(~is_visitor)
        .groupBy("cell")
        .agg(
            F.ceil(F.sum(F.when(in_core, block_fraction))).alias("core_parts"),
            F.ceil(F.sum(F.when(~in_core, block_fraction))).alias("other_parts"),
            F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
            F.min(F.when(in_core, F.col("id"))).alias("anchor"),
        )
    )
    cell_stats = scratch.keep(cell_stats.filter("core_parts > 0 OR other_parts > 1"))
    with_stats = lookup_join(flagged, cell_stats, ["cell"], row_id="id").fillna(
        {"core_parts": 0, "other_parts": 1}
    )

    core_parts = F.col("core_parts")
    other_parts = F.col("other_parts")
    id_hash = F.xxhash64("id")
    part_id = F.when(in_core, -1 - F.pmod(id_hash, core_parts)).otherwise(
        F.pmod(id_hash, other_parts)
    )
    first = F.when(in_core, part_id).otherwise(-core_parts)
    last = F.when(is_visitor, other_parts - 1).otherwise(part_id)
    partitioned = (
        with_stats.withColumn("piece", F.explode(F.sequence(first, last)))
        .withColumn("is_visitor", is_visitor | (F.col("piece") != part_id))
        .select(*flagged.drop("in_core").columns, "piece")
    )
    return partitioned, with_stats.filter(in_core).selectExpr(
        "id", "core_copies - copies AS links", "anchor"
    )


class LinkAccumulator:
    """Accumulates link counts and tracks connected components for the members of one block."""

    def __init__(self, members: pa.RecordBatch) -> None:
        self._ids = members["id"].to_numpy()
        self._copies = members["copies"].to_numpy()
        self._links = np.zeros(len(members), np.int64)
        self._anchors = self._ids.copy()
        self._rows: list[tuple[int, int, int]] = []

    def link(self, class_id: int, copies: int, member_idx: np.ndarray) -> None:
        """Link a group of ``copies`` exact duplicates to the members at ``member_idx``. Pass each pair only once."""
        if len(member_idx) == 0:
            return
        self._links[member_idx] += copies
        anchors = self._anchors[member_idx]
        min_anchor = anchors.min()
        if anchors.max() != min_anchor:
            self._anchors[np.isin(self._anchors, anchors[anchors != min_anchor])] = (
                min_anchor
            )
        self._rows.append((class_id, self._copies[member_idx].sum(), min_anchor))

    def drain(self) -> pa.RecordBatch:
        """Return and clear the buffered link counts of the groups linked since the last call."""
        columns, self._rows = np.array(self._rows, np.int64).reshape(-1, 3).T, []
        return pa.record_batch(list(columns), names=["id", "links", "anchor"])

    def finish(self) -> pa.RecordBatch:
        """Return the remaining buffered link counts along with those of the block's members."""
        has_links = self._links > 0
        self._rows.extend(
            zip(
                self._ids[has_links],
                self._links[has_links],
                self._anchors[has_links],
                strict=True,
            )
        )
        return self.drain()


def build_dedup_decisions(
    exact_groups: DataFrame, link_counts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``exact_groups``.

    The result is materialized separately, so it outlives ``scratch``.
    """
    link_counts = scratch.keep(
        link_counts.groupBy("id", "anchor").agg(F.sum("links").alias("links"))
    )
    totals = link_counts.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(
        totals.select("id"),
        "id",
        link_counts.selectExpr("id AS src", "anchor AS dst"),
        scratch,
    )
    group_links = scratch.keep(
        totals.join(components, "id").selectExpr("id AS class_id", "links", "group_id")
    )

    component_id = F.coalesce("group_id", "class_id")
    decisions = lookup_join(
        exact_groups.select("id", "class_id", "copies"),
        group_links,
        ["class_id"],
        row_id="id",
    ).select(
        "id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component_id.alias("component_id"),
        (F.col("id") == component_id).alias("kept"),
    )
    return Scratch(exact_groups.sparkSession, "links").keep(decisions)
