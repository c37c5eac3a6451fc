"""Connected components and shortest-path reachability over an edge list of ``src`` and ``dst``.

Every pass is materialized in the checkpoint directory to truncate lineage, so a lost executor costs at
most one pass. Intermediate data is deleted once the result is written.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import HotKeys, lookup_join
from tallyhouse.sinks.scratch import Scratch

STEPS_PER_PASS = 6
"""Interval, in hops, at which :func:`reach` prunes edges into visited nodes."""


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Return each node with the ID (the minimum node) and size of its connected component.

    Edges are undirected. Each pass contracts every node into a pseudo-randomly chosen representative of
    its neighbourhood, which shrinks the graph by a constant factor regardless of topology, so a chain
    of n edges takes about log n passes (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). The result is backed by ``scratch``, or by a new scratch directory.
    """
    spark = edges.sparkSession
    with Scratch(spark, "contraction") as checkpoints:
        label_mappings = _contract_graph(edges, checkpoints)
        labels = label_mappings.pop()
        while label_mappings:
            labels = _resolve_labels(label_mappings.pop(), labels)
        labels = (scratch or Scratch(spark, "groups")).keep(labels)

    components = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    node_components = lookup_join(
        labels, components, ["label"], row_id="node"
    ).withColumnRenamed("node", node_col)
    return nodes.join(node_components, node_col, "left").select(
        node_col,
        F.coalesce("group_id", node_col).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _contract_graph(edges: DataFrame, checkpoints: Scratch) -> list[DataFrame]:
    """Contract the graph until no edges remain and return each pass's ``node`` to ``label`` mapping."""
    edges = checkpoints.keep(_deduplicate_edges(edges))
    label_mappings = []
    while True:
        # Seed the hash with the pass number to get a new, tie-free node order on each pass.
        src_rank, dst_rank, rank = (
            F.xxhash64(F.lit(len(label_mappings)), c) for c in ("src", "dst", "pick")
        )
        candidate = F.when(src_rank < dst_rank, F.col("src")).otherwise(F.col("dst"))
        candidates = edges.select(
            F.explode(F.array("src", "dst")).alias("node"), candidate.alias("pick")
        )
        labels = checkpoints.keep(
            candidates.groupBy("node").agg(F.min_by("pick", rank).alias("label"))
        )
        label_mappings.append(labels)

        edges, edge_count = checkpoints.keep_counted(
            _deduplicate_edges(_relabel_edges(edges, labels))
        )
        if edge_count == 0:
            return label_mappings


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("src") != F.col("dst"))
    return without_self_loops.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    with_src_label = lookup_join(
        edges, labels.toDF("src", "new_src"), ["src"], row_id="dst"
    )
    with_labels = lookup_join(
        with_src_label,
        labels.toDF("dst", "new_dst"),
        ["dst"],
        row_id="src",
        sample_from=edges,
    )
    return with_labels.selectExpr("new_src AS src", "new_dst AS dst")


def _resolve_labels(labels: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Replace each label with the one assigned by later passes, if any."""
    joined = lookup_join(
        labels, later_labels.toDF("label", "later"), ["label"], row_id="node"
    )
    return joined.select("node", F.coalesce("later", "label").alias("label"))


def reach(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from a ``node`` in ``origins`` along edges from ``src`` to ``dst``.

    ``hops`` is the shortest distance (0 for an origin), and ``origin`` is the smallest origin at that
    distance. This is a multi-source breadth-first search that expands each node once and stops when
    the frontier is empty. Edges into visited nodes are pruned every ``STEPS_PER_PASS`` hops.
    """
    spark = edges.sparkSession
    with Scratch(spark, "search") as checkpoints:
        frontier = checkpoints.keep(
            origins.selectExpr("node", "0 AS hops", "node AS origin").distinct()
        )
        edges = checkpoints.keep(edges.select("src", "dst").dropna().distinct())
        hot_sources = HotKeys.find(edges, ["src"], row_id="dst")

        completed_passes, levels = [], [frontier]
        for hops in count(1):
            neighbours = (
                hot_sources.join(
                    edges, frontier.withColumnRenamed("node", "src"), "inner"
                )
                .groupBy(F.col("dst").alias("node"))
                .agg(F.lit(hops).alias("hops"), F.min("origin").alias("origin"))
            )
            unvisited = (
                neighbours.join(union_all(levels), "node", "left_anti")
                if levels
                else neighbours
            )
            frontier, frontier_size = checkpoints.keep_counted(unvisited)
            if not frontier_size:
                return Scratch(spark, "reach").keep(
                    union_all([*completed_passes, *levels])
                )
            levels.append(frontier)
            if hops % STEPS_PER_PASS == 0:
                completed_passes, levels = [
                    *completed_passes,
                    checkpoints.keep(union_all(levels)),
                ], []
                visited = completed_passes[-1].selectExpr("node AS dst")
                edges = checkpoints.keep(
                    lookup_join(edges, visited, ["dst"], row_id="src", how="left_anti")
                )
