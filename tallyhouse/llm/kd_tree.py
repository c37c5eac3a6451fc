"""A balanced kd-tree with vectorized batch queries."""

from __future__ import annotations

import numpy as np


class KdTree:
    """Partitions space into ``2 ** depth`` leaves, splitting each node at the median of its highest-variance axis."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        # For each level: every node's split axis, split value, and bounds along that axis.
        self._levels: list[tuple[np.ndarray, ...]] = []
        lows = np.full((1, points.shape[1]), -np.inf)
        highs = np.full((1, points.shape[1]), np.inf)
        nodes = [points]
        for _ in range(depth):
            axes = np.array(
                [node.var(axis=0).argmax() if len(node) else 0 for node in nodes]
            )
            node_coords = [
                node[:, axis] for node, axis in zip(nodes, axes, strict=True)
            ]
            splits = np.array(
                [np.median(coords) if len(coords) else 0.0 for coords in node_coords]
            )
            node_idx = np.arange(len(nodes))
            splits = splits.clip(lows[node_idx, axes], highs[node_idx, axes])
            self._levels.append(
                (axes, splits, lows[node_idx, axes], highs[node_idx, axes])
            )

            lows = np.repeat(lows, 2, axis=0)
            highs = np.repeat(highs, 2, axis=0)
            highs[2 * node_idx, axes] = lows[2 * node_idx + 1, axes] = splits
            parents = zip(nodes, node_coords, splits, strict=True)
            nodes = [
                child
                for node, coords, split in parents
                for child in (node[coords <= split], node[coords > split])
            ]
        self.leaves = len(nodes)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.zeros(len(points), np.int64)
        for axes, splits, _, _ in self._levels:
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] > splits[nodes]
            )
        return nodes

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box.

        A child's box differs from its parent's along only one axis, so distances are updated incrementally.
        """
        sq_dists = np.zeros((len(points), 1))
        for axes, splits, lows, highs in self._levels:
            coords = points[:, axes]
            off_axis = sq_dists - (coords - coords.clip(lows, highs)) ** 2
            child_dists = [
                off_axis + (coords - coords.clip(low, high)) ** 2
                for low, high in ((lows, splits), (splits, highs))
            ]
            sq_dists = np.stack(child_dists, axis=2).reshape(len(points), 2 * len(axes))
        return sq_dists
