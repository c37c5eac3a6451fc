"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors.

Based on Jégou, Douze and Schmid, "Product quantization for nearest neighbor search", 2011.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.vectors import squared_distances

_CODES_PER_SUBSPACE = 256
_K_MEANS_ITERATIONS = 8
_CODEBOOK_ROWS = 8192
_TILE_SIZE = 1024


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser with one centroid per inverted list and one codebook per residual subspace."""

    centres: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        lists: int,
        subspaces: int,
        seed: int,
        least_gap: float = 0.0,
    ) -> Quantiser:
        """Train the coarse centroids and the codebooks with k-means.

        Centroids less than ``least_gap`` apart are deduplicated so that near-duplicate vectors share a list.
        """
        sample = np.random.default_rng(seed).permutation(sample.astype(np.float32))
        centroids = _fit_k_means(sample, lists)
        centroids = centroids[
            ~np.triu(squared_distances(centroids, centroids) < least_gap**2, 1).any(
                axis=0
            )
        ]
        residuals = (
            sample[:_CODEBOOK_ROWS]
            - centroids[_find_nearest_centres(sample[:_CODEBOOK_ROWS], centroids)]
        )
        subvectors = np.array_split(residuals, subspaces, axis=1)
        return cls(
            centroids.astype(np.float64),
            [_fit_k_means(part, _CODES_PER_SUBSPACE) for part in subvectors],
        )

    def lists_near(
        self, vectors: np.ndarray, radius: float, fraction: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest list and a mask of the other lists to probe.

        A list is probed if the hyperplane bisecting the two centroids is within ``fraction * radius / 2`` of the
        vector. For nearby centroids the margin grows, reaching ``radius / 2`` when they are at most ``radius`` apart.
        """
        distances = squared_distances(vectors, self.centres)
        row_idx = np.arange(len(vectors))
        home_lists = distances.argmin(axis=1)
        separation = np.sqrt(
            np.maximum(squared_distances(self.centres[home_lists], self.centres), 0)
        )
        should_probe = (
            distances - distances[row_idx, home_lists, None]
            <= radius * np.clip(radius, fraction * separation, separation) + 1e-9
        )
        should_probe[row_idx, home_lists] = False
        return home_lists, should_probe

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode each residual as one byte per subspace, returning the codes and reconstruction errors."""
        codes = [
            _find_nearest_centres(part, codebook)
            for part, codebook in self._subspaces(residuals)
        ]
        decoded = np.hstack(
            [
                codebook[code]
                for codebook, code in zip(self.codebooks, codes, strict=True)
            ]
        )
        return np.column_stack(codes).astype(np.uint8), np.linalg.norm(
            residuals - decoded, axis=1
        )

    def code_distances(self, codes: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Compute asymmetric squared distances between encoded vectors and exact residuals using lookup tables."""
        distances = np.zeros((len(codes), len(residuals)), np.float32)
        for code, (part, codebook) in zip(
            codes.T, self._subspaces(residuals), strict=True
        ):
            distances += squared_distances(codebook, part)[code]
        return distances

    def _subspaces(self, residuals: np.ndarray) -> zip:
        subvectors = np.array_split(
            residuals.astype(np.float32), len(self.codebooks), axis=1
        )
        return zip(subvectors, self.codebooks, strict=True)


def _fit_k_means(shuffled_points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = shuffled_points[:num_clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _find_nearest_centres(shuffled_points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [
                np.bincount(labels, column, len(centroids))
                for column in shuffled_points.T
            ]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _find_nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    tiles = (
        points[start : start + _TILE_SIZE]
        for start in range(0, len(points), _TILE_SIZE)
    )
    return np.concatenate(
        [squared_distances(tile, centroids).argmin(axis=1) for tile in tiles]
    )
