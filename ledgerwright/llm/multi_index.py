"""An inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own codebook, and a cell is a pair of centroids, one from each codebook. A vector is
assigned to its nearest cell (its home cell) and probes cells in order of distance, far enough to find its neighbours.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_CALIBRATION_QUERIES = 500


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, omitting the point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _sort_by_proximity(centroids: np.ndarray) -> np.ndarray:
    """Order centroids to preserve locality by recursively bisecting them along their first principal component."""
    if len(centroids) <= 2 or not centroids.size:
        return centroids
    projections = np.linalg.svd(
        centroids - centroids.mean(axis=0), full_matrices=False
    ).U[:, 0]
    return np.vstack(
        [
            _sort_by_proximity(half)
            for half in np.array_split(centroids[projections.argsort()], 2)
        ]
    )


def _train_codebook(
    points: np.ndarray, size: int, rng: np.random.Generator, iterations: int = 10
) -> np.ndarray:
    """Train a codebook with Lloyd's k-means algorithm."""
    centroids = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(iterations):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return _sort_by_proximity(centroids)


def multi_sequence(
    first: Sequence[float], second: Sequence[float], max_sum: float
) -> list[tuple[int, int]]:
    """Return the index pairs of two ascending sequences in order of increasing sum, up to ``max_sum`` inclusive."""
    frontier = [(first[0] + second[0], 0, 0)]
    visited = []
    while frontier and frontier[0][0] <= max_sum:
        _, row, column = heapq.heappop(frontier)
        visited.append((row, column))
        if column + 1 < len(second):
            heapq.heappush(frontier, (first[row] + second[column + 1], row, column + 1))
        if column == 0 and row + 1 < len(first):
            heapq.heappush(frontier, (first[row + 1] + second[0], row + 1, 0))
    return visited


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a probe radius, ``reach``: the extra squared distance allowed beyond a vector's home cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        centroids: int,
        threshold: float,
        target_recall: float,
        seed: int = 0,
    ) -> Self:
        """Train the codebooks on a sample and calibrate the probe radius to achieve ``target_recall``.

        The target must hold both for neighbour pairs in the sample, found by brute force, and for synthetic worst-case
        pairs, made by rotating each sample vector towards another until its cosine similarity to the original equals
        the threshold.
        """
        rng = np.random.default_rng(seed)
        halves = np.split(sample, [sample.shape[1] // 2], axis=1)
        index = cls(tuple(_train_codebook(half, centroids, rng) for half in halves))

        orthogonal = (
            rng.permutation(sample) - sample + 1e-6 * rng.standard_normal(sample.shape)
        )
        orthogonal -= (orthogonal * sample).sum(axis=1, keepdims=True) * sample
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-300
        )
        rotated = threshold * sample + np.sqrt(max(0.0, 1 - threshold**2)) * orthogonal
        is_neighbour = sample[:_CALIBRATION_QUERIES] @ sample.T >= threshold
        np.fill_diagonal(is_neighbour, False)
        queries, neighbours = np.nonzero(is_neighbour)

        excess_distances = index._detours(sample)
        codes, rotated_codes = (
            [half.argmin(axis=1) for half in pair]
            for pair in (excess_distances, index._detours(rotated))
        )

        def compute_required_radii(
            query_idx: np.ndarray, cells: list[np.ndarray]
        ) -> np.ndarray:
            return sum(
                half[query_idx, cell].astype(float)
                for half, cell in zip(excess_distances, cells, strict=True)
            )

        worst_case = compute_required_radii(np.arange(len(sample)), rotated_codes)
        observed = compute_required_radii(
            queries, [half_codes[neighbours] for half_codes in codes]
        )
        return replace(
            index,
            reach=max(
                np.quantile(radii, target_recall)
                for radii in (worst_case, observed)
                if len(radii)
            ),
        )

    @property
    def dimension(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @property
    def width(self) -> int:
        """Number of cells per grid row. Cells within a row have consecutive ids."""
        return len(self.codebooks[1])

    def _detours(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, for each half, the squared distance from each vector to each centroid minus that to the nearest."""
        halves = np.split(vectors, [self.codebooks[0].shape[1]], axis=1)
        distances = map(_squared_distances, halves, self.codebooks)
        return [
            (half - half.min(axis=1, keepdims=True)).astype(np.float32)
            for half in distances
        ]

    def _nearest_first(
        self, excess_distances: np.ndarray
    ) -> Iterator[tuple[list[int], list[float]]]:
        """Return each vector's centroid ids and excess distances for one half, nearest first.

        The lists are truncated to the largest number of centroids that any vector has within the probe radius.
        """
        order = excess_distances.argsort(axis=1, kind="stable")[
            :, : (excess_distances <= self.reach).sum(axis=1).max()
        ]
        return zip(
            order.tolist(),
            np.take_along_axis(excess_distances, order, axis=1).tolist(),
            strict=True,
        )

    def cells(self, vectors: np.ndarray) -> list[list[int]]:
        """Return the ids of the cells that each vector probes, starting with its home cell."""
        width = self.width
        halves = map(self._nearest_first, self._detours(vectors))
        return [
            [
                rows[row] * width + columns[column]
                for row, column in multi_sequence(first, second, self.reach)
            ]
            for (rows, first), (columns, second) in zip(*halves, strict=True)
        ]
