"""The inverted multi-index of Babenko and Lempitsky (2012), for unit vectors.

Each half of a vector has its own codebook, and a pair of codewords identifies a cell. Two small
codebooks thus define a very fine grid, whose cells can be enumerated by distance without a full scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 10
VALUES_PER_CHUNK = 1 << 21
TRIAL_VECTORS = 2_000


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, avoiding overflow and underflow. Zero rows are unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _iter_chunks(points: np.ndarray, values_per_row: int) -> Iterator[np.ndarray]:
    chunk_size = VALUES_PER_CHUNK // values_per_row + 1
    return (
        points[start : start + chunk_size]
        for start in range(0, len(points), chunk_size)
    )


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute squared distances to the codewords, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _fit_codebook(
    points: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.choice(len(points), size, replace=False)]
    for _ in range(KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _distances(chunk, codebook).argmin(axis=1)
                for chunk in _iter_chunks(points, size)
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(labels, minlength=size)[:, None]
        np.add.at(sums, labels, points)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size, one for each half of the dimensions."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int, seed: int = 0) -> "MultiIndex":
        """Train each half's codebook with k-means."""
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _fit_codebook(half, n_codewords, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, points: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` nearest cells for each point, in ascending order of distance."""
        return np.concatenate(
            [
                self._multi_sequence(chunk, n_probes)
                for chunk in _iter_chunks(points, len(self.first))
            ]
        )

    def _multi_sequence(self, points: np.ndarray, n_probes: int) -> np.ndarray:
        """Enumerate the nearest cells with the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is always the first unvisited one in some grid row.
        """
        halves = np.array_split(points, 2, axis=1)
        row_dists = _distances(halves[0], self.first)
        column_dists = _distances(halves[1], self.second)
        rows = np.argsort(row_dists)[:, :n_probes]
        columns = np.argsort(column_dists)[:, :n_probes]
        row_dists = np.take_along_axis(row_dists, rows, 1)
        column_dists = np.pad(
            np.take_along_axis(column_dists, columns, 1),
            ((0, 0), (0, 1)),
            constant_values=np.inf,
        )

        point_idx = np.arange(len(points))
        next_column = np.zeros_like(rows)
        frontier = row_dists + column_dists[:, :1]
        cells = np.empty((len(points), n_probes), np.int64)
        for step in range(n_probes):
            row = frontier.argmin(axis=1)
            column = next_column[point_idx, row]
            cells[:, step] = (
                rows[point_idx, row] * len(self.second) + columns[point_idx, column]
            )
            next_column[point_idx, row] = column + 1
            frontier[point_idx, row] = (
                row_dists[point_idx, row] + column_dists[point_idx, column + 1]
            )
        return cells

    def cells_for_recall(
        self, held_out: np.ndarray, threshold: float, recall: float, seed: int = 0
    ) -> int:
        """Estimate the probe count needed to reach ``recall`` for pairs with similarity of at least ``threshold``.

        The target must be met both for real pairs in ``held_out``, found by brute force, and for worst-case synthetic
        pairs exactly at the threshold, perturbed along directions in which the data varies. ``held_out`` must exclude
        training vectors: they pull their codewords toward themselves, which inflates the measured recall.
        """
        rng = np.random.default_rng(seed)
        sample = held_out[:TRIAL_VECTORS]
        noise = rng.permutation(sample) - rng.permutation(sample)
        orthogonal = normalize_rows(
            noise - sample * (noise * sample).sum(axis=1, keepdims=True)
        )
        synthetic_neighbours = normalize_rows(
            threshold * sample + np.sqrt(1 - threshold**2) * orthogonal
        )
        links = rng.permutation(
            np.argwhere(np.triu(sample @ sample.T >= threshold, 1))
        )[:TRIAL_VECTORS]
        pair_sets = [
            (sample, synthetic_neighbours),
            (sample[links[:, 0]], sample[links[:, 1]]),
        ]
        probe_counts = (
            self._cells_to_meet(left, right, recall)
            for left, right in pair_sets
            if len(left)
        )
        return max(probe_counts, default=self.n_cells)

    def _cells_to_meet(self, left: np.ndarray, right: np.ndarray, recall: float) -> int:
        """Return the minimum probe count for ``recall``. A pair is found when either vector probes the other's cell."""
        n_probes = 1
        while True:
            n_probes = min(4 * n_probes, self.n_cells)
            left_cells = self.nearest_cells(left, n_probes)
            right_cells = self.nearest_cells(right, n_probes)
            is_hit = (left_cells == right_cells[:, :1]) | (
                right_cells == left_cells[:, :1]
            )
            meets_recall = (
                np.logical_or.accumulate(is_hit, axis=1).mean(axis=0) >= recall
            )
            if meets_recall.any():
                return int(meets_recall.argmax()) + 1
