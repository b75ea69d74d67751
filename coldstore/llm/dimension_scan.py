"""Nearest-neighbour search over one block of queries and vectors, with partial-distance pruning.

After a random rotation, the fraction of any squared distance in the first d of D dimensions follows
the Beta(d/2, (D - d)/2) distribution. A candidate is pruned once its partial distance exceeds the
fraction of the search radius that a true neighbour would reach only with negligible probability.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

BLOCK_DIMENSIONS = 16

# Maximum number of elements in an intermediate array.
_ELEMENTS_PER_CHUNK = 1 << 22

# Rotation adds rounding error, so equal vectors may appear this far apart relative to their norm.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class DimensionScan:
    """A rotation, its column block boundaries (`edges`) and their pruning thresholds (`shares`)."""

    rotation: np.ndarray
    edges: list[int]
    shares: list[float]

    @classmethod
    def create(cls, dimensions: int, significance: float) -> "DimensionScan":
        """Build a scan where each test prunes a true neighbour with probability <= `significance`."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(0).normal(size=(dimensions, dimensions))
        )
        edges = np.linspace(
            0, dimensions, max(dimensions // BLOCK_DIMENSIONS, 1) + 1, dtype=int
        )
        inner_edges = edges[1:-1].tolist()
        thresholds = [
            _beta_quantile(d / 2, (dimensions - d) / 2, 1 - significance)
            for d in inner_edges
        ]
        return cls(rotation, edges.tolist(), [*thresholds, 1.0])

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate the vectors and split them into contiguous column blocks."""
        return [
            vectors @ self.rotation[:, start:end] for start, end in pairwise(self.edges)
        ]

    def survivors(
        self, queries: list[np.ndarray], vectors: list[np.ndarray], radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, vector) index pairs that pass every test. Inputs are column blocks."""
        limits = radii**2 + _ROUNDING_TOLERANCE * (
            radii**2 + sum(map(squared_lengths, queries))
        )
        partial_dists = squared_distances(queries[0], vectors[0])
        query_idx, vector_idx = np.nonzero(
            partial_dists <= self.shares[0] * limits[:, None]
        )
        partial_dists = partial_dists[query_idx, vector_idx]
        for query_block, vector_block, threshold in zip(
            queries[1:], vectors[1:], self.shares[1:], strict=True
        ):
            partial_dists += squared_lengths(
                query_block[query_idx] - vector_block[vector_idx]
            )
            mask = partial_dists <= threshold * limits[query_idx]
            query_idx = query_idx[mask]
            vector_idx = vector_idx[mask]
            partial_dists = partial_dists[mask]
        return query_idx, vector_idx

    def nearest(
        self, queries: np.ndarray, vectors: np.ndarray, radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find up to `k` nearest vectors within each query's radius.

        Returns query indices, vector indices and exact distances. Vectors are scanned in growing
        batches, and a radius shrinks as soon as `k` lie within it. Ties go to the lower index.
        """
        query_blocks = self.column_blocks(queries)
        vector_blocks = self.column_blocks(vectors)
        best = (np.empty(0, int), np.empty(0, int), np.empty(0))
        radii = radii.copy()
        max_batch_size, start = max(_ELEMENTS_PER_CHUNK // queries.size, 1), 0
        while start < len(vectors):
            end = start + min(2 * start + 2 * k, max_batch_size)
            batch = [block[start:end] for block in vector_blocks]
            query_idx, vector_idx = self.survivors(query_blocks, batch, radii)
            squared_diffs = (queries[query_idx] - vectors[start + vector_idx]) ** 2
            # cumsum adds the components in order, so the result is reproducible across machines.
            candidates = (
                query_idx,
                start + vector_idx,
                np.sqrt(np.cumsum(squared_diffs, axis=1)[:, -1]),
            )
            query_idx, vector_idx, distances = map(
                np.concatenate, zip(best, candidates, strict=True)
            )
            order = np.lexsort((vector_idx, distances, query_idx))
            rank = np.arange(len(order)) - query_idx[order].searchsorted(
                query_idx[order]
            )
            top_k, kth = order[rank < k], order[rank == k - 1]
            best, start = (query_idx[top_k], vector_idx[top_k], distances[top_k]), end
            radii[query_idx[kth]] = distances[kth]
        return best


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between rows of `left` and `right`, up to rounding."""
    return squared_lengths(left)[:, None] + squared_lengths(right) - 2 * left @ right.T


def _beta_quantile(alpha: float, beta: float, probability: float) -> float:
    grid = np.linspace(0, 1, 20_001)[1:-1]
    log_density = (alpha - 1) * np.log(grid) + (beta - 1) * np.log1p(-grid)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(grid[cumulative_mass.searchsorted(probability * cumulative_mass[-1])])
