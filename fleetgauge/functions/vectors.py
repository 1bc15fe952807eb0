"""Matrix operations on a single block of vectors. Spark handles grouping vectors into blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_MAX_MATRIX_CELLS = 4_000_000


def row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Return row slices that bound the memory use of a matrix with ``n_columns`` columns."""
    chunk_size = max(1, _MAX_MATRIX_CELLS // max(1, n_columns))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``a`` and ``b``."""
    sq_dists = a @ (-2 * b.T)
    sq_dists += np.square(a).sum(axis=1)[:, None]
    sq_dists += np.square(b).sum(axis=1)
    return sq_dists


def nearest_center(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of the nearest center for each vector."""
    chunks = row_chunks(len(vectors), len(centers))
    return np.concatenate(
        [squared_distances(vectors[chunk], centers).argmin(axis=1) for chunk in chunks]
    )


def border_distances(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return a lower bound on each vector's distance to each distinct center's Voronoi cell."""
    sq_dists = squared_distances(vectors, centers)
    center_dists = np.sqrt(
        squared_distances(centers[sq_dists.argmin(axis=1)], centers).clip(1e-12)
    )
    return (sq_dists - sq_dists.min(axis=1, keepdims=True)) / (2 * center_dists)


def nearest_neighbors_across_owners(
    vectors: np.ndarray,
    owners: np.ndarray,
    candidates: np.ndarray,
    candidate_owners: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of and distances to each vector's ``k`` nearest ``candidates``.

    Candidates with the same owner are excluded. If fewer than ``k`` remain, the distances are
    padded with infinity.
    """
    indexes = np.zeros((len(vectors), k), int)
    distances = np.full((len(vectors), k), np.inf)
    n_neighbors = min(k, len(candidates))
    for chunk in row_chunks(len(vectors), len(candidates)):
        sq_dists = squared_distances(vectors[chunk], candidates)
        sq_dists[owners[chunk, None] == candidate_owners] = np.inf
        nearest = sq_dists.argpartition(n_neighbors - 1, axis=1)[:, :n_neighbors]
        # The matrix product is accurate enough to select neighbors, but loses precision near zero.
        exact_dists = np.linalg.norm(vectors[chunk, None] - candidates[nearest], axis=2)
        indexes[chunk, :n_neighbors] = nearest
        distances[chunk, :n_neighbors] = np.where(
            owners[chunk, None] == candidate_owners[nearest], np.inf, exact_dists
        )
    return indexes, distances
