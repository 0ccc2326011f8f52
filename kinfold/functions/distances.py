"""Euclidean distances between blocks of vectors.

Most distances come from a matrix product. Its cancellation error would give duplicate vectors a nonzero
distance and break ties arbitrarily, so the few affected entries are recomputed directly.
"""

from __future__ import annotations

import numpy as np

from kinfold.functions.arrays import iter_slices

# Rows per chunk for element-wise operations, so that temporary arrays fit in the CPU cache.
CACHED_ROWS = 64
# Entries per lane (a strided bucket). Per-lane minima narrow the search for the smallest entries of a long row.
LANE_ENTRIES = 32


def squared_norms(rows: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(rows).sum(axis=1)


def row_stddevs(rows: np.ndarray) -> np.ndarray:
    """Return the population standard deviation of each row; exactly 0 for constant rows."""
    return (rows - rows[:, :1]).std(axis=1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between the rows of ``a`` and ``b``.

    Duplicate rows have a distance of exactly 0 to each other and identical distances to all other rows.
    """
    (a, a_inverse), (b, b_inverse) = _distinct_rows(a), _distinct_rows(b)
    a_sq_norms = squared_norms(a)
    b_sq_norms = squared_norms(b)
    result = a @ b.T
    for chunk in iter_slices(len(a), CACHED_ROWS):
        sq_norm_sums = a_sq_norms[chunk, None] + b_sq_norms
        result[chunk] = sq_norm_sums - 2 * result[chunk]
        rows, columns = np.nonzero(result[chunk] <= 1e-3 * sq_norm_sums)
        result[chunk][rows, columns] = paired_squared_distances(
            a[chunk], b, rows, columns
        )
    if len(a) < len(a_inverse):
        result = result[a_inverse]
    return result.take(b_inverse, axis=1) if len(b) < len(b_inverse) else result


def paired_squared_distances(
    a: np.ndarray, b: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the squared distance from each ``a[rows[i]]`` to ``b[columns[i]]`` by direct subtraction."""
    result = np.empty(len(rows))
    for chunk in iter_slices(len(rows), CACHED_ROWS):
        result[chunk] = squared_norms(a[rows[chunk]] - b[columns[chunk]])
    return result


def nearest_center(
    rows: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest center index and distance, independent of batching. Ties go to the first center."""
    center_sq_norms = squared_norms(centers)
    approx = center_sq_norms - 2 * (rows @ centers.T)
    tolerance = 1e-10 * (squared_norms(rows) + center_sq_norms.max())
    row_idx, center_idx = np.nonzero(
        approx <= (approx.min(axis=1) + tolerance)[:, None]
    )
    exact = np.full(approx.shape, np.inf)
    exact[row_idx, center_idx] = paired_squared_distances(
        rows, centers, row_idx, center_idx
    )
    return exact.argmin(axis=1).astype(np.int32), np.sqrt(exact.min(axis=1))


class NearestRowIndex:
    """Nearest-neighbor index over ``rows``, built once and reused across queries.

    Neighbors are selected in single precision, which may misorder near ties. Their distances are then computed exactly.
    """

    def __init__(self, rows: np.ndarray):
        self._rows = rows
        self._origin = rows.mean(axis=0)
        self._lanes = -(-len(rows) // LANE_ENTRIES)
        self._rough = np.zeros((self._lanes * LANE_ENTRIES, rows.shape[1]), np.float32)
        np.subtract(rows, self._origin, out=self._rough[: len(rows)])
        self._half_squares = np.einsum("ij,ij->i", self._rough, self._rough) / 2
        self._half_squares[len(rows) :] = np.inf

    def closest(
        self, queries: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``n`` nearest neighbors of each query as ``(query indices, neighbor indices, distances)``."""
        n = min(n, len(self._rows))
        neighbor_idx = np.empty((len(queries), n), dtype=np.intp)
        for chunk in iter_slices(len(queries), 4 * CACHED_ROWS):
            approx = (self._origin - queries[chunk]).astype(np.float32) @ self._rough.T
            approx += self._half_squares
            lanes = _smallest_indices(
                approx.reshape(len(approx), LANE_ENTRIES, -1).min(axis=1),
                min(n, self._lanes),
            )
            candidates = (
                lanes[:, :, None] + self._lanes * np.arange(LANE_ENTRIES)
            ).reshape(len(approx), -1)
            neighbor_idx[chunk] = np.take_along_axis(
                candidates,
                _smallest_indices(np.take_along_axis(approx, candidates, 1), n),
                1,
            )
        query_idx = np.repeat(np.arange(len(queries)), n)
        neighbor_idx = neighbor_idx.ravel()
        return (
            query_idx,
            neighbor_idx,
            np.sqrt(
                paired_squared_distances(queries, self._rows, query_idx, neighbor_idx)
            ),
        )


def _smallest_indices(entries: np.ndarray, n: int) -> np.ndarray:
    return np.argpartition(entries, n - 1, axis=1)[:, :n]


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows in order of first appearance and each input row's index into them."""
    seen: dict[bytes, int] = {}
    inverse = np.array(
        [seen.setdefault(row.tobytes(), len(seen)) for row in rows], dtype=np.intp
    )
    return rows[np.unique(inverse, return_index=True)[1]], inverse
