"""Matrix product of two blocks of sparse vectors, computed in row chunks within a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from kinfold.functions.arrays import (
    Columns,
    factorize,
    array_lengths,
    iter_index_pairs,
    select_rows,
    run_starts,
    iter_slices,
    values,
)
from kinfold.functions.vectors import NOISE_TOLERANCE

# Number of sums accumulated per chunk, sized to fit in the CPU cache.
SUMS_AT_ONCE = 1 << 18
# Number of most frequent dimensions that a tile handles separately when searching for similar pairs.
BUSY_DIMENSIONS = 64


def cosines(pairs: Columns) -> np.ndarray:
    """Compute the cosine similarity of each pair; 0 if either vector is empty. Requires the ``square`` metadata."""
    norms = np.sqrt(pairs["square_a"] * pairs["square_b"])
    return np.divide(pairs["dot"], norms, out=np.zeros_like(norms), where=norms > 0)


def squared_distances_from_dots(
    sq_norm_sums: np.ndarray, dots: np.ndarray
) -> np.ndarray:
    """Compute squared distances from summed squared norms and dot products; exactly 0 for duplicate vectors."""
    sq_distances = sq_norm_sums - 2 * dots
    return np.where(sq_distances > NOISE_TOLERANCE * sq_norm_sums, sq_distances, 0.0)


class Tile:
    """Sparse vectors from two blocks (``side`` -1 and 1), or from a single self-joined block (0).

    Input rows are vector segments ``(side, group, id, is_wanted, dim, value)``; the last two are parallel arrays.
    Entries are joined on ``group`` and ``dim``. The columns in ``metadata_cols`` hold per-vector
    metadata and are added to every output pair as ``<name>_a`` and ``<name>_b``.
    """

    def __init__(self, pieces: pa.Table, metadata_cols: Sequence[str] = ()):
        self.ids, first_idx, vector_idx = np.unique(
            values(pieces, "id"), return_index=True, return_inverse=True
        )
        self.traits = {name: values(pieces, name)[first_idx] for name in metadata_cols}
        self.is_wanted = values(pieces, "is_wanted")[first_idx]

        sizes = array_lengths(pieces, "dim")
        dim = values(pieces, "dim")
        vector_idx = np.repeat(vector_idx, sizes)
        group = np.repeat(factorize(values(pieces, "group"))[1], sizes)
        join_key = group * len(dim) + factorize(dim)[1]
        order = np.argsort(join_key * len(self.ids) + vector_idx)
        self.item = vector_idx[order]
        self.meeting = np.cumsum(run_starts(join_key[order]))
        self.side = np.repeat(values(pieces, "side"), sizes)[order]
        self.dim = dim[order]
        self.value = values(pieces, "value")[order]

    def products(self) -> Iterator[Columns]:
        """Yield ``(a, b, dot, n_common)``, ``a < b``, for pairs that share a join key and include an ``is_wanted`` vector."""
        for a, b, dot, n_common in self._sums(np.ones(len(self.item), dtype=bool)):
            yield self._pairs(a, b) | {"dot": dot, "n_common": n_common}

    def cross_products(self) -> Iterator[Columns]:
        """Yield ``(a, b, dot)`` for the pairs from ``products`` where exactly one vector has ``is_wanted`` set."""
        for a, b, dot, _ in self._sums(
            np.ones(len(self.item), dtype=bool), among_wanted=False
        ):
            yield self._pairs(a, b) | {"dot": dot}

    def close_products(self, min_cosine: float) -> Iterator[Columns]:
        """Yield ``(a, b, dot)`` for candidate pairs that may reach ``min_cosine``. Requires the ``square`` metadata.

        Most pairs overlap only in the few most frequent dimensions. The product of their prefix norms at the last
        shared dimension bounds their cosine, so most are pruned without being scored (Anastasiu and Karypis, 2014).
        """
        frequent_keys = np.argsort(-np.bincount(self.meeting), kind="stable")[
            :BUSY_DIMENSIONS
        ]
        dense_col = np.full(self.meeting[-1] + 1, -1)
        dense_col[frequent_keys] = np.arange(len(frequent_keys))
        is_frequent = dense_col[self.meeting] >= 0
        dense = np.zeros((len(self.ids), len(frequent_keys)))
        side = np.zeros(len(self.ids), np.int8)
        (
            dense[self.item[is_frequent], dense_col[self.meeting[is_frequent]]],
            side[self.item],
        ) = (self.value[is_frequent], self.side)
        norms = np.sqrt(self.traits["square"])
        prefix_norms = np.sqrt(np.cumsum(dense * dense, axis=1)) / norms[:, None]
        threshold = min_cosine - 1e-9
        seen_bitmap = np.zeros((len(self.ids), len(self.ids) // 8 + 1), np.uint8)

        def finalize_pairs(
            a: np.ndarray, b: np.ndarray, dot: np.ndarray | float
        ) -> Columns:
            np.bitwise_or.at(seen_bitmap, (a, b >> 3), (1 << (b & 7)).astype(np.uint8))
            return self._pairs(a, b) | {
                "dot": dot + np.einsum("ij,ij->i", dense[a], dense[b])
            }

        for a, b, dot, _ in self._sums(~is_frequent):
            candidates = np.flatnonzero(
                dot / (norms[a] * norms[b]) + prefix_norms[a, -1] * prefix_norms[b, -1]
                >= threshold
            )
            for batch_idx in (
                candidates[chunk] for chunk in iter_slices(len(candidates), 1 << 13)
            ):
                yield finalize_pairs(a[batch_idx], b[batch_idx], dot[batch_idx])
        for has_dim, prefix_norm in zip(dense.T > 0, prefix_norms.T, strict=True):
            left = np.flatnonzero(has_dim & (side <= 0))
            right = np.flatnonzero(has_dim & (side >= 0))
            right = right[np.argsort(-prefix_norm[right])]
            candidate_counts = np.searchsorted(
                -prefix_norm[right], -threshold / prefix_norm[left], side="right"
            )
            for i, j in iter_index_pairs(
                np.zeros_like(candidate_counts), candidate_counts, 1 << 13
            ):
                a, b = np.minimum(left[i], right[j]), np.maximum(left[i], right[j])
                is_new = ((side[a] != 0) | (left[i] < right[j])) & (
                    seen_bitmap[a, b >> 3] >> (b & 7) & 1 == 0
                )
                yield finalize_pairs(a[is_new], b[is_new], 0.0)

    def neighbors(self) -> Iterator[Columns]:
        """Yield ``(a, dim, b, value, dot)`` for each match of a *probe* (a zero-valued entry) with another vector's entry."""
        is_probe = self.value == 0
        has_probe = np.isin(self.item, self.item[is_probe], kind="table")
        for side in np.unique(self.side[is_probe]):
            product = _SparseProduct(
                self, has_probe & (self.side == side), ~is_probe & (self.side == -side)
            )
            for _, left_slice, _ in product.strips():
                probes = left_slice.start + np.flatnonzero(
                    is_probe[product.left[left_slice]]
                )
                for i, j in iter_index_pairs(
                    product.first[probes], product.last[probes]
                ):
                    probe = product.left[probes[i]]
                    entry = product.right[j]
                    dots = product.dots[
                        product.row_start[probes[i]] + product.column[j]
                    ]
                    matches = {
                        "dim": self.dim[probe],
                        "value": self.value[entry],
                        "dot": dots,
                    }
                    a, b = self.item[probe], self.item[entry]
                    yield select_rows(self._pairs(a, b) | matches, a != b)

    def _sums(
        self, entry_mask: np.ndarray, among_wanted: bool = True
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the vector indices, dot products and overlap counts of ``products``, restricted to ``entry_mask``."""
        wanted_mask = entry_mask & self.is_wanted[self.item]
        other_mask = entry_mask & ~self.is_wanted[self.item]
        product_args = [
            (
                wanted_mask & (self.side <= 0),
                wanted_mask & (self.side >= 0),
                not self.side.any(),
            )
        ] * among_wanted
        for side in np.unique(self.side[other_mask]):
            product_args.append(
                (wanted_mask & (self.side == -side), other_mask & (self.side == side))
            )
        for product in (_SparseProduct(self, *args) for args in product_args):
            for rows, _, filled_cells in product.strips():
                row, column = np.divmod(filled_cells, product.width)
                a, b = rows[row], product.columns[column]
                yield np.minimum(a, b), np.maximum(a, b), product.dots[
                    filled_cells
                ], product.common[filled_cells]

    def _pairs(self, a: np.ndarray, b: np.ndarray) -> Columns:
        pairs = {"a": self.ids[a], "b": self.ids[b]}
        for name, metadata in self.traits.items():
            pairs |= {f"{name}_a": metadata[a], f"{name}_b": metadata[b]}
        return pairs


class _SparseProduct:
    """Sparse matrix product of two subsets of a tile's vectors, one as rows and the other as columns.

    ``left`` and ``right`` hold their entry indices; ``left[i]`` joins with ``right[first[i]:last[i]]``.
    """

    def __init__(
        self,
        tile: Tile,
        left_mask: np.ndarray,
        right_mask: np.ndarray,
        above_diagonal: bool = False,
    ):
        left = np.flatnonzero(left_mask)
        self.right = np.flatnonzero(right_mask)
        row_order = np.argsort(tile.item[left])
        self.left = left[row_order]
        self.rows, self.row = factorize(tile.item[self.left])
        self.columns, self.column = factorize(tile.item[self.right])
        self.left_value, self.right_value = (
            tile.value[self.left],
            tile.value[self.right],
        )

        ends = np.cumsum(
            np.bincount(tile.meeting[self.right], minlength=tile.meeting[-1] + 1)
        )
        self.first = (
            row_order + 1 if above_diagonal else ends[tile.meeting[self.left] - 1]
        )
        self.last = ends[tile.meeting[self.left]]

        self.width = max(len(self.columns), 1)
        self.height = max(min(len(self.rows), SUMS_AT_ONCE // self.width), 1)
        self.row_start = self.row % self.height * self.width
        self.dots = np.zeros(self.height * self.width)
        self.common = np.zeros(self.height * self.width, dtype=np.int64)

    def strips(self) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Fill ``dots`` and ``common`` for each row chunk; yield its rows, slice of ``left`` and filled cell indices."""
        for chunk in iter_slices(len(self.rows), self.height):
            left_slice = slice(*np.searchsorted(self.row, [chunk.start, chunk.stop]))
            row_start = self.row_start[left_slice]
            left_value = self.left_value[left_slice]
            for i, j in iter_index_pairs(self.first[left_slice], self.last[left_slice]):
                cell_idx = row_start[i] + self.column[j]
                np.add.at(self.dots, cell_idx, left_value[i] * self.right_value[j])
                np.add.at(self.common, cell_idx, 1)
            filled_cells = np.flatnonzero(self.common > 0)
            yield self.rows[chunk], left_slice, filled_cells
            self.dots[filled_cells], self.common[filled_cells] = 0, 0
