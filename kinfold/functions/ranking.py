"""Top-N selection within a task, to prune candidates before the shuffle."""

from __future__ import annotations

import numpy as np

from kinfold.functions.arrays import Columns, factorize, concat_rows, select_rows

CANDIDATES_AT_ONCE = 1 << 18


def top_n_mask(n: int, *sort_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the top ``n`` entries per row, by each sort key descending, then by column index ascending."""
    is_selected = np.zeros(sort_keys[0].shape, dtype=bool)
    is_tied = np.ones(sort_keys[0].shape, dtype=bool)
    if is_tied.shape[1] <= n:
        return is_tied
    for sort_key in sort_keys:
        scores = np.where(is_selected, np.inf, np.where(is_tied, sort_key, -np.inf))
        threshold = np.partition(scores, -n, axis=1)[:, [-n]]
        is_selected = is_selected | (scores > threshold)
        is_tied = is_tied & (scores == threshold)
    return is_selected | (
        is_tied & (is_tied.cumsum(axis=1) <= n - is_selected.sum(axis=1, keepdims=True))
    )


class TopNeighborsAccumulator:
    """Accumulates pairs ``(a, b, score, ...)`` and keeps the top ``n`` per id.

    Each pair is a candidate for both of its ids. Ties are broken by the smaller neighbor id.
    """

    def __init__(self, n: int):
        self._n, self._kept, self._unranked = n, [], 0

    def add(self, pairs: Columns) -> None:
        """Add a batch of candidate pairs."""
        self._kept += [pairs, pairs | {"a": pairs["b"], "b": pairs["a"]}]
        self._unranked += 2 * len(pairs["a"])
        if self._unranked >= CANDIDATES_AT_ONCE:
            self._kept, self._unranked = self.batches(), 0

    def batches(self) -> list[Columns]:
        """Return the current top pairs, with the id as ``a`` and its neighbor as ``b``."""
        return [_top_n_per_id(concat_rows(self._kept), self._n)] if self._kept else []


def _top_n_per_id(pairs: Columns, n: int) -> Columns:
    (unique_ids, group_idx), score = factorize(pairs["a"]), pairs["score"]
    # With n buckets per id, the smallest bucket maximum is a lower bound on the n-th best score, avoiding most sorting.
    bucket_max = np.full((len(unique_ids), n), -np.inf)
    np.maximum.at(
        bucket_max.ravel(), group_idx * n + np.arange(len(group_idx)) % n, score
    )
    candidates = np.flatnonzero(score >= bucket_max.min(axis=1)[group_idx])
    order = candidates[
        np.lexsort((pairs["b"][candidates], -score[candidates], group_idx[candidates]))
    ]
    rank = np.arange(len(order)) - np.searchsorted(group_idx[order], group_idx[order])
    return select_rows(pairs, order[rank < n])
