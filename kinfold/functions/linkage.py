"""Ward linkage within one block of clusters. A *cost* is a squared merge height."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, log2, when

from kinfold.functions.arrays import iter_slices
from kinfold.functions.distances import CACHED_ROWS

# Costs equal to this many bits of precision are treated as ties, so that summation order cannot affect merges.
COST_BITS = 40


def round_cost(cost: np.ndarray | float) -> np.ndarray:
    """Round non-negative costs to ``COST_BITS`` bits of precision."""
    unit = 1 << (52 - COST_BITS)
    return (
        (np.asarray(cost, dtype=np.float64).view(np.int64) + unit // 2) & -unit
    ).view(np.float64)


def round_cost_column(cost: Column) -> Column:
    """Round a cost column; the column expression equivalent of ``round_cost``."""
    unit = F.pow(lit(2.0), floor(log2(cost)) - COST_BITS)
    return when(cost > 0, floor(cost / unit + 0.5) * unit).otherwise(0.0)


def ward_cost(size_a, size_b, squared_distance):
    """Compute the Ward merge cost from cluster sizes and squared centroid distance. Accepts arrays or columns."""
    return 2.0 * size_a * size_b / (size_a + size_b) * squared_distance


def min_cost_candidate_mask(
    a: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_sizes: np.ndarray
) -> np.ndarray:
    """Return a mask of the centroid pairs from ``a`` and ``b`` whose cost may be a row or column minimum.

    Lower bounds on the costs are computed in single precision. The mask allows for the worst-case rounding
    error, so it includes every minimum-cost pair and its ties, usually with few false positives.
    """
    rel_error = (a.shape[1] + 16) * 2.0**-22
    scale = (
        max(a.max(initial=0), -a.min(initial=0), b.max(initial=0), -b.min(initial=0))
        or 1.0
    )
    a, b = (
        np.divide(rows, scale, out=np.empty(rows.shape, np.float32)) for rows in (a, b)
    )
    a_sq_norms, b_sq_norms = (
        np.einsum("ij,ij->i", rows, rows) * (1 - rel_error) for rows in (a, b)
    )
    a_size_terms, b_size_terms = (
        (0.5 / sizes).astype(np.float32) for sizes in (a_sizes, b_sizes)
    )
    lower_bounds = (-2 * a) @ b.T
    for chunk in iter_slices(len(a), CACHED_ROWS):
        lower_bounds[chunk] += a_sq_norms[chunk, None] + b_sq_norms
        lower_bounds[chunk] /= a_size_terms[chunk, None] + b_size_terms

    def compute_upper_bounds(
        min_bounds: np.ndarray, sq_norms: np.ndarray, min_denominators: np.ndarray
    ) -> np.ndarray:
        # For a centroid x and its neighbor y, |y|^2 <= 2 * (|x|^2 + |x - y|^2). The constant covers underflow.
        return (
            np.maximum(min_bounds, 0)
            + (6 * rel_error * sq_norms + 1e-30) / min_denominators
        ) * (1 + 8 * rel_error)

    mask = (
        lower_bounds
        <= compute_upper_bounds(
            lower_bounds.min(axis=1), a_sq_norms, a_size_terms + b_size_terms.min()
        )[:, None]
    )
    mask |= lower_bounds <= compute_upper_bounds(
        lower_bounds.min(axis=0), b_sq_norms, b_size_terms + a_size_terms.min()
    )
    return mask


class BlockMergeResult(NamedTuple):
    """Merge outcome for each cluster in a block.

    For an absorbed cluster, ``partner`` is the id it merged into, and ``cost`` and ``size`` are the cost and
    combined size of that merge. For a surviving cluster, ``root`` is its own index, ``partner`` is its nearest
    known neighbor, ``cost`` is a lower bound on the cost of its next merge, and ``size`` is its final size.
    """

    root: np.ndarray
    partner: np.ndarray
    cost: np.ndarray
    size: np.ndarray


def merge_block(
    ids: np.ndarray,
    sizes: np.ndarray,
    costs: np.ndarray,
    external_cost: np.ndarray,
    external_id: np.ndarray,
    limit: float,
) -> BlockMergeResult:
    """Apply every merge with a cost below ``limit`` that is guaranteed to be part of the global Ward tree.

    ``ids`` must be sorted ascending. ``costs`` is their symmetric cost matrix and is modified in place.
    ``external_cost`` and ``external_id`` describe each cluster's nearest neighbor across all other blocks.
    Reciprocal nearest neighbors can be merged immediately, because no Ward merge brings a cluster
    closer to a third (Murtagh, 1983). They are found with the nearest-neighbor chain algorithm; a
    chain that leaves the block is deferred.
    """
    sizes = sizes.astype(np.float64)
    external_cost = external_cost.copy()
    external_id = external_id.copy()
    np.fill_diagonal(costs, np.inf)
    parent = np.arange(len(ids))
    partner = ids.copy()
    next_cost = np.full(len(ids), np.inf)
    merged_penalty = np.zeros(len(ids))
    is_pending = np.ones(len(ids), dtype=bool)
    chain: list[int] = []

    while chain or is_pending.any():
        chain = chain or [int(is_pending.argmax())]
        a = chain[-1]
        row_costs = round_cost(costs[a] + merged_penalty)
        b = int(row_costs.argmin())
        best_local = (row_costs[b], ids[b])
        best_external = (round_cost(external_cost[a]), external_id[a])
        if best_external < best_local or row_costs[b] >= limit or not is_pending[b]:
            next_cost[a], partner[a] = min(best_local, best_external)
            is_pending[chain.pop()] = False
        elif b not in chain:
            chain.append(b)
        elif b != chain[-2]:
            del chain[chain.index(b) + 1 :]
        else:
            del chain[-2:]
            cost, (a, b) = row_costs[b], sorted((a, b))
            merge_args = sizes[a], sizes[b], costs[a, b]
            # Assume the external cluster is a singleton, which gives a lower bound on the cost after the merge.
            external_cost[a] = _cost_after_merge(
                *merge_args, external_cost[a], external_cost[b], 1.0
            )
            external_id[a] = min(external_id[a], external_id[b])
            costs[a] = costs[:, a] = _cost_after_merge(
                *merge_args, costs[a], costs[b], sizes
            )
            sizes[a] = sizes[b] = sizes[a] + sizes[b]
            parent[b], partner[b], next_cost[b], merged_penalty[b], is_pending[b] = (
                a,
                ids[a],
                cost,
                np.inf,
                False,
            )

    return BlockMergeResult(
        resolve_roots(parent), partner, next_cost, sizes.astype(np.int64)
    )


def resolve_roots(parent: np.ndarray) -> np.ndarray:
    """Return the root of each node in a forest where roots are their own parents."""
    while not np.array_equal(parent[parent], parent):
        parent = parent[parent]
    return parent


def _cost_after_merge(size_a, size_b, cost_ab, cost_ac, cost_bc, size_c):
    """Compute the cost between cluster c and the union of a and b with the Lance-Williams update."""
    total = (size_a + size_c) * cost_ac + (size_b + size_c) * cost_bc - size_c * cost_ab
    return np.maximum(total / (size_a + size_b + size_c), 0.0)
