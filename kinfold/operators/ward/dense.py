"""Ward clustering of dense vectors.

A full pass shuffles and rewrites every centroid once, regardless of the number of blocks. It is therefore repeated
only while it removes a fixed fraction of the clusters, or if the frontier stalls after halving their number. All other
merges happen in frontier passes, which leave the stored centroids in place and write only the updated ones.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from kinfold.functions.arrays import (
    Rows,
    rebatch,
    matrix,
    run_starts,
    iter_slices,
    table,
    values,
)
from kinfold.functions.distances import (
    CACHED_ROWS,
    paired_squared_distances,
    squared_distances,
)
from kinfold.functions.linkage import min_cost_candidate_mask, round_cost, ward_cost
from kinfold.operators.copies import deduplicate_vectors_low_shuffle
from kinfold.operators.joins import constant_join_key, lookup
from kinfold.operators.packs import (
    TASKS_PER_CORE,
    pack_blocks,
    reduce_pairs,
    unpack_block,
)
from kinfold.operators.ward import passes
from kinfold.operators.ward.front import (
    ENTRY_SCHEMA,
    Frontier,
    as_arrays,
    to_queue_entries,
)
from kinfold.operators.ward.passes import (
    OFFERS,
    OUTCOME,
    with_no_outside_neighbor,
    block_count,
    select_min_cost_candidates,
    cost_limit,
    finalize_tree,
    fits_one_block,
    full_pass,
    merge_rows,
    merge_order,
    add_duplicate_merges,
    with_outside_neighbor,
)
from kinfold.runtime import drop_scratch_table, scratch_table

log = logging.getLogger(__name__)

# Another full pass is worthwhile if the last one removed, or the next is guaranteed to remove, this fraction of clusters.
FULL_PASS_FRACTION = 1 / 4
# A frontier pass counts as slow if it removes at most this fraction of a block.
SLOW_FRONT_SHARE = 1 / 64

# ``vec`` is set only for clusters that have grown and remain live for the next pass.
_CENTROID_OUTCOME_SCHEMA = f"{OUTCOME}, vec array<double>"
# Above this many near ties per cluster, a matrix product over all pairs is cheaper than evaluating only the near ties.
_MAX_NEAR_TIES = 32


def ward_tree(points: DataFrame, count: int, max_height: float = math.inf) -> DataFrame:
    """Return the merges below ``max_height`` for ``count`` points ``(id, vec)``. The input is read several times."""
    if fits_one_block(count):
        return weighted_ward_tree(
            points.selectExpr("id", "1L AS n", "vec"), count, max_height
        )
    deduped = deduplicate_vectors_low_shuffle(points)
    return add_duplicate_merges(
        weighted_ward_tree(deduped.originals, deduped.count, max_height),
        deduped,
        max_height,
    )


def weighted_ward_tree(
    clusters: DataFrame, count: int, max_height: float = math.inf
) -> DataFrame:
    """Return the merges for ``count`` clusters ``(id, n, vec)``, each given by its size and centroid."""
    queue = clusters.selectExpr("id", "n", "0D AS cost", "id AS partner")
    return merge_in_passes(_CentroidSpace(clusters, count), queue, count, max_height)


def merge_in_passes(
    space: _CentroidSpace, queue: DataFrame, count: int, max_height: float
) -> DataFrame:
    """Merge dense clusters ``(id, n, cost, partner)`` like ``passes.merge_in_passes``, with full passes only if worthwhile."""
    limit = cost_limit(max_height)
    outcomes = []
    pass_numbers = itertools.count(1)
    idle_passes = 0
    while not fits_one_block(count):
        outcome, n_removed, space, queue = full_pass(
            space, queue, count, limit, merge_order()
        )
        outcomes.append(outcome)
        previous_count, count = count, count - n_removed
        log.info(
            "Ward pass %d (%s) leaves %d clusters live",
            next(pass_numbers),
            "full",
            count,
        )
        if (
            not (idle_passes or fits_one_block(count))
            and max(n_removed, _count_mutual_pairs(queue)) < FULL_PASS_FRACTION * count
        ):
            frontier = Frontier(queue, space.live(queue, count), count)
            _run_frontier_passes(frontier, limit, pass_numbers)
            outcomes += frontier.merges
            space = _CentroidSpace(frontier.centroids, frontier.count)
            queue = frontier.queue.drop("stamp")
            count = frontier.count
        # A full pass with no merges finds every exact nearest neighbor, so a full pass right after it must make progress.
        idle_passes = 0 if count < previous_count else idle_passes + 1
        if idle_passes > 2:
            raise ValueError("Ward merging is stuck; vectors must be finite")
    return finalize_tree(space, queue, count, limit, outcomes)


class _CentroidSpace:
    """The ``passes.ClusterSpace`` implementation for dense vectors.

    Stores ``(id, n, vec)`` for both stale and live clusters. Every merge increases ``n``, so it acts as a row version.
    """

    def __init__(self, clusters: DataFrame, count: int):
        self._stored = self._base = clusters.select("id", "n", "vec")
        self._base_count = count

    def merge(self, blocks: DataFrame, count: int, limit: float) -> DataFrame:
        with_centroids = self._located(blocks, count)
        if fits_one_block(count):
            return _merge_each_block(with_no_outside_neighbor(with_centroids), limit)
        packed = pack_blocks(with_centroids, block_count(count))
        outside = with_outside_neighbor(
            blocks,
            reduce_pairs(packed, _find_cross_block_candidates, OFFERS),
            count,
            limit,
        )
        neighbors = outside.groupBy("block").agg(
            expr("collect_list(struct(id, outside_cost, outside_id)) AS outside")
        )
        return lookup(packed, neighbors, "block", unique=True).mapInArrow(
            partial(_merge_packed_blocks, limit=limit), _CENTROID_OUTCOME_SCHEMA
        )

    def after(self, outcome: DataFrame, rows: int) -> _CentroidSpace:
        self._stored = self._stored.union(
            outcome.filter("vec IS NOT NULL").select("id", "n", "vec")
        )
        return self

    def live(self, clusters: DataFrame, count: int) -> DataFrame:
        """Return ``(id, n, vec)`` for all ``count`` live clusters."""
        return lookup(
            self._stored,
            clusters.select("id", "n"),
            ["id", "n"],
            "semi",
            rows=count,
            unique=True,
        )

    def _located(self, blocks: DataFrame, count: int) -> DataFrame:
        """Join ``vec`` to all ``count`` live clusters. Stale rows are dropped whenever the live count has halved."""
        if 2 * count < self._base_count and not fits_one_block(count):
            previous, self._base = self._base, scratch_table(self.live(blocks, count))
            drop_scratch_table(previous)
            self._stored, self._base_count = self._base, count
        return lookup(
            self._stored,
            blocks.dropDuplicates(["id", "n"]),
            ["id", "n"],
            rows=count,
            unique=True,
        )


def _count_mutual_pairs(queue: DataFrame) -> int:
    return (
        queue.groupBy(least("id", "partner"), greatest("id", "partner"))
        .count()
        .filter("count > 1")
        .count()
    )


def _run_frontier_passes(
    frontier: Frontier, limit: float, pass_numbers: Iterator[int]
) -> None:
    """Run frontier passes until one block remains or progress stalls.

    A stall is a run of slow passes that has made as many comparisons as a full pass would. It ends the loop only
    after the cluster count has halved, so all stalls combined copy no more vectors than the first full pass. Until
    then the frontier recovers on its own, because every idle pass refreshes a queued cost.
    """
    half_count = frontier.count / 2
    slow_passes = 0
    idle_passes = 0
    while not fits_one_block(frontier.count) and idle_passes <= frontier.count:
        n_removed = _run_frontier_pass(frontier, limit)
        slow_passes = (
            0
            if n_removed > SLOW_FRONT_SHARE * passes.BLOCK_CLUSTERS
            else slow_passes + 1
        )
        idle_passes = 0 if n_removed else idle_passes + 1
        log.info(
            "Ward pass %d (%s) leaves %d clusters live",
            next(pass_numbers),
            "front",
            frontier.count,
        )
        if frontier.count <= half_count and slow_passes >= block_count(frontier.count):
            break


def _run_frontier_pass(frontier: Frontier, limit: float) -> int:
    """Compare the queue head with all other clusters, merge within it, and return the number of clusters removed."""
    vectors = frontier.vectors
    sc = vectors.sparkSession.sparkContext
    head = sc.broadcast(frontier.head())

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, best = values(head.value, "id"), []
        other_batches = (
            batch.filter(~np.isin(values(batch, "id"), ids)) for batch in batches
        )
        for others in rebatch(other_batches, len(ids)):
            candidates = _find_cross_block_candidates(head.value, as_arrays(others))
            best = [
                _select_best_candidates(
                    pa.concat_tables(
                        [
                            *best,
                            candidates.filter(np.isin(values(candidates, "id"), ids)),
                        ]
                    )
                )
            ]
        for candidates in best:
            yield from candidates.to_batches()

    def merge_head(candidates: pa.Table) -> pa.Table:
        best = _select_best_candidates(candidates)
        outside = {
            "outside_cost": np.minimum(values(best, "cost"), limit),
            "outside_id": best["partner"],
        }
        return to_queue_entries(
            _merge_block_with_outside(
                head.value, table({"id": best["id"]} | outside), limit
            ),
            head.value,
        )

    candidates = vectors.coalesce(TASKS_PER_CORE * sc.defaultParallelism).mapInArrow(
        find_candidates, OFFERS
    )
    n_removed = frontier.record(
        candidates.withColumn("block", constant_join_key())
        .groupBy("block")
        .applyInArrow(merge_head, ENTRY_SCHEMA)
    )
    head.destroy()
    return n_removed


def _select_best_candidates(candidates: pa.Table) -> pa.Table:
    """Return the lowest-cost ``OFFERS`` row for each cluster, breaking ties by smallest partner id."""
    ids = values(candidates, "id")
    order = np.lexsort((values(candidates, "partner"), values(candidates, "cost"), ids))
    return candidates.take(order[run_starts(ids[order])])


def _find_cross_block_candidates(left: Rows, right: Rows) -> pa.Table:
    """Return merge candidates (``OFFERS`` rows) that include each cluster's lowest-cost partner in the other block."""
    left, right = left.sort_by("id"), right.sort_by("id")
    (ids, sizes, centroids), (other_ids, other_sizes, other_centroids) = (
        (values(side, "id"), values(side, "n"), matrix(side)) for side in (left, right)
    )
    candidates = []
    mask = min_cost_candidate_mask(centroids, sizes, other_centroids, other_sizes)
    if 0 < np.count_nonzero(mask) <= _MAX_NEAR_TIES * sum(mask.shape):
        row, column = np.divmod(np.flatnonzero(mask), len(other_centroids))
        sq_distances = paired_squared_distances(centroids, other_centroids, row, column)
        costs = round_cost(ward_cost(sizes[row], other_sizes[column], sq_distances))
        pair_ids = (ids[row], other_ids[column])
        for cluster_ids, partner_ids in (pair_ids, pair_ids[::-1]):
            candidates.append(
                _select_best_candidates(
                    table({"id": cluster_ids, "cost": costs, "partner": partner_ids})
                )
            )
        return pa.concat_tables(candidates)
    for chunk in iter_slices(len(ids), 8 * CACHED_ROWS):
        costs = round_cost(
            _to_merge_costs(
                squared_distances(centroids[chunk], other_centroids),
                sizes[chunk],
                other_sizes,
            )
        )
        candidates += [
            select_min_cost_candidates(ids[chunk], other_ids, costs),
            select_min_cost_candidates(other_ids, ids[chunk], costs.T),
        ]
    return pa.concat_tables(candidates)


def _merge_each_block(blocks: DataFrame, limit: float) -> DataFrame:
    return blocks.groupBy("block").applyInArrow(
        lambda block: _merge_block(block, limit), _CENTROID_OUTCOME_SCHEMA
    )


def _merge_packed_blocks(
    batches: Iterator[pa.RecordBatch], limit: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed, neighbors in zip(batch["pack"], batch["outside"], strict=True):
            yield from _merge_block_with_outside(
                unpack_block(packed),
                pa.Table.from_struct_array(neighbors.values),
                limit,
            ).to_batches()


def _merge_block_with_outside(
    block: pa.Table, outside: pa.Table, limit: float
) -> pa.Table:
    """Join the ``passes.with_outside_neighbor`` columns from ``outside`` by id, then run ``_merge_block``."""
    outside = outside.sort_by("id")
    outside = outside.take(np.searchsorted(values(outside, "id"), values(block, "id")))
    for name in ("outside_cost", "outside_id"):
        block = block.append_column(name, outside[name])
    return _merge_block(block, limit)


def _merge_block(block: pa.Table, limit: float) -> pa.Table:
    block = block.sort_by("id")
    sizes = values(block, "n")
    centroids = matrix(block)
    costs = _to_merge_costs(squared_distances(centroids, centroids), sizes, sizes)
    # Mirror the upper triangle, since the matrix product is symmetric only up to rounding error.
    for row in range(len(costs)):
        costs[row, :row] = costs[:row, row]
    rows, outcome = merge_rows(block, costs, limit)
    # Average the offsets from the root so that merging duplicate vectors preserves their centroid exactly.
    offset_sums = np.zeros_like(centroids)
    np.add.at(
        offset_sums,
        outcome.root,
        sizes[:, None] * (centroids - centroids[outcome.root]),
    )
    is_updated = (
        values(rows, "live")
        & (outcome.root == np.arange(len(sizes)))
        & (outcome.size > sizes)
    )
    new_centroids = table({"vec": centroids + offset_sums / outcome.size[:, None]})[
        "vec"
    ]
    return rows.append_column(
        "vec", new_centroids.take(pa.array(outcome.root, mask=~is_updated))
    )


def _to_merge_costs(
    sq_distances: np.ndarray, row_sizes: np.ndarray, column_sizes: np.ndarray
) -> np.ndarray:
    """Convert a matrix of squared centroid distances to merge costs, in place."""
    for chunk in iter_slices(len(sq_distances), CACHED_ROWS):
        sq_distances[chunk] = ward_cost(
            row_sizes[chunk, None], column_sizes, sq_distances[chunk]
        )
    return sq_distances
