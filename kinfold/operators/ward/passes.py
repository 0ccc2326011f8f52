"""Ward clustering as a sequence of Spark passes. A *cost* is a squared merge height.

Merging one pair at a time would take one job per point. Instead, every pass

1. sorts the active clusters by the cost of their next merge and partitions them into blocks, which
   co-locates mutual nearest neighbors and other clusters that are about to merge;
2. finds each cluster's nearest neighbor outside its block;
3. runs one task per block to apply all merges that no outside cluster can affect, often
   thousands (``functions.linkage.merge_block``);
4. deactivates the clusters that are too far from all others to merge below the height limit.

When merges depend on one another, as when one cluster absorbs points one at a time, only the first
block makes progress. Passes are then restricted to that *frontier*: they compare only its clusters with
the rest, which takes linear time. When the frontier slows down, its pending clusters are requeued by
their updated costs. All clusters are re-sorted only when it stalls, and the more blocks there are, the
longer that sort is deferred. Dense vectors are too wide to re-sort that often, so they use a separate
queue (``ward.front``).

No task holds more than two blocks, and the resulting tree is the same as with sequential merging.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from kinfold.functions.arrays import table, values
from kinfold.functions.linkage import BlockMergeResult, merge_block, round_cost
from kinfold.operators.copies import DeduplicatedVectors
from kinfold.operators.joins import constant_join_key, lookup
from kinfold.operators.ordering import with_position
from kinfold.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
    drop_scratch_table,
    scratch_table,
    scratch_table_with_metrics,
)

log = logging.getLogger(__name__)

# The cost matrix of a block this large takes 128 MB.
BLOCK_CLUSTERS = 4096
MERGE_ORDER = ("height", "left_id", "right_id")

# Schemas for a cluster's merge candidates and for its result after a pass (see functions.linkage.BlockMergeResult).
OFFERS = "id bigint, cost double, partner bigint"
OUTCOME = "id bigint, root bigint, partner bigint, cost double, n bigint, live boolean"

SURVIVES = "live AND id = root"


class ClusterSpace(Protocol):
    """Tracks cluster geometry. Cluster rows are ``(id, n)`` plus implementation-specific columns."""

    def merge(self, blocks: DataFrame, count: int, limit: float) -> DataFrame:
        """Run steps 2 and 3 on ``count`` clusters with a ``block`` column; return ``OUTCOME`` plus the space's columns."""

    def after(self, outcome: DataFrame, rows: int) -> ClusterSpace:
        """Return the space after applying an outcome of at most ``rows`` rows. Invalidates this instance."""


class FrontierSpace(ClusterSpace, Protocol):
    """A cluster space that supports the frontier passes of ``merge_in_passes``."""

    def merge_front(self, blocks: DataFrame, count: int, limit: float) -> DataFrame:
        """Run ``merge`` for block 0 only, where block 1 holds all other clusters."""


def fits_one_block(count: int) -> bool:
    """Return whether ``count`` clusters fit in one block, so that a single pass completes the merging."""
    return count <= BLOCK_CLUSTERS


def block_count(count: int) -> int:
    """Return the number of blocks that ``assign_blocks`` creates for ``count`` clusters."""
    return math.ceil(count / BLOCK_CLUSTERS)


def assign_blocks(clusters: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``block``, which numbers consecutive groups of ``BLOCK_CLUSTERS`` rows in the given order."""
    return with_position(clusters, order, "block").withColumn(
        "block", expr(f"int(block DIV {BLOCK_CLUSTERS})")
    )


def cost_limit(max_height: float) -> float:
    """Return the cost threshold at or above which clusters are not merged."""
    return float(round_cost(max(max_height, 0) ** 2))


def merge_order() -> list[Column | str]:
    """Return sort keys for clusters ``(id, cost, partner)``: lowest cost first, with mutual nearest neighbors adjacent."""
    return ["cost", least("id", "partner"), greatest("id", "partner"), "id"]


def merge_in_passes(
    space: FrontierSpace, clusters: DataFrame, count: int, max_height: float
) -> DataFrame:
    """Build the merge tree of ``count`` clusters ``(id, n, cost)``, where ``cost`` is the estimated first merge cost."""
    limit = cost_limit(max_height)
    clusters = clusters.withColumn("partner", col("id"))
    outcomes, idle_passes, use_frontier = [], 0, False
    while not fits_one_block(count):
        run_pass = _run_frontier_pass if use_frontier else full_pass
        outcome, n_removed, space, clusters = run_pass(
            space, clusters, count, limit, merge_order()
        )
        count -= n_removed
        log.info(
            "Ward pass %d (%s) leaves %d clusters live",
            len(outcomes) + 1,
            "front" if use_frontier else "full",
            count,
        )
        # A full pass without merges computes every nearest neighbor exactly, so the next one must make progress.
        idle_passes = 0 if n_removed or use_frontier else idle_passes + 1
        if idle_passes > 2:
            raise ValueError(
                "Ward merging is stuck; vectors must be finite, and sparse entries positive"
            )
        use_frontier = (
            BLOCK_CLUSTERS / min(max(block_count(count), 4), 32)
            <= n_removed
            <= 2 * BLOCK_CLUSTERS
        )
        outcomes.append(outcome)
    return finalize_tree(space, clusters, count, limit, outcomes)


def finalize_tree(
    space: ClusterSpace,
    clusters: DataFrame,
    count: int,
    limit: float,
    outcomes: Sequence[DataFrame],
) -> DataFrame:
    """Merge the last ``count`` clusters, which fit in one block, and combine with earlier ``outcomes`` into the tree."""
    last_block = clusters.drop("cost", "partner").withColumn(
        "block", constant_join_key().cast("int")
    )
    outcomes = [*outcomes, checkpoint(space.merge(last_block, count, limit))]
    merges = reduce(
        DataFrame.union,
        (
            outcome.filter("id != root")["partner", "id", "cost", "n"]
            for outcome in outcomes
        ),
    )
    return merges.selectExpr(
        "partner AS left_id", "id AS right_id", "sqrt(cost) AS height", "n"
    )


def add_duplicate_merges(
    tree: DataFrame, copies: DeduplicatedVectors, max_height: float
) -> DataFrame:
    """Add duplicates to a tree of distinct vectors, merging each into its original at height 0 in id order."""
    ranked_duplicates = with_position(
        copies.members.filter("id != original"), ["original", "id"]
    )
    group_offsets = ranked_duplicates.groupBy("original").agg(
        F.min("position").alias("start")
    )
    merges = lookup(
        ranked_duplicates, group_offsets, "original", rows=copies.count
    ).selectExpr(
        "original AS left_id",
        "id AS right_id",
        "0D AS height",
        "position - start + 2 AS n",
    )
    return checkpoint(tree.unionByName(merges.filter(col("height") < max_height)))


def with_outside_neighbor(
    blocks: DataFrame, candidates: DataFrame, count: int, limit: float
) -> DataFrame:
    """Add ``outside_cost`` and ``outside_id`` from each cluster's lowest-cost candidate (``OFFERS``) in another block."""
    best_candidates = candidates.groupBy("id").agg(
        F.min(struct("cost", "partner")).alias("best")
    )
    # Candidates at or above the limit may have been pruned, so costs beyond the limit are unknown.
    capped_cost = least("best.cost", lit(limit))
    outside_neighbors = best_candidates.select(
        "id", capped_cost.alias("outside_cost"), col("best.partner").alias("outside_id")
    )
    return lookup(blocks, outside_neighbors, "id", rows=count, unique=True)


def with_no_outside_neighbor(blocks: DataFrame) -> DataFrame:
    """Add the ``with_outside_neighbor`` columns for blocks that have no outside clusters."""
    return blocks.withColumns({"outside_cost": lit(math.inf), "outside_id": col("id")})


def select_min_cost_candidates(
    ids: np.ndarray, partners: np.ndarray, costs: np.ndarray
) -> pa.Table:
    """Return each row's minimum as ``OFFERS``. The columns of ``costs`` correspond to ``partners``, in ascending order."""
    return table(
        {
            "id": ids,
            "cost": costs.min(axis=1),
            "partner": partners[costs.argmin(axis=1)],
        }
    )


def merge_rows(
    block: pa.Table, costs: np.ndarray, limit: float
) -> tuple[pa.Table, BlockMergeResult]:
    """Merge within a block sorted by id; return its ``OUTCOME`` rows and the same result indexed by position."""
    ids, sizes, outside_cost, outside_id = (
        values(block, name) for name in ("id", "n", "outside_cost", "outside_id")
    )
    outcome = merge_block(ids, sizes, costs, outside_cost, outside_id, limit)
    columns = {
        "id": ids,
        "root": ids[outcome.root],
        "partner": outcome.partner,
        "cost": outcome.cost,
        "n": outcome.size,
    }
    return table(columns | {"live": outcome.cost[outcome.root] < limit}), outcome


def full_pass(
    space: ClusterSpace,
    clusters: DataFrame,
    count: int,
    limit: float,
    order: Sequence[Column | str],
) -> tuple[DataFrame, int, ClusterSpace, DataFrame]:
    """Run a pass over all blocks; return the outcome, removed cluster count, updated space and remaining clusters."""
    blocks = assign_blocks(clusters, order).drop("cost", "partner")
    outcome, metrics = scratch_table_with_metrics(
        space.merge(blocks, count, limit), removed=count_if(~expr(SURVIVES))
    )
    return (
        outcome,
        metrics["removed"],
        space.after(outcome, count),
        outcome.filter(SURVIVES)[clusters.columns],
    )


def _run_frontier_pass(
    space: ClusterSpace,
    clusters: DataFrame,
    count: int,
    limit: float,
    order: Sequence[Column | str],
) -> tuple[DataFrame, int, ClusterSpace, DataFrame]:
    """Run the equivalent of ``full_pass`` on the frontier only.

    Unless progress is slow, its remaining clusters and their merge partners get priority in the next pass.
    """
    in_frontier = _is_in_ids(
        row.id for row in clusters.orderBy(*order).select("id").take(BLOCK_CLUSTERS)
    )
    blocks = clusters.drop("cost", "partner").withColumn(
        "block", (~in_frontier).cast("int")
    )
    outcome, metrics = checkpoint_with_metrics(
        space.merge_front(blocks, count, limit),
        removed=count_if(~expr(SURVIVES)),
        awaited=collect_set(when(expr(SURVIVES), col("partner"))),
    )
    non_frontier = clusters.filter(~in_frontier)
    active_frontier = outcome.filter(SURVIVES)[clusters.columns]
    if metrics["removed"] >= BLOCK_CLUSTERS / 4:
        non_frontier = non_frontier.withColumn(
            "cost", when(_is_in_ids(metrics["awaited"]), -1.0).otherwise(col("cost"))
        )
        active_frontier = active_frontier.withColumn("cost", lit(-1.0))
    queue = non_frontier.union(active_frontier).coalesce(
        clusters.sparkSession.sparkContext.defaultParallelism
    )
    updates = partial(space.after, outcome, BLOCK_CLUSTERS), partial(
        scratch_table, queue
    )
    space, remaining = run_concurrently(clusters.sparkSession, *updates)
    drop_scratch_table(clusters)
    return outcome, metrics["removed"], space, remaining


def _is_in_ids(ids: Iterable[int]) -> Column:
    """Build a SQL ``IN`` predicate for thousands of ids, avoiding the JVM call per id that ``isin`` makes."""
    id_literals = ", ".join(f"{cluster_id}L" for cluster_id in ids)
    return expr(f"id IN ({id_literals})" if id_literals else "false")
