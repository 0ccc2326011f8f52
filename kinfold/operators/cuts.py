"""Flat clusterings from a merge tree, by height or by cluster count."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    count,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    when,
)

from kinfold.functions.arrays import table, values
from kinfold.functions.linkage import resolve_roots
from kinfold.functions.vectors import int_lookup_sql
from kinfold.operators.joins import lookup
from kinfold.operators.ordering import with_position
from kinfold.operators.ward import MERGE_ORDER
from kinfold.runtime import (
    checkpoint,
    checkpoint_and_count,
    drop_scratch_table,
    scratch_table,
)

# A forest of up to this many links (16 MB of ids) is resolved in a single task, a larger one by self-joins.
TASK_LINKS = 1_000_000


def find_roots(links: DataFrame, max_nodes: int) -> DataFrame:
    """Resolve forests ``(forest, id, parent)`` of at most ``max_nodes`` nodes each to ``(forest, id, root)``.

    Roots are their own parents. Large forests use pointer jumping: each self-join halves all path lengths.
    """
    if max_nodes <= TASK_LINKS:

        def resolve_forest(forest):
            forest = forest.sort_by("id")
            ids = values(forest, "id")
            roots = ids[resolve_roots(np.searchsorted(ids, values(forest, "parent")))]
            return table({"forest": forest["forest"], "id": ids, "root": roots})

        return checkpoint(
            links.groupBy("forest").applyInArrow(
                resolve_forest, "forest int, id bigint, root bigint"
            )
        )

    links, n_links = checkpoint_and_count(links.withColumn("moved", lit(True)))
    while not links.filter("moved").isEmpty():
        grandparents = links.selectExpr(
            "forest", "id AS parent", "parent AS grandparent"
        )
        joined = lookup(links, grandparents, ["forest", "parent"], rows=n_links)
        moved_sql = "grandparent != parent AS moved"
        previous = links
        links = scratch_table(
            joined.selectExpr("forest", "id", moved_sql, "grandparent AS parent")
        )
        drop_scratch_table(previous)
    return links.selectExpr("forest", "id", "parent AS root")


def cut_at_heights(
    tree: DataFrame, ids: DataFrame, n_ids: int, heights: Sequence[float]
) -> DataFrame:
    """Return ``(cut, id, root)`` for ``n_ids`` ids, applying the merges strictly below ``heights[cut]``.

    ``root`` is the smallest id of the cluster.
    """
    conditions = [F.col("height") < height for height in heights]
    return find_roots(
        _build_parent_links(tree, ids, n_ids, conditions), n_ids
    ).withColumnRenamed("forest", "cut")


def number_clusters(labels: DataFrame, rows: int) -> DataFrame:
    """Add ``cluster``, numbered from 0 by smallest id within each cut, and ``cluster_size`` to ``rows`` labels."""
    clusters = with_position(
        labels.groupBy("cut", "root").agg(count("*").alias("cluster_size")),
        ["cut", "root"],
    )
    offsets = clusters.groupBy("cut").agg(F.min("position").alias("start"))
    numbered = lookup(clusters, offsets, "cut", rows=rows).selectExpr(
        "cut", "root", "int(position - start) AS cluster", "cluster_size"
    )
    return lookup(labels, numbered, ["cut", "root"], rows=rows)


@dataclass(frozen=True)
class NestedCuts:
    """Cuts of one tree at several cluster counts.

    ``labels`` ``(id, leaf)`` holds the finest cut. ``clusters[k][leaf]`` is the cluster of a leaf
    in the cut at ``k``. Leaves and clusters are numbered from 0 by their smallest member.
    """

    labels: DataFrame
    clusters: dict[int, list[int]]

    def each_cut(self, **leaf_cols: str) -> Column:
        """Explode a row to one per cut, with ``k`` and a column per keyword holding that leaf column's cluster."""
        rows = (
            [k, *(int_lookup_sql(by_leaf, col) for col in leaf_cols.values())]
            for k, by_leaf in self.clusters.items()
        )
        cuts_sql = ", ".join(f"struct({', '.join(map(str, row))})" for row in rows)
        fields = ", ".join(f"{name} int" for name in ("k", *leaf_cols))
        return inline(expr(f"array({cuts_sql})").cast(f"array<struct<{fields}>>"))


def cut_at_counts(
    tree: DataFrame, ids: DataFrame, n_ids: int, ks: Iterable[int]
) -> NestedCuts:
    """Cut a complete tree over ``n_ids`` ids into ``k`` clusters for each ``k`` up to ``n_ids``."""
    ks = sorted(set(ks))
    if ks and ks[0] < 1:
        raise ValueError("cluster counts start at 1")
    ks = [k for k in ks if k <= n_ids]
    if not ks:
        return NestedCuts(ids.select("id", lit(0).alias("leaf")).filter(lit(False)), {})

    top_merges = tree.orderBy(*(desc(name) for name in MERGE_ORDER)).take(ks[-1] - 1)
    is_applied = ~F.col("right_id").isin([merge.right_id for merge in top_merges])
    roots = find_roots(_build_parent_links(tree, ids, n_ids, [is_applied]), n_ids)
    should_collect = F.col("id").isin([merge.left_id for merge in top_merges]) | (
        F.col("id") == F.col("root")
    )
    root_by_id = dict(roots.filter(should_collect).select("id", "root").collect())

    leaves = sorted(set(root_by_id.values()))
    roots_by_k = {len(leaves): leaves}
    for k in range(len(top_merges), 0, -1):
        merge, finer_roots = top_merges[k - 1], roots_by_k[k + 1]
        merged_root = finer_roots[leaves.index(root_by_id[merge.left_id])]
        roots_by_k[k] = [
            merged_root if root == merge.right_id else root for root in finer_roots
        ]
    leaf = (array_position(lit(leaves).cast("array<bigint>"), F.col("root")) - 1).cast(
        "int"
    )
    return NestedCuts(
        roots.select("id", leaf.alias("leaf")),
        {k: dense_ranks(roots_by_k[k]) for k in ks},
    )


def dense_ranks(keys: Sequence[int]) -> list[int]:
    """Return the zero-based dense rank of each key."""
    return np.unique(keys, return_inverse=True)[1].tolist()


def _build_parent_links(
    tree: DataFrame, ids: DataFrame, n_ids: int, conditions: Sequence[Column]
) -> DataFrame:
    """Build one forest per condition, linking each id to the cluster it merged into if the condition holds."""
    merges = lookup(
        ids.select("id"),
        tree.withColumn("id", F.col("right_id")),
        "id",
        "left",
        rows=n_ids,
        unique=True,
    )
    parents = array(
        *(
            when(condition, F.col("left_id")).otherwise(F.col("id"))
            for condition in conditions
        )
    )
    return merges.select("id", posexplode(parents).alias("forest", "parent"))
