"""Cluster near-duplicate embeddings by cosine similarity using a forest of random-projection spill trees.

Each tree node splits on the sign of a random projection, and vectors close to the split are sent to both
children (Liu et al., 2004; Dasgupta and Sinha, 2013). Vectors are compared only within leaves. Projection
directions come from a seed, so no fitting is needed and the false negative rate is known for any dataset.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from kinfold.functions.arrays import array_lengths, matrix, values
from kinfold.llm.components import connected_components, merge_components
from kinfold.llm.frames import temp_column_name
from kinfold.llm.words import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)
from kinfold.operators.joins import lookup
from kinfold.runtime import scratch_table, scratch_table_with_metrics
from kinfold.session import limit_arrow_batches

# Leaves with more vectors than this are split into blocks. Each pair of blocks forms a tile, processed by one task.
BLOCK_VECTORS = 512

_DIRECTIONS = 1024


@dataclass(frozen=True)
class SpillForest:
    """A spill tree forest sized for a target ``leaf_size`` and a false negative rate of ``miss`` at ``threshold``.

    Projections of unit vectors are standard normal. Vectors projected within ``spill`` of 0 go to both children.
    """

    threshold: float = 0.93
    miss: float = 1e-4
    leaf_size: int = 192
    spill: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss < 1
            and self.leaf_size > 0
            and 0 <= self.spill <= 1
        ):
            raise ValueError(f"out of range: {self}")

    def shape(self, group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tree depth and number of trees needed for each group size."""
        normal = NormalDist()
        child_fraction = normal.cdf(self.spill)
        depth = np.ceil(
            np.log(np.minimum(self.leaf_size / group_sizes, 1))
            / math.log(child_fraction)
        )
        # A split separates a pair if the midpoint of its projections is closer to 0 than half their gap minus the spill.
        gap_std = math.sqrt(2 - 2 * self.threshold)
        midpoint_std = math.sqrt((1 + self.threshold) / 2)
        z = 2 * self.spill / gap_std
        separation_prob = (
            2
            * gap_std
            * (normal.pdf(z) - z * normal.cdf(-z))
            * normal.pdf(0)
            / midpoint_std
        )
        tree_miss_prob = np.maximum(1 - (1 - separation_prob) ** depth, self.miss)
        return depth.astype(np.int64), np.ceil(
            math.log(self.miss) / np.log(tree_miss_prob)
        ).astype(np.int64)

    def leaves(
        self, vectors: np.ndarray, groups: np.ndarray, group_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return leaf assignments as parallel arrays of row indices and leaf ids. Each group has its own trees."""
        directions = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], _DIRECTIONS)
        )
        projections = _l2_normalize(vectors) @ directions
        depth, num_trees = self.shape(group_sizes)
        rows = counts_to_run_ids(num_trees)
        nodes = mix64(
            groups[rows].view(np.uint64)
            + concat_ranges(np.ones_like(num_trees), num_trees).view(np.uint64)
            * GOLDEN_GAMMA
        )
        for level in range(depth.max()):
            projection = projections[rows, nodes % _DIRECTIONS]
            is_internal = depth[rows] > level
            masks = (
                ~is_internal,
                is_internal & (projection < self.spill),
                is_internal & (projection >= -self.spill),
            )
            rows = np.concatenate([rows[mask] for mask in masks])
            nodes = np.concatenate(
                [
                    nodes[masks[0]],
                    mix64(nodes[masks[1]] + np.uint64(1)),
                    mix64(nodes[masks[2]] + np.uint64(2)),
                ]
            )
        return rows, nodes.view(np.int64)


def mark_similar_vectors(
    vectors: DataFrame, forest: SpillForest = SpillForest()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the smallest reachable id) and ``kept`` to ``(vec_id, embedding, label)``.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at
    least the threshold. Rows with a null id or label, a null or zero vector, or a null or non-finite element
    are never linked. Rows that share an id are treated as one vector. Exact duplicates are searched only
    once, but each copy is counted.
    """
    limit_arrow_batches(vectors.sparkSession)
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid_vector = is_finite & exists(embedding, lambda x: x != 0)
    valid_vectors = vectors.filter(
        isnotnull("vec_id") & isnotnull("label") & is_valid_vector
    )
    point = struct(
        xxhash64("label", size(embedding)).alias("group"), embedding.alias("vec")
    )
    points = valid_vectors.groupBy(col("vec_id").cast("bigint").alias("id")).agg(
        F.min(point).alias("point")
    )
    hashed = points.select(
        "id", "point.*", xxhash64("point").alias("high"), F.hash("point").alias("low")
    )
    distinct_points, metrics = scratch_table_with_metrics(
        hashed.groupBy("group", "high", "low").agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("vec").alias("vec"),
        ),
        rows=count("*"),
    )
    num_points = metrics["rows"]

    matches = scratch_table(
        _search(distinct_points.drop("high", "low"), num_points, forest)
    )
    roots = connected_components(matches.selectExpr("id AS a", "root AS b"), num_points)
    results = distinct_points.drop("vec")
    for table in (matches.groupBy("id").agg(F.sum("links").alias("links")), roots):
        results = lookup(results, table, "id", "left", rows=num_points, unique=True)
    result_col = temp_column_name()
    results = results.selectExpr(
        "high",
        "low",
        f"struct(coalesce(links, 0) + copies - 1 AS links, coalesce(root, id) AS root) AS {result_col}",
    )
    results_by_id = lookup(
        hashed.selectExpr("id AS vec_id", "high", "low"), results, ["high", "low"]
    ).drop("high", "low")

    component_id = coalesce(col(result_col)["root"], col("vec_id").cast("bigint"))
    columns = {
        "n_links": coalesce(col(result_col)["links"], lit(0)),
        "component_id": component_id,
    }
    joined = lookup(vectors, results_by_id, "vec_id", "left", unique=True)
    return joined.withColumns(
        columns | {"kept": col("vec_id").eqNullSafe(component_id)}
    ).drop(result_col)


def _search(points: DataFrame, num_points: int, forest: SpillForest) -> DataFrame:
    """Return ``(id, links, root)``: each vector's link count and smallest reachable id within each tile."""

    @arrow_udf("array<bigint>")
    def assign_leaves_udf(batch: pa.Array) -> pa.Array:
        return _assign_leaves(pa.RecordBatch.from_struct_array(batch), forest)

    with_group_size = lookup(
        points,
        points.groupBy("group").agg(count("*").alias("population")),
        "group",
        rows=num_points,
    )
    leaves = assign_leaves_udf(struct("vec", "group", "population")).alias("leaves")
    with_leaves = scratch_table(with_group_size.select("id", "copies", "vec", leaves))
    leaf_members = with_leaves.select(
        "*", posexplode("leaves").alias("place", "leaf")
    ).select(
        "leaf",
        "id",
        "copies",
        "vec",
        F.slice("leaves", 1, col("place")).alias("earlier"),
    )
    oversized_leaves = (
        leaf_members.groupBy("leaf")
        .agg(ceil(count("*") / BLOCK_VECTORS).alias("blocks"))
        .filter("blocks > 1")
    )
    num_blocks = coalesce("blocks", lit(1))
    block_members = lookup(leaf_members, oversized_leaves, "leaf", "left").withColumn(
        "own", pmod(xxhash64("id"), num_blocks)
    )
    tiles = block_members.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    ).withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
    return tiles.groupBy("leaf", "low", "high").applyInArrow(
        lambda tile: _compare_tile(tile, forest.threshold),
        "id bigint, links bigint, root bigint",
    )


def _assign_leaves(points: pa.RecordBatch, forest: SpillForest) -> pa.Array:
    """Return the sorted leaf ids of each vector."""
    dims = array_lengths(points, "vec")
    row_chunks = []
    leaf_chunks = []
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        batch = points.take(indices)
        rows, leaves = forest.leaves(
            matrix(batch), values(batch, "group"), values(batch, "population")
        )
        row_chunks.append(indices[rows])
        leaf_chunks.append(leaves)
    rows = np.concatenate(row_chunks)
    leaves = np.concatenate(leaf_chunks)
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(rows)), leaves[np.lexsort((leaves, rows))]
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compute link counts and component roots for the vectors in one tile.

    A pair is counted only in its first shared leaf, which avoids materializing and deduplicating pairs.
    """
    tile = tile.sort_by("id")
    ids = values(tile, "id")
    block_ids = values(tile, "own")
    unit_vectors = _l2_normalize(matrix(tile))
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1) & (
        block_ids[:, None] == values(tile, "other")
    )
    linked_rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    tile = tile.take(linked_rows)
    ids = ids[linked_rows]
    adjacency = adjacency[np.ix_(linked_rows, linked_rows)]

    earlier_leaves, leaf_indices = np.unique(
        values(tile, "earlier"), return_inverse=True
    )
    membership = np.zeros((len(ids), len(earlier_leaves)), np.float32)
    membership[counts_to_run_ids(array_lengths(tile, "earlier")), leaf_indices] = 1
    adjacency &= membership @ membership.T == 0
    link_counts = (adjacency | adjacency.T) @ values(tile, "copies")
    roots = merge_components(np.arange(len(ids)), *np.nonzero(adjacency))
    return pa.table({"id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
