"""Compute cluster metrics for all cuts of a cluster-count sweep at once.

The cuts are nested, so every cluster is a union of *leaves*, the clusters of the finest cut.
Distances are aggregated per leaf in one pass and then rolled up to each cut.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, compress
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from kinfold.functions.arrays import matrix, table, values
from kinfold.functions.distances import squared_distances, squared_norms
from kinfold.functions.vectors import int_lookup_sql
from kinfold.operators.batches import map_vectors, create_small_dataframe
from kinfold.operators.cuts import NestedCuts
from kinfold.operators.extents import with_densities
from kinfold.operators.joins import is_broadcast, lookup
from kinfold.operators.moments import Moments, collect_group_moments
from kinfold.operators.ordering import with_position
from kinfold.operators.packs import pack_blocks, reduce_pairs
from kinfold.runtime import checkpoint

TILE_POINTS = 2048

_CENTROID_SCHEMA = "k int, cluster int, n bigint, centroid array<double>"
_LEAF_PAIR_SCHEMA = "leaf int, other_leaf int, distance double"

ClusterKey = tuple[int, int]
"""``(k, cluster)``: a cluster count and the index of a cluster in that cut."""


@dataclass(frozen=True)
class Sweep:
    """Nested ``cuts`` together with their ``members`` ``(id, vec, leaf)``."""

    members: DataFrame
    cuts: NestedCuts

    @staticmethod
    def of(
        points: DataFrame, count: int, cuts: NestedCuts, *, stored: bool = False
    ) -> Sweep:
        """Join the leaf labels to the ``count`` clustered points. ``stored`` points are checkpointed only if shuffled."""
        members = lookup(points, cuts.labels, "id", rows=count, unique=True)
        return Sweep(
            (
                members
                if stored and is_broadcast(cuts.labels, count)
                else checkpoint(members)
            ),
            cuts,
        )

    @cached_property
    def leaves(self) -> list[Moments]:
        """The moments of the clusters of the finest cut, ordered by leaf index."""
        moments_by_leaf = collect_group_moments(self.members, "leaf")
        return [moments_by_leaf[leaf] for leaf in sorted(moments_by_leaf)]

    @cached_property
    def moments(self) -> dict[int, list[Moments]]:
        """The cluster moments for each ``k``, ordered by cluster index."""
        return {
            k: [
                reduce(add, compress(self.leaves, np.equal(leaf_to_cluster, cluster)))
                for cluster in range(k)
            ]
            for k, leaf_to_cluster in self.cuts.clusters.items()
        }

    def centroids(self) -> DataFrame:
        """Return ``(k, cluster, n, centroid)`` for each cluster in each cut."""
        return create_small_dataframe(
            self.members.sparkSession, self._centroid_rows, _CENTROID_SCHEMA
        )

    def distances(
        self, references: Mapping[ClusterKey, np.ndarray] | None = None
    ) -> DataFrame:
        """Return ``(k, id, cluster, distance)`` for each point in each cut.

        ``distance`` is measured to the cluster's reference point, which defaults to its centroid.
        """
        distance_fn = self._measure(references or self._means)
        with_distances = map_vectors(
            self.members,
            lambda *batch: {"all": distance_fn(*batch)},
            "all array<double>",
            "leaf",
        )
        by_k = map_from_arrays(lit(list(self.cuts.clusters)).cast("array<int>"), "all")
        exploded = with_distances.select(
            "id", by_k.alias("by_k"), self.cuts.each_cut(cluster="leaf")
        )
        return exploded.selectExpr("k", "id", "cluster", "by_k[k] AS distance")

    def extents(self) -> DataFrame:
        """Return ``(k, cluster, n, centroid, radius, diameter, density_r, density_d)`` for each cluster.

        As in ``operators.extents``, an initial pair that includes the member farthest from the centroid
        gives a lower bound on the diameter, which prunes most other pairs.
        """
        outermost = self._farthest(self._means)
        vectors = self.members.filter(
            col("id").isin(*{row.id for row in outermost.values()}, None)
        ).toArrow()
        vectors_by_id = dict(zip(values(vectors, "id"), matrix(vectors), strict=True))
        endpoints = self._farthest(
            {cluster: vectors_by_id[row.id] for cluster, row in outermost.items()}
        )
        radii, diameters = (
            {cluster: row.distance for cluster, row in farthest.items()}
            for farthest in (outermost, endpoints)
        )
        for leaf, other_leaf, distance in self._longer_pairs(
            radii, diameters
        ).collect():
            for k, leaf_to_cluster in self.cuts.clusters.items():
                if leaf_to_cluster[leaf] == leaf_to_cluster[other_leaf]:
                    diameters[k, leaf_to_cluster[leaf]] = max(
                        diameters[k, leaf_to_cluster[leaf]], distance
                    )
        rows = [
            (k, c, n, mean, radii[k, c], diameters[k, c])
            for k, c, n, mean in self._centroid_rows
        ]
        schema = f"{_CENTROID_SCHEMA}, radius double, diameter double"
        return with_densities(
            create_small_dataframe(self.members.sparkSession, rows, schema)
        )

    def silhouettes(self) -> DataFrame:
        """Return ``(k, cluster, n, mean_silhouette)``. Singletons and points whose distances are all zero score 0."""
        each_cut = self.cuts.each_cut(cluster="leaf", other="other_leaf")
        schema = "id bigint, leaf int, other_leaf int, n bigint, total double"
        partial_sums = reduce_pairs(
            self._packs(), _sum_distances_by_leaf, schema, with_itself=True
        )
        by_leaf = partial_sums.groupBy("id", "leaf", "other_leaf").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        exploded = by_leaf.select(each_cut, "id", "n", "total")
        sums = exploded.groupBy("k", "cluster", "id", "other").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        is_same_cluster = col("cluster") == col("other")
        points = sums.groupBy("k", "cluster", "id").agg(
            F.max(when(is_same_cluster, try_divide("total", col("n") - 1))).alias(
                "within"
            ),
            F.min(when(~is_same_cluster, col("total") / col("n"))).alias("beyond"),
        )
        score = coalesce(
            try_divide(col("beyond") - col("within"), greatest("within", "beyond")),
            lit(0.0),
        )
        return points.groupBy("k", "cluster").agg(
            F.count("*").alias("n"), avg(score).alias("mean_silhouette")
        )

    @property
    def _centroid_rows(self) -> list[tuple]:
        return [
            (k, c, stats.n, stats.mean)
            for k, moments in self.moments.items()
            for c, stats in enumerate(moments)
        ]

    @property
    def _means(self) -> dict[ClusterKey, np.ndarray]:
        return {(k, c): mean for k, c, _, mean in self._centroid_rows}

    def _packs(self) -> DataFrame:
        """Pack members into blocks with as few leaves as possible, since each point emits a sum per leaf per block."""
        positions = with_position(
            self.members.select("leaf", "id").distinct(), ["leaf", "id"]
        )
        count = positions.count()
        blocks = positions.selectExpr(
            "id", "leaf", f"int(position DIV {TILE_POINTS}) AS block"
        )
        with_blocks = lookup(
            self.members, blocks, ["id", "leaf"], rows=count, unique=True
        )
        return pack_blocks(with_blocks, math.ceil(count / TILE_POINTS))

    def _by_leaf(
        self, by_cluster: Mapping[ClusterKey, np.ndarray | float]
    ) -> np.ndarray:
        """Expand per-cluster values into an array indexed by cut and leaf."""
        return np.array(
            [
                [by_cluster[k, c] for c in leaf_to_cluster]
                for k, leaf_to_cluster in self.cuts.clusters.items()
            ]
        )

    def _measure(
        self, references: Mapping[ClusterKey, np.ndarray]
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function mapping vectors and their leaves to per-cut distances from their clusters' reference points."""
        by_leaf = self._by_leaf(references)
        return lambda rows, leaf: np.sqrt(
            [squared_norms(rows - cut_references[leaf]) for cut_references in by_leaf]
        ).T

    def _farthest(
        self, references: Mapping[ClusterKey, np.ndarray]
    ) -> dict[ClusterKey, Row]:
        """Return the ``distance`` and ``id`` of the member farthest from each cluster's reference point."""
        farthest = (
            self.distances(references)
            .groupBy("k", "cluster")
            .agg(F.max(struct("distance", "id")))
        )
        return {(k, cluster): row for k, cluster, row in farthest.collect()}

    def _longer_pairs(
        self,
        radii: Mapping[ClusterKey, float],
        lower_bounds: Mapping[ClusterKey, float],
    ) -> DataFrame:
        """Return ``(leaf, other_leaf, distance)`` for the farthest pairs among members that could exceed ``lower_bounds``."""
        distance_fn = self._measure(self._means)
        radius = self._by_leaf(radii).T
        bound = self._by_leaf(lower_bounds).T

        def flag_candidates(
            rows: np.ndarray, leaf: np.ndarray
        ) -> dict[str, np.ndarray]:
            distances = distance_fn(rows, leaf)
            is_outer, is_candidate = (
                (distances + other > bound[leaf]).any(axis=1)
                for other in (distances, radius[leaf])
            )
            return {"is_outer": is_outer, "is_rival": is_candidate, "vec": rows}

        flagged = map_vectors(
            self.members,
            flag_candidates,
            "is_outer boolean, is_rival boolean, vec array<double>",
            "leaf",
        )
        # Points separated by the coarsest cut never share a cluster in any cut.
        coarsest_cluster = expr(
            int_lookup_sql(next(iter(self.cuts.clusters.values()), []), "leaf")
        )
        pairs = _max_candidate_distances(
            flagged.filter("is_rival").withColumn("trunk", coarsest_cluster)
        )
        return pairs.groupBy("leaf", "other_leaf").max("distance")


def _max_candidate_distances(candidates: DataFrame) -> DataFrame:
    """Return partial maximum distances per leaf pair as ``_LEAF_PAIR_SCHEMA`` rows.

    Covers all pairs within a ``trunk`` (a cluster of the coarsest cut) where at least one point ``is_outer``.
    Each candidate is stored once. Outer candidates fill the first blocks, ordered by ``trunk``. Within
    each ``(trunk, is_outer)`` range, positions are assigned by hash.
    """
    range_key = "2 * trunk + int(is_outer)"
    sizes = dict(candidates.groupBy(expr(range_key)).count().collect())
    outer, inner = (
        [key for key in sorted(sizes) if key % 2 == is_outer] for is_outer in (1, 0)
    )
    if not outer:
        return create_small_dataframe(candidates.sparkSession, [], _LEAF_PAIR_SCHEMA)
    ends = dict(
        zip(outer + inner, accumulate(sizes[key] for key in outer + inner), strict=True)
    )
    end, size = (
        int_lookup_sql([by_key.get(key, 0) for key in range(max(sizes) + 1)], range_key)
        for by_key in (ends, sizes)
    )
    with_blocks = candidates.withColumn(
        "block",
        expr(f"int(({end} - 1 - pmod(xxhash64(id), {size})) DIV {TILE_POINTS})"),
    )
    packed_blocks = pack_blocks(
        with_blocks, math.ceil(sum(sizes.values()) / TILE_POINTS)
    )
    n_outer_blocks = math.ceil(ends[outer[-1]] / TILE_POINTS)
    return reduce_pairs(
        packed_blocks,
        _max_distances_by_leaf,
        _LEAF_PAIR_SCHEMA,
        with_itself=True,
        wanted=n_outer_blocks,
    )


def _max_distances_by_leaf(points: pa.Table, others: pa.Table) -> pa.Table:
    shared_clusters = np.intersect1d(values(points, "trunk"), values(others, "trunk"))
    if not len(shared_clusters):
        return pa.table({})
    points, others = (
        side.filter(np.isin(values(side, "trunk"), shared_clusters))
        for side in (points, others)
    )
    points, others = points.sort_by("leaf"), others.sort_by("leaf")
    (leaves, starts), (other_leaves, other_starts) = (
        np.unique(values(side, "leaf"), return_index=True) for side in (points, others)
    )
    sq_distances = squared_distances(matrix(points), matrix(others))
    max_sq_distances = np.maximum.reduceat(
        np.maximum.reduceat(sq_distances, other_starts, axis=1), starts
    )
    leaf_pairs = {
        "leaf": np.repeat(leaves, len(other_leaves)),
        "other_leaf": np.tile(other_leaves, len(leaves)),
    }
    return table(leaf_pairs | {"distance": np.sqrt(max_sq_distances).ravel()})


def _sum_distances_by_leaf(left: pa.Table, right: pa.Table) -> pa.Table:
    """Count and sum the distances from each point in either block to each leaf in the other block."""

    def sum_by_leaf(
        points: pa.Table, others: pa.Table, distances: np.ndarray
    ) -> pa.Table:
        leaves, sizes = np.unique(values(others, "leaf"), return_counts=True)
        point_cols = {
            name: np.repeat(values(points, name), len(leaves))
            for name in ("id", "leaf")
        }
        leaf_cols = {
            "other_leaf": np.tile(leaves, len(points)),
            "n": np.tile(sizes, len(points)),
        }
        return table(
            point_cols
            | leaf_cols
            | {
                "total": (
                    distances @ (values(others, "leaf")[:, None] == leaves)
                ).ravel()
            }
        )

    pair_distances = np.sqrt(squared_distances(matrix(left), matrix(right)))
    if values(left, "id").min() == values(right, "id").min():
        return sum_by_leaf(left, right, pair_distances)
    return pa.concat_tables(
        [
            sum_by_leaf(left, right, pair_distances),
            sum_by_leaf(right, left, pair_distances.T),
        ]
    )
