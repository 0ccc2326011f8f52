"""Approximate clustering in a few linear passes, for tables too large for exact Ward linkage.

The points are first summarized as a fixed number of *micro-clusters*; only those are merged.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, log, pmod, xxhash64

from kinfold.functions.arrays import matrix
from kinfold.functions.distances import squared_norms
from kinfold.functions.vectors import int_lookup_sql
from kinfold.operators.assignment import Metric, SeedModel
from kinfold.operators.batches import map_vectors, create_small_dataframe
from kinfold.operators.cuts import NestedCuts, cut_at_counts, dense_ranks
from kinfold.operators.joins import lookup
from kinfold.operators.moments import Moments
from kinfold.operators.scaling import Scaler
from kinfold.operators.ward import weighted_ward_tree
from kinfold.runtime import checkpoint

MICRO_PASSES = 3
MICRO_CLUSTERS_PER_MEAN = 32


@dataclass(frozen=True)
class MicroClusters:
    """``model`` assigns raw points to micro-clusters, and ``parts`` holds each one's z-score moments."""

    model: SeedModel
    parts: list[Moments]

    @staticmethod
    def fit(points: DataFrame, scaler: Scaler, size: int, seed: int) -> MicroClusters:
        """Summarize the points in ``size`` micro-clusters, or one per distinct vector if there are fewer.

        Half of the centers are sampled uniformly, the rest in proportion to the squared distance from
        those (Bahmani et al., 2012), so that outliers get centers of their own.
        """
        hashed = points.select("vec", xxhash64(lit(seed), "vec").alias("lot"))
        uniform = _sample_seeds(
            hashed,
            hashed.select("lot", lit(1.0).alias("distance")),
            (size + 1) // 2,
            scaler,
        )
        model = SeedModel(Metric.euclidean(scaler), uniform, threshold=None)
        model = replace(
            model,
            seeds=np.vstack(
                [
                    uniform,
                    _sample_seeds(hashed, model.assign(hashed), size // 2, scaler),
                ]
            ),
        )
        moments = model.member_moments(points)
        for _ in range(MICRO_PASSES - 1):
            model = model.moved_to(moments)
            moments = model.member_moments(points)
        return MicroClusters(model, moments)

    @property
    def count(self) -> int:
        """The number of non-empty micro-clusters."""
        return sum(m.n > 0 for m in self.parts)

    def cut(
        self, spark: SparkSession, ks: Iterable[int]
    ) -> tuple[np.ndarray, dict[int, list[int]]]:
        """Return each micro-cluster's leaf (-1 if it is empty) and the leaves' Ward clusters for each ``k``."""
        rows = [(i, m.n, m.mean) for i, m in enumerate(self.parts) if m.n]
        summaries = create_small_dataframe(
            spark, rows, "id bigint, n bigint, vec array<double>"
        )
        cuts = cut_at_counts(
            weighted_ward_tree(summaries, len(rows)), summaries, len(rows), ks
        )
        leaves = np.full(len(self.parts), -1, dtype=np.int32)
        for i, leaf in cuts.labels.collect():
            leaves[i] = leaf
        return leaves, cuts.clusters


def coarse_cuts(
    points: DataFrame,
    scaler: Scaler,
    ks: Iterable[int],
    n_micro_clusters: int,
    seed: int,
) -> NestedCuts:
    """Compute nested cuts of raw points, z-scored by ``scaler``. Exact if each distinct vector is a micro-cluster."""
    micro = MicroClusters.fit(points, scaler, n_micro_clusters, seed)
    model, (leaves, clusters) = micro.model, micro.cut(points.sparkSession, ks)
    labels = checkpoint(
        map_vectors(
            points, lambda rows: {"leaf": leaves[model.labels(rows)]}, "leaf int"
        )
    )
    min_ids = _min_id_per_label(labels, "leaf")
    numbered = {
        k: dense_ranks([min_ids[np.equal(by_leaf, c)].min() for c in by_leaf])
        for k, by_leaf in clusters.items()
    }
    return NestedCuts(labels, numbered)


def k_means(
    points: DataFrame,
    scaler: Scaler,
    k: int,
    seed: int,
    tolerance: float = 0.01,
    max_passes: int = 300,
) -> tuple[DataFrame, SeedModel]:
    """Fit ``k`` non-empty clusters, or one per distinct vector if fewer, numbered by smallest id.

    Lloyd iterations start from the Ward cut of the micro-clusters and converge once at most a fraction
    ``tolerance`` of the points is nearer to another centroid; failing to converge raises ``RuntimeError``.
    Returns ``(id, cluster, distance)``, with the distance to the cluster's centroid, and a model of the centroids.
    """
    micro = MicroClusters.fit(points, scaler, MICRO_CLUSTERS_PER_MEAN * k, seed)
    k = min(k, micro.count)
    leaves, _ = micro.cut(points.sparkSession, [k] if k else [])
    initial_seeds = [
        reduce(add, (micro.parts[i] for i in np.flatnonzero(leaves == leaf))).mean
        for leaf in range(k)
    ]
    model = replace(micro.model, seeds=np.array(initial_seeds))
    moments = model.member_moments(points)
    for _ in range(max_passes):
        next_model = _reseed_empty_cluster(model.moved_to(moments), moments, points)
        next_moments, n_reassigned = next_model.compare(points, model)
        if all(m.n for m in moments) and n_reassigned <= tolerance * sum(
            m.n for m in moments
        ):
            break
        model, moments = next_model, next_moments
    else:
        raise RuntimeError(
            f"k-means has not settled to a tolerance of {tolerance} after {max_passes} passes"
        )
    centroids = model.moved_to(moments).seeds

    def assign_labels(rows):
        labels = model.labels(rows)
        return {
            "label": labels,
            "distance": np.sqrt(squared_norms(scaler.scores(rows) - centroids[labels])),
        }

    labelled = checkpoint(
        map_vectors(points, assign_labels, "label int, distance double")
    )
    min_ids = _min_id_per_label(labelled, "label")
    cluster = expr(int_lookup_sql(dense_ranks(min_ids), "label")).alias("cluster")
    return labelled.select("id", cluster, "distance"), replace(
        model, seeds=centroids[min_ids.argsort()]
    )


def _sample_seeds(
    vectors: DataFrame, distances: DataFrame, n: int, scaler: Scaler
) -> np.ndarray:
    """Return z-scores of up to ``n`` distinct vectors, sampled by their hash ``lot`` with weight ``distance`` squared."""
    uniform = (pmod("lot", lit(1 << 52)) + 0.5) / (1 << 52)
    candidates = distances.filter("distance > 0").select("lot", "distance").distinct()
    sampled = (
        candidates.orderBy(-log(uniform) / F.pow("distance", 2), "lot")
        .limit(n)
        .select("lot")
    )
    rows = (
        lookup(vectors, sampled, "lot", "semi", rows=n)
        .dropDuplicates(["lot"])
        .toArrow()
        .sort_by("lot")
    )
    return scaler.scores(matrix(rows).reshape(-1, len(scaler.mean)))


def _reseed_empty_cluster(
    model: SeedModel, moments: list[Moments], points: DataFrame
) -> SeedModel:
    """Reseed the first empty cluster, if any, at the point farthest from its nearest seed."""
    empty_clusters = [i for i, m in enumerate(moments) if not m.n]
    if not empty_clusters:
        return model
    seeds = model.seeds.copy()
    seeds[empty_clusters[0]] = (
        model.assign(points, keep_scores=True).orderBy(desc("distance"), "id").first().z
    )
    return replace(model, seeds=seeds)


def _min_id_per_label(labelled: DataFrame, label_col: str) -> np.ndarray:
    min_ids = dict(labelled.groupBy(label_col).agg(F.min("id")).collect())
    sentinel = np.iinfo(np.int64).max
    return np.array(
        [min_ids.get(label, sentinel) for label in range(max(min_ids, default=-1) + 1)],
        dtype=np.int64,
    )
