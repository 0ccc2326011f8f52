"""Shared pipeline steps for the music jobs, from input tables to clusters and models.

A track is *valid* if all its features are non-null and finite. Jobs process only valid tracks.
The *subset* consists of the valid tracks whose ``set_subset`` exactly matches a given name.
"""

from __future__ import annotations

import copy
import logging
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, lit, size, when

from kinfold.functions.arrays import matrix
from kinfold.functions.vectors import all_finite, is_finite
from kinfold.operators.assignment import LabelledSeeds, Metric, SeedModel
from kinfold.operators.batches import per_feature
from kinfold.operators.cuts import NestedCuts, cut_at_counts
from kinfold.operators.joins import lookup
from kinfold.operators.moments import group_moments, total_moments
from kinfold.operators.scaling import Covariance, Scaler
from kinfold.operators.sweep import Sweep
from kinfold.operators.ward import ward_tree
from kinfold.plans.run import RunContext
from kinfold.runtime import checkpoint, run_concurrently
from kinfold.sources.tables import Table

log = logging.getLogger(__name__)

DEFAULT_SUBSET = "small"
K_MIN, K_MAX = 8, 16
K_SEEDS = 8

Result = TypeVar("Result")


@dataclass(frozen=True)
class Subset:
    """A subset of ``count`` tracks, with ``points`` standardized using the subset's own statistics."""

    points: DataFrame
    count: int

    def tree(self, max_height: float = math.inf) -> DataFrame:
        """Compute the Ward merges below ``max_height``."""
        return ward_tree(self.points, self.count, max_height)

    def cuts(self, k_values: Iterable[int]) -> NestedCuts:
        """Compute the Ward clusters for each requested ``k`` up to the track count."""
        return cut_at_counts(self.tree(), self.points, self.count, k_values)

    def sweep(self, k_values: Iterable[int]) -> Sweep:
        """Build a ``Sweep`` over ``cuts`` for computing cluster metrics."""
        return Sweep.of(self.points, self.count, self.cuts(k_values), stored=True)

    def cut(self, k: int) -> Sweep:
        """Return ``k`` Ward clusters, or one per track if there are fewer than ``k`` tracks."""
        return self.sweep([min(k, max(self.count, 1))])

    def centroids(self, k: int) -> np.ndarray:
        """Return the centroids of the clusters produced by ``cut``."""
        return np.array([leaf.mean for leaf in self.cut(k).leaves])


class Catalog:
    """Track metadata and features for one run. ``points`` holds the valid tracks' raw vectors as ``(id, vec)``."""

    def __init__(self, run: RunContext, *, passes: int = 2):
        self.run = run
        self.features = run.inputs.features
        self.width = len(self.features)
        self.vectors = run.inputs.read(
            "track_features", passes=passes
        ).withColumnRenamed("track_id", "id")
        self.points = self.vectors.filter(all_finite("vec"))

    @property
    def tracks(self) -> DataFrame:
        """Track metadata, keyed by ``id``."""
        return self.run.inputs.read("tracks").withColumnRenamed("track_id", "id")

    @property
    def genres(self) -> DataFrame:
        """``(id, genre)`` for every track with metadata; the genre may be null."""
        return self.tracks.selectExpr("id", "track_genre_top AS genre")

    def problems(self, subset: str = DEFAULT_SUBSET) -> DataFrame:
        """Return one ``(track_id, problem, n_null, n_non_finite, in_subset)`` row per track and data quality issue."""
        subset_flags = self.tracks.select(
            "id", col("set_subset").eqNullSafe(subset).alias("in_subset")
        )
        checks = array(
            when(isnull("n_null"), "no_features"),
            when(isnull("in_subset"), "no_metadata"),
            when(expr("n_null + n_non_finite > 0"), "bad_values"),
        )
        problems = (
            self._value_counts()
            .join(subset_flags, "id", "full")
            .withColumn("problem", explode(checks))
        )
        return problems.dropna(subset="problem").selectExpr(
            "id AS track_id",
            "problem",
            "n_null",
            "n_non_finite",
            "coalesce(in_subset, false) AS in_subset",
        )

    def set_aside(self, *, use_metadata: bool = True) -> int:
        """Quarantine invalid tracks in ``set_aside_tracks`` and return their count."""
        if use_metadata:
            invalid_tracks = (
                self.problems().filter("problem != 'no_metadata'").drop("in_subset")
            )
        else:
            invalid_tracks = self._value_counts().filter("n_null + n_non_finite > 0")
            invalid_tracks = invalid_tracks.selectExpr(
                "id AS track_id", "'bad_values' AS problem", "n_null", "n_non_finite"
            )
        count = self.run.publish("set_aside_tracks", invalid_tracks).count()
        log.info("%d tracks are set aside for missing or non-finite features", count)
        return count

    def subset_points(self, name: str) -> DataFrame:
        """Return the subset's raw feature vectors."""
        # Validate after the checkpoint to avoid assembling vectors for tracks outside the subset.
        return checkpoint(
            lookup(self.vectors, self._listed(name), "id", "semi", unique=True)
        ).filter(all_finite("vec"))

    def subset(self, name: str) -> Subset:
        """Return the subset with standardized features."""
        return self._scored(self.subset_points(name))

    def with_set_aside(
        self, name: str, func: Callable[[Subset], Result]
    ) -> tuple[Result, int]:
        """Return the results of ``func`` on the subset and of ``set_aside``, scanning the features only once."""
        subset_flags = self._listed(name).withColumn("is_chosen", lit(True))
        flagged = lookup(self.vectors, subset_flags, "id", "left", unique=True)
        pruned_vec = when(col("is_chosen") | ~all_finite("vec"), col("vec")).otherwise(
            array()
        )
        checkpointed = copy.copy(self)
        checkpointed.vectors = checkpoint(flagged.withColumn("vec", pruned_vec))
        subset_vectors = checkpointed.vectors.filter(
            col("is_chosen") & all_finite("vec")
        ).drop("is_chosen")
        return tuple(
            run_concurrently(
                self.run.spark,
                lambda: func(self._scored(subset_vectors)),
                checkpointed.set_aside,
            )
        )

    def scaler(self) -> Scaler:
        """Fit a scaler on the full catalogue."""
        return Scaler.fit(self.points, self.width)

    def covariance(self, *, report: bool = False) -> Covariance:
        """Fit the full catalogue's scaler and covariance; ``report`` publishes whether the matrix is singular."""
        covariance = Covariance.fit(self.points, self.width)
        is_singular = covariance.inverse is None
        if is_singular:
            log.warning(
                "the covariance of %d features over %d tracks is singular",
                self.width,
                covariance.n,
            )
        if report:
            self.run.report(
                "covariance_report",
                n_tracks=covariance.n,
                n_features=self.width,
                singular=is_singular,
            )
        return covariance

    def seed_model(
        self,
        subset: str,
        k: int,
        threshold: float | None,
        sweep: str | None,
        *,
        diagonal: bool = False,
        audit: bool = False,
    ) -> SeedModel:
        """Build a seed model from the subset's ``k`` Ward clusters, or from the output folder of a ``sweep``.

        Seeds remain in the subset's z-score space, while tracks are standardized on the full catalogue;
        ``scaler_comparison`` reports the difference between the two scalers. With ``audit``, the invalid
        tracks and the covariance report are also published.
        """

        def get_seeds() -> np.ndarray:
            if sweep:
                if audit:
                    self.set_aside()
                return self._saved_seeds(sweep, k)
            if audit:
                return self.with_set_aside(subset, lambda tracks: tracks.centroids(k))[
                    0
                ]
            return self.subset(subset).centroids(k)

        def fit_metric() -> Metric:
            if diagonal:
                moments = total_moments(self.points, self.width)
                return Metric.diagonal(Scaler.of(moments), moments.n)
            return Metric.of(self.covariance(report=audit))

        return SeedModel(
            *run_concurrently(self.run.spark, fit_metric, get_seeds), threshold
        )

    def genre_members(self) -> DataFrame:
        """Return the raw vectors of valid tracks with a genre as ``(id, vec, group)``."""
        return lookup(
            self.points,
            self.genres.dropna().withColumnRenamed("genre", "group"),
            "id",
            unique=True,
        )

    def genre_means(self) -> DataFrame:
        """Return each genre's track count and mean raw vector as ``(label, n, vec)``."""
        return checkpoint(
            group_moments(self.genre_members(), "group").selectExpr(
                "group AS label", "n", "mean AS vec"
            )
        )

    def genre_seeds(self) -> tuple[LabelledSeeds, Covariance]:
        """Return one seed per genre (its standardized centroid) and the covariance for the distance metric."""
        means, covariance = run_concurrently(
            self.run.spark, self.genre_means, self.covariance
        )
        return LabelledSeeds(covariance.scaler.transform(means.drop("n"))), covariance

    def per_feature(self, df: DataFrame, *vector_cols: str) -> DataFrame:
        """Explode the given vector columns into one row per ``feature``."""
        return per_feature(df, self.features, *vector_cols)

    def _listed(self, subset: str) -> DataFrame:
        return self.tracks.filter(col("set_subset") == subset).select("id")

    def _scored(self, raw_points: DataFrame) -> Subset:
        moments = total_moments(raw_points, self.width)
        return Subset(checkpoint(Scaler.of(moments).transform(raw_points)), moments.n)

    def _value_counts(self) -> DataFrame:
        invalid_vec = when(all_finite("vec"), array()).otherwise(col("vec"))
        return self.vectors.withColumn("vec", invalid_vec).select(
            "id",
            size(F.filter("vec", isnull)).alias("n_null"),
            size(F.filter("vec", lambda value: ~is_finite(value))).alias(
                "n_non_finite"
            ),
        )

    def _saved_seeds(self, sweep_path: str, k: int) -> np.ndarray:
        clusters = (
            Table(self.run.spark, f"{sweep_path}/sweep")
            .read()
            .filter(col("k") == k)
            .toArrow()
        )
        if not clusters.num_rows:
            raise ValueError(f"the sweep at {sweep_path} has no cut at k = {k}")
        return matrix(clusters.sort_by("cluster"), "centroid")


def save_seed_model(run: RunContext, model: SeedModel) -> None:
    """Save the scaling parameters, distance weights and seeds under ``model/``."""
    run.publish("model/scaling", model.metric.to_frame(run.spark, run.inputs.features))
    run.publish("model/seeds", model.seeds_frame(run.spark))


def load_seed_model(run: RunContext, path: str, threshold: float | None) -> SeedModel:
    """Load a model from an output folder written by ``save_seed_model``."""
    metric, seeds = run_concurrently(
        run.spark,
        lambda: Metric.from_frame(Table(run.spark, f"{path}/model/scaling").read()),
        lambda: Table(run.spark, f"{path}/model/seeds").read().toArrow(),
    )
    return SeedModel(metric, matrix(seeds.sort_by("cluster"), "centroid"), threshold)
