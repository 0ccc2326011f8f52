"""Assign points to their nearest seed under a scaled distance, rejecting outliers.

A point is accepted if its distance to the nearest seed is strictly below a threshold times its
*spread*, the standard deviation of its own z-scores.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, row_number, struct
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from kinfold.functions.arrays import Rows, matrix, iter_slices, table, values
from kinfold.functions.distances import nearest_center, row_stddevs, squared_distances
from kinfold.operators.batches import map_vectors, create_small_dataframe
from kinfold.operators.grid import JoinSide, reduce_tiles
from kinfold.operators.moments import (
    MOMENTS_SCHEMA,
    Moments,
    MomentsAccumulator,
    collect_moments,
    combine_moments,
    collect_group_moments,
)
from kinfold.operators.scaling import Covariance, Scaler
from kinfold.runtime import checkpoint

DEFAULT_THRESHOLD = 30.0
# Broadcast up to this many labelled seeds in the task closure; larger sets use a tiled cross join.
SHIPPED_SEEDS = 2048
TILE_POINTS = 2048
REJECTED = -1

_ASSIGNMENT_SCHEMA = "nearest_seed int, distance double, spread double, cluster int"


class SeedSelector(Protocol):
    """Interface for nearest-seed selection, with the same contract as ``Metric.nearest``."""

    def nearest(
        self, rows: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]: ...


@dataclass(frozen=True, eq=False)
class Metric:
    """Weighted Euclidean distance, ``sqrt(sum(weights * difference ** 2))``, between z-scores from ``scaler``."""

    scaler: Scaler
    weights: np.ndarray

    @staticmethod
    def of(covariance: Covariance) -> Metric:
        """Build a metric that divides squared differences by the inverse covariance diagonal, or by 1 if there is no inverse."""
        ones = np.ones_like(covariance.scaler.mean)
        return Metric(
            covariance.scaler,
            ones if covariance.inverse is None else 1 / covariance.inverse.diagonal(),
        )

    @staticmethod
    def diagonal(scaler: Scaler, n: int) -> Metric:
        """Build a metric that divides squared differences by the sample variance of ``n`` z-scores.

        Constant features are ignored.
        """
        return Metric(scaler, (scaler.std > 0) * (1 - 1 / max(n, 1)))

    @staticmethod
    def euclidean(scaler: Scaler) -> Metric:
        """Build an unweighted Euclidean metric on z-scores."""
        return Metric(scaler, np.ones_like(scaler.mean))

    @staticmethod
    def from_frame(df: DataFrame) -> Metric:
        """Load a metric from the output of ``to_frame``."""
        rows = df.toArrow().sort_by("feature_pos")
        return Metric(
            Scaler(values(rows, "mean"), values(rows, "std")), values(rows, "weight")
        )

    def to_frame(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return the metric as a ``(feature_pos, feature, mean, std, weight)`` DataFrame."""
        return self.scaler.to_frame(spark, features, weight=self.weights)

    def stretch(self, z_scores: np.ndarray) -> np.ndarray:
        """Rescale z-scores so that their Euclidean distance equals this metric."""
        return z_scores * np.sqrt(self.weights)

    def nearest(
        self, rows: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest seed index, distance and spread for each unscaled row.

        ``seeds`` must be z-scores. Ties go to the first seed.
        """
        z_scores = self.scaler.scores(rows)
        return *nearest_center(
            self.stretch(z_scores), self.stretch(seeds)
        ), row_stddevs(z_scores)


def passes_threshold(threshold: float | Column) -> Column:
    """Return the predicate ``distance < threshold * spread``, treating null as false."""
    return coalesce(col("distance") < threshold * col("spread"), lit(False))


@dataclass(frozen=True, eq=False)
class SeedModel:
    """A fixed number of ``seeds``, stored as rows of z-scores. A ``threshold`` of None disables outlier rejection."""

    metric: Metric
    seeds: np.ndarray
    threshold: float | None = DEFAULT_THRESHOLD

    def labels(self, rows: np.ndarray) -> np.ndarray:
        """Return the assigned seed index for each unscaled row, or ``REJECTED``."""
        return self._place(rows)["cluster"].fill_null(REJECTED).to_numpy()

    def assign(self, points: DataFrame, *, keep_scores: bool = False) -> DataFrame:
        """Replace unscaled ``vec`` with ``nearest_seed``, ``distance``, ``spread`` and ``cluster`` (null if rejected).

        With ``keep_scores``, also include the z-scores as ``z``.
        """

        def assign_batch(rows):
            return self._place(rows) | (
                {"z": self.metric.scaler.scores(rows)} if keep_scores else {}
            )

        return map_vectors(
            points,
            assign_batch,
            _ASSIGNMENT_SCHEMA + (", z array<double>" if keep_scores else ""),
        )

    def assign_with_moments(
        self, points: DataFrame
    ) -> tuple[DataFrame, Callable[[], list[Moments]]]:
        """Return assignments for ``(id, vec)`` and a function that collects ``member_moments`` without a second pass."""
        schema = StructType.fromDDL(
            f"id bigint, {_ASSIGNMENT_SCHEMA}, group int, {MOMENTS_SCHEMA}"
        )
        empty_table = to_arrow_schema(schema).empty_table()

        def assign_and_accumulate(batches):
            accumulator = MomentsAccumulator()
            for batch in filter(len, batches):
                assignments = self._place(matrix(batch))
                accumulator.add(matrix(batch), assignments["cluster"])
                yield table({"id": batch["id"]} | assignments)
            yield from map(pa.table, accumulator.batches())

        def process_partition(batches):
            for rows in assign_and_accumulate(batches):
                yield from pa.concat_tables(
                    [empty_table, rows], promote_options="default"
                ).to_batches()

        def collect_member_moments() -> list[Moments]:
            moments_by_seed = collect_moments(
                combine_moments(
                    combined_df.filter("n > 0").select("group", "n", "mean", "scatter")
                )
            )
            empty_moments = Moments.empty(len(self.metric.weights))
            return [
                self.metric.scaler.score_moments(
                    moments_by_seed.get(seed, empty_moments)
                )
                for seed in range(len(self.seeds))
            ]

        combined_df = checkpoint(points.mapInArrow(process_partition, schema))
        return (
            combined_df.filter("n IS NULL").drop("group", "n", "mean", "scatter"),
            collect_member_moments,
        )

    def member_moments(self, points: DataFrame) -> list[Moments]:
        """Compute the z-score moments of the points assigned to each seed."""
        return self.compare(points, self)[0]

    def compare(
        self, points: DataFrame, previous_model: SeedModel
    ) -> tuple[list[Moments], int]:
        """Compute ``member_moments`` and count the points that ``previous_model`` assigns differently, in one pass."""

        def encode_label_and_change(rows):
            labels = self.labels(rows)
            return 2 * labels + (
                0 if previous_model is self else labels != previous_model.labels(rows)
            )

        group_moments = collect_group_moments(points, encode_label_and_change)
        empty_moments = Moments.empty(len(self.metric.weights))
        cluster_moments = [
            group_moments.get(2 * seed, empty_moments)
            + group_moments.get(2 * seed + 1, empty_moments)
            for seed in range(len(self.seeds))
        ]
        num_changed = sum(
            moments.n for group_key, moments in group_moments.items() if group_key % 2
        )
        return [
            self.metric.scaler.score_moments(moments) for moments in cluster_moments
        ], num_changed

    def moved_to(self, cluster_moments: Sequence[Moments]) -> SeedModel:
        """Return a model with each seed updated to its cluster mean. Seeds of empty clusters are unchanged."""
        means = [
            moments.mean if moments.n else seed
            for moments, seed in zip(cluster_moments, self.seeds, strict=True)
        ]
        return replace(self, seeds=np.array(means).reshape(self.seeds.shape))

    def seeds_frame(self, spark: SparkSession) -> DataFrame:
        """Return the seeds as a ``(cluster, centroid)`` DataFrame."""
        return create_small_dataframe(
            spark, enumerate(self.seeds), "cluster int, centroid array<double>"
        )

    def _place(self, rows: np.ndarray) -> dict:
        if not len(self.seeds):
            nulls = pa.nulls(len(rows), pa.int32())
            spread = row_stddevs(self.metric.scaler.scores(rows))
            return {
                "nearest_seed": nulls,
                "distance": nulls.cast(pa.float64()),
                "spread": spread,
                "cluster": nulls,
            }
        seed_indices, distance, spread = self.metric.nearest(rows, self.seeds)
        cluster = pa.array(
            seed_indices,
            mask=(
                None
                if self.threshold is None
                else ~(distance < self.threshold * spread)
            ),
        )
        return {
            "nearest_seed": seed_indices,
            "distance": distance,
            "spread": spread,
            "cluster": cluster,
        }


def label_columns(points: DataFrame, **models: SeedModel) -> DataFrame:
    """Replace unscaled ``vec`` with one column per model, holding the assigned seed index or null if rejected."""
    schema = ", ".join(f"{name} int" for name in models)
    labelled_df = map_vectors(
        points,
        lambda rows: {name: model.labels(rows) for name, model in models.items()},
        schema,
    )
    return labelled_df.withColumns(
        {name: nullif(name, lit(REJECTED)) for name in models}
    )


@dataclass(frozen=True)
class RefinementResult:
    """The model used in the final pass (``last``), its per-cluster moments (``members``) and the number of ``passes``."""

    last: SeedModel
    members: list[Moments]
    passes: int


def refine(model: SeedModel, points: DataFrame, max_passes: int) -> RefinementResult:
    """Alternate assignment and centroid updates until assignments converge or ``max_passes`` is reached.

    Each pass is one scan that shuffles only per-partition sums. It also assigns each point using the
    previous seeds, so convergence can be checked without storing labels.
    """
    cluster_moments = model.member_moments(points)
    passes = 1
    while passes < max_passes:
        previous_model = model
        model = model.moved_to(cluster_moments)
        cluster_moments, num_changed = model.compare(points, previous_model)
        passes += 1
        if not num_changed:
            break
    return RefinementResult(model, cluster_moments, passes)


@dataclass(frozen=True)
class LabelledSeeds:
    """Z-scored seeds ``(label, vec)`` whose count depends on the data, such as one per genre."""

    frame: DataFrame

    def nearest(self, points: DataFrame, metric: SeedSelector) -> DataFrame:
        """Replace unscaled ``vec`` with the nearest seed's ``label`` (lowest on ties), ``distance`` and ``spread``.

        The remaining columns must form a unique key. If there are no seeds, all three new columns are null.
        """
        key_columns = [name for name in points.columns if name != "vec"]
        result_types = {"distance": "double", "label": "string", "spread": "double"}
        if self._shipped is not None and not self._shipped.num_rows:
            return points.drop("vec").withColumns(
                {name: lit(None).cast(dtype) for name, dtype in result_types.items()}
            )

        def find_nearest(block, seeds):
            seed_indices, distance, spread = metric.nearest(
                matrix(block), matrix(seeds)
            )
            result_columns = {
                "distance": distance,
                "label": seeds["label"].take(seed_indices),
                "spread": spread,
            }
            return table({name: block[name] for name in key_columns} | result_columns)

        schema = ", ".join(
            [
                points.select(*key_columns).schema.toDDL(),
                *map(" ".join, result_types.items()),
            ]
        )
        nearest_df = self._against(points, find_nearest, schema)
        if self._shipped is not None:
            return nearest_df
        return (
            nearest_df.groupBy(*key_columns)
            .agg(F.min(struct(*result_types)).alias("best"))
            .select(*key_columns, "best.*")
        )

    def distances(self, points: DataFrame, **metrics: Metric) -> DataFrame:
        """Return ``(id, label, <one distance per metric>, rank)`` for each point-seed pair, ranked by the first metric."""
        rank_metric = next(iter(metrics))

        def compute_distances(block, seeds):
            rows, centers = matrix(block), matrix(seeds)
            result_columns = {
                name: np.sqrt(
                    squared_distances(
                        metric.stretch(metric.scaler.scores(rows)),
                        metric.stretch(centers),
                    )
                )
                for name, metric in metrics.items()
            }
            result_columns["rank"] = (
                result_columns[rank_metric]
                .argsort(axis=1, kind="stable")
                .argsort(axis=1)
                .astype(np.int32)
                + 1
            )
            point_indices, seed_indices = np.divmod(
                np.arange(len(rows) * len(centers)), len(centers)
            )
            keys = {
                "id": block["id"].take(point_indices),
                "label": seeds["label"].take(seed_indices),
            }
            return table(
                keys | {name: column.ravel() for name, column in result_columns.items()}
            )

        schema = ", ".join(
            [
                "id bigint, label string",
                *(f"{name} double" for name in metrics),
                "rank int",
            ]
        )
        distances_df = self._against(points, compute_distances, schema)
        if self._shipped is not None:
            return distances_df
        return distances_df.withColumn(
            "rank",
            row_number().over(Window.partitionBy("id").orderBy(rank_metric, "label")),
        )

    @cached_property
    def _shipped(self) -> pa.Table | None:
        seeds = self.frame.limit(SHIPPED_SEEDS + 1).toArrow()
        return seeds.sort_by("label") if seeds.num_rows <= SHIPPED_SEEDS else None

    def _against(
        self,
        points: DataFrame,
        reducer: Callable[[Rows, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        seeds = self._shipped
        if seeds is None:
            key_columns = [name for name in points.columns if name != "vec"]
            join_sides = JoinSide(points, key_columns, TILE_POINTS), JoinSide(
                self.frame, ["label"], SHIPPED_SEEDS
            )
            return reduce_tiles(
                *join_sides,
                [],
                lambda block, seed_block: reducer(block, seed_block.sort_by("label")),
                schema,
            )

        def reduce_batches(batches):
            for batch in batches:
                for row_slice in iter_slices(batch.num_rows, TILE_POINTS):
                    yield from reducer(batch[row_slice], seeds).to_batches()

        return points.mapInArrow(reduce_batches, schema)
