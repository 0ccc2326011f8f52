"""Treat genre labels as clusters, using features standardized on the full catalogue.

Genres are matched by exact string equality. Tracks without a genre contribute only to the scaling statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
)

from kinfold.operators.assignment import Metric
from kinfold.operators.extents import group_extents, with_densities
from kinfold.plans.music.catalog import Catalog
from kinfold.plans.run import RunContext
from kinfold.runtime import run_concurrently
from kinfold.sources.inputs import DataLocation


def genre_centroids(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Compute the mean z-score per genre and feature."""
    run = RunContext(spark, data, output)
    catalog = Catalog(run)
    means, scaler = run_concurrently(spark, catalog.genre_means, catalog.scaler)
    centroids = catalog.per_feature(scaler.transform(means), "vec").selectExpr(
        "label AS genre", "feature", "n", "vec AS centroid_value"
    )
    return run.result("genre_centroids", centroids)


def genre_extents(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Compute the exact radius, diameter and densities of each genre."""
    run = RunContext(spark, data, output)
    extents = with_densities(_compute_genre_extents(Catalog(run), 1.0).drop("a", "b"))
    return run.result("genre_extents", extents.withColumnRenamed("group", "genre"))


def approx_genre_diameter(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    accuracy: float = 0.9,
) -> DataFrame:
    """Find a track pair per genre whose distance is guaranteed to be at least ``accuracy`` times the diameter."""
    run = RunContext(spark, data, output)
    extents = _compute_genre_extents(Catalog(run), accuracy)
    pairs = extents.selectExpr(
        "group AS genre", "n", "a AS track_a", "b AS track_b", "diameter"
    )
    return run.result("genre_diameters", pairs)


def genre_seed_distances(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Compute the distance from each track to every genre centroid, nearest first.

    ``distance`` is scaled by the diagonal of the inverse covariance, ``diagonal_distance`` by the variances.
    """
    run = RunContext(spark, data, output)
    catalog = Catalog(run)
    seeds, covariance = catalog.genre_seeds()
    distances = seeds.distances(
        catalog.points,
        distance=Metric.of(covariance),
        diagonal_distance=Metric.diagonal(covariance.scaler, covariance.n),
    )
    return run.result(
        "genre_distances",
        distances.withColumnsRenamed({"id": "track_id", "label": "genre"}),
    )


def approx_gate_quantiles(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    percents: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Estimate the outlier thresholds that retain the given percentages of the tracks nearest each genre centroid.

    The rank error of each estimate is at most 1/10,000 of the track count.
    """
    run = RunContext(spark, data, output)
    catalog = Catalog(run)
    seeds, covariance = catalog.genre_seeds()
    assignments = seeds.nearest(catalog.points, Metric.of(covariance)).filter(
        "spread > 0"
    )
    quantiles = percentile_approx(
        expr("distance / spread"), [percent / 100 for percent in percents], 10_000
    )
    genre_quantiles = assignments.groupBy(col("label").alias("genre")).agg(
        count("*").alias("n"),
        lit(list(percents)).alias("percent"),
        quantiles.alias("threshold"),
    )
    thresholds = genre_quantiles.select(
        "genre", "n", inline(arrays_zip("percent", "threshold"))
    )
    return run.result(
        "gate_quantiles", thresholds.select("genre", "percent", "n", "threshold")
    )


def _compute_genre_extents(catalog: Catalog, accuracy: float) -> DataFrame:
    members, scaler = run_concurrently(
        catalog.run.spark, catalog.genre_members, catalog.scaler
    )
    return group_extents(scaler.transform(members), accuracy)
