"""Evaluate how well the subset's clusters generalize to the catalogue. See ``assignment`` for terminology."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from kinfold.functions.arrays import Columns
from kinfold.operators.assignment import DEFAULT_THRESHOLD, Metric, SeedModel
from kinfold.operators.batches import map_vectors
from kinfold.operators.extents import group_extents, with_densities
from kinfold.operators.joins import lookup
from kinfold.plans.music.catalog import K_SEEDS, DEFAULT_SUBSET, Catalog
from kinfold.plans.run import RunContext
from kinfold.runtime import run_concurrently
from kinfold.sources.inputs import DataLocation


def catalog_cluster_extents(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    subset: str = DEFAULT_SUBSET,
    k: int = K_SEEDS,
    threshold: float = DEFAULT_THRESHOLD,
    sweep: str | None = None,
) -> DataFrame:
    """Compute the sweep's metrics for the catalogue's clusters, to compare their compactness with the subset's.

    Distances are Euclidean in the catalogue's z-score space. Outliers are excluded.
    """
    run = RunContext(spark, data, output)
    catalog = Catalog(run)
    assignments = catalog.seed_model(subset, k, threshold, sweep).assign(
        catalog.points, keep_scores=True
    )
    extents = group_extents(
        assignments.dropna(subset="cluster").selectExpr(
            "cluster AS group", "id", "z AS vec"
        )
    )
    metrics = extents.selectExpr("group AS cluster", "n", "radius", "diameter")
    return run.result("catalog_extents", with_densities(metrics))


def seed_assignment_agreement(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    subset: str = DEFAULT_SUBSET,
    k: int = K_SEEDS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Cross-tabulate the subset tracks' Ward clusters against their catalogue assignments.

    The two steps use different scalers and distance metrics. ``share`` is the fraction of a
    ``ward_cluster`` assigned to ``cluster``, which is null for outliers.
    """
    run = RunContext(spark, data, output)
    catalog = Catalog(run)
    tracks = catalog.subset(subset)
    cut, covariance = run_concurrently(spark, lambda: tracks.cut(k), catalog.covariance)
    model = SeedModel(
        Metric.of(covariance), np.array([leaf.mean for leaf in cut.leaves]), threshold
    )
    members = lookup(
        catalog.points, cut.cuts.labels, "id", rows=tracks.count, unique=True
    )
    counts = (
        model.assign(members)
        .groupBy(col("leaf").alias("ward_cluster"), "cluster")
        .agg(count("*").alias("n"))
    )
    share = col("n") / F.sum("n").over(Window.partitionBy("ward_cluster"))
    return run.result("seed_agreement", counts.withColumn("share", share))


def outlier_explanations(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    subset: str = DEFAULT_SUBSET,
    k: int = K_SEEDS,
    threshold: float = DEFAULT_THRESHOLD,
    sweep: str | None = None,
) -> DataFrame:
    """Identify the feature that contributes most to each outlier's distance from its nearest seed.

    A high ``top_share`` of the squared distance suggests a single bad measurement rather than an
    unusual track. ``allowed`` is the distance cutoff at or above which the track is an outlier.
    """
    run = RunContext(spark, data, output)
    catalog = Catalog(run)
    model = catalog.seed_model(subset, k, threshold, sweep)
    features = np.array(catalog.features)

    def find_top_features(z_scores: np.ndarray, nearest_seeds: np.ndarray) -> Columns:
        contributions = np.square(
            model.metric.stretch(z_scores - model.seeds[nearest_seeds])
        )
        top_indices = np.arange(len(contributions)), contributions.argmax(axis=1)
        return {
            "top_feature": features[top_indices[1]],
            "top_z": z_scores[top_indices],
            "top_term": contributions[top_indices],
        }

    assignments = model.assign(catalog.points, keep_scores=True).withColumnRenamed(
        "z", "vec"
    )
    outliers = assignments.filter("cluster IS NULL AND nearest_seed IS NOT NULL")
    explanations = map_vectors(
        outliers,
        find_top_features,
        "top_feature string, top_z double, top_term double",
        "nearest_seed",
    )
    report = explanations.withColumn("allowed", threshold * col("spread")).selectExpr(
        "id AS track_id",
        "nearest_seed",
        "distance",
        "allowed",
        "top_feature",
        "top_z",
        "try_divide(top_term, distance * distance) AS top_share",
    )
    return run.result("outlier_explanations", report)
