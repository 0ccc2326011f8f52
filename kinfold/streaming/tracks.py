"""Streaming jobs for tracks. The first run fits and saves the model; later runs load it."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from kinfold.functions.arrays import matrix, values
from kinfold.functions.vectors import all_finite
from kinfold.operators.assignment import (
    DEFAULT_THRESHOLD,
    LabelledSeeds,
    Metric,
    SeedModel,
    passes_threshold,
)
from kinfold.operators.batches import per_feature, create_small_dataframe
from kinfold.operators.joins import lookup
from kinfold.operators.moments import group_moments
from kinfold.plans.music.catalog import K_SEEDS, DEFAULT_SUBSET, Catalog
from kinfold.plans.run import RunContext
from kinfold.runtime import run_concurrently, repartition_if_small
from kinfold.sources.csv_records import parse_csv_records
from kinfold.sources.deliveries import get_newer_records
from kinfold.sources.inputs import DataLocation
from kinfold.streaming.runner import (
    FILES_PER_BATCH,
    BatchHandler,
    process_available_batches,
    get_or_create_table,
)

_CENTROIDS = "cluster int, n bigint, centroid array<double>"


def stream_track_assignment(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Assign tracks to the nearest genre centroid as their feature files arrive, and flag the outliers.

    Each track keeps the assignment from its latest delivery, even if files arrive out of order.
    """
    run = RunContext(spark, data, output)
    seeds, metric = _get_genre_model(run)
    file_format = run.inputs.kind("feature_files")
    schema = "track_id bigint, file_id bigint, genre string, distance double, accepted boolean, delivered_at timestamp"
    assignments = get_or_create_table(run, "assignments", schema, ["track_id"])
    quarantine = run.table("quarantined_feature_files", ["file_id", "number"])

    def process_batch(files_df: DataFrame, version: int) -> None:
        delivery = file_format.parse(parse_csv_records(files_df, file_format.layout))
        quarantine.upsert(delivery.quarantine, version)
        nearest_df = seeds.nearest(
            get_newer_records(assignments.read(version - 1), delivery.good), metric
        )
        flagged_df = nearest_df.withColumn(
            "accepted", passes_threshold(threshold)
        ).withColumnRenamed("label", "genre")
        assignments.upsert(flagged_df.drop("spread"), version)

    process_available_batches(
        run, run.inputs.stream("feature_files", files_per_batch), process_batch
    )
    return assignments.read().select(
        "track_id", "file_id", "genre", "distance", "accepted"
    )


def stream_cluster_summaries(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the count, z-score sums and sums of squares of the accepted tracks for each genre centroid.

    These statistics are sufficient to derive centroids and variances, so individual tracks are not stored.
    """
    run = RunContext(spark, data, output)
    seeds, metric = _get_genre_model(run)
    sum_cols = ("z_sum", "z_square_sum")
    schema = "genre string, n bigint, z_sum array<double>, z_square_sum array<double>"
    summaries = get_or_create_table(run, "summaries", schema, ["genre"])

    def process_batch(tracks: DataFrame, version: int) -> None:
        accepted_df = seeds.nearest(
            tracks.withColumn("raw", col("vec")), metric
        ).filter(passes_threshold(threshold))
        increments_df = group_moments(
            metric.scaler.transform(accepted_df.selectExpr("label", "raw AS vec")),
            "label",
        ).selectExpr(
            "group AS genre",
            "n",
            "transform(mean, m -> n * m) AS z_sum",
            "zip_with(mean, scatter, (m, s) -> s + n * m * m) AS z_square_sum",
        )
        previous_df = summaries.read(version - 1).select(
            "genre", struct("n", *sum_cols).alias("old")
        )
        sum_exprs = (
            f"coalesce(zip_with({name}, old.{name}, (a, b) -> a + b), {name}) AS {name}"
            for name in sum_cols
        )
        joined_df = lookup(increments_df, previous_df, "genre", "left", unique=True)
        summaries.upsert(
            joined_df.selectExpr("genre", "n + coalesce(old.n, 0) AS n", *sum_exprs),
            version,
        )

    _process_usable_tracks(run, files_per_batch, process_batch)
    per_feature_df = per_feature(summaries.read(), run.inputs.features, *sum_cols)
    return per_feature_df.selectExpr(
        "genre", "feature", "n", *sum_cols, "z_sum / n AS centroid_value"
    )


def stream_adaptive_clusters(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    subset: str = DEFAULT_SUBSET,
    k: int = K_SEEDS,
    threshold: float = DEFAULT_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Assign incoming tracks to clusters seeded from the subset, updating the centroids incrementally.

    Each centroid is the running mean of its seed cluster and accepted tracks. The ``centroids`` table
    stores one version per micro-batch, regardless of batch size. Each track is returned with its
    ``batch``, its ``cluster`` (null for an outlier) and its ``distance`` to the centroid at assignment time.
    """
    run = RunContext(spark, data, output)
    centroids = run.table("centroids")
    if not centroids.exists():
        catalog = Catalog(run)
        clusters, covariance = run_concurrently(
            spark, lambda: catalog.subset(subset).cut(k).leaves, catalog.covariance
        )
        run.publish(
            "model/scaling", Metric.of(covariance).to_frame(spark, catalog.features)
        )
        centroids.replace(
            create_small_dataframe(
                spark,
                [(c, moments.n, moments.mean) for c, moments in enumerate(clusters)],
                _CENTROIDS,
            )
        )
    metric = Metric.from_frame(run.table("model/scaling").read())
    schema = "track_id bigint, batch int, cluster int, distance double"
    assignments = get_or_create_table(run, "assignments", schema, ["track_id"])

    def process_batch(tracks: DataFrame, version: int) -> None:
        state = centroids.read(version - 1).toArrow().sort_by("cluster")
        model = SeedModel(metric, matrix(state, "centroid"), threshold)
        sizes = values(state, "n")
        assigned_df = model.assign(tracks).select(
            "track_id", lit(version).alias("batch"), "cluster", "distance"
        )
        assignments.upsert(assigned_df, version)
        if centroids.version < version:
            model, sizes = _update_centroids(model, sizes, tracks)
            rows = zip(range(len(sizes)), sizes, model.seeds, strict=True)
            centroids.replace(create_small_dataframe(spark, rows, _CENTROIDS), version)

    _process_usable_tracks(run, files_per_batch, process_batch)
    return assignments.read()


def _process_usable_tracks(
    run: RunContext, files_per_batch: int, handler: BatchHandler
) -> None:
    stream = run.inputs.stream("track_features", files_per_batch)
    process_available_batches(
        run,
        stream,
        lambda df, version: handler(
            repartition_if_small(df, "track_id").filter(all_finite("vec")), version
        ),
    )


def _get_genre_model(run: RunContext) -> tuple[LabelledSeeds, Metric]:
    scaling_table = run.table("model/scaling")
    seeds_table = run.table("model/genre_seeds")
    if not seeds_table.exists():
        seeds, covariance = Catalog(run).genre_seeds()
        scaling_table.replace(
            Metric.of(covariance).to_frame(run.spark, run.inputs.features)
        )
        seeds_table.replace(seeds.frame)
    return LabelledSeeds(seeds_table.read()), Metric.from_frame(scaling_table.read())


def _update_centroids(
    model: SeedModel, sizes: np.ndarray, tracks: DataFrame
) -> tuple[SeedModel, np.ndarray]:
    """Update each centroid's running mean with its newly accepted tracks, given the previous cluster ``sizes``."""
    seeds, sizes = model.seeds.copy(), sizes.copy()
    for cluster, moments in enumerate(model.member_moments(tracks)):
        sizes[cluster] += moments.n
        seeds[cluster] += (moments.mean - seeds[cluster]) * (moments.n / sizes[cluster])
    return replace(model, seeds=seeds), sizes
