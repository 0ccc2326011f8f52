"""Validate, assemble and standardize the audio feature vectors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from kinfold.functions.distances import row_stddevs
from kinfold.operators.batches import map_vectors, create_small_dataframe
from kinfold.operators.moments import total_moments
from kinfold.plans.music.catalog import DEFAULT_SUBSET, Catalog
from kinfold.plans.run import RunContext
from kinfold.runtime import run_concurrently
from kinfold.sources.inputs import DataLocation


def input_shapes(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    subset: str = DEFAULT_SUBSET,
) -> DataFrame:
    """Count the rows, non-key columns and distinct keys of the inputs and of the subset, before any cleaning."""
    run = RunContext(spark, data, output)
    tracks = run.inputs.read("tracks")
    ratings = run.inputs.read("ratings")
    features = run.inputs.read("track_features").select("track_id")
    subset_ids = tracks.filter(col("set_subset") == subset).select("track_id")
    relations = {
        "tracks": (tracks.select("track_id"), len(tracks.columns) - 1),
        "track_features": (features, len(run.inputs.features)),
        f"{subset}_tracks": (subset_ids, len(tracks.columns) - 1),
        f"{subset}_features": (
            features.join(subset_ids, "track_id", "semi"),
            len(run.inputs.features),
        ),
        "ratings": (ratings.select("user_id", "movie_id"), len(ratings.columns)),
    }
    shapes = (
        _summarize_shape(relation, keys_df, n_cols)
        for relation, (keys_df, n_cols) in relations.items()
    )
    return run.result("input_shapes", reduce(DataFrame.union, shapes))


def track_input_audit(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    subset: str = DEFAULT_SUBSET,
) -> DataFrame:
    """Report tracks with data quality issues that would break clustering or the genre lookup.

    ``problem`` is ``no_features``, ``no_metadata`` or ``bad_values`` (nulls, NaN or infinities).
    """
    run = RunContext(spark, data, output)
    return run.publish("track_problems", Catalog(run, passes=1).problems(subset))


def subset_feature_vectors(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    subset: str = DEFAULT_SUBSET,
) -> DataFrame:
    """Assemble the raw features of each valid track in the subset into a vector."""
    run = RunContext(spark, data, output)
    catalog = Catalog(run)
    points, _ = run_concurrently(
        spark, lambda: catalog.subset_points(subset), catalog.set_aside
    )
    return run.result("subset_vectors", points.selectExpr("id AS track_id", "vec"))


def standardized_tracks(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Standardize the full catalogue and compute each track's ``spread``, the standard deviation of its z-scores.

    Feature means and standard deviations are saved to ``model/scaling`` so new tracks can be scaled consistently.
    """
    run = RunContext(spark, data, output)
    catalog = Catalog(run)
    scaler, _ = run_concurrently(
        spark, catalog.scaler, lambda: catalog.set_aside(use_metadata=False)
    )
    run.publish("model/scaling", scaler.to_frame(spark, catalog.features))

    def standardize(batch):
        z_scores = scaler.scores(batch)
        return {"z": z_scores, "spread": row_stddevs(z_scores)}

    standardized = map_vectors(
        catalog.points, standardize, "z array<double>, spread double"
    )
    return run.result(
        "standardized_tracks", standardized.withColumnRenamed("id", "track_id")
    )


def scaler_comparison(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    subset: str = DEFAULT_SUBSET,
) -> DataFrame:
    """Compare each feature's mean and standard deviation between the subset and the full catalogue.

    Seeds fitted on the subset are applied to the catalogue without rescaling, which is safe as long as
    ``mean_shift`` is near 0 and ``std_ratio`` is near 1.
    """
    run = RunContext(spark, data, output)
    catalog = Catalog(run)
    feature_stats = run_concurrently(
        spark,
        lambda: total_moments(catalog.points, catalog.width),
        lambda: total_moments(catalog.subset_points(subset), catalog.width),
    )
    stat_cols = ("mean_all", "std_all", "mean_small", "std_small")
    row = tuple(
        vector if moments.n else None
        for moments in feature_stats
        for vector in (moments.mean, moments.std)
    )
    stats_df = create_small_dataframe(
        spark, [row], ", ".join(f"{name} array<double>" for name in stat_cols)
    )
    ratio_exprs = (
        "try_divide(mean_small - mean_all, std_all) AS mean_shift",
        "try_divide(std_small, std_all) AS std_ratio",
    )
    return run.result(
        "scaler_comparison",
        catalog.per_feature(stats_df, *stat_cols).selectExpr("*", *ratio_exprs),
    )


def feature_covariance(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Compute the sample covariance matrix of the standardized features and its inverse, one row per entry.

    The inverse is null if the matrix is singular, which is recorded in ``covariance_report``.
    """
    run = RunContext(spark, data, output)
    catalog = Catalog(run)
    covariance = catalog.covariance(report=True)
    matrices = (
        [None] * catalog.width if matrix is None else matrix
        for matrix in (covariance.matrix, covariance.inverse)
    )
    schema = "feature_a string, cov array<double>, inv_cov array<double>"
    matrix_rows = create_small_dataframe(
        spark, zip(catalog.features, *matrices, strict=True), schema
    )
    entries = catalog.per_feature(matrix_rows, "cov", "inv_cov")
    return run.result(
        "feature_covariance",
        entries.selectExpr("feature_a", "feature AS feature_b", "cov", "inv_cov"),
    )


def _summarize_shape(relation: str, keys_df: DataFrame, n_cols: int) -> DataFrame:
    key_counts = keys_df.groupBy(*keys_df.columns).count()
    return key_counts.select(
        lit(relation).alias("relation"),
        coalesce(F.sum("count"), lit(0)).alias("n_rows"),
        lit(n_cols).alias("n_cols"),
        count("*").alias("n_keys"),
    )
