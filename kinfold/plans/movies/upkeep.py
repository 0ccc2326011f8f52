"""Maintain a movie model between fits and track cluster lineage across refits.

Clusters are numbered from 0 in order of their smallest movie id, so the numbers are not stable across fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kinfold.functions.times import utc_midnight
from kinfold.operators.cuts import number_clusters
from kinfold.operators.joins import constant_join_key, lookup
from kinfold.operators.prediction import RatingModel
from kinfold.operators.ratings import RatingMatrix, get_latest_ratings
from kinfold.operators.sparse_vectors import SparseVectors
from kinfold.operators.ward import nearest_clusters
from kinfold.plans.movies.models import (
    DEFAULT_HEIGHT,
    load_model,
    save_model,
    compute_ward_cuts,
    fit_ward_model,
)
from kinfold.plans.run import RunContext
from kinfold.runtime import checkpoint, run_concurrently
from kinfold.sources.inputs import DataLocation
from kinfold.sources.tables import Table

_PLACEMENT_TABLES = ("scaling", "members", "clusters", "sums")


def refit_movie_model(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    height: float = DEFAULT_HEIGHT,
    model: str | None = None,
) -> DataFrame:
    """Refit the movie clusters including the delivered rating files and map each cluster to its predecessor.

    The predecessor is the old cluster with the most movies in common. Old clusters are loaded from ``model``, a
    previous output folder, or otherwise fitted on ``ratings`` alone. The new model is saved under ``model/``.
    """
    run = RunContext(spark, data, output)
    events = run.inputs.read("ratings")
    saved_model = load_model(spark, model) if model else None

    def get_old_clusters() -> DataFrame:
        return _number_movie_clusters(
            saved_model or fit_ward_model(RatingMatrix.from_events(events), height),
            "old_cluster",
        )

    def fit_new_clusters() -> DataFrame:
        all_events = events.union(
            run.inputs.delivered("rating_files").select(*events.columns)
        )
        return _number_movie_clusters(
            save_model(
                run, fit_ward_model(RatingMatrix.from_events(all_events), height)
            ),
            "new_cluster",
        )

    old_clusters, new_clusters = run_concurrently(
        spark, get_old_clusters, fit_new_clusters
    )
    movies = checkpoint(new_clusters.join(old_clusters, "movie_id", "left"))
    overlap_counts = movies.dropna().groupBy("new_cluster", "old_cluster").count()
    predecessors = overlap_counts.groupBy("new_cluster").agg(
        expr("min_by(old_cluster, struct(-count, old_cluster)) AS predecessor")
    )
    lineage = lookup(movies, predecessors, "new_cluster", "left")
    return run.result(
        "cluster_lineage",
        lineage.select("movie_id", "old_cluster", "new_cluster", "predecessor"),
    )


def place_new_movies(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    fitted_before: str = "2024-01-01",
    height: float = DEFAULT_HEIGHT,
    model: str | None = None,
) -> DataFrame:
    """Assign each unseen movie to the cluster with the lowest merge height and flag if it is below ``height``.

    ``model`` is the output folder of a previous run. If omitted, a model is fitted on the ratings before the UTC date
    ``fitted_before`` and saved under ``placement/``. Only users in the model contribute, with their fitted scaling.
    """
    run = RunContext(spark, data, output)
    events = run.inputs.read("ratings")
    if not model:
        train_events = events.filter(col("rated_at") < utc_midnight(fitted_before))
        _save_placement_model(run, RatingMatrix.from_events(train_events), height)
    model_path = f"{model or run.output}/placement"
    summary = Table(spark, f"{model_path}/summary").read().first()
    scaling, members, clusters, sums = (
        Table(spark, f"{model_path}/{name}").read(summary[name])
        for name in _PLACEMENT_TABLES
    )

    cells = get_latest_ratings(
        lookup(
            events,
            members.select("movie_id"),
            "movie_id",
            "anti",
            rows=summary.n_movies,
        )
    )
    cells_with_factors = lookup(
        cells, scaling.drop("mean"), "user_id", "left", rows=summary.n_users
    )
    entries = checkpoint(
        cells_with_factors.selectExpr(
            "movie_id AS id", "user_id AS dim", "coalesce(rating * factor, 0) AS value"
        )
    )
    cluster_vectors = SparseVectors(
        sums, clusters.withColumn("group", constant_join_key()), summary.n_movies
    )
    cluster_labels = clusters.selectExpr(
        "id AS cluster_id", "cluster AS nearest_cluster"
    )
    assignments = lookup(
        nearest_clusters(SparseVectors.of(entries), cluster_vectors),
        cluster_labels,
        "cluster_id",
        rows=summary.n_movies,
    )
    assignments = assignments.selectExpr("id AS movie_id", "nearest_cluster", "height")
    return run.result(
        "placed_movies", assignments.withColumn("accepted", col("height") < height)
    )


def _number_movie_clusters(model: RatingModel, output_col: str) -> DataFrame:
    labels = model.movies.selectExpr("0 AS cut", "movie_id AS id", "cluster AS root")
    return number_clusters(checkpoint(labels), model.n_movies).selectExpr(
        "id AS movie_id", f"cluster AS {output_col}"
    )


def _save_placement_model(run: RunContext, matrix: RatingMatrix, height: float) -> None:
    """Save user scaling, movie assignments, and each cluster's size and vector sum, keyed by its smallest movie id.

    Mean centring would shift movies and centroids equally, so the sums are only scaled, which preserves sparsity.
    """
    labels = checkpoint(
        number_clusters(compute_ward_cuts(matrix, [height]), matrix.n_movies)
    )
    entries = lookup(
        matrix.scaled_vectors.entries,
        labels.select("id", "root"),
        "id",
        rows=matrix.n_movies,
    )
    sums = checkpoint(
        entries.groupBy(col("root").alias("id"), "dim").agg(
            F.sum("value").alias("value")
        )
    )
    squared_norms = sums.groupBy("id").agg(
        expr("count(*) AS n_entries"), expr("sum(value * value) AS square")
    )
    clusters = (
        labels.filter("id = root")
        .selectExpr("id", "cluster", "cluster_size AS n")
        .join(squared_norms, "id", "left")
    )
    tables = (
        matrix.user_scales(),
        labels.selectExpr("id AS movie_id", "cluster"),
        clusters.fillna(0),
        sums,
    )
    run.publish_all(
        {
            f"placement/{name}": table
            for name, table in zip(_PLACEMENT_TABLES, tables, strict=True)
        }
    )
    versions = {
        name: run.table(f"placement/{name}").version for name in _PLACEMENT_TABLES
    }
    run.report(
        "placement/summary",
        n_movies=matrix.n_movies,
        n_users=matrix.n_users,
        **versions,
    )
