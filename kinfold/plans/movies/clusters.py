"""Cluster movies by their z-scored rating vectors, applying the Ward merges strictly below ``height``.

Clusters are numbered from 0 in order of their smallest movie id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_remove, explode, split

from kinfold.operators.cuts import number_clusters
from kinfold.operators.extents import sparse_group_extents, with_densities
from kinfold.operators.joins import lookup
from kinfold.operators.labels import ranked_label_counts
from kinfold.operators.prediction import RatingModel
from kinfold.operators.ratings import RatingMatrix
from kinfold.plans.movies.models import DEFAULT_HEIGHT, save_model, compute_ward_cuts
from kinfold.plans.run import RunContext
from kinfold.runtime import run_concurrently
from kinfold.sources.inputs import DataLocation


def movie_clusters(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    height: float = DEFAULT_HEIGHT,
) -> DataFrame:
    """Assign every rated movie to a cluster.

    The matrix and the clusters are also saved under ``model/``, which the prediction jobs can load.
    """
    run = RunContext(spark, data, output)
    matrix = RatingMatrix.from_events(run.inputs.read("ratings", by_key=True))
    labels = compute_ward_cuts(matrix, [height])
    clusters, _ = run_concurrently(
        spark,
        lambda: run.publish("movie_clusters", _number_movie_clusters(labels, matrix)),
        lambda: save_model(
            run,
            RatingModel.fit(
                matrix, labels.selectExpr("id AS movie_id", "root AS cluster")
            ),
        ),
    )
    return clusters


def movie_cluster_genres(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    height: float = DEFAULT_HEIGHT,
) -> DataFrame:
    """Rank the genres in each movie cluster by frequency. A movie counts once for each of its genres."""
    run = RunContext(spark, data, output)
    matrix = RatingMatrix.from_events(run.inputs.read("ratings", by_key=True))
    clusters = _number_movie_clusters(compute_ward_cuts(matrix, [height]), matrix).drop(
        "cluster_size"
    )
    genre = explode(array_remove(array_distinct(split("genres", r"\|")), "")).alias(
        "genre"
    )
    members = lookup(
        run.inputs.read("movies"),
        clusters,
        "movie_id",
        rows=matrix.n_movies,
        unique=True,
    )
    return run.result(
        "cluster_genres", ranked_label_counts(members.select("cluster", genre), "genre")
    )


def movie_cluster_extents(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    height: float = DEFAULT_HEIGHT,
) -> DataFrame:
    """Compute the exact radius, diameter and densities of each movie cluster in the z-scored space."""
    run = RunContext(spark, data, output)
    matrix = RatingMatrix.from_events(run.inputs.read("ratings", by_key=True))
    groups = _number_movie_clusters(
        compute_ward_cuts(matrix, [height]), matrix
    ).selectExpr("movie_id AS id", "bigint(cluster) AS group")
    extents = sparse_group_extents(matrix.scaled_vectors.in_groups(groups))
    cluster_metrics = extents.selectExpr(
        "int(group) AS cluster", "n", "radius", "diameter"
    )
    return run.result("cluster_extents", with_densities(cluster_metrics))


def _number_movie_clusters(labels: DataFrame, matrix: RatingMatrix) -> DataFrame:
    return number_clusters(labels, matrix.n_movies).selectExpr(
        "id AS movie_id", "cluster", "cluster_size"
    )
