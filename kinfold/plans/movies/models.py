"""Shared helpers for the movie jobs: Ward and genre clustering, and model persistence.

Within a model, a cluster is identified by its smallest movie id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from kinfold.operators.cuts import cut_at_heights
from kinfold.operators.joins import lookup
from kinfold.operators.prediction import RatingModel, cluster_bucket
from kinfold.operators.ratings import RATING_KEY, RatingMatrix, get_latest_ratings
from kinfold.operators.sampling import hold_out
from kinfold.operators.ward import sparse_ward_tree
from kinfold.plans.run import RunContext
from kinfold.runtime import run_concurrently
from kinfold.sources.tables import Table

DEFAULT_HEIGHT = 200.0
DEFAULT_TEST_SHARE = 0.1
MOVIES_PER_BUCKET = 1000
MAX_BUCKETS = 1024

_CELL_SCHEMA = "user_id bigint, movie_id bigint, rating double, bucket int"
_MODEL_TABLES = ("cells", "movies", "users")


def compute_ward_cuts(matrix: RatingMatrix, heights: Sequence[float]) -> DataFrame:
    """Return the movies' Ward clusters below each height as ``(cut, id, root)``, with every user's column z-scored."""
    vectors = matrix.scaled_vectors
    return cut_at_heights(
        sparse_ward_tree(vectors, max(heights)), vectors.items, matrix.n_movies, heights
    )


def fit_ward_model(matrix: RatingMatrix, height: float) -> RatingModel:
    """Fit a model that predicts within the Ward clusters below ``height``."""
    return RatingModel.fit(
        matrix,
        compute_ward_cuts(matrix, [height]).selectExpr(
            "id AS movie_id", "root AS cluster"
        ),
    )


def get_genre_clusters(movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, cluster)`` for the movies that have a main genre, with one cluster per genre."""
    movie_genres = movies.select("movie_id", "main_genre").dropna()
    genre_clusters = movie_genres.groupBy("main_genre").agg(
        F.min("movie_id").alias("cluster")
    )
    return lookup(movie_genres, genre_clusters, "main_genre").select(
        "movie_id", "cluster"
    )


def with_cluster(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add ``cluster`` by joining on ``movie_id``; a movie missing from ``clusters`` becomes a singleton cluster."""
    return lookup(rows, clusters, "movie_id", "left").withColumn(
        "cluster", coalesce("cluster", "movie_id")
    )


def fit_genre_model(run: RunContext, cells: DataFrame) -> RatingModel:
    """Fit a model on ``cells`` that predicts within main genres."""
    matrix, clusters = run_concurrently(
        run.spark,
        lambda: RatingMatrix.of(cells),
        lambda: get_genre_clusters(run.inputs.read("movies")),
    )
    return RatingModel.fit(
        matrix, with_cluster(matrix.movies.select("movie_id"), clusters)
    )


def split(run: RunContext, test_share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Split the latest ratings into training and test sets."""
    cells = hold_out(
        get_latest_ratings(run.inputs.read("ratings", by_key=True)).drop("rated_at"),
        RATING_KEY,
        test_share,
        seed,
    )
    return cells.filter("NOT is_test").drop("is_test"), cells.filter("is_test").drop(
        "is_test"
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, user_id, movie_id)``, dropping the duplicates caused by retries."""
    return requests.select("request_id", "user_id", "movie_id").dropDuplicates(
        ["request_id"]
    )


def save_model(run: RunContext, model: RatingModel) -> RatingModel:
    """Save a model under ``model/`` and return it backed by the saved tables.

    The cells are partitioned by cluster, so small request batches scan little data. The ``summary`` is
    written last and records the versions of the other tables, so an interrupted save is never loaded.
    """
    n_buckets = min(model.n_movies // MOVIES_PER_BUCKET + 1, MAX_BUCKETS)
    buckets = model.movies.select("movie_id", cluster_bucket(n_buckets))
    cells = lookup(model.cells, buckets, "movie_id", rows=model.n_movies).hint(
        "rebalance", "bucket"
    )
    saved_tables = run_concurrently(
        run.spark,
        lambda: run.publish("model/cells", cells, ["bucket"] if n_buckets > 1 else []),
        lambda: run.publish("model/movies", model.movies),
        lambda: run.publish("model/users", model.users),
    )
    sizes = {
        "n_movies": model.n_movies,
        "n_users": model.n_users,
        "n_buckets": n_buckets,
    }
    run.report(
        "model/summary",
        **sizes,
        **{name: run.table(f"model/{name}").version for name in _MODEL_TABLES},
    )
    return RatingModel(*saved_tables, **sizes)


def load_model(spark: SparkSession, output_dir: str) -> RatingModel:
    """Load the model that ``save_model`` wrote to ``output_dir``."""
    summary = Table(spark, f"{output_dir}/model/summary").read().first()
    cells, movies, users = (
        Table(spark, f"{output_dir}/model/{name}") for name in _MODEL_TABLES
    )
    tables = (
        cells.read(summary.cells, _CELL_SCHEMA),
        movies.read(summary.movies),
        users.read(summary.users),
    )
    return RatingModel(*tables, summary.n_movies, summary.n_users, summary.n_buckets)
