"""Learned rating models: movie and user biases, and latent factors fitted to their residuals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    rint,
    try_divide,
)

from kinfold.operators.joins import lookup
from kinfold.operators.ordering import with_position
from kinfold.operators.ratings import RATING_KEY, RatingMatrix
from kinfold.runtime import checkpoint, run_concurrently

# Ratings are in half-star increments within this range.
LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0
MIDDLE_RATING = (LOWEST_RATING + HIGHEST_RATING) / 2
BIAS_ITERATIONS, BIAS_DAMPING = 10, 5.0


@dataclass(frozen=True)
class Biases:
    """The global ``mean``, and bias tables ``(movie_id, n, bias)`` and ``(user_id, n, bias)``."""

    mean: float | None
    movies: DataFrame
    users: DataFrame

    def with_baseline(self, requests: DataFrame) -> DataFrame:
        """Add ``baseline``, the mean plus both biases, clipped to the rating scale. Unseen ids have zero bias."""
        movies = self.movies.selectExpr("movie_id", "bias AS movie_bias")
        users = self.users.selectExpr("user_id", "bias AS user_bias")
        joined = lookup(
            lookup(requests, movies, "movie_id", "left"),
            users,
            "user_id",
            "left",
            sample_from=requests,
        )
        return joined.select(
            *requests.columns,
            _clipped_rating(self.mean, "movie_bias", "user_bias").alias("baseline"),
        )


def fit_biases(
    matrix: RatingMatrix,
    iterations: int = BIAS_ITERATIONS,
    damping: float = BIAS_DAMPING,
) -> Biases:
    """Fit movie and user biases alternately, each as the sum of its residuals divided by ``n + damping``."""
    if iterations < 1:
        raise ValueError("there must be at least one iteration")
    mean = matrix.movies.agg(try_divide(F.sum("total"), F.sum("n_rated"))).first()[0]
    centered = matrix.rated.select(
        *RATING_KEY, (col("rating") - lit(mean).cast("double")).alias("residual")
    )
    row_counts = {"movie_id": matrix.n_movies, "user_id": matrix.n_users}

    def solve_biases(
        key: str, other_key: str, other_biases: DataFrame | None
    ) -> DataFrame:
        residuals = centered.withColumn("bias", lit(0.0))
        if other_biases is not None:
            residuals = lookup(
                centered,
                other_biases.drop("n"),
                other_key,
                "left",
                rows=row_counts[other_key],
            )
        bias = F.sum(col("residual") - col("bias")) / (count("*") + damping)
        return residuals.groupBy(key).agg(count("*").alias("n"), bias.alias("bias"))

    users = None
    for _ in range(iterations):
        movies = checkpoint(solve_biases("movie_id", "user_id", users))
        users = solve_biases("user_id", "movie_id", movies)
    return Biases(mean, movies, users)


@dataclass(frozen=True)
class FactorModel:
    """Predicts ``mean + movie bias + user bias + movie factors . user factors``.

    ``movies`` and ``users`` have the id, ``bias`` and ``factors``. An unseen id contributes nothing.
    """

    mean: float
    movies: DataFrame
    users: DataFrame

    @staticmethod
    def fit(
        matrix: RatingMatrix,
        rank: int,
        iterations: int,
        regularization: float,
        seed: int,
    ) -> FactorModel:
        """Fit the biases, then run alternating least squares (ALS) on the residuals."""
        spark = matrix.cells.sparkSession
        biases = fit_biases(matrix, iterations=2, damping=2.0)
        if biases.mean is None:
            null_factors = lit(None).cast("array<float>")
            factor_tables = (
                df.drop("n").withColumn("factors", null_factors)
                for df in (biases.movies, biases.users)
            )
            return FactorModel(MIDDLE_RATING, *factor_tables)

        # ALS requires 32-bit ids, so movies and users are reindexed.
        movies, users = run_concurrently(
            spark,
            lambda: with_position(biases.movies, ["movie_id"], "id"),
            lambda: with_position(checkpoint(biases.users), ["user_id"], "id"),
        )
        ratings = matrix.rated_with(
            movies.selectExpr("movie_id", "id AS item", "bias AS movie_bias"),
            users.selectExpr("user_id", "id AS user", "bias AS user_bias"),
        )
        residual = (expr("rating - movie_bias - user_bias") - biases.mean).alias(
            "rating"
        )
        als = ALS(rank=rank, maxIter=iterations, regParam=regularization, seed=seed)
        model = als.setNumBlocks(spark.sparkContext.defaultParallelism).fit(
            ratings.select("user", "item", residual)
        )
        return FactorModel(
            biases.mean,
            movies.join(model.itemFactors, "id").selectExpr(
                "movie_id", "bias", "features AS factors"
            ),
            users.join(model.userFactors, "id").selectExpr(
                "user_id", "bias", "features AS factors"
            ),
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``prediction``, rounded to the nearest half star to minimize absolute error."""
        movies = self.movies.selectExpr(
            "movie_id", "bias AS movie_bias", "factors AS movie_factors"
        )
        users = self.users.selectExpr(
            "user_id", "bias AS user_bias", "factors AS user_factors"
        )
        joined = lookup(
            lookup(requests, movies, "movie_id", "left"),
            users,
            "user_id",
            "left",
            sample_from=requests,
        )
        dot_product = expr(
            "aggregate(zip_with(movie_factors, user_factors, (m, u) -> m * u), 0D, (sum, x) -> sum + x)"
        )
        prediction = (
            rint(2 * _clipped_rating(self.mean, "movie_bias", "user_bias", dot_product))
            / 2
        )
        return joined.select(*requests.columns, prediction.alias("prediction"))


def _clipped_rating(mean: float | None, *offsets: Column | str) -> Column:
    """Return the mean plus the non-null offsets, clipped to the rating scale."""
    estimate = sum(
        (coalesce(offset, lit(0.0)) for offset in offsets), lit(mean or MIDDLE_RATING)
    )
    return least(greatest(estimate, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
