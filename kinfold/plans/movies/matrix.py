"""Build and profile the movie-by-user rating matrix.

A cell is a user's latest rating of a movie, with timestamp ties broken by the highest rating. Null is
treated as 0, and 0 means unrated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    xxhash64,
)

from kinfold.operators.joins import lookup
from kinfold.operators.ordering import with_position
from kinfold.operators.ratings import RATING_KEY, RatingMatrix, rating_order_key
from kinfold.plans.run import RunContext
from kinfold.runtime import run_concurrently
from kinfold.sources.inputs import DataLocation

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def rating_key_conflicts(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """List duplicate user-movie keys and the rating that the matrix retains for each.

    ``n_versions`` is 1 when the rows are exact duplicates.
    """
    run = RunContext(spark, data, output)
    versions = (
        run.inputs.read("ratings").groupBy(*RATING_KEY, "rating", "rated_at").count()
    )
    key_stats = versions.groupBy(*RATING_KEY).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
        F.max(rating_order_key())["rating"].alias("kept_rating"),
    )
    return run.result("key_conflicts", key_stats.filter("n_rows > 1"))


def rating_matrix_cells(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Write the matrix as its nonzero ``cells``, with ``movie_axis`` and ``user_axis`` indexed from 0 in id order."""
    run = RunContext(spark, data, output)
    matrix = RatingMatrix.from_events(run.inputs.read("ratings", by_key=True))
    movie_axis, user_axis = run_concurrently(
        spark,
        lambda: run.publish(
            "movie_axis",
            with_position(matrix.movies.select("movie_id"), ["movie_id"], "row_index"),
        ),
        lambda: run.publish(
            "user_axis",
            with_position(matrix.users.select("user_id"), ["user_id"], "col_index"),
        ),
    )
    cells = matrix.rated_with(movie_axis, user_axis)
    return run.publish(
        "cells", cells.select("movie_id", "user_id", "row_index", "col_index", "rating")
    )


def movie_means(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Compute each movie's mean over all users (the fallback prediction), its mean over its raters, and its L2 norm."""
    run = RunContext(spark, data, output)
    return run.result(
        "movie_means",
        RatingMatrix.from_events(run.inputs.read("ratings", by_key=True)).movie_means(),
    )


def standardized_ratings(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Z-score each user's column over all movies. ``z_unrated`` is the z-score of the user's unrated cells."""
    run = RunContext(spark, data, output)
    matrix = RatingMatrix.from_events(run.inputs.read("ratings", by_key=True))
    cells_with_scales = lookup(
        matrix.cells, matrix.user_scales(), "user_id", rows=matrix.n_users
    )
    z_scores = cells_with_scales.selectExpr(
        *RATING_KEY,
        "(rating - mean) * factor + 0D AS z",
        "0D - mean * factor AS z_unrated",
    )
    return run.result("standardized_ratings", z_scores)


def approx_matrix_shape(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Estimate distinct movie, user and cell counts for each main genre's submatrix, in one scan of the ratings."""
    run = RunContext(spark, data, output)
    genres = run.inputs.read("movies").select("movie_id", "main_genre").dropna()
    events = lookup(run.inputs.read("ratings"), genres, "movie_id", "left")
    sketch_keys = {
        "n_movies": col("movie_id"),
        "n_users": col("user_id"),
        "n_cells": xxhash64(*RATING_KEY),
    }
    shapes = events.groupBy(coalesce("main_genre", lit("(none)")).alias("genre")).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_estimate(hll_sketch_agg(key, SKETCH_BITS)).alias(name)
            for name, key in sketch_keys.items()
        ),
    )
    return run.result("matrix_shape", shapes)
