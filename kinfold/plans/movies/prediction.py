"""Predict requested ratings and recommend movies; see ``operators.prediction`` for the rule and its fallbacks.

If a job accepts ``model``, pass the output directory of an earlier ``movie_clusters`` or
``predict_one_rating`` run to skip refitting. Retried requests are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, when

from kinfold.operators.batches import create_small_dataframe
from kinfold.operators.grid import JoinSide, grid_join
from kinfold.operators.joins import lookup
from kinfold.operators.prediction import RatingModel
from kinfold.operators.ratings import (
    RATING_KEY,
    RatingMatrix,
    materialize_latest_ratings,
    get_latest_ratings,
)
from kinfold.operators.recommendation import recommend
from kinfold.plans.movies.models import (
    DEFAULT_HEIGHT,
    deduplicate_requests,
    fit_genre_model,
    load_model,
    save_model,
    fit_ward_model,
)
from kinfold.plans.run import RunContext
from kinfold.runtime import checkpoint, checkpoint_and_count, run_concurrently
from kinfold.sources.inputs import DataLocation

# Skewed user-movie keys with more requests or neighbors than this are split across several tasks.
ROWS_PER_TASK = 1024


def predict_one_rating(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    user_id: int = 416,
    movie_id: int = 319,
    height: float = DEFAULT_HEIGHT,
    model: str | None = None,
) -> DataFrame:
    """Predict the rating for one user-movie pair. A newly fitted model is saved for reuse."""
    run = RunContext(spark, data, output)
    rating_model = (
        load_model(spark, model)
        if model
        else save_model(run, _fit_ward_from_inputs(run, height))
    )
    request = create_small_dataframe(
        spark, [(user_id, movie_id)], "user_id bigint, movie_id bigint"
    )
    return run.result("prediction", rating_model.predict(request).drop("weight"))


def predict_requested_ratings(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    height: float = DEFAULT_HEIGHT,
    model: str | None = None,
) -> DataFrame:
    """Predict a rating for every request using the movies' Ward clusters."""
    run = RunContext(spark, data, output)
    rating_model = (
        load_model(spark, model) if model else _fit_ward_from_inputs(run, height)
    )
    return run.publish(
        "predictions", rating_model.predict(_read_requests(run)).drop("weight")
    )


def predict_within_genre(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Predict every requested rating using main genres as clusters, and include each prediction's total weight."""
    run = RunContext(spark, data, output)
    return run.result(
        "genre_predictions", _fit_genre_from_inputs(run).predict(_read_requests(run))
    )


def predict_with_cosine(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Predict within main genres, weighting by cosine similarity so that popular movies do not outweigh similar ones."""
    run = RunContext(spark, data, output)
    return run.result(
        "cosine_predictions",
        _fit_genre_from_inputs(run)
        .predict(_read_requests(run), "cosine")
        .drop("weight"),
    )


def request_neighbors(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """List the neighbors that explain each request's prediction: the user's rated movies in the same main genre.

    ``cosine`` divides a neighbor's dot product with the target by both L2 norms. ``similarity`` divides it
    by the target's norm and by the joint norm of all the request's neighbors.
    """
    run = RunContext(spark, data, output)
    rating_model, (requests, n_requests) = run_concurrently(
        spark,
        lambda: _fit_genre_from_inputs(run),
        lambda: checkpoint_and_count(_read_requests(run)),
    )
    neighbors = checkpoint(rating_model.neighbors(requests))
    joint_norms = neighbors.groupBy(*RATING_KEY).agg(
        expr("sqrt(sum(neighbor_norm * neighbor_norm)) AS joint_norm")
    )
    requests_with_norms = checkpoint(
        lookup(requests, joint_norms, RATING_KEY, rows=n_requests)
    )
    join_sides = JoinSide(requests_with_norms, ["request_id"], ROWS_PER_TASK), JoinSide(
        neighbors, ["neighbor_id"], ROWS_PER_TASK
    )
    similarities = grid_join(*join_sides, RATING_KEY).selectExpr(
        "request_id",
        "neighbor_id",
        "rating",
        "dot",
        "try_divide(dot, norm * joint_norm) AS similarity",
        "try_divide(dot, norm * neighbor_norm) AS cosine",
    )
    return run.result("request_neighbors", similarities)


def requester_histories(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Fetch the current nonzero ratings of every user with a prediction request."""
    run = RunContext(spark, data, output)
    users = run.inputs.read("rating_requests").select("user_id").dropna().distinct()
    histories = get_latest_ratings(
        lookup(run.inputs.read("ratings"), users, "user_id", "semi")
    )
    return run.result("requester_histories", histories.filter("rating != 0"))


def cold_start_requests(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """List the requests whose movie (``unknown_item``, checked first) or user (``unknown_user``) has no rating rows."""
    run = RunContext(spark, data, output)
    ratings = run.inputs.read("ratings")
    requests = _read_requests(run)
    flagged_requests = lookup(
        requests,
        ratings.selectExpr("movie_id", "true AS has_movie").distinct(),
        "movie_id",
        "left",
    )
    flagged_requests = lookup(
        flagged_requests,
        ratings.selectExpr("user_id", "true AS has_user").distinct(),
        "user_id",
        "left",
    )
    reason = (
        when(isnull("has_movie"), "unknown_item")
        .when(isnull("has_user"), "unknown_user")
        .alias("reason")
    )
    return run.result(
        "cold_start_requests",
        flagged_requests.select(*requests.columns, reason).dropna(subset="reason"),
    )


def recommend_movies(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    n: int = 10,
    height: float = DEFAULT_HEIGHT,
    model: str | None = None,
) -> DataFrame:
    """Recommend each user's top ``n`` unrated movies by predicted rating."""
    run = RunContext(spark, data, output)
    return run.publish(
        "recommendations",
        recommend(
            load_model(spark, model) if model else _fit_ward_from_inputs(run, height), n
        ),
    )


def _fit_ward_from_inputs(run: RunContext, height: float) -> RatingModel:
    return fit_ward_model(
        RatingMatrix.from_events(run.inputs.read("ratings", by_key=True)), height
    )


def _fit_genre_from_inputs(run: RunContext) -> RatingModel:
    return fit_genre_model(
        run, materialize_latest_ratings(run.inputs.read("ratings", by_key=True))
    )


def _read_requests(run: RunContext) -> DataFrame:
    return deduplicate_requests(run.inputs.read("rating_requests"))
