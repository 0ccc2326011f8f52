"""Bias and latent factor models, as alternatives to the cluster-based predictor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from kinfold.operators.batches import create_small_dataframe
from kinfold.operators.factors import (
    BIAS_DAMPING,
    BIAS_ITERATIONS,
    FactorModel,
    fit_biases,
)
from kinfold.operators.joins import lookup
from kinfold.operators.ratings import RatingMatrix
from kinfold.operators.sampling import DEFAULT_SEED
from kinfold.plans.movies.models import DEFAULT_TEST_SHARE, split
from kinfold.plans.run import RunContext
from kinfold.sources.inputs import DataLocation


def rating_bias_baseline(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    iterations: int = BIAS_ITERATIONS,
    damping: float = BIAS_DAMPING,
) -> DataFrame:
    """Fit movie and user biases relative to the global mean, and save them under ``model/``.

    On sparse data their sum is a far better fallback than a row mean, which is close to 0.
    """
    run = RunContext(spark, data, output)
    biases = fit_biases(
        RatingMatrix.from_events(run.inputs.read("ratings", by_key=True)),
        iterations,
        damping,
    )
    movie_biases = biases.movies.selectExpr(
        "'movie' AS kind", "movie_id AS id", "n", "bias"
    )
    all_biases = movie_biases.union(
        biases.users.selectExpr("'user'", "user_id", "n", "bias")
    )
    mean_df = create_small_dataframe(spark, [(biases.mean,)], "mean double")
    saved_biases, _ = run.publish_all(
        {"model/biases": all_biases, "model/mean": mean_df}
    )
    return saved_biases


def learned_rating_model(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    rank: int = 8,
    iterations: int = 6,
    regularization: float = 0.1,
) -> DataFrame:
    """Fit biases and latent factors on the training ratings and predict the nonzero test ratings.

    The model is saved under ``model/``. ``error_report`` compares its error with a baseline that always
    predicts a movie's mean rating.
    """
    run = RunContext(spark, data, output)
    train, test = split(run, test_share, seed)
    matrix = RatingMatrix.of(train)
    model = FactorModel.fit(matrix, rank, iterations, regularization, seed)
    mean_df, movie_factors, user_factors = run.publish_all(
        {
            "model/mean": create_small_dataframe(spark, [(model.mean,)], "mean double"),
            "model/movie_factors": model.movies,
            "model/user_factors": model.users,
        }
    )
    reloaded_model = FactorModel(mean_df.first().mean, movie_factors, user_factors)
    predictions = run.publish(
        "predictions", reloaded_model.predict(test.filter("rating != 0"))
    )

    predictions_with_means = lookup(
        predictions, matrix.movie_means(), "movie_id", "left", rows=matrix.n_movies
    )
    metrics = predictions_with_means.withColumn(
        "baseline", coalesce("rater_mean", lit(model.mean))
    ).selectExpr(
        "count(*) AS n_test",
        "avg(abs(prediction - rating)) AS mae",
        "avg(abs(baseline - rating)) AS baseline_mae",
    )
    run.report("error_report", **metrics.first().asDict())
    return predictions
