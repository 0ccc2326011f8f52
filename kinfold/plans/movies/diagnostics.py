"""Error analysis for prediction within Ward clusters, on the test set described in ``evaluation``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, try_divide

from kinfold.operators.factors import fit_biases
from kinfold.operators.joins import lookup
from kinfold.operators.prediction import with_abs_error
from kinfold.operators.ratings import RATING_KEY, RatingMatrix
from kinfold.operators.recommendation import recommend
from kinfold.operators.sampling import DEFAULT_SEED
from kinfold.plans.movies.models import (
    DEFAULT_HEIGHT,
    DEFAULT_TEST_SHARE,
    split,
    fit_ward_model,
)
from kinfold.plans.run import RunContext
from kinfold.runtime import checkpoint, checkpoint_and_count, run_concurrently
from kinfold.sources.inputs import DataLocation


def holdout_error_by_activity(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    height: float = DEFAULT_HEIGHT,
) -> DataFrame:
    """Report error by user activity, to show how many ratings a user needs for useful predictions.

    Users are bucketed by their number of nonzero training ratings, with lower bounds ``min_ratings`` of
    0, 1, 2, 4 and so on. ``weighted_share`` is the fraction of a bucket's predictions that needed no fallback.
    """
    run = RunContext(spark, data, output)
    train, test = split(run, test_share, seed)
    matrix = RatingMatrix.of(train)
    bucket_expr = "shiftleft(1L, length(bin(n_rated)) - 1) AS min_ratings"
    user_buckets = matrix.users.filter("n_rated > 0").selectExpr("user_id", bucket_expr)
    bucketed_test = lookup(
        test, user_buckets, "user_id", "left", rows=matrix.n_users
    ).fillna({"min_ratings": 0})
    metric_exprs = (
        "count(*) AS n_test",
        "avg(int(reason = 'weighted')) AS weighted_share",
        "avg(abs_error) AS mae",
    )
    errors = with_abs_error(fit_ward_model(matrix, height).predict(bucketed_test))
    return run.result(
        "error_by_activity", errors.groupBy("min_ratings").agg(*map(expr, metric_exprs))
    )


def holdout_bias_fallback(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    height: float = DEFAULT_HEIGHT,
) -> DataFrame:
    """Compare each prediction rule's error with the user and movie bias baseline, to see which rule to replace."""
    run = RunContext(spark, data, output)
    train, test = split(run, test_share, seed)
    matrix = RatingMatrix.of(train)
    errors, biases = run_concurrently(
        spark,
        lambda: checkpoint(
            with_abs_error(fit_ward_model(matrix, height).predict(test))
        ),
        lambda: fit_biases(matrix),
    )
    metric_exprs = (
        "count(*) AS n_test",
        "avg(abs_error) AS mae",
        "avg(abs(baseline - rating)) AS baseline_mae",
    )
    return run.result(
        "bias_fallback",
        biases.with_baseline(errors).groupBy("reason").agg(*map(expr, metric_exprs)),
    )


def holdout_recommendation_hits(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
    height: float = DEFAULT_HEIGHT,
    n: int = 10,
    liked_from: float = 4.0,
) -> DataFrame:
    """Compute precision@k and recall@k of the recommendations for every k up to ``n``.

    A movie is relevant if its test rating is at least ``liked_from``; only users with a relevant movie are evaluated.
    """
    run = RunContext(spark, data, output)
    train, test = split(run, test_share, seed)
    relevant, n_relevant = checkpoint_and_count(
        test.filter(col("rating") >= liked_from)
    )
    recommendations = recommend(
        fit_ward_model(RatingMatrix.of(train), height),
        n,
        relevant.select("user_id").distinct(),
    )
    labeled = lookup(
        recommendations, relevant, RATING_KEY, "left", rows=n_relevant, unique=True
    )
    counts_by_rank = labeled.groupBy("rank").agg(
        count("*").alias("n_shown"), count("rating").alias("n_hits")
    )
    zero_counts = spark.range(1, n + 1, numPartitions=1).selectExpr(
        "int(id)", "0L", "0L"
    )
    top_k_counts = counts_by_rank.union(zero_counts).withColumn(
        "top", explode(sequence("rank", lit(n)))
    )
    totals = top_k_counts.groupBy("top").agg(
        F.sum("n_shown").alias("n_shown"), F.sum("n_hits").alias("n_hits")
    )
    metrics = {
        "precision": try_divide("n_hits", "n_shown"),
        "recall": try_divide("n_hits", lit(n_relevant)),
    }
    return run.result("recommendation_hits", totals.withColumns(metrics))
