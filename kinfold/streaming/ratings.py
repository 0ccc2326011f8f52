"""Streaming jobs for rating events and prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from kinfold.functions.times import utc_day, utc_midnight
from kinfold.operators.prediction import RatingModel, with_abs_error
from kinfold.operators.ratings import (
    RATING_KEY,
    materialize_latest_ratings,
    get_latest_ratings,
    get_rating_changes,
)
from kinfold.plans.movies.models import (
    deduplicate_requests,
    fit_genre_model,
    load_model,
    save_model,
)
from kinfold.plans.run import RunContext
from kinfold.runtime import checkpoint, run_concurrently
from kinfold.sources.inputs import DataLocation
from kinfold.sources.schemas import SCHEMAS
from kinfold.streaming.runner import (
    FILES_PER_BATCH,
    add_to_totals,
    process_available_batches,
    get_or_create_table,
)


def stream_current_ratings(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest rating for each user and movie into the ``ratings`` table."""
    run = RunContext(spark, data, output)
    ratings_table = get_or_create_table(
        run, "ratings", SCHEMAS["ratings"].toDDL(), RATING_KEY
    )
    process_available_batches(
        run,
        get_latest_ratings(run.inputs.stream("ratings", files_per_batch)),
        ratings_table.upsert,
        "update",
    )
    return ratings_table.read()


def stream_movie_means(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each movie's mean rating over all users, retracting the old value of updated or withdrawn ratings."""
    run = RunContext(spark, data, output)
    ratings_table, users_table, totals_table = run_concurrently(
        spark,
        lambda: get_or_create_table(
            run, "ratings", SCHEMAS["ratings"].toDDL(), RATING_KEY
        ),
        lambda: get_or_create_table(run, "users", "user_id bigint", ["user_id"]),
        lambda: get_or_create_table(
            run,
            "movie_totals",
            "movie_id bigint, n_raters bigint, rating_sum double",
            ["movie_id"],
        ),
    )

    def process_batch(events_df: DataFrame, version: int) -> None:
        changes_df = checkpoint(
            get_rating_changes(
                ratings_table.read(version - 1, for_keys=events_df), events_df
            )
        )
        deltas_df = changes_df.fillna({"old_rating": 0.0}).selectExpr(
            "movie_id",
            "bigint(rating != 0) - bigint(old_rating != 0) AS n_raters",
            "rating - old_rating AS rating_sum",
        )
        run_concurrently(
            spark,
            lambda: add_to_totals(totals_table, deltas_df, version),
            lambda: ratings_table.upsert(changes_df.drop("old_rating"), version),
            lambda: users_table.upsert(
                changes_df.filter("old_rating IS NULL").select("user_id").distinct(),
                version,
            ),
        )

    process_available_batches(
        run, run.inputs.stream("ratings", files_per_batch), process_batch
    )
    return totals_table.read().withColumn(
        "row_mean", try_divide("rating_sum", lit(users_table.read().count()))
    )


def stream_request_predictions(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each incoming request once, within main genres, using a model fitted and saved on the first run."""
    run = RunContext(spark, data, output)
    model = _get_static_model(run, run.inputs.read("ratings"))
    schema = "request_id bigint, user_id bigint, movie_id bigint, prediction double, reason string"
    predictions_table = get_or_create_table(run, "answers", schema, ["request_id"])

    def process_batch(requests_df: DataFrame, version: int) -> None:
        predictions_table.upsert(model.predict(requests_df).drop("weight"), version)

    process_available_batches(
        run,
        deduplicate_requests(run.inputs.stream("rating_requests", files_per_batch)),
        process_batch,
    )
    return predictions_table.read()


def stream_daily_error(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    since: str = "2024-01-01",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track daily mean absolute error from the UTC date ``since`` onward for a model trained on earlier ratings.

    Every distinct event with a rating above 0 is scored, with predictions made within main genres.
    """
    run = RunContext(spark, data, output)
    in_eval_period = col("rated_at") >= utc_midnight(since)
    model = _get_static_model(run, run.inputs.read("ratings").filter(~in_eval_period))
    totals_table = get_or_create_table(
        run, "daily_totals", "day date, n bigint, error_sum double", ["day"]
    )

    def process_batch(events_df: DataFrame, version: int) -> None:
        scored_df = with_abs_error(model.predict(events_df)).withColumn(
            "day", utc_day("rated_at")
        )
        add_to_totals(
            totals_table,
            scored_df.selectExpr("day", "1L AS n", "abs_error AS error_sum"),
            version,
        )

    eval_df = run.inputs.stream("ratings", files_per_batch).filter(
        in_eval_period & (col("rating") > 0)
    )
    process_available_batches(run, eval_df.dropDuplicates(), process_batch)
    return totals_table.read().selectExpr("day", "n", "error_sum / n AS mae")


def _get_static_model(run: RunContext, events_df: DataFrame) -> RatingModel:
    if run.table("model/summary").exists():
        return load_model(run.spark, run.output)
    return save_model(run, fit_genre_model(run, materialize_latest_ratings(events_df)))
