"""Upsert delivered CSV files into stored tables.

The first run in an output directory initializes the target table from the input table. Every run then
atomically commits only the changed rows, so the jobs are idempotent and safe to restart.
The stored tables can be used as input to any other job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from kinfold.functions.vectors import all_finite
from kinfold.operators.batches import per_feature, create_small_dataframe
from kinfold.operators.joins import lookup
from kinfold.operators.moments import total_moments
from kinfold.operators.ratings import RATING_KEY, get_latest_ratings, get_rating_changes
from kinfold.plans.run import RunContext
from kinfold.runtime import checkpoint_and_count, run_concurrently
from kinfold.sources.deliveries import get_newer_records
from kinfold.sources.inputs import DataLocation
from kinfold.sources.schemas import TABLE_KEYS
from kinfold.sources.tables import Table


def merge_track_files(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Upsert delivered metadata into ``tracks``, where a track's latest record replaces its whole row.

    ``action`` is relative to the input table: ``inserted``, ``replaced``, or ``kept`` if never delivered.
    """
    run = RunContext(spark, data, output)
    input_tracks = run.inputs.read("tracks")
    table, delivered = _load_table_and_records(
        run, "tracks", "track_files", lambda: _with_null_delivery_metadata(input_tracks)
    )
    _upsert_if_nonempty(
        table, get_newer_records(table.read(for_keys=delivered), delivered)
    )
    merged = table.read().join(
        input_tracks.selectExpr("track_id", "true AS was_stored"), "track_id", "left"
    )
    action = (
        when(isnull("file_id"), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return merged.select(
        "track_id",
        "set_subset",
        "track_genre_top",
        "track_title",
        action.alias("action"),
    )


def merge_feature_files(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Upsert delivered vectors into the valid ``track_features``, and report each feature's scaling drift."""
    run = RunContext(spark, data, output)
    features = run.inputs.features

    def read_valid_features() -> DataFrame:
        return _with_null_delivery_metadata(
            run.inputs.read("track_features", passes=2).filter(all_finite("vec"))
        )

    table, delivered = _load_table_and_records(
        run, "track_features", "feature_files", read_valid_features
    )
    stored = table.read()
    before, _ = run_concurrently(
        spark,
        lambda: total_moments(stored, len(features)),
        lambda: _upsert_if_nonempty(table, get_newer_records(stored, delivered)),
    )
    after = total_moments(table.read(), len(features))

    stat_columns = ("mean_before", "mean_after", "std_before", "std_after")
    stat_vectors = (
        getattr(moments, stat) if moments.n else None
        for stat in ("mean", "std")
        for moments in (before, after)
    )
    schema = ", ".join(
        [
            "n_before bigint, n_after bigint",
            *(f"{name} array<double>" for name in stat_columns),
        ]
    )
    drift = per_feature(
        create_small_dataframe(spark, [(before.n, after.n, *stat_vectors)], schema),
        features,
        *stat_columns,
    )
    return run.result(
        "scaling_drift", drift.select("feature", "n_before", "n_after", *stat_columns)
    )


def merge_rating_files(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Upsert delivered ratings into the current ``ratings``; a late-arriving record never overwrites a newer one.

    ``action`` reports what this run did to each user-movie pair: ``inserted``, ``updated`` or ``kept``.
    """
    run = RunContext(spark, data, output)
    table, delivered = _load_table_and_records(
        run,
        "ratings",
        "rating_files",
        lambda: get_latest_ratings(run.inputs.read("ratings")),
    )
    changes, n_changes = checkpoint_and_count(
        get_rating_changes(table.read(for_keys=delivered), delivered)
    )
    _upsert_if_nonempty(table, changes.drop("old_rating"))
    changed_keys = changes.select(*RATING_KEY, isnull("old_rating").alias("is_new"))
    merged = lookup(
        table.read(), changed_keys, RATING_KEY, "left", rows=n_changes, unique=True
    )
    action = (
        when(isnull("is_new"), "kept")
        .when(col("is_new"), "inserted")
        .otherwise("updated")
    )
    return merged.select(*RATING_KEY, "rating", "rated_at", action.alias("action"))


def _load_table_and_records(
    run: RunContext,
    table_name: str,
    input_name: str,
    initial_rows: Callable[[], DataFrame],
) -> tuple[Table, DataFrame]:
    """Return the target table, creating it if it does not exist, and the valid delivered records."""
    table = run.table(table_name, TABLE_KEYS[table_name])
    delivered, _ = run_concurrently(
        run.spark,
        lambda: run.inputs.delivered(input_name),
        lambda: table.exists() or table.replace(initial_rows()),
    )
    return table, delivered


def _with_null_delivery_metadata(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", "bigint(NULL) AS file_id", "timestamp(NULL) AS delivered_at"
    )


def _upsert_if_nonempty(table: Table, changes: DataFrame) -> None:
    if not changes.isEmpty():
        table.upsert(changes)
