"""Load delivered CSV files into typed tables.

Each of ``track_files``, ``feature_files`` and ``rating_files`` is a Parquet table with one file per row,
or a directory of CSV files. Invalid records go to ``quarantined_<input>`` with their source file and a reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, isnotnull, lit, size, when
from pyspark.sql.types import LongType

from kinfold.functions.csv_text import parse_field
from kinfold.plans.run import RunContext
from kinfold.sources.inputs import DataLocation


def load_track_files(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Load track metadata from files with multi-line fields and two header rows that define the column names."""
    run = RunContext(spark, data, output)
    return run.publish(
        "delivered_tracks", run.inputs.delivered("track_files").drop("delivered_at")
    )


def load_feature_files(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Load one vector per track from wide files whose three header rows must match ``feature_columns``."""
    run = RunContext(spark, data, output)
    return run.publish(
        "delivered_features", run.inputs.delivered("feature_files").drop("delivered_at")
    )


def load_rating_files(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Load rating events, repeats included, from files under the header ``userId,movieId,rating,timestamp``."""
    run = RunContext(spark, data, output)
    return run.publish(
        "delivered_ratings", run.inputs.delivered("rating_files").drop("delivered_at")
    )


def csv_delivery_audit(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Count the records in each delivered file that have the wrong field count, have an invalid id, or are well-formed."""
    run = RunContext(spark, data, output)

    def audit_files(kind: str) -> DataFrame:
        input_name = f"{kind}_files"
        has_expected_width = when(
            isnotnull("text"),
            size("fields") == len(run.inputs.kind(input_name).layout.columns),
        )
        has_id = isnotnull(parse_field(get("fields", 0), LongType()))
        records = run.inputs.records(input_name).withColumns(
            {"fits": has_expected_width, "has_id": has_id}
        )
        return records.groupBy(lit(kind).alias("kind"), "file_id").agg(
            expr("count(fits) AS n_records"),
            expr("count_if(NOT fits) AS n_wrong_width"),
            expr("count_if(fits AND NOT has_id) AS n_bad_id"),
            expr("count_if(fits AND has_id) AS n_sound"),
        )

    return run.result(
        "delivery_audit",
        reduce(DataFrame.union, map(audit_files, ("track", "feature", "rating"))),
    )
