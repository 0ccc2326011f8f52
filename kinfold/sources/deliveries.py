"""Parse track, feature and rating records into typed columns, and tag invalid records with a rejection reason."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    max_by,
    size,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from kinfold.functions.csv_text import (
    parse_epoch_seconds,
    is_missing,
    parse_doubles,
    parse_field,
)
from kinfold.functions.vectors import all_finite
from kinfold.operators.joins import lookup
from kinfold.runtime import checkpoint, checkpoint_and_count
from kinfold.sources.csv_records import FILE_COLUMNS, KEY_COLUMN, CsvLayout
from kinfold.sources.schemas import SCHEMAS

FEATURE_HEADER_ROWS = 3
# Expected header of a rating file and the valid range of rating values.
RATING_HEADER = ("userId", "movieId", "rating", "timestamp")
RATING_RANGE = (0, 5)


@dataclass(frozen=True)
class ParsedDelivery:
    """Parsed records. ``good`` holds the valid ones, with ``file_id``, ``delivered_at`` and the typed columns.

    ``quarantine`` ``(file_id, file, number, reason, record)`` holds the invalid records with their raw text.
    """

    good: DataFrame
    quarantine: DataFrame


@dataclass(frozen=True)
class FileFormat:
    """A CSV layout and the parser for its records."""

    layout: CsvLayout
    parse: Callable[[DataFrame], ParsedDelivery]


def _parse_tracks(records: DataFrame) -> ParsedDelivery:
    columns, error_conditions = {}, {}
    for index, field in enumerate(SCHEMAS["tracks"]):
        columns[field.name] = parse_field(_get_field(index), field.dataType)
        if field.name == KEY_COLUMN:
            error_conditions["bad_id"] = isnull(KEY_COLUMN)
        elif field.dataType != StringType():
            error_conditions[f"bad_{field.name}"] = isnull(field.name) & ~is_missing(
                _get_field(index)
            )
    return _validate_records(
        records, array_min("header.places") >= 0, columns, error_conditions
    )


def _parse_features(records: DataFrame) -> ParsedDelivery:
    columns = {
        KEY_COLUMN: parse_field(get("fields", 0), LongType()),
        "vec": parse_doubles(F.slice("fields", 2, size("fields"))),
    }
    error_conditions = {"bad_id": isnull(KEY_COLUMN), "bad_value": ~all_finite("vec")}
    return _validate_records(records, col("header.matches"), columns, error_conditions)


def _parse_ratings(records: DataFrame) -> ParsedDelivery:
    user_id, movie_id, rating, timestamp = map(_get_field, range(len(RATING_HEADER)))
    columns = {
        "user_id": parse_field(user_id, LongType()),
        "movie_id": parse_field(movie_id, LongType()),
        "rating": parse_field(rating, DoubleType()),
        "rated_at": parse_epoch_seconds(timestamp),
    }
    error_conditions = {
        "bad_id": isnull("user_id") | isnull("movie_id"),
        "bad_rating": ~coalesce(
            col("rating").between(*RATING_RANGE), is_missing(rating)
        ),
        "bad_timestamp": isnull("rated_at"),
    }
    return _validate_records(
        records, array_min("header.places") >= 0, columns, error_conditions
    )


TRACK_FILE_FORMAT = FileFormat(
    CsvLayout(2, tuple(SCHEMAS["tracks"].names)), _parse_tracks
)
RATING_FILE_FORMAT = FileFormat(CsvLayout(1, RATING_HEADER), _parse_ratings)


def feature_files(features: Sequence[str]) -> FileFormat:
    """Build a file format that requires exactly these features and assembles them into ``vec``."""
    return FileFormat(
        CsvLayout(FEATURE_HEADER_ROWS, (KEY_COLUMN, *features), fixed=True),
        _parse_features,
    )


def get_newer_records(existing_df: DataFrame | None, records: DataFrame) -> DataFrame:
    """Return each track's latest record by ``(delivered_at, file_id)`` unless ``existing_df`` has it or a newer one."""
    arrival_order = struct("delivered_at", "file_id")
    latest_df = records.groupBy(KEY_COLUMN).agg(
        max_by(struct(*records.columns), arrival_order).alias("record")
    )
    latest_df, row_count = checkpoint_and_count(latest_df.select("record.*"))
    if existing_df is None:
        return latest_df
    matched_df = lookup(
        existing_df,
        latest_df.select(KEY_COLUMN),
        KEY_COLUMN,
        "semi",
        rows=row_count,
        unique=True,
    )
    joined_df = latest_df.join(
        matched_df.select(KEY_COLUMN, arrival_order.alias("known")), KEY_COLUMN, "left"
    )
    return checkpoint(
        joined_df.filter(isnull("known.file_id") | (arrival_order > col("known"))).drop(
            "known"
        )
    )


def _get_field(column: int) -> Column:
    """Return the field for the layout column at index ``column``, or null if the file lacks that column."""
    return get("fields", get("header.places", column))


def _validate_records(
    records: DataFrame,
    is_header_valid: Column,
    columns: Mapping[str, Column],
    error_conditions: Mapping[str, Column],
) -> ParsedDelivery:
    """Parse each record once and quarantine invalid ones, using the first failed check as the reason."""
    error_conditions = {
        "bad_header": ~is_header_valid,
        "wrong_width": size("fields") != col("header.width"),
        **error_conditions,
    }
    reason = coalesce(
        *(when(condition, name) for name, condition in error_conditions.items())
    )
    validated_df = (
        records.filter("text IS NOT NULL")
        .withColumns(dict(columns))
        .withColumn("reason", reason)
    )
    raw_record = when(isnotnull("reason"), col("text")).alias("record")
    parsed_df = checkpoint(
        validated_df.select(*FILE_COLUMNS, "number", "reason", raw_record, *columns)
    )
    return ParsedDelivery(
        parsed_df.filter("reason IS NULL").select("file_id", "delivered_at", *columns),
        parsed_df.filter("reason IS NOT NULL").select(
            "file_id", "file", "number", "reason", "record"
        ),
    )
