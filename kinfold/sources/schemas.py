"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Band counts for each audio feature family, and the statistics computed per band.
FAMILY_BANDS = {
    "bandwidth": 1,
    "brightness": 1,
    "contrast": 7,
    "crossings": 1,
    "energy": 1,
    "harmony": 12,
    "pitch": 12,
    "rolloff": 1,
    "timbre": 20,
    "tonality": 6,
    "tone": 12,
}
STATISTICS = ("kurtosis", "max", "mean", "median", "min", "skew", "std")
STANDARD_FEATURES = tuple(
    f"{family}_{statistic}_{band:02d}"
    for family, num_bands in FAMILY_BANDS.items()
    for statistic in STATISTICS
    for band in range(1, num_bands + 1)
)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampType()
_NUMBER = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FILE_SCHEMA = _build_schema(file_id=_ID, delivered_at=_TIME, content=_TEXT)

SCHEMAS = {
    "tracks": _build_schema(
        track_id=_ID,
        album_id=_ID,
        album_title=_TEXT,
        artist_id=_ID,
        artist_name=_TEXT,
        set_split=_TEXT,
        set_subset=_TEXT,
        track_date_created=_TIME,
        track_duration=LongType(),
        track_genre_top=_TEXT,
        track_information=_TEXT,
        track_listens=LongType(),
        track_title=_TEXT,
    ),
    "feature_columns": _build_schema(
        feature=_TEXT,
        feature_pos=IntegerType(),
        family=_TEXT,
        statistic=_TEXT,
        band=_TEXT,
    ),
    "movies": _build_schema(movie_id=_ID, title=_TEXT, main_genre=_TEXT, genres=_TEXT),
    "ratings": _build_schema(user_id=_ID, movie_id=_ID, rating=_NUMBER, rated_at=_TIME),
    "rating_requests": _build_schema(
        request_id=_ID, user_id=_ID, movie_id=_ID, requested_at=_TIME
    ),
    "track_files": _FILE_SCHEMA,
    "feature_files": _FILE_SCHEMA,
    "rating_files": _FILE_SCHEMA,
}

# Merge keys of the tables that delivered records are upserted into.
TABLE_KEYS = {
    "tracks": ("track_id",),
    "track_features": ("track_id",),
    "ratings": ("user_id", "movie_id"),
}


def feature_schema(features: Sequence[str]) -> StructType:
    """Build the schema of the wide feature table: ``track_id`` plus one double column per feature."""
    return _build_schema(track_id=_ID, **dict.fromkeys(features, _NUMBER))
