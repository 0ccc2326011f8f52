"""UTC date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

_SECONDS_PER_DAY = 24 * 60 * 60


def utc_midnight(iso_date: str) -> Column:
    """Return the timestamp of midnight UTC at the start of a ``YYYY-MM-DD`` date."""
    return timestamp_seconds(
        lit((date.fromisoformat(iso_date) - date(1970, 1, 1)).days * _SECONDS_PER_DAY)
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )
