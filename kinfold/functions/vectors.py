"""Column expressions for ``array<double>`` vectors and their metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    col,
    expr,
    lit,
    rint,
    struct,
    try_divide,
    when,
    xxhash64,
)

INFINITY = float("inf")
# A squared distance below this fraction of the summed squared norms is treated as cancellation error.
NOISE_TOLERANCE = 1e-13


def assemble_vector(columns: Sequence[str]) -> Column:
    """Assemble the given numeric columns into a single vector."""
    quoted = ", ".join("`" + name.replace("`", "``") + "`" for name in columns)
    return expr(f"array({quoted})").cast("array<double>")


def int_lookup_sql(values: Sequence[int], index_col: str) -> str:
    """Build a SQL expression that indexes a short list of integers by the zero-based ``index_col``."""
    return f"int(get(array({', '.join(map(str, values))}), {index_col}))"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. False for NaN, which Spark orders above infinity; null for null input."""
    return F.abs(value) < INFINITY


def all_finite(vector: Column | str) -> Column:
    """Check that a vector contains no nulls, NaN or infinities. Never returns null."""
    # Unlike a lambda, both functions support codegen. array_contains returns null if there is a null and no match.
    return coalesce(
        (array_max(vector) < INFINITY) & ~array_contains(vector, -INFINITY), lit(False)
    )


def squared_distance_from_dot(sq_norm_sum: Column, dot: Column) -> Column:
    """Compute the squared distance between two vectors from their summed squared norms and dot product."""
    sq_distance = sq_norm_sum - 2 * dot
    return when(sq_distance > NOISE_TOLERANCE * sq_norm_sum, sq_distance).otherwise(0.0)


def fingerprint(vector: Column | str) -> Column:
    """Compute a 128-bit hash of a vector, so that duplicates can be grouped on a short key."""
    return struct(xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low"))


def density(n: Column | str, extent_col: str) -> Column:
    """Compute cluster size divided by squared extent, regardless of dimensionality; infinite for zero extent."""
    return coalesce(try_divide(n, col(extent_col) * col(extent_col)), lit(INFINITY))


def score_sort_key(score_col: str) -> Column:
    """Build a rounded sort key so that scores differing only by floating-point summation error tie."""
    return rint(col(score_col) * 1e9)
