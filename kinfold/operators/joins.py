"""A many-to-one join that stays balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FractionalType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from kinfold.runtime import checkpoint_with_metrics

BROADCAST_BYTES = 64 << 20
# Target number of rows per salt bucket of a key, as estimated from a sample.
ROWS_PER_SALT = 500_000
HOT_KEY_SAMPLE = 0.01
# Salt buckets are enlarged so that at most this many keys are salted, which caps the hot key table at 24 MB.
MAX_HOT_KEYS = 1_000_000

_INEXACT_TYPES = (FractionalType, ArrayType, MapType, StructType)


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    rows: int | None = None,
    unique: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` with few rows per key; ``how`` is inner, left, semi or anti.

    The table is broadcast if it is known to fit in ``BROADCAST_BYTES``. Otherwise both sides are
    shuffled, and each hot key is salted across tasks in proportion to its row count in ``facts``.
    The options are performance hints and do not affect the result:

    - ``rows``, an upper bound on the table's row count, avoids measuring a table of fixed-width columns;
    - ``unique`` declares that the join key is unique in ``facts``, which skips hot key detection;
    - ``sample_from`` has the same keys as ``facts`` but is cheaper to compute.
    """
    on = [on] if isinstance(on, str) else list(on)
    table, size_bytes = estimate_table_size(table, rows)
    if size_bytes <= BROADCAST_BYTES:
        return facts.join(broadcast(table), on, how)
    hot_keys = (
        None
        if unique
        else _find_hot_keys(facts if sample_from is None else sample_from, on)
    )
    if hot_keys is None:
        return facts.join(table.hint("merge"), on, how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(hot_keys), xxhash64(*on) == col("_key"), "left")
        return joined.withColumn("_salt", salt).drop("_key", "_salts")

    n_salts = coalesce("_salts", lit(1))
    # Hash only exact-typed columns, so that a retried task sends its rows to the same partitions.
    exact_cols = [
        field.name
        for field in facts.schema
        if not isinstance(field.dataType, _INEXACT_TYPES)
    ]
    salted = with_salt(facts, pmod(F.hash(*exact_cols), n_salts))
    replicated = with_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def estimate_table_size(
    table: DataFrame, rows: int | None = None
) -> tuple[DataFrame, int]:
    """Return the table and an upper bound on its size in bytes, checkpointing it if it has to be measured."""
    fixed_bytes = 8 * (len(table.columns) + 1)
    variable_bytes = [
        _variable_width_bytes(col(field.name), field.dataType)
        for field in table.schema
        if isinstance(field.dataType, StringType | BinaryType | ArrayType | StructType)
    ]
    if rows is not None and not variable_bytes:
        return table, rows * fixed_bytes
    table, metrics = checkpoint_with_metrics(
        table, size=F.sum(sum(variable_bytes, lit(fixed_bytes).cast("bigint")))
    )
    return table, metrics["size"] or 0


def is_broadcast(table: DataFrame, rows: int) -> bool:
    """Return whether ``lookup`` would broadcast the table, given that it has at most ``rows`` rows."""
    return estimate_table_size(table, rows)[1] <= BROADCAST_BYTES


def constant_join_key() -> Column:
    """Return a key of 0 for all rows with an ``id``. A literal would be constant-folded, causing a nested loop join."""
    return col("id").bitwiseAND(0)


def _find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each hot key, or ``None`` if there are none. They never affect join results."""
    sample = facts.select(xxhash64(*on).alias("_key")).sample(HOT_KEY_SAMPLE, seed=0)
    counts, metrics = checkpoint_with_metrics(
        sample.groupBy("_key").count(), sampled=F.sum("count"), most=F.max("count")
    )
    bucket_size = max(
        ROWS_PER_SALT * HOT_KEY_SAMPLE, (metrics["sampled"] or 0) / MAX_HOT_KEYS
    )
    if (metrics["most"] or 0) <= bucket_size:
        return None
    return counts.select(
        "_key", ceil(col("count") / bucket_size).cast("int").alias("_salts")
    ).filter("_salts > 1")


def _variable_width_bytes(column: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            size = octet_length(column)
        case ArrayType(elementType=NumericType()):
            size = 8 * array_size(column)
        case ArrayType(elementType=element_type):
            size = aggregate(
                column,
                lit(0),
                lambda acc, x: acc + 8 + _variable_width_bytes(x, element_type),
            )
        case StructType(fields=fields):
            size = sum(
                8 + _variable_width_bytes(column[field.name], field.dataType)
                for field in fields
            )
        case _:
            size = lit(0)
    return coalesce(size, lit(0))
