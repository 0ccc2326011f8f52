"""Helpers for adding results to a document table while preserving its other columns, using only the DataFrame API."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

ROWS_PER_FILE = 250_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` with nulls replaced by an empty string."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def temp_column_name() -> str:
    """Generate a random temporary column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().int % 10**18}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct_col)
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.select(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def shard_count(df: DataFrame, total_size: int | None, max_shard_size: int) -> int:
    """Return the number of shards needed to stay within ``max_shard_size``, with at least one shard per core."""
    return max(
        math.ceil((total_size or 0) / max_shard_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def compact(df: DataFrame, rows: int) -> DataFrame:
    """Coalesce a DataFrame of roughly ``rows`` small rows to avoid writing many small files."""
    return df.coalesce(shard_count(df, rows, ROWS_PER_FILE))
