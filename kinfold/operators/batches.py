"""Convert vectors between Spark and NumPy, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, coalesce, inline, lit, split
from pyspark.sql.types import ArrayType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from kinfold.functions.arrays import group_into_arrays, matrix, table, values

PACKED_BATCH_ROWS = 400_000


def map_vectors(
    df: DataFrame,
    compute: Callable[..., Mapping[str, Any]],
    schema: str,
    *extra_columns: str,
) -> DataFrame:
    """Replace ``vec`` with the columns of ``schema``, without a shuffle; other columns pass through.

    ``compute`` receives a batch of vectors as a matrix, followed by the ``extra_columns``, and returns
    one value per row for each new column. Vector columns in ``extra_columns`` are dropped along with ``vec``.
    """
    vector_columns = [
        name
        for name in ("vec", *extra_columns)
        if isinstance(df.schema[name].dataType, ArrayType)
    ]
    passthrough_fields = [
        field for field in df.schema if field.name not in vector_columns
    ]
    output_schema = StructType(passthrough_fields + StructType.fromDDL(schema).fields)
    passthrough_columns = [field.name for field in passthrough_fields]
    output_columns = output_schema.names

    def compute_batches(batches):
        for batch in batches:
            if batch.num_rows:
                computed = compute(
                    *(
                        (matrix if name in vector_columns else values)(batch, name)
                        for name in ("vec", *extra_columns)
                    )
                )
                yield from table(
                    {name: batch[name] for name in passthrough_columns} | computed
                ).select(output_columns).to_batches()

    return df.mapInArrow(compute_batches, output_schema)


def pack_rows(df: DataFrame, *value_columns: str) -> DataFrame:
    """Within each partition, collect ``value_columns`` into parallel arrays, grouped by the remaining columns.

    Packing makes narrow rows several times cheaper to shuffle and pass to a task. Arrays hold at most
    about ``PACKED_BATCH_ROWS`` elements and can be flattened again with ``functions.arrays.values``.
    """
    key_fields = [field for field in df.schema if field.name not in value_columns]
    output_schema = StructType(
        key_fields
        + [
            StructField(name, ArrayType(df.schema[name].dataType))
            for name in value_columns
        ]
    )

    def pack_batches(batches):
        while (first_batch := next(batches, None)) is not None:
            rows = pa.Table.from_batches(
                [
                    first_batch,
                    *islice(batches, PACKED_BATCH_ROWS // max(first_batch.num_rows, 1)),
                ]
            )
            yield from group_into_arrays(rows, value_columns).to_batches()

    return df.mapInArrow(pack_batches, output_schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a small set of ``rows``, such as model parameters.

    Values may be NumPy scalars or arrays.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


def per_feature(
    df: DataFrame, features: Iterable[str], *vector_columns: str
) -> DataFrame:
    """Explode ``vector_columns`` into one row per ``feature``. A null vector produces null values."""
    passthrough_columns = [name for name in df.columns if name not in vector_columns]
    with_features_df = df.withColumn("feature", split(lit("\n".join(features)), "\n"))
    non_null_vectors = {
        name: coalesce(name, array().cast("array<double>")) for name in vector_columns
    }
    return with_features_df.withColumns(non_null_vectors).select(
        *passthrough_columns, inline(arrays_zip("feature", *vector_columns))
    )
