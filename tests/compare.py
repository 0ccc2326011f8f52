"""Assertions that compare a job's result with the expected rows, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

TOLERANCE = 1e-9


def assert_rows_equal(df, expected):
    """Assert that ``df`` matches ``expected`` tuples in column order, within absolute or relative ``TOLERANCE``."""
    actual = df.toArrow()
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_tables_equal(
        actual,
        pa.Table.from_pylist(
            records, pa.schema(field.with_nullable(True) for field in actual.schema)
        ),
    )


def assert_matches_sql(df, query, data_dir):
    """Assert that ``df`` has the same columns and rows as the DuckDB ``query`` on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        expected = pa.table(connection.sql(query))
    assert df.columns == expected.column_names
    assert_tables_equal(df.toArrow(), expected)


def assert_tables_equal(actual, expected):
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = (
            actual[field.name].combine_chunks(),
            expected[field.name].combine_chunks(),
        )
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_list(field.type):
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        actual_col, expected_col = (
            column.drop_null().to_numpy(zero_copy_only=False)
            for column in (actual_col, expected_col)
        )
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                TOLERANCE,
                TOLERANCE,
                equal_nan=False,
                err_msg=field.name,
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=field.name)
