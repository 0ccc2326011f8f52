"""Conversions between NumPy arrays and the Arrow batches that Spark passes to a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = pa.Table | pa.RecordBatch
Columns = dict[str, np.ndarray]


def values(rows: Rows, name: str) -> np.ndarray:
    """Return a column as a NumPy array, flattening array columns."""
    column = (
        pc.list_flatten(rows[name]) if pa.types.is_list(rows[name].type) else rows[name]
    )
    return column.to_numpy(zero_copy_only=False)


def array_lengths(rows: Rows, name: str) -> np.ndarray:
    """Return the length of each array in a column."""
    return pc.list_value_length(rows[name]).to_numpy()


def matrix(rows: Rows, name: str = "vec") -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix with one row per vector."""
    column = rows[name]
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty((0, 0))
    if column.null_count or np.ptp(column.value_lengths().to_numpy()):
        raise ValueError(f"column {name!r} must hold vectors of one length")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def table(columns: Mapping[str, Any]) -> pa.Table:
    """Build an Arrow table from the given columns, converting matrices to vector columns."""
    return pa.table(
        {name: _to_arrow_column(column) for name, column in columns.items()}
    )


def group_into_arrays(rows: pa.Table, array_cols: Sequence[str]) -> pa.Table:
    """Collect ``array_cols`` into parallel arrays, grouping by all other columns. Grouping keys come first."""
    keys = [name for name in rows.column_names if name not in array_cols]
    grouped = rows.group_by(keys, use_threads=False).aggregate(
        [(name, "list") for name in array_cols]
    )
    return grouped.rename_columns([*keys, *array_cols])


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``rows`` rows each; only the last may be smaller."""
    buffer, remaining = [], rows
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffer, batch[:remaining]])
            batch = batch[remaining:]
            buffer = []
            remaining = rows
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < rows:
        yield pa.Table.from_batches(buffer)


def select_rows(columns: Columns, indexer: np.ndarray) -> Columns:
    """Select rows by boolean mask or index array."""
    return {name: column[indexer] for name, column in columns.items()}


def concat_rows(batches: Sequence[Columns]) -> Columns:
    """Concatenate batches row-wise. Requires at least one batch."""
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and each key's index into them. Sorts only the distinct keys."""
    encoded = pa.array(keys).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse[encoded.indices.to_numpy()]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that start a run of equal keys."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def iter_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Yield slices of up to ``chunk_size`` covering ``range(length)``, to bound the size of temporary arrays."""
    chunk_size = max(chunk_size, 1)
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )


def iter_index_pairs(
    lower: np.ndarray, upper: np.ndarray, chunk_size: int = 1 << 15
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays ``(i, j)`` for every ``lower[i] <= j < upper[i]``, about ``chunk_size`` pairs at a time."""
    counts = upper - lower
    ends = np.cumsum(counts)
    start = 0
    while start < len(counts):
        offset = ends[start] - counts[start]
        stop = max(np.searchsorted(ends, offset + chunk_size, side="right"), start + 1)
        chunk = slice(start, stop)
        left = np.repeat(np.arange(start, stop), counts[chunk])
        yield left, np.arange(offset, ends[stop - 1]) + np.repeat(
            upper[chunk] - ends[chunk], counts[chunk]
        )
        start = stop


def _to_arrow_column(column: Any) -> Any:
    if not isinstance(column, np.ndarray) or column.ndim == 1:
        return column
    offsets = np.arange(len(column) + 1, dtype=np.int32) * column.shape[1]
    return pa.ListArray.from_arrays(offsets, column.ravel())
