"""Many-to-many joins in tasks of bounded size.

The rows of each join key are split into blocks on both sides. The blocks form a grid whose cells,
or *tiles*, can run in separate tasks, so a skewed key cannot overload one. Null keys never match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from kinfold.operators.joins import lookup
from kinfold.runtime import checkpoint_and_count


@dataclass(frozen=True)
class JoinSide:
    """One side of a join, hash-partitioned on ``split_by`` into blocks of about ``rows`` rows.

    ``counts_as`` is a SQL expression for the number of logical rows that a packed row represents.
    """

    frame: DataFrame
    split_by: Sequence[str]
    rows: int
    counts_as: str = "1"


def grid_join(left: JoinSide, right: JoinSide, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, spreading each skewed key across multiple tasks."""
    left_df, right_df, tile_keys = _replicate_to_tiles(left, right, on)
    return left_df.join(right_df.hint("merge"), tile_keys).drop(*tile_keys[len(on) :])


def reduce_tiles(
    left: JoinSide,
    right: JoinSide,
    on: Sequence[str],
    reducer: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``reducer`` to every pair of left and right blocks that share a key, in tasks of bounded size.

    ``reducer`` receives two non-empty blocks and returns an aggregate such as sums or best matches, so
    the row pairs are never materialized.
    """
    left_df, right_df, tile_keys = _replicate_to_tiles(left, right, on)
    left_columns = left.frame.columns
    right_columns = right.frame.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def reduce_tile(left_block, right_block):
        if not left_block.num_rows or not right_block.num_rows:
            return arrow_schema.empty_table()
        return reducer(
            left_block.select(left_columns), right_block.select(right_columns)
        ).cast(arrow_schema)

    return (
        left_df.groupBy(*tile_keys)
        .cogroup(right_df.groupBy(*tile_keys))
        .applyInArrow(reduce_tile, schema)
    )


def _replicate_to_tiles(
    left: JoinSide, right: JoinSide, on: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Replicate each row to every tile that includes its block. Return both sides and the tile key columns."""
    left, right = (
        replace(side, frame=side.frame.dropna(subset=list(on)))
        for side in (left, right)
    )
    row_counts = left.frame.selectExpr(
        *on, f"{left.counts_as} AS _left", "0 AS _right"
    ).union(right.frame.selectExpr(*on, "0", right.counts_as))
    grid_shapes = row_counts.groupBy(*on).agg(
        expr(f"int(ceil(coalesce(sum(_left), 0) / {left.rows})) AS _rows"),
        expr(f"int(ceil(coalesce(sum(_right), 0) / {right.rows})) AS _columns"),
    )
    if on:
        hot_keys, n_hot_keys = checkpoint_and_count(
            grid_shapes.filter("_rows > 1 OR _columns > 1")
        )
        default_shape = {"_rows": 1, "_columns": 1}
    else:
        hot_keys, n_hot_keys, default_shape = None, 0, grid_shapes.first().asDict()

    def replicate_side(side: JoinSide, axis: str, other_axis: str) -> DataFrame:
        if n_hot_keys:
            with_shape = lookup(
                side.frame, hot_keys, on, "left", rows=n_hot_keys
            ).fillna(default_shape)
        else:
            with_shape = side.frame.withColumns(
                {name: lit(count) for name, count in default_shape.items()}
            )
        block = pmod(xxhash64(*side.split_by), col(f"{axis}s")).cast("int")
        other_blocks = explode(sequence(lit(0), col(f"{other_axis}s") - 1))
        matched = with_shape.filter("_rows > 0 AND _columns > 0")
        replicated = matched.select(
            *side.frame.columns, block.alias(axis), other_blocks.alias(other_axis)
        )
        # Fresh attribute ids let both sides of a cogroup come from the same DataFrame.
        return replicated.toDF(*replicated.columns)

    return (
        replicate_side(left, "_row", "_column"),
        replicate_side(right, "_column", "_row"),
        [*on, "_row", "_column"],
    )
