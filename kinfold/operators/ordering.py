"""Global positions and per-group ranks without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from kinfold.runtime import checkpoint

# monotonically_increasing_id stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based row number. ``order_by`` must not have ties between distinct rows.

    Rows are numbered within each range partition; only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (counts.get(index, 0) for index in range(max(counts, default=0))), initial=0
    )
    offsets = expr(f"array({', '.join(f'{start}L' for start in starts)})")
    return sorted_df.withColumn(
        output_col,
        get(offsets, partition_id) + col(output_col).bitwiseAND((1 << _ROW_BITS) - 1),
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``rank``.

    Spark applies the limit within every input partition before it shuffles, so large groups are safe.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= n)
