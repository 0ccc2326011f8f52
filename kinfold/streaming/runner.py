"""Run a stream over the available input with exactly-once table writes.

Spark retries a failed micro-batch with the same rows and batch ID. A batch handler therefore reads
the previous version of its tables and commits under its own version, which a table accepts only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.operators.joins import lookup
from kinfold.plans.run import RunContext
from kinfold.runtime import checkpoint
from kinfold.sources.tables import Table

FILES_PER_BATCH = 1000

BatchHandler = Callable[[DataFrame, int], None]


def process_available_batches(
    run: RunContext, stream: DataFrame, handler: BatchHandler, mode: str = "append"
) -> None:
    """Call ``handler(batch_df, version)`` for each micro-batch until all available input is processed.

    Versions start at 1; version 0 is reserved for a table's initial rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch commits its streaming state even if the handler has no work left to do.
        handler(checkpoint(batch_df), batch_id + 1)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{run.output}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_or_create_table(
    run: RunContext, name: str, schema: str, keys: Sequence[str]
) -> Table:
    """Return the stream's table with the given name, creating it empty on the first run."""
    table = run.table(name, keys)
    if not table.exists():
        table.replace(run.spark.createDataFrame([], schema).limit(0))
    return table


def add_to_totals(totals: Table, increments_df: DataFrame, version: int) -> None:
    """Add ``increments_df`` to a running totals table with the same columns, upserting only the affected keys."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in increments_df.columns
        if name not in totals.keys
    ]
    increments_df = checkpoint(increments_df.groupBy(*totals.keys).agg(*sum_exprs))
    previous_df = totals.read(version - 1, for_keys=increments_df)
    matched_df = lookup(
        previous_df,
        increments_df.select(*totals.keys),
        totals.keys,
        "semi",
        unique=True,
    )
    totals.upsert(
        matched_df.unionByName(increments_df).groupBy(*totals.keys).agg(*sum_exprs),
        version,
    )
