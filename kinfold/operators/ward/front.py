"""Incremental storage of live clusters for dense Ward clustering, so that a frontier pass writes only its changes.

The vectors are stored once. Each pass appends its outcome: one block of narrow rows plus the updated
centroids. The appended rows reference the older rows that they supersede.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from kinfold.functions.arrays import Rows, matrix, table, values
from kinfold.operators.joins import lookup
from kinfold.operators.ward import passes
from kinfold.operators.ward.passes import OUTCOME, SURVIVES, merge_order
from kinfold.runtime import (
    append_with_metrics,
    checkpoint,
    drop_scratch_table,
    scratch_table,
)

# ``stamp`` is the pass number. ``old_stamp`` and ``old_n`` are the stamp and cluster size of the superseded row.
ENTRY_SCHEMA = f"{OUTCOME}, vec binary, level double, old_stamp int, old_n bigint"
# This quantile of the costs in a frontier pass defines ``level``, the cost that merging has reached.
LEVEL_QUANTILE = 0.3
# A cluster far above the level will have lost its partner by the time it is processed, so its
# excess cost over the level is multiplied by this factor to move it back in the queue.
DELAY_FACTOR = 2.5
QUEUE_ROWS_PER_TASK = 65_536


class Frontier:
    """A priority queue of ``count`` clusters ``(id, n, cost, partner)``, with their ``centroids`` ``(id, n, vec)``."""

    def __init__(self, clusters: DataFrame, centroids: DataFrame, count: int):
        self.count = count
        self._stamp = 0
        self._merges = []
        cheapest = clusters.orderBy("cost").limit(
            math.ceil(LEVEL_QUANTILE * passes.BLOCK_CLUSTERS)
        )
        level = lit(cheapest.agg(F.max("cost")).first()[0])
        self._queued = clusters.select(
            "id", "n", _expected_cost(level), "partner", lit(0).alias("stamp")
        )
        self._queued_stamp = 0
        self._store(_convert_vectors(centroids, as_bytes, "binary"))

    @property
    def queue(self) -> DataFrame:
        """The live clusters as ``(id, n, cost, partner, stamp)``, where ``cost`` is the expected merge cost."""
        if self._stamp == self._queued_stamp:
            return self._queued
        recent = self._entries.filter(col("stamp") > self._queued_stamp)
        requeued = recent.filter(SURVIVES).select(
            "id", "n", _expected_cost(col("level")), "partner", "stamp"
        )
        stale_keys = recent.selectExpr("id", "old_stamp AS stamp")
        rows = lookup(
            self._queued.union(requeued),
            stale_keys,
            ["id", "stamp"],
            "anti",
            rows=self._recent,
            unique=True,
        )
        return rows[self._queued.columns]

    @property
    def vectors(self) -> DataFrame:
        """The live clusters as ``(id, n, vec)``, with ``vec`` serialized by ``as_bytes``."""
        stale_keys = self._entries.filter("NOT live OR n > old_n").selectExpr(
            "id", "old_n AS n"
        )
        return lookup(
            self._stored,
            stale_keys,
            ["id", "n"],
            "anti",
            rows=2 * (self._stored_count - self.count),
            unique=True,
        )

    @property
    def centroids(self) -> DataFrame:
        """The ``vectors``, deserialized to arrays."""
        return _convert_vectors(self.vectors, as_arrays, "array<double>")

    @property
    def merges(self) -> list[DataFrame]:
        """The ``OUTCOME`` rows of all clusters that were merged into another cluster."""
        return [*self._merges, self._entries.filter("id != root").drop("vec")]

    def head(self) -> pa.Table:
        """Return one block of the highest-priority clusters and their partners as ``(id, n, vec, stamp)``, sorted by id."""
        queue = self.queue
        block_size = passes.BLOCK_CLUSTERS
        top_clusters = (
            queue.orderBy(*merge_order())
            .limit(block_size)
            .withColumn("turn", struct(*merge_order()))
        )
        pair_ids = top_clusters.select(
            explode(array("id", "partner")).alias("id"), "turn"
        )
        candidates = queue.join(
            broadcast(pair_ids.groupBy("id").agg(F.min("turn").alias("turn"))), "id"
        )
        selected = (
            candidates.orderBy("turn", "id")
            .limit(block_size)
            .groupBy("id", "n")
            .agg(F.max("stamp").alias("stamp"))
        )
        return as_arrays(
            self._stored.join(broadcast(selected), ["id", "n"]).toArrow().sort_by("id")
        )

    def record(self, entries: DataFrame) -> int:
        """Append the ``ENTRY_SCHEMA`` rows of a pass and return the number of clusters removed.

        The queue and vectors are compacted only once a fixed fraction is stale, which keeps the total work linear.
        """
        self._stamp += 1
        versioned = entries.withColumn("stamp", lit(self._stamp))
        self._entries, metrics = append_with_metrics(
            self._entries, versioned, removed=count_if(~expr(SURVIVES))
        )
        self.count -= metrics["removed"]
        is_mostly_stale = 3 * self.count < self._stored_count
        if not passes.fits_one_block(self.count) and (
            is_mostly_stale or 2 * self._recent >= self.count
        ):
            queue = self.queue.coalesce(math.ceil(self.count / QUEUE_ROWS_PER_TASK))
            previous, self._queued, self._queued_stamp = (
                self._queued,
                scratch_table(queue),
                self._stamp,
            )
            drop_scratch_table(previous)
            if is_mostly_stale:
                self._merges.append(checkpoint(self.merges[-1]))
                previous = self._entries
                self._store(self.vectors)
                drop_scratch_table(previous)
        return metrics["removed"]

    @property
    def _recent(self) -> int:
        """An upper bound on the number of entries appended since the queue was last written."""
        return (self._stamp - self._queued_stamp) * passes.BLOCK_CLUSTERS

    @property
    def _stored(self) -> DataFrame:
        return self._entries.filter("vec IS NOT NULL").select("id", "n", "vec")

    def _store(self, vectors: DataFrame) -> None:
        self._entries = scratch_table(
            vectors.to(StructType.fromDDL(f"{ENTRY_SCHEMA}, stamp int"))
        )
        self._stored_count = self.count


def to_queue_entries(outcome: pa.Table, head: pa.Table) -> pa.Table:
    """Convert the merge outcome of a ``Frontier.head`` block to ``ENTRY_SCHEMA`` rows."""
    live_costs = values(outcome, "cost")[
        values(outcome, "live") & (values(outcome, "id") == values(outcome, "root"))
    ]
    level = np.quantile(live_costs, LEVEL_QUANTILE) if len(live_costs) else 0.0
    rows = as_bytes(outcome)
    columns = dict(zip(rows.column_names, rows.columns, strict=True))
    return table(
        columns
        | {
            "level": np.full(len(head), level),
            "old_stamp": head["stamp"],
            "old_n": head["n"],
        }
    )


def as_bytes(rows: Rows) -> pa.Table:
    """Serialize ``vec`` to raw float64 bytes, which Spark can read and pass to a task without per-element processing."""
    rows = pa.table(rows)
    encoded = (
        vector.tobytes()
        for vector in matrix(rows.filter(rows["vec"].is_valid())).astype(
            np.float64, copy=False
        )
    )
    column = pa.array(
        [
            next(encoded) if is_valid else None
            for is_valid in rows["vec"].is_valid().to_pylist()
        ],
        pa.binary(),
    )
    return rows.set_column(rows.column_names.index("vec"), "vec", column)


def as_arrays(rows: Rows) -> pa.Table:
    """Deserialize the ``vec`` column produced by ``as_bytes``. Requires at least one row and no null vectors."""
    rows = pa.table(rows)
    vectors = np.frombuffer(b"".join(rows["vec"].to_pylist())).reshape(len(rows), -1)
    return rows.set_column(
        rows.column_names.index("vec"), "vec", table({"vec": vectors})["vec"]
    )


def _convert_vectors(
    rows: DataFrame, convert: Callable[[Rows], pa.Table], vector_type: str
) -> DataFrame:
    return rows.select("id", "n", "vec").mapInArrow(
        lambda batches: (
            converted
            for batch in batches
            if len(batch)
            for converted in convert(batch).to_batches()
        ),
        f"{rows.select('id', 'n').schema.toDDL()}, vec {vector_type}",
    )


def _expected_cost(level: Column) -> Column:
    """Estimate the cost at which a cluster will merge. This affects only queue priority, never which merges occur."""
    return greatest("cost", level + DELAY_FACTOR * (col("cost") - level)).alias("cost")
