"""Input tables and output directory for a single job run."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinfold.runtime import run_concurrently, new_scratch_path
from kinfold.session import limit_arrow_batches
from kinfold.sources.inputs import DataLocation, InputTables
from kinfold.sources.tables import Table

log = logging.getLogger(__name__)


class RunContext:
    """Provides access to a job's input and output tables."""

    def __init__(self, spark: SparkSession, data: DataLocation, output: str | None):
        limit_arrow_batches(spark)
        self.spark = spark
        self.inputs = InputTables(spark, data, self.quarantine)
        self.output = os.fspath(output) if output else new_scratch_path(spark)
        self._keeps_result = bool(output)

    def table(self, name: str, keys: Sequence[str] = ()) -> Table:
        """Return a handle to a table in the output directory."""
        return Table(self.spark, f"{self.output}/{name}", keys)

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's contents with ``rows`` and return a DataFrame over the written data."""
        return self.table(name).replace(rows, partition_by=partition_by)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Publish multiple tables concurrently."""
        return run_concurrently(
            self.spark,
            *(partial(self.publish, name, df) for name, df in tables.items()),
        )

    def result(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish ``rows`` if the caller specified an output directory; otherwise return them unevaluated."""
        return self.publish(name, rows) if self._keeps_result else rows

    def report(self, name: str, **metrics: float | bool | str | None) -> None:
        """Log metrics and publish them as a single-row table."""
        log.info("%s: %s", name, metrics)
        row = {
            key: pa.array([value], pa.float64() if value is None else None)
            for key, value in metrics.items()
        }
        self.publish(name, self.spark.createDataFrame(pa.table(row)))

    def quarantine(self, source: str, records: DataFrame) -> None:
        """Write an input's invalid records to a quarantine table for inspection."""
        self.publish(f"quarantined_{source}", records)
