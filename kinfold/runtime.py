"""Runtime utilities for long-running jobs: reliable checkpoints, scratch directories and concurrent actions."""

from __future__ import annotations

import os
import uuid
import warnings
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then works in ``$KINFOLD_SCRATCH``
    or, without that, inside its warehouse folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        default_dir = (
            os.environ.get("KINFOLD_SCRATCH")
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/kinfold-scratch"
        )
        sc.setCheckpointDir(configured_dir or default_dir)
    if (configured_dir or "").startswith("file:") and not sc.master.startswith("local"):
        warnings.warn(
            f"{configured_dir} is a local path; results are wrong unless every machine mounts it",
            stacklevel=1,
        )
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/kinfold-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and compute aggregate metrics in the same pass."""
    return _save_with_metrics(checkpoint, frame, metrics)


def checkpoint_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``frame`` and return the result with its row count."""
    checkpointed_df, metrics = checkpoint_with_metrics(frame, rows=F.count("*"))
    return checkpointed_df, metrics["rows"]


def scratch_table(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``frame`` as Parquet, truncating its lineage and giving the optimizer accurate size statistics.

    A checkpoint inherits the size estimate of its plan. In iterative joins these estimates multiply
    until query planning stalls, so use this instead of ``checkpoint`` for the state of such loops.
    """
    spark = frame.sparkSession
    scratch_dir = new_scratch_path(frame.sparkSession)
    frame.write.parquet(scratch_dir, partitionBy=list(partition_by) or None)
    scratch_df = spark.read.schema(frame.schema).parquet(scratch_dir)
    scratch_df._scratch_folder = scratch_dir
    return scratch_df


def scratch_table_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` with ``scratch_table`` and compute aggregate metrics in the same pass."""
    return _save_with_metrics(scratch_table, frame, metrics)


def append_with_metrics(
    scratch_df: DataFrame, frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Append to a scratch table. Return a DataFrame that supersedes ``scratch_df``, and metrics for the new rows."""
    scratch_dir = vars(scratch_df).pop("_scratch_folder")

    def append(df: DataFrame) -> DataFrame:
        df.write.parquet(scratch_dir, mode="append")
        updated_df = scratch_df.sparkSession.read.schema(scratch_df.schema).parquet(
            scratch_dir
        )
        updated_df._scratch_folder = scratch_dir
        return updated_df

    return _save_with_metrics(append, frame, metrics)


def drop_scratch_table(frame: DataFrame) -> None:
    """Delete the files of a scratch table that will not be read again, such as a previous iteration's state.

    This is a no-op unless ``frame`` is the exact DataFrame instance returned by ``scratch_table``.
    """
    if scratch_dir := vars(frame).pop("_scratch_folder", None):
        spark = frame.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def repartition_if_small(
    scan_df: DataFrame, *keys: str, save: bool = True, unique: bool = False
) -> DataFrame:
    """Prepare a file scan for multiple passes or, with ``save=False``, for a single aggregation by ``keys``.

    A scan with at most two partitions per core may have all its rows in one of them, so it is decoded
    once, repartitioned by ``keys`` and checkpointed. A larger scan is cheaper to reread than to copy,
    and already uses all cores for partial aggregation. Repartitioning by ``unique`` keys co-locates
    no rows, so it is skipped if every partition holds less than twice the average number of rows per core.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = scan_df.select().rdd.getNumPartitions()
    if num_partitions > 2 * num_cores:
        return scan_df
    skip_shuffle = (
        unique
        and 2 * num_partitions > num_cores
        and _max_partition_fraction(scan_df) < 2 / num_cores
    )
    balanced_df = scan_df if skip_shuffle else scan_df.repartition(num_cores, *keys)
    return checkpoint(balanced_df) if save else balanced_df


def group_without_coalescing(
    frame: DataFrame, keys: Sequence[str], num_groups: int
) -> GroupedData:
    """Group by ``keys`` for an expensive per-group function, given roughly ``num_groups`` groups.

    Spark coalesces shuffle partitions by size, which would leave cores idle; an explicit partition count prevents this.
    """
    return frame.repartition(
        _task_count(frame.sparkSession, 4 * num_groups), *keys
    ).groupBy(*keys)


def group_by_index(frame: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Group like ``group_without_coalescing``, but partition evenly by an integer key in ``[0, num_groups)``."""
    return frame.repartitionById(
        _task_count(frame.sparkSession, num_groups), key
    ).groupBy(key)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    metrics: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    saved_df = save(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return saved_df, observation.get


def _max_partition_fraction(scan_df: DataFrame) -> float:
    """Return the fraction of rows in a scan's largest partition, without decoding any columns."""
    counts = [
        count
        for _, count in scan_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(counts) / sum(counts) if counts else 1.0


def _task_count(spark: SparkSession, requested_tasks: int) -> int:
    default_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(1, min(requested_tasks, 8 * default_tasks))
