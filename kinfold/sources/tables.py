"""Versioned Parquet tables for job output.

A table is a directory of commits. Each is a plain Parquet directory ``<version>-<kind>-<token>`` that becomes
visible once Spark writes its ``_SUCCESS`` marker. It holds a snapshot (``full``), the delta of one upsert
(``changes``), or all deltas since the last snapshot compacted together (``folded``). Nothing is overwritten or
deleted, so readers never see partial writes and an interrupted job cannot lose committed data. Commits
older than the last two snapshots are no longer read and may be expired. Concurrent writers are not supported.

When an upsert compacts or rewrites a large amount of data, it hash-partitions it by the first key column and
appends the number of *buckets* to the directory name. Reads for specific keys prune the other buckets.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

# After COMPACT_AFTER delta commits, the next upsert compacts them. The full table is rewritten only once the
# deltas reach REWRITE_SHARE of the snapshot's size, which keeps write volume proportional to the changes.
COMPACT_AFTER = 8
REWRITE_SHARE = 0.25
BUCKET_BYTES = 128 << 20
MAX_BUCKETS = 1 << 14

_COMMIT_PATTERN = re.compile(
    r"(?P<path>.*/(?P<version>\d+)-(?P<kind>full|folded|changes)-[0-9a-f]+(-(?P<buckets>\d+))?)/_SUCCESS"
)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any file system that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in statuses or ()]


class _Commit(NamedTuple):
    version: int
    kind: str
    path: str
    buckets: int


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path``. ``keys`` are required to upsert, and to read a table that has been upserted."""

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max((commit.version for commit in self._commits()), default=-1)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.version >= 0

    def read(
        self,
        version: int | None = None,
        schema: str | None = None,
        *,
        for_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest). An empty partitioned table requires ``schema``.

        With ``for_keys``, only rows for those keys are guaranteed correct; others may be missing or stale.
        """
        snapshot, *deltas = self._needed(version)
        snapshot_df = self._load([snapshot], for_keys, schema)
        if not deltas:
            return snapshot_df
        if not self.keys:
            raise ValueError(
                f"{self.path} has been upserted, so reading it takes its keys"
            )
        changes_df = self._latest(deltas, for_keys)
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.keys), list(self.keys), "anti"
        ).select(*snapshot_df.columns)
        return unchanged_df.union(
            changes_df.filter("NOT _deleted").select(*snapshot_df.columns)
        )

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Commit ``rows`` as a full snapshot and return a DataFrame over the written data."""
        path = self._write(rows, "full", self._next(version), partition_by)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        *,
        deletes: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deletes``. Each key may appear at most once across both.

        Only the delta is written unless compaction is due. This is a no-op if ``version`` is already
        committed, which makes retries after a failure idempotent.
        """
        if version is not None and version <= self.version:
            return
        version = self._next(version)
        changes_df = rows.withColumn("_deleted", lit(False))
        if deletes is not None:
            changes_df = changes_df.unionByName(
                deletes.select(*self.keys, lit(True).alias("_deleted")), True
            )
        changes_df = changes_df.withColumn("_version", lit(version).cast("bigint"))
        if not self.exists():
            self.replace(rows, version)
            return
        snapshot, *deltas = self._needed(None)
        if len(deltas) < COMPACT_AFTER:
            self._write(changes_df, "changes", version)
            return
        anti_join_args = (
            changes_df.select(*self.keys).hint("merge"),
            list(self.keys),
            "anti",
        )
        size_bytes = sum(map(self._bytes, deltas))
        snapshot_bytes = self._bytes(snapshot)
        if size_bytes < REWRITE_SHARE * snapshot_bytes:
            kind = "folded"
            merged_df = changes_df.unionByName(
                self._latest(deltas).join(*anti_join_args)
            )
        else:
            kind = "full"
            merged_df = rows.unionByName(self.read().join(*anti_join_args))
            size_bytes = size_bytes + snapshot_bytes
        # An empty partitioned write would leave no data file to infer the schema from.
        buckets = (
            min(size_bytes // BUCKET_BYTES, MAX_BUCKETS)
            if size_bytes > BUCKET_BYTES and not rows.isEmpty()
            else 1
        )
        self._write(merged_df, kind, version, buckets=buckets)

    def _load(
        self,
        commits: Sequence[_Commit],
        for_keys: DataFrame | None,
        schema: str | None = None,
    ) -> DataFrame:
        """Load a single bucketed commit, or one or more unbucketed commits."""
        df = self.spark.read.load(
            [commit.path for commit in commits], "parquet", schema
        )
        buckets = commits[0].buckets
        if buckets > 1 and for_keys is not None:
            required_buckets = (
                for_keys.select(self._bucket(buckets)).distinct().collect()
            )
            df = df.filter(col("_bucket").isin([row[0] for row in required_buckets]))
        return df.drop("_bucket")

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(col(self.keys[0]).cast("string")), lit(buckets)).cast(
            "int"
        )

    def _latest(
        self, commits: Sequence[_Commit], for_keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest change for each key across ``commits``."""
        commit_dfs = (
            self._load(list(group), for_keys)
            for _, group in groupby(commits, lambda commit: commit.buckets)
        )
        changes_df = reduce(DataFrame.unionByName, commit_dfs)
        if len(commits) == 1:
            return changes_df
        latest_change = max_by(struct(*changes_df.columns), "_version").alias("latest")
        return changes_df.groupBy(*self.keys).agg(latest_change).select("latest.*")

    def _bytes(self, commit: _Commit) -> int:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(commit.path)
        return (
            path.getFileSystem(self.spark._jsc.hadoopConfiguration())
            .getContentSummary(path)
            .getLength()
        )

    def _next(self, version: int | None) -> int:
        return self.version + 1 if version is None else version

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        version: int,
        partition_by: Sequence[str] = (),
        buckets: int = 1,
    ) -> str:
        path = f"{self.path}/{version:06d}-{kind}-{uuid.uuid4().hex[:8]}"
        if buckets > 1:
            rows = rows.withColumn("_bucket", self._bucket(buckets)).hint(
                "rebalance", "_bucket"
            )
            path = f"{path}-{buckets}"
            partition_by = ["_bucket"]
        rows.write.parquet(
            path, mode="errorifexists", partitionBy=list(partition_by) or None
        )
        return path

    def _commits(self) -> list[_Commit]:
        markers = filter(
            None,
            map(
                _COMMIT_PATTERN.fullmatch,
                sorted(find_paths(self.spark, f"{self.path}/*/_SUCCESS")),
            ),
        )
        commits = (
            _Commit(
                int(marker["version"]),
                marker["kind"],
                marker["path"],
                int(marker["buckets"] or 1),
            )
            for marker in markers
        )
        return sorted({commit.version: commit for commit in commits}.values())

    def _needed(self, version: int | None) -> list[_Commit]:
        """Return the latest snapshot as of ``version``, followed by the delta commits to apply to it."""
        commits = [
            commit
            for commit in self._commits()
            if version is None or commit.version <= version
        ]
        snapshot_indices = [
            index for index, commit in enumerate(commits) if commit.kind == "full"
        ]
        if not snapshot_indices:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        snapshot, *deltas = commits[snapshot_indices[-1] :]
        compaction_indices = [
            index for index, commit in enumerate(deltas) if commit.kind == "folded"
        ]
        return [snapshot, *deltas[max(compaction_indices, default=0) :]]
