"""Counts, means and scatter of vectors, overall or by group, in one pass over the data."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from kinfold.functions.arrays import Rows, matrix, table, values

# Up to this many cores, one task per group merges the partial aggregates. Above it, tree aggregation is used.
FLAT_MERGE_CORES = 64
MOMENTS_SCHEMA = "n bigint, mean array<double>, scatter array<double>"

Labeller = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True, eq=False)
class Moments:
    """Summary statistics of ``n`` vectors, mergeable with ``+`` (Chan, Golub and LeVeque, 1979).

    ``scatter`` sums the squared deviations from the mean: one per feature, or as the full matrix of
    cross products. A constant feature has exactly its value as mean and exactly 0 as scatter.
    """

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def of(rows: np.ndarray, cross: bool = False) -> Moments:
        """Compute the moments of a non-empty matrix."""
        deviations = rows - rows[0]
        shift = deviations.mean(axis=0)
        deviations -= shift
        scatter = (
            deviations.T @ deviations
            if cross
            else np.einsum("ij,ij->j", deviations, deviations)
        )
        return Moments(len(rows), rows[0] + shift, scatter)

    @staticmethod
    def empty(n_features: int, cross: bool = False) -> Moments:
        """Return the moments of an empty set of vectors."""
        return Moments(
            0,
            np.zeros(n_features),
            np.zeros((n_features, n_features) if cross else n_features),
        )

    def __add__(self, other: Moments) -> Moments:
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        delta_squared = (
            np.outer(delta, delta) if self.scatter.ndim == 2 else delta * delta
        )
        scatter = self.scatter + other.scatter + delta_squared * (self.n * other.n / n)
        return Moments(n, self.mean + delta * (other.n / n), scatter)

    @property
    def std(self) -> np.ndarray:
        """The population standard deviation of each feature."""
        sum_squares = (
            self.scatter.diagonal() if self.scatter.ndim == 2 else self.scatter
        )
        return np.sqrt(sum_squares / max(self.n, 1))


class MomentsAccumulator:
    """Accumulates moments per label within one task."""

    def __init__(self, cross: bool = False):
        self._cross, self._found = cross, {}

    def add(self, rows: np.ndarray, labels: pa.Array) -> None:
        """Update the moments with a batch of labelled vectors."""
        labels = labels.dictionary_encode("encode")
        codes = labels.indices.to_numpy()
        indices_by_label = np.split(
            np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
        )
        for label, indices in zip(labels.dictionary, indices_by_label, strict=True):
            moments = Moments.of(rows[indices], self._cross)
            self._found[label] = (
                self._found[label] + moments if label in self._found else moments
            )

    def batches(self) -> list[pa.RecordBatch]:
        """Return record batches of ``(group, n, mean, scatter)`` for ``combine_moments``."""
        return (
            _to_rows(pa.array(list(self._found)), self._found.values()).to_batches()
            if self._found
            else []
        )


def group_moments(
    points: DataFrame, by: str | Labeller, *, cross: bool = False
) -> DataFrame:
    """Compute one row ``(group, n, mean, scatter)`` per group of vectors.

    ``by`` is a column name, or a function that labels the rows of a matrix with 32-bit integers.
    Each partition is pre-aggregated, so the size of a group does not affect the shuffle.
    """
    is_column = isinstance(by, str)
    schema = f"group {points.schema[by].dataType.simpleString() if is_column else 'int'}, {MOMENTS_SCHEMA}"

    def aggregate_partition(batches):
        accumulator = MomentsAccumulator(cross)
        for batch in filter(len, batches):
            rows = matrix(batch)
            accumulator.add(
                rows, batch[by] if is_column else pa.array(by(rows), pa.int32())
            )
        yield from accumulator.batches()

    partials = points.select("vec", *([by] if is_column else [])).mapInArrow(
        aggregate_partition, schema
    )
    return combine_moments(partials, cross)


def combine_moments(partials: DataFrame, cross: bool = False) -> DataFrame:
    """Merge the partial aggregates ``(group, n, mean, scatter)`` of each group."""

    def combine(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = reduce(add, (m for batch in batches for m in _from_rows(batch, cross)))
        yield from _to_rows(pa.array(key[:1]), [total]).to_batches()

    schema = partials.schema
    n_cores = partials.sparkSession.sparkContext.defaultParallelism
    if n_cores > FLAT_MERGE_CORES:
        branch = spark_partition_id() % (4 * math.isqrt(n_cores))
        partials = (
            partials.withColumn("branch", branch)
            .groupBy("group", "branch")
            .applyInArrow(combine, schema)
        )
    return partials.groupBy("group").applyInArrow(combine, schema)


def pooled_means(partials: DataFrame, by: str) -> DataFrame:
    """Compute the weighted mean ``(id, n, vec)`` per ``by`` value from rows holding the mean ``vec`` of ``n`` vectors."""
    weighted = partials.selectExpr(
        by, "array_append(transform(vec, x -> n * x), double(n)) AS vec"
    )
    return group_moments(weighted, by).selectExpr(
        "group AS id",
        "bigint(round(n * element_at(mean, -1))) AS n",
        "transform(slice(mean, 1, size(mean) - 1), x -> x / element_at(mean, -1)) AS vec",
    )


def collect_group_moments(
    points: DataFrame, by: str | Labeller, *, cross: bool = False
) -> dict:
    """Collect ``group_moments`` into a dictionary. The caller must bound the number of groups."""
    return collect_moments(group_moments(points, by, cross=cross), cross)


def collect_moments(groups: DataFrame, cross: bool = False) -> dict:
    """Collect a bounded number of rows ``(group, n, mean, scatter)`` into a dictionary keyed by group."""
    rows = groups.toArrow()
    return dict(zip(rows["group"].to_pylist(), _from_rows(rows, cross), strict=True))


def total_moments(
    points: DataFrame, n_features: int, *, cross: bool = False
) -> Moments:
    """Compute the moments of all vectors, each of length ``n_features``."""
    moments = collect_group_moments(
        points, lambda rows: np.zeros(len(rows), dtype=np.int32), cross=cross
    )
    return moments.get(0, Moments.empty(n_features, cross))


def _to_rows(groups: pa.Array, moments: Iterable[Moments]) -> pa.Table:
    n, mean, scatter = zip(
        *((m.n, m.mean, m.scatter.ravel()) for m in moments), strict=True
    )
    return table(
        {
            "group": groups,
            "n": np.array(n),
            "mean": np.array(mean),
            "scatter": np.array(scatter),
        }
    )


def _from_rows(rows: Rows, cross: bool) -> Iterator[Moments]:
    for n, mean, scatter in zip(
        values(rows, "n"), matrix(rows, "mean"), matrix(rows, "scatter"), strict=True
    ):
        yield Moments(
            int(n), mean, scatter.reshape(len(mean), -1) if cross else scatter
        )
