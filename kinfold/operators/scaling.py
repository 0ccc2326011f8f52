"""Z-score standardization, covariance of standardized features, and principal components."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.arrays import table, values
from kinfold.operators.batches import map_vectors
from kinfold.operators.moments import Moments, total_moments

# At or above this condition number, rounding error dominates the inverse.
SINGULAR_CONDITION = 1e13


@dataclass(frozen=True, eq=False)
class Scaler:
    """Standardize features by their mean and population standard deviation. Constant features map to 0."""

    mean: np.ndarray
    std: np.ndarray

    @staticmethod
    def of(moments: Moments) -> Scaler:
        """Create a scaler from precomputed moments."""
        return Scaler(moments.mean, moments.std)

    @staticmethod
    def fit(points: DataFrame, n_features: int) -> Scaler:
        """Fit a scaler on vectors of length ``n_features``."""
        return Scaler.of(total_moments(points, n_features))

    @staticmethod
    def from_frame(df: DataFrame) -> Scaler:
        """Load a scaler from a DataFrame produced by ``to_frame``."""
        rows = df.toArrow().sort_by("feature_pos")
        return Scaler(values(rows, "mean"), values(rows, "std"))

    def to_frame(
        self, spark: SparkSession, features: Sequence[str], **extra_columns: np.ndarray
    ) -> DataFrame:
        """Return a DataFrame with one row per feature, including any extra per-feature columns."""
        columns = {
            "feature_pos": np.arange(len(features), dtype=np.int32),
            "feature": list(features),
        }
        return spark.createDataFrame(
            table(columns | {"mean": self.mean, "std": self.std} | extra_columns)
        ).coalesce(1)

    @property
    def factor(self) -> np.ndarray:
        """The per-feature scale factor: ``1 / std``, or 0 for constant features."""
        return np.divide(1.0, self.std, out=np.zeros_like(self.std), where=self.std > 0)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return the z-scores of a vector or of each row of a matrix."""
        scores = rows - self.mean
        scores *= self.factor
        scores += 0.0  # Normalize -0.0 to 0.0 so that equal scores are byte-identical.
        return scores

    def score_moments(self, moments: Moments) -> Moments:
        """Convert the per-feature moments of raw vectors to the moments of their z-scores."""
        return Moments(
            moments.n, self.scores(moments.mean), moments.scatter * self.factor**2
        )

    def transform(self, points: DataFrame) -> DataFrame:
        """Replace ``vec`` with its z-scores."""
        return map_vectors(
            points, lambda rows: {"vec": self.scores(rows)}, "vec array<double>"
        )


@dataclass(frozen=True, eq=False)
class Covariance:
    """The sample covariance of ``n`` standardized vectors. ``matrix`` is None if ``n < 2``."""

    n: int
    scaler: Scaler
    matrix: np.ndarray | None

    @staticmethod
    def fit(points: DataFrame, n_features: int) -> Covariance:
        """Fit the scaler and the covariance in a single pass over the raw vectors."""
        moments = total_moments(points, n_features, cross=True)
        scaler = Scaler.of(moments)
        if moments.n < 2:
            return Covariance(moments.n, scaler, None)
        return Covariance(
            moments.n,
            scaler,
            moments.scatter * np.outer(scaler.factor, scaler.factor) / (moments.n - 1),
        )

    @cached_property
    def inverse(self) -> np.ndarray | None:
        """The inverse matrix, or None if the covariance is undefined or singular."""
        if self.n <= len(self.scaler.mean):
            return None
        try:
            inverse = np.linalg.inv(self.matrix)
        except np.linalg.LinAlgError:
            return None
        condition_number = np.linalg.norm(self.matrix, 1) * np.linalg.norm(inverse, 1)
        return (
            (inverse + inverse.T) / 2 if condition_number < SINGULAR_CONDITION else None
        )

    def principal_axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all eigenvalues in descending order and their unit eigenvectors as rows.

        Both arrays are empty if there is no variance. Each axis is oriented so that its
        largest-magnitude loading is positive, which makes the coordinates reproducible.
        """
        if self.matrix is None or not self.matrix.any():
            return np.empty(0), np.empty((0, len(self.scaler.mean)))
        eigenvalues, eigenvectors = np.linalg.eigh(self.matrix)
        axes = eigenvectors.T[::-1]
        signs = np.sign(
            np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
        )
        return np.maximum(eigenvalues[::-1], 0.0), axes * signs
