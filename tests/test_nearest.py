"""Test that nearest-neighbor search has bounded shuffle volume and loses no recall when it splits a cell."""

import numpy as np
import pytest

from kinfold.functions.distances import NearestRowIndex, squared_distances
from kinfold.operators.nearest import nearest_neighbors
from kinfold.runtime import checkpoint
from tests import frames
from tests.shuffles import measure_shuffle_bytes


def compute_recall(neighbors, rows, n):
    distances = np.sqrt(squared_distances(rows, rows))
    assert sorted(neighbors.id) == np.repeat(np.arange(len(rows)), n).tolist()
    assert not neighbors.duplicated(["id", "neighbor_id"]).any()
    np.testing.assert_allclose(
        neighbors.distance, distances[neighbors.id, neighbors.neighbor_id]
    )
    return (
        neighbors.distance <= np.sort(distances, axis=1)[neighbors.id, n] + 1e-9
    ).mean()


def test_neighbor_search_has_bounded_shuffle_volume(spark, monkeypatch):
    monkeypatch.setattr("kinfold.operators.nearest.CELL_POINTS", 8)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(16, 400))[rng.integers(16, size=1600)] + rng.normal(
        size=(1600, 400)
    )
    points = checkpoint(frames.points(spark, vectors))
    neighbors, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: nearest_neighbors(points, 5, 0.95, 256, 0).toArrow().to_pandas()
    )
    assert compute_recall(neighbors, vectors, 5) >= 0.9
    assert shuffle_bytes < 7 * vectors.nbytes


def test_oversized_cells_are_searched_exhaustively(spark, monkeypatch):
    monkeypatch.setattr("kinfold.operators.nearest.HELD_POINTS", 70)
    vectors = np.random.default_rng(1).normal(size=(300, 20))
    neighbors = (
        nearest_neighbors(frames.points(spark, vectors), 5, 1.0, len(vectors), 0)
        .toArrow()
        .to_pandas()
    )
    assert compute_recall(neighbors, vectors, 5) == 1


@pytest.mark.parametrize("count", [1, 3, 33, 700])
def test_nearest_row_index_matches_brute_force(count):
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(300, 6))
    vectors = rng.normal(size=(count, 6))
    actual = np.sort(
        NearestRowIndex(vectors).closest(queries, 4)[2].reshape(len(queries), -1)
    )
    np.testing.assert_allclose(
        actual, np.sort(np.sqrt(squared_distances(queries, vectors)))[:, :4]
    )
