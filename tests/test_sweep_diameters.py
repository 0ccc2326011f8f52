"""Test that a sweep computes cluster diameters without replicating points for each block comparison."""

import numpy as np

from kinfold.operators.cuts import NestedCuts
from kinfold.operators.sweep import Sweep
from tests import frames
from tests.brute_force import geometry
from tests.compare import assert_rows_equal
from tests.shuffles import measure_shuffle_bytes


def test_points_on_a_sphere_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr("kinfold.operators.sweep.TILE_POINTS", 16)
    vectors = np.random.default_rng(0).normal(size=(180, 400))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::5] *= 0.6
    points_df = frames.points(spark, vectors)
    clusters_by_k = {2: [0, 1, 0], 3: [0, 1, 2]}
    sweep = Sweep.of(
        points_df,
        len(vectors),
        NestedCuts(points_df.selectExpr("id", "int(id % 3) AS leaf"), clusters_by_k),
    )
    extents_df, shuffle_bytes = measure_shuffle_bytes(spark, sweep.extents)
    expected = [
        (
            k,
            cluster,
            geometry.distances(
                vectors[np.resize(leaf_to_cluster, len(vectors)) == cluster]
            ).max(),
        )
        for k, leaf_to_cluster in clusters_by_k.items()
        for cluster in range(k)
    ]
    assert_rows_equal(extents_df.select("k", "cluster", "diameter"), expected)
    assert shuffle_bytes < 2 * vectors.nbytes
