"""Test that silhouette scores use all pairwise distances without replicating the vectors for every block pair."""

import numpy as np

from kinfold.operators.cuts import NestedCuts
from kinfold.operators.sweep import Sweep
from kinfold.runtime import checkpoint
from tests import frames
from tests.brute_force import geometry
from tests.compare import assert_rows_equal
from tests.shuffles import measure_shuffle_bytes


def test_silhouettes_shuffle_each_vector_once(spark, monkeypatch):
    monkeypatch.setattr("kinfold.operators.sweep.TILE_POINTS", 11)
    vectors = np.random.default_rng(0).normal(size=(120, 500))
    labels = np.arange(120) % 2
    points = frames.points(spark, vectors)
    sweep = Sweep.of(
        points,
        len(vectors),
        NestedCuts(points.selectExpr("id", "int(id % 2) AS leaf"), {2: [0, 1]}),
    )
    actual_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: checkpoint(sweep.silhouettes())
    )

    distances = geometry.distances(vectors)
    same_cluster = labels[:, None] == labels
    mean_intra = (distances * same_cluster).sum(axis=1) / 59
    mean_inter = (distances * ~same_cluster).sum(axis=1) / 60
    scores = (mean_inter - mean_intra) / np.maximum(mean_intra, mean_inter)
    assert_rows_equal(
        actual_df,
        [(2, cluster, 60, scores[labels == cluster].mean()) for cluster in (0, 1)],
    )
    assert shuffle_bytes < 2 * vectors.nbytes
