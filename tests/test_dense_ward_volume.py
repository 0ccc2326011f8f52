"""Test that multi-block Ward clustering does not replicate the vectors for every block pair."""

from types import SimpleNamespace

import numpy as np
import pytest

from kinfold.operators.copies import (
    deduplicate_vectors,
    deduplicate_vectors_low_shuffle,
)
from kinfold.operators.cuts import cut_at_counts
from kinfold.operators.sweep import Sweep
from kinfold.operators.ward import passes, ward_tree
from kinfold.runtime import checkpoint
from tests import frames
from tests.brute_force import geometry
from tests.compare import assert_rows_equal
from tests.shuffles import measure_shuffle_bytes, measure_stored_bytes


def test_full_pass_shuffles_each_vector_once(spark, monkeypatch):
    monkeypatch.setattr("kinfold.operators.ward.passes.BLOCK_CLUSTERS", 10)
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.normal(size=(60, 500)), (2, 1)) + 0.1 * rng.normal(
        size=(120, 500)
    )
    points = checkpoint(frames.points(spark, vectors))
    tree, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: ward_tree(points, len(vectors), 10.0)
    )
    assert_rows_equal(tree, geometry.ward(geometry.distances(vectors), 10.0))
    assert shuffle_bytes < 5 * vectors.nbytes


def test_slow_frontier_with_many_blocks_avoids_extra_full_passes(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr("kinfold.operators.ward.passes.BLOCK_CLUSTERS", 40)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(480, 30)) * rng.uniform(0.7, 1.3, size=(480, 1))
    with caplog.at_level("INFO", "kinfold"):
        tree = ward_tree(frames.points(spark, vectors), len(vectors), 7.0)
    assert_rows_equal(tree, geometry.ward(geometry.distances(vectors), 7.0))
    passes = [
        record.args[1:]
        for record in caplog.records
        if record.msg.startswith("Ward pass")
    ]
    assert (
        sum(pass_type == "full" and n_active > 7 * 40 for pass_type, n_active in passes)
        <= 2
    )


def test_full_tree_with_many_blocks_has_bounded_shuffle_and_storage(spark, monkeypatch):
    monkeypatch.setattr("kinfold.operators.ward.passes.BLOCK_CLUSTERS", 40)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 20)) @ rng.normal(size=(20, 1000))
    points = checkpoint(frames.points(spark, vectors))
    baseline_bytes = measure_stored_bytes(spark)
    tree, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: ward_tree(points, len(vectors))
    )
    stored_bytes = measure_stored_bytes(spark) - baseline_bytes
    assert_rows_equal(tree, geometry.ward(geometry.distances(vectors)))
    assert shuffle_bytes < 3 * vectors.nbytes
    assert stored_bytes < 6 * vectors.nbytes


def test_unique_vectors_are_shuffled_only_for_block_partitioning(spark, monkeypatch):
    monkeypatch.setattr("kinfold.operators.ward.passes.BLOCK_CLUSTERS", 40)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(70, 20)) @ rng.normal(size=(20, 2000))
    vectors[[5, 31]] = vectors[12]
    points = checkpoint(frames.points(spark, vectors))
    baseline_bytes = measure_stored_bytes(spark)
    tree, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: ward_tree(points, len(vectors))
    )
    stored_bytes = measure_stored_bytes(spark) - baseline_bytes
    assert_rows_equal(tree, geometry.ward(geometry.distances(vectors)))
    assert shuffle_bytes < 1.5 * vectors.nbytes
    assert stored_bytes < 3.2 * vectors.nbytes


def test_cut_centroids_do_not_rematerialize_vectors(spark):
    vectors = (
        np.random.default_rng(4).normal(size=(60, 2000))
        + 10 * (np.arange(60) % 2)[:, None]
    )
    points = checkpoint(frames.points(spark, vectors))
    cuts = cut_at_counts(ward_tree(points, len(vectors)), points, len(vectors), [2])
    baseline_bytes = measure_stored_bytes(spark)
    centroids = [
        leaf.mean for leaf in Sweep.of(points, len(vectors), cuts, stored=True).leaves
    ]
    assert measure_stored_bytes(spark) - baseline_bytes < 0.1 * vectors.nbytes
    np.testing.assert_allclose(
        centroids, [vectors[::2].mean(axis=0), vectors[1::2].mean(axis=0)], atol=1e-12
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_low_shuffle_deduplication_matches_standard_deduplication(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("kinfold.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    points = frames.points(spark, [[1, 2], [3, 4], [1, 2], [5, 6], [1, 2], [7, 8]])
    points = checkpoint(points.union(points.filter("id = 3")))
    actual = deduplicate_vectors_low_shuffle(points)
    expected = deduplicate_vectors(points)
    assert actual.count == expected.count == 4
    assert sorted(actual.originals.collect()) == sorted(expected.originals.collect())
    assert sorted(actual.members.collect()) == sorted(expected.members.collect())


def test_vectors_are_not_reshuffled_on_every_frontier_stall(spark, monkeypatch):
    monkeypatch.setattr("kinfold.operators.ward.passes.BLOCK_CLUSTERS", 12)
    # A four-cluster frontier merges away at most a third of a block, so every frontier pass counts as slow.
    monkeypatch.setattr(
        "kinfold.operators.ward.front.passes",
        SimpleNamespace(**vars(passes) | {"BLOCK_CLUSTERS": 4}),
    )
    monkeypatch.setattr("kinfold.operators.ward.dense.SLOW_FRONT_SHARE", 1 / 3)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(48, 4000)) * rng.uniform(0.9, 1.1, size=(48, 1))
    points = checkpoint(frames.points(spark, vectors))
    tree, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: ward_tree(points, len(vectors))
    )
    assert_rows_equal(tree, geometry.ward(geometry.distances(vectors)))
    # Allow one shuffle of the vectors for the first full pass, one for all stalls combined, plus the final block.
    assert shuffle_bytes < 2.25 * vectors.nbytes
