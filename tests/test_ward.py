"""Test that blockwise, multi-pass Ward linkage builds the same tree as merging one pair at a time."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.functions.linkage import merge_block
from kinfold.operators.batches import create_small_dataframe
from kinfold.operators.cuts import find_roots
from kinfold.operators.ward import ward_tree
from tests import frames
from tests.brute_force import geometry
from tests.compare import assert_rows_equal

# A small grid produces many duplicate points and tied distances.
grid_points = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 4)), min_size=2, max_size=25
).map(np.float64)


def get_merge_pairs(result):
    return {
        (result.partner[index], index)
        for index, root in enumerate(result.root)
        if root != index
    }


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr("kinfold.operators.ward.passes.BLOCK_CLUSTERS", 12)


@given(grid_points)
@settings(deadline=None, derandomize=True)
def test_single_block_matches_brute_force_merges(vectors):
    distances = geometry.distances(vectors)
    ids = np.arange(len(vectors))
    result = merge_block(
        ids, np.ones(len(ids)), distances**2, np.full(len(ids), np.inf), ids, np.inf
    )
    assert get_merge_pairs(result) == {merge[:2] for merge in geometry.ward(distances)}


@given(grid_points)
@settings(deadline=None, derandomize=True)
def test_partial_block_produces_subset_of_brute_force_merges(vectors):
    distances = geometry.distances(vectors)
    block_size = 2 * len(vectors) // 3
    internal_costs, external_costs = np.hsplit(
        distances[:block_size] ** 2, [block_size]
    )
    nearest_external = external_costs.min(axis=1), block_size + external_costs.argmin(
        axis=1
    )
    result = merge_block(
        np.arange(block_size),
        np.ones(block_size),
        internal_costs.copy(),
        *nearest_external,
        np.inf
    )
    assert get_merge_pairs(result) <= {merge[:2] for merge in geometry.ward(distances)}


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("max_height", [np.inf, 2.5])
def test_dense_multi_pass_tree_matches_brute_force(spark, max_height):
    vectors = np.random.default_rng(1).integers(5, size=(60, 3)).astype(float)
    vectors[::3] = vectors[1]
    tree_df = ward_tree(frames.points(spark, vectors), len(vectors), max_height)
    assert_rows_equal(tree_df, geometry.ward(geometry.distances(vectors), max_height))


@pytest.mark.parametrize("task_links", [1000, 5])
def test_find_roots_resolves_long_chain(spark, monkeypatch, task_links):
    monkeypatch.setattr("kinfold.operators.cuts.TASK_LINKS", task_links)
    edges = [(0, node, max(node - 1, 0)) for node in range(20)] + [
        (1, node, node % 2) for node in range(20)
    ]
    roots_df = find_roots(
        create_small_dataframe(spark, edges, "forest int, id bigint, parent bigint"), 20
    )
    assert_rows_equal(
        roots_df, [(forest, node, forest * (node % 2)) for forest, node, _ in edges]
    )
