"""Test tiled sparse dot products against a dense matrix reference for each tile layout."""

from functools import partial
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.functions import ranking
from kinfold.functions.sparse import Tile
from kinfold.operators.batches import create_small_dataframe
from kinfold.operators.extents import sparse_group_extents
from kinfold.operators.products import pair_products, reduce_neighbors, reduce_products
from kinfold.operators.similarity import find_most_similar, find_similar_pairs
from kinfold.operators.sparse_vectors import SparseVectors
from tests import frames
from tests.brute_force import geometry
from tests.compare import assert_rows_equal

LAYOUTS = {
    "shared_tile": {},
    "few_blocks": {"BLOCK_ITEMS": 8},
    "many_blocks": {"BLOCK_ITEMS": 4, "FEW_BLOCKS": 1},
    "split_tiles": {"BLOCK_ITEMS": 8, "BLOCK_ENTRIES": 24, "SMALL_SHARE": 0.5},
}
GROUPS = np.array([0] * 20 + [-1] * 5 + [2, 2, 3, 3, 4])


@pytest.fixture(params=LAYOUTS)
def layout(request, monkeypatch):
    monkeypatch.setattr("kinfold.functions.sparse.SUMS_AT_ONCE", 16)
    for name, value in LAYOUTS[request.param].items():
        monkeypatch.setattr(f"kinfold.operators.tiling.{name}", value)


@pytest.fixture(scope="module")
def rows():
    """Return a mostly zero matrix with two dense rows, a nearly dense column, duplicate rows and two zero rows."""
    rng = np.random.default_rng(3)
    nonzero_mask = rng.random((30, 24)) < 0.15
    nonzero_mask[:2], nonzero_mask[:26, 0] = True, True
    rows = rng.integers(1, 11, size=nonzero_mask.shape) / 2 * nonzero_mask
    rows[10:15], rows[[6, 28]] = rows[10], 0
    return rows


def make_grouped_vectors(spark, rows, groups=GROUPS):
    return frames.make_sparse_vectors(spark, rows).in_groups(
        create_small_dataframe(spark, enumerate(groups), "id long, group long")
    )


def test_pair_products_matches_dense_reference(spark, rows, layout):
    pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if GROUPS[a] == GROUPS[b] and rows[a] @ rows[b]
    ]
    expected = [
        (a, b, rows[a] @ rows[b], np.count_nonzero(rows[a] * rows[b])) for a, b in pairs
    ]
    assert_rows_equal(pair_products(make_grouped_vectors(spark, rows)), expected)


def test_reduce_neighbors_matches_dense_reference(spark, rows, layout):
    probes = list(product([0, 3, 6, 12, 21, 27, 29], [0, 1, 5]))
    expected = [
        (a, dim, b, rows[b, dim], rows[a] @ rows[b], rows[b] @ rows[b])
        for a, dim in probes
        for b in np.flatnonzero((GROUPS == GROUPS[a]) & (rows[:, dim] > 0))
    ]
    probes_df = create_small_dataframe(
        spark, [*probes, (99, 0), (0, 99)], "id bigint, dim bigint"
    )
    schema = "a bigint, dim bigint, b bigint, value double, dot double, square_b double"
    assert_rows_equal(
        reduce_neighbors(
            make_grouped_vectors(spark, rows), probes_df, iter, schema, ["square"]
        ),
        expected,
    )


def test_find_most_similar_matches_dense_reference(spark, rows, layout):
    normalized = rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    expected = []
    for a, cosines in enumerate(normalized @ normalized.T):
        top_neighbors = [
            b
            for b in np.argsort(-cosines.round(9), kind="stable")
            if b != a and cosines[b]
        ][:3]
        expected += [
            (a, rank, b, cosines[b]) for rank, b in enumerate(top_neighbors, start=1)
        ]
    assert_rows_equal(
        find_most_similar(frames.make_sparse_vectors(spark, rows), 3).drop("n_common"),
        expected,
    )


def test_reduce_products_skips_pairs_where_neither_vector_matches_filter(
    spark, rows, layout
):
    pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if {a, b} & {1, 3, 4, 22} and rows[a] @ rows[b]
    ]
    actual_df = reduce_products(
        frames.make_sparse_vectors(spark, rows),
        iter,
        "a long, b long",
        wanted="id IN (1, 3, 4, 22)",
    )
    assert_rows_equal(actual_df, pairs)


def test_find_similar_pairs_matches_dense_reference(spark, rows, layout, monkeypatch):
    monkeypatch.setattr("kinfold.functions.sparse.BUSY_DIMENSIONS", 3)
    normalized = rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    expected = [
        (a, b, normalized[a] @ normalized[b])
        for a, b in combinations(range(len(rows)), 2)
        if normalized[a] @ normalized[b] >= 0.3
    ]
    assert_rows_equal(
        find_similar_pairs(frames.make_sparse_vectors(spark, rows), 0.3), expected
    )


def test_hot_user_does_not_force_all_pairs_comparison(spark):
    other_ratings_expr = "inline(transform(sequence(1, 5), n -> struct(1 + pmod(xxhash64(id, n), 2000), 3D)))"
    movies = spark.range(400)
    entries = movies.selectExpr("id", "0L AS dim", "3D AS value").union(
        movies.selectExpr("id", other_ratings_expr)
    )
    vectors = SparseVectors.of(entries.distinct())
    generate_candidates = partial(Tile.close_products, min_cosine=0.3)
    assert pair_products(vectors).count() == 400 * 399 / 2
    assert (
        reduce_products(
            vectors, iter, "a bigint", ["square"], pairs_of=generate_candidates
        ).count()
        < 400 * 399 / 2 / 20
    )


def test_group_extents_when_farthest_pair_excludes_max_norm_vector(spark, layout):
    rows = np.array(
        [
            [3, 3, 0],
            [4, 0, 0],
            [4, 0, 0],
            [0, 4, 1],
            [1, 1, 1],
            [1, 1, 1],
            [0, 0, 0],
            [0, 2, 0],
            [5, 0, 0],
        ]
    )
    groups = np.array([0, 0, 0, 0, 1, 1, 2, 2, 3])
    expected = [
        (group, *geometry.extents(rows[groups == group])[:3]) for group in range(4)
    ]
    assert_rows_equal(
        sparse_group_extents(make_grouped_vectors(spark, rows, groups)), expected
    )


@given(st.lists(st.integers(0, 3), min_size=28, max_size=28), st.integers(1, 8))
@settings(deadline=None, derandomize=True)
def test_accumulator_emits_only_top_n_neighbors_despite_ties(scores, n):
    (a, b), scores = np.triu_indices(8, 1), np.float64(scores)
    accumulator = ranking.TopNeighborsAccumulator(n)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranking, "CANDIDATES_AT_ONCE", 20)
        for start in range(3):
            accumulator.add(
                {"a": a[start::3], "b": b[start::3], "score": scores[start::3]}
            )
    (top_neighbors,) = accumulator.batches()
    score_matrix = np.full((8, 8), -1.0)
    score_matrix[a, b] = score_matrix[b, a] = scores
    expected = np.argsort(-score_matrix, axis=1, kind="stable")[:, : min(n, 7)]
    assert top_neighbors["b"].reshape(8, -1).tolist() == expected.tolist()
