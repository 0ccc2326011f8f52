"""Tests on small inputs whose expected results can be calculated by hand."""

import numpy as np
import pytest

from kinfold.operators.assignment import Metric, SeedModel
from kinfold.operators.batches import create_small_dataframe
from kinfold.operators.cuts import cut_at_counts, cut_at_heights
from kinfold.operators.prediction import RatingModel
from kinfold.operators.ratings import RatingMatrix
from kinfold.operators.scaling import Covariance, Scaler
from kinfold.operators.sweep import Sweep
from kinfold.operators.ward import ward_tree
from tests import frames
from tests.compare import assert_rows_equal

THREE_GROUPS = [[0, 0], [0, 2], [10, 0], [10, 4], [13, 2], [40, 30]]
CELLS = [
    *(
        (1, 10, 4.0),
        (2, 10, 5.0),
        (1, 20, 2.0),
        (2, 20, 3.0),
        (3, 20, 1.0),
        (2, 30, 4.0),
        (3, 30, 2.0),
    ),
    *((3, 40, 5.0), (4, 40, 3.0), (4, 50, 4.0), (5, 60, 2.0)),
]


def cells(spark, rows):
    return create_small_dataframe(
        spark, rows, "user_id bigint, movie_id bigint, rating double"
    )


def test_z_scores_use_population_stddev(spark):
    points_df = frames.points(spark, [[1, 7], [3, 7]])
    assert_rows_equal(
        Scaler.fit(points_df, 2).transform(points_df), [(0, [-1, 0]), (1, [1, 0])]
    )


def test_scaler_rejects_mismatched_vector_lengths(spark):
    ragged_df = create_small_dataframe(
        spark, [(0, [1.0, 2.0]), (1, [1.0])], "id bigint, vec array<double>"
    )
    with pytest.raises(Exception, match="vectors of one length"):
        Scaler.fit(ragged_df, 2)


@pytest.mark.parametrize(
    "third",
    [lambda a, b: 0 * a + 0.1, lambda a, b: 0.3 * a - 7 * b],
    ids=["constant", "derived"],
)
def test_redundant_feature_makes_covariance_singular(spark, third):
    a, b = np.random.default_rng(0).normal(size=(2, 50))
    covariance = Covariance.fit(
        frames.points(spark, np.column_stack([a, b, third(a, b)])), 3
    )
    assert covariance.inverse is None
    assert Metric.of(covariance).weights.tolist() == [1, 1, 1]


def test_merge_ties_are_broken_by_smallest_ids(spark):
    merges = [
        (0, 1, 4, 2),
        (2, 4, 13, 2),
        (2, 3, 15, 3),
        (0, 2, 292.8, 5),
        (0, 5, 9610.6 / 3, 6),
    ]
    assert_rows_equal(
        ward_tree(frames.points(spark, THREE_GROUPS), 6),
        [(a, b, cost**0.5, n) for a, b, cost, n in merges],
    )


def test_height_cut_threshold_is_exclusive(spark):
    points_df = frames.points(spark, THREE_GROUPS)
    expected_roots = [[0, 1, 2, 3, 4, 5], [0, 0, 2, 2, 2, 5]]
    cuts_df = cut_at_heights(ward_tree(points_df, 6), points_df, 6, [2, 4])
    assert_rows_equal(
        cuts_df, [(*index, root) for index, root in np.ndenumerate(expected_roots)]
    )


def test_extents_and_densities(spark):
    points_df = frames.points(spark, THREE_GROUPS)
    sweep = Sweep.of(
        points_df, 6, cut_at_counts(ward_tree(points_df, 6), points_df, 6, [3, 7])
    )
    expected = [
        (3, 0, 2, [0, 1], 1, 2, 2, 0.5),
        (3, 1, 3, [11, 2], 5**0.5, 4, 0.6, 0.1875),
        (3, 2, 1, [40, 30], 0, 0, np.inf, np.inf),
    ]
    assert_rows_equal(sweep.extents(), expected)


@pytest.mark.parametrize(
    ("threshold", "clusters"),
    [(30, [0, 1, 0, 1, None]), (1.8, [None, None, 0, 1, None])],
)
def test_assignment_threshold_scales_with_point_stddev(spark, threshold, clusters):
    points_df = frames.points(spark, [[2, 1], [-2, -1], [1, -1], [-1, 1], [0, 0]])
    metric = Metric(Scaler(np.zeros(2), np.ones(2)), np.array([9 / 4, 9 / 10]))
    model = SeedModel(metric, np.array([[2.0, 0], [-2, 0], [50, 50]]), threshold)
    distances = np.sqrt([0.9, 0.9, 3.15, 3.15, 9])
    stddevs = [0.5, 0.5, 1, 1, 0]
    assert_rows_equal(
        model.assign(points_df),
        zip(range(5), [0, 1, 0, 1, 0], distances, stddevs, clusters, strict=True),
    )
    assert [moments.n for moments in model.member_moments(points_df)] == [
        clusters.count(seed) for seed in range(3)
    ]


def test_dense_columns_keep_every_movie(spark):
    expected = [(10, 4, 0), (20, 2, 1), (30, 0, 2), (40, 0, 5), (50, 0, 0), (60, 0, 0)]
    assert_rows_equal(
        RatingMatrix.of(cells(spark, CELLS)).dense_columns([1, 3]), expected
    )


def test_weighted_predictions_and_fallbacks(spark):
    clusters = [(movie_id, int(movie_id in (40, 50))) for movie_id in range(10, 80, 10)]
    matrix = RatingMatrix.of(cells(spark, [*CELLS, (1, 70, 0.0)]))
    model = RatingModel.fit(
        matrix,
        create_small_dataframe(spark, clusters, "movie_id bigint, cluster bigint"),
    )
    expected = [
        (1, 30, 108 / 34, "weighted", 34),
        (1, 10, 210 / 64, "weighted", 64),
        (1, 40, 1.6, "zero_weight", 0),
        (5, 10, 1.8, "zero_weight", 0),
        (1, 70, 0, "zero_weight", 0),
        (9, 20, 1.2, "unknown_user", 0),
        (None, 20, 1.2, "unknown_user", 0),
        (9, 99, 0, "unknown_item", 0),
    ]
    requests_df = create_small_dataframe(
        spark, [row[:2] for row in expected], "user_id bigint, movie_id bigint"
    )
    assert_rows_equal(model.predict(requests_df), expected)
    assert model.predict(
        requests_df.filter("movie_id = 30"), "cosine"
    ).first().prediction == pytest.approx(2.909953)
