"""Tiled recommendations against dense matrix algebra, and what travels to the tiles."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from kinfold.operators.batches import create_small_dataframe
from kinfold.operators.prediction import RatingModel
from kinfold.operators.ratings import RatingMatrix
from kinfold.operators.recommendation import recommend, build_tile_inputs
from tests.compare import assert_rows_equal


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    limits = {
        "TILE_RATINGS": 12,
        "TILE_CANDIDATES": 6,
        "TILES_PER_SENDER": 3,
        "PRODUCTS_AT_ONCE": 10,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"kinfold.operators.recommendation.{name}", value)


def make_single_cluster_model(spark, ratings):
    """The model of a user-by-movie matrix."""
    cells = [
        (user, movie, ratings[user, movie]) for user, movie in np.argwhere(ratings)
    ]
    matrix = RatingMatrix.of(
        create_small_dataframe(
            spark, cells, "user_id bigint, movie_id bigint, rating double"
        )
    )
    return RatingModel.fit(
        matrix, matrix.movies.selectExpr("movie_id", "int(movie_id & 0) AS cluster")
    )


def test_chosen_users_beside_a_hit_and_a_very_active_user(spark):
    random = np.random.default_rng(0)
    chance = np.full((40, 30), 0.04)
    chance[0], chance[:, 0] = 0.8, 0.7
    ratings = (
        random.integers(1, 11, chance.shape)
        / 2
        * (random.random(chance.shape) < chance)
    )
    dots, expected = ratings.T @ ratings, []
    for user in range(0, 40, 2):
        weight, weighted = (ratings[user] > 0) @ dots, ratings[user] @ dots
        unrated = np.flatnonzero((weight > 0) & (ratings[user] == 0)).tolist()
        best = sorted(
            unrated,
            key=lambda movie: (
                -round(weighted[movie] / weight[movie], 9),
                -weight[movie],
            ),
        )[:2]
        expected += [
            (user, rank, movie, weighted[movie] / weight[movie])
            for rank, movie in enumerate(best, 1)
        ]
    assert_rows_equal(
        recommend(
            make_single_cluster_model(spark, ratings),
            2,
            spark.range(0, 40, 2).toDF("user_id"),
        ),
        expected,
    )


def test_a_row_travels_only_to_the_tiles_that_can_use_it(spark):
    """In a ring, each movie has two raters and two neighbors, however many blocks there are."""
    ring = np.eye(120) + np.roll(np.eye(120), 1, axis=1)
    ratings, weights = build_tile_inputs(make_single_cluster_model(spark, ring))
    assert ratings.count() <= 3 * 240
    assert weights.select(F.sum(size("dot"))).first()[0] <= 2 * 240
