"""Test that fitting and evaluating on a fold avoids unnecessary shuffles of the training ratings."""

import pytest

from kinfold.operators.prediction import RatingModel
from kinfold.operators.ratings import RatingMatrix
from kinfold.runtime import checkpoint
from tests.compare import assert_rows_equal
from tests.shuffles import measure_shuffle_bytes


@pytest.fixture
def cells(spark, monkeypatch):
    """Return ratings of 40 movies by 500 users. Only the movies fit under the broadcast threshold."""
    monkeypatch.setattr("kinfold.operators.joins.BROADCAST_BYTES", 5000)
    rating_expr = "double(1 + pmod(hash(id), 5)) AS rating"
    return spark.range(20_000).selectExpr(
        "id DIV 40 AS user_id", "id % 40 AS movie_id", rating_expr, "id % 41 AS fold"
    )


def test_held_out_prediction_skips_existing_rating_lookup(spark, cells):
    matrix = RatingMatrix.of(cells.filter("fold != 0"))
    test_df = cells.filter("fold = 0")
    model = RatingModel.fit(
        matrix, matrix.movies.selectExpr("movie_id", "greatest(movie_id, 2) AS cluster")
    )
    expected, bytes_with_lookup = measure_shuffle_bytes(
        spark, lambda: model.predict(test_df).collect()
    )
    actual_df, bytes_without_lookup = measure_shuffle_bytes(
        spark, lambda: checkpoint(model.predict(test_df, held_out=True))
    )
    assert_rows_equal(actual_df, expected)
    assert bytes_without_lookup < bytes_with_lookup / 2


def test_rereading_scaled_vectors_does_not_shuffle(spark, cells):
    assert (
        measure_shuffle_bytes(
            spark, RatingMatrix.of(cells).scaled_vectors.entries.toArrow
        )[1]
        == 0
    )
