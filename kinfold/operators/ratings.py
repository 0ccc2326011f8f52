"""Build the sparse movie-by-user matrix from rating events. Missing cells are treated as 0."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from kinfold.operators.joins import constant_join_key, is_broadcast, lookup
from kinfold.operators.sparse_vectors import SparseVectors
from kinfold.runtime import (
    checkpoint,
    checkpoint_and_count,
    run_concurrently,
    scratch_table,
)

RATING_KEY = ("user_id", "movie_id")


def rating_order_key() -> Column:
    """Return the sort key for a user-movie pair's events: timestamp, then rating. A null rating counts as 0."""
    return struct("rated_at", coalesce("rating", lit(0.0)).alias("rating"))


def get_latest_ratings(events: DataFrame) -> DataFrame:
    """Return the latest ``(user_id, movie_id, rating, rated_at)`` for each user-movie pair.

    Ties are broken by the highest rating. A rating of 0 means unrated.
    """
    latest = events.groupBy(*RATING_KEY).agg(F.max(rating_order_key()).alias("winner"))
    return latest.select(*RATING_KEY, "winner.rating", "winner.rated_at")


def materialize_latest_ratings(events: DataFrame) -> DataFrame:
    """Checkpoint the result of ``get_latest_ratings``, without timestamps, for repeated reads."""
    return checkpoint(get_latest_ratings(events).drop("rated_at"))


def get_rating_changes(existing: DataFrame, events: DataFrame) -> DataFrame:
    """Return the events to upsert into the ``existing`` ratings, one per pair, with ``old_rating`` (null for inserts)."""
    incoming, n_incoming = checkpoint_and_count(get_latest_ratings(events))
    affected = lookup(
        existing,
        incoming.select(*RATING_KEY),
        RATING_KEY,
        "semi",
        rows=n_incoming,
        unique=True,
    )
    joined = incoming.join(
        affected.select(*RATING_KEY, rating_order_key().alias("old")),
        list(RATING_KEY),
        "left",
    )
    changes = joined.filter(isnull("old") | (rating_order_key() > col("old")))
    return changes.select(*incoming.columns, col("old.rating").alias("old_rating"))


def to_sparse_entries(cells: DataFrame) -> DataFrame:
    """Convert matrix cells to sparse vector entries, with one vector per movie."""
    return cells.selectExpr("movie_id AS id", "user_id AS dim", "rating AS value")


@dataclass(frozen=True)
class RatingMatrix:
    """A sparse matrix of ``cells`` with statistics for both axes, which include ids that only have zero ratings.

    ``movies`` and ``users`` describe each row and column: ``n_rated`` (nonzero count), ``total`` (sum),
    ``square`` (sum of squares) and ``is_even`` (whether all its stored cells are equal).
    """

    cells: DataFrame
    movies: DataFrame
    users: DataFrame
    n_movies: int
    n_users: int

    @staticmethod
    def of(cells: DataFrame) -> RatingMatrix:
        """Build a matrix and its axis statistics from ``cells``, which are read many times and should be materialized."""
        cells = cells.select(*RATING_KEY, "rating")

        def summarize_axis(key: str) -> tuple[DataFrame, int]:
            return checkpoint_and_count(
                cells.groupBy(key).agg(
                    expr("count_if(rating != 0) AS n_rated"),
                    expr("sum(rating) AS total"),
                    expr("sum(rating * rating) AS square"),
                    expr("min(rating) = max(rating) AS is_even"),
                )
            )

        (movies, n_movies), (users, n_users) = run_concurrently(
            cells.sparkSession,
            lambda: summarize_axis("movie_id"),
            lambda: summarize_axis("user_id"),
        )
        return RatingMatrix(cells, movies, users, n_movies, n_users)

    @staticmethod
    def from_events(events: DataFrame) -> RatingMatrix:
        """Build the matrix from the latest rating of each user-movie pair."""
        return RatingMatrix.of(materialize_latest_ratings(events))

    @property
    def rated(self) -> DataFrame:
        """The nonzero cells."""
        return self.cells.filter("rating != 0")

    @property
    def row_mean(self) -> Column:
        """A column expression on ``movies`` for the mean rating over all users, zeros included."""
        return try_divide("total", lit(self.n_users)).alias("row_mean")

    def rated_with(self, movie_attrs: DataFrame, user_attrs: DataFrame) -> DataFrame:
        """Join the nonzero cells to ``movie_attrs`` (one row per movie) and ``user_attrs`` (one row per user)."""
        cells = lookup(self.rated, movie_attrs, "movie_id", rows=self.n_movies)
        return lookup(
            cells, user_attrs, "user_id", rows=self.n_users, sample_from=self.rated
        )

    def dense_columns(self, user_ids: Sequence[int]) -> DataFrame:
        """Pivot a few users' ratings to one row per movie and one column per user id, filling missing ratings with 0."""
        return (
            self.cells.groupBy("movie_id")
            .pivot("user_id", list(user_ids))
            .max("rating")
            .fillna(0.0)
        )

    def movie_means(self) -> DataFrame:
        """Return ``(movie_id, n_raters, row_mean, rater_mean, norm)`` for each movie."""
        return self.movies.select(
            "movie_id",
            col("n_rated").alias("n_raters"),
            self.row_mean,
            try_divide("total", "n_rated").alias("rater_mean"),
            sqrt("square").alias("norm"),
        )

    def user_scales(self) -> DataFrame:
        """Return ``(user_id, mean, factor)`` over all movies; ``factor`` is 1 / stddev, or 0 for a constant column."""
        n = lit(float(self.n_movies))
        total = col("total")
        has_variance = (col("n_rated") > 0) & ~((col("n_rated") == n) & col("is_even"))
        factor = when(
            has_variance, try_divide(n, sqrt(n * col("square") - total * total))
        ).otherwise(0.0)
        return self.users.select(
            "user_id", try_divide(total, n).alias("mean"), factor.alias("factor")
        )

    def vectors(self) -> SparseVectors:
        """Return the movie rating vectors as a single group."""
        items = self.movies.selectExpr(
            "movie_id AS id", "n_rated AS n_entries", "square"
        )
        return SparseVectors(
            to_sparse_entries(self.rated),
            items.withColumn("group", constant_join_key()),
            self.n_movies,
        )

    @cached_property
    def scaled_vectors(self) -> SparseVectors:
        """The movie rating vectors with every user's column divided by its standard deviation.

        Columns are not mean-centered, as that would make the matrix dense without changing any distance.
        """
        factors = self.user_scales().drop("mean")
        with_factors = lookup(self.cells, factors, "user_id", rows=self.n_users)
        entries = to_sparse_entries(
            with_factors.withColumn("rating", expr("rating * factor"))
        )
        # Unless the entries are materialized, every read repeats the join.
        return SparseVectors.of(
            entries if is_broadcast(factors, self.n_users) else scratch_table(entries)
        )
