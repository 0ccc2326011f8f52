"""Item-based rating prediction within movie clusters.

A prediction is the mean of the user's ratings in the movie's cluster, the movie itself included,
each weighted by how similar that *neighbor* is to the movie. The fallbacks, in order:

==================  ==========================================  ======================
``reason``          when                                        prediction
==================  ==========================================  ======================
``unknown_item``    the movie is not in the matrix              0
``unknown_user``    the user is null or not in the matrix       the movie's row mean
``zero_weight``     no neighbor has any weight                  the movie's row mean
==================  ==========================================  ======================

No table of movie pairs is materialized: the task that multiplies two blocks of movies also
aggregates the neighbor ratings for the corresponding requests (``operators.products``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, stack, xxhash64

from kinfold.functions.arrays import Columns, run_starts
from kinfold.functions.sparse import cosines
from kinfold.operators.joins import lookup
from kinfold.operators.products import reduce_neighbors
from kinfold.operators.ratings import RATING_KEY, RatingMatrix, to_sparse_entries
from kinfold.operators.sparse_vectors import SparseVectors
from kinfold.runtime import checkpoint, checkpoint_and_count


@dataclass(frozen=True)
class Weighting:
    """A neighbor weighting scheme. ``weigh`` computes a batch's weights from ``dot`` and the movie columns in ``traits``."""

    weigh: Callable[[Columns], np.ndarray]
    traits: tuple[str, ...] = ()

    @staticmethod
    def within(column: str) -> Weighting:
        """Weight neighbors by dot product if they match the movie on ``column``, and by 0 otherwise."""
        return Weighting(
            lambda pairs: pairs["dot"] * (pairs[f"{column}_a"] == pairs[f"{column}_b"]),
            (column,),
        )


WEIGHTINGS = {
    "dot": Weighting(lambda pairs: pairs["dot"]),
    "cosine": Weighting(cosines, ("square",)),
    "equal": Weighting(lambda pairs: np.ones_like(pairs["dot"])),
}


@dataclass(frozen=True)
class RatingModel:
    """A rating prediction model, stored as three tables.

    - ``cells``: ``(user_id, movie_id, rating)``, the nonzero cells of the matrix
    - ``movies``: ``(movie_id, cluster, n_rated, square, row_mean)``, where ``square`` is the row's squared norm
    - ``users``: ``(user_id)``

    If ``n_buckets`` is positive, the cells are stored by the ``bucket`` of their cluster.
    """

    cells: DataFrame
    movies: DataFrame
    users: DataFrame
    n_movies: int
    n_users: int
    n_buckets: int = 0

    @staticmethod
    def fit(matrix: RatingMatrix, clusters: DataFrame) -> RatingModel:
        """Build a model from ``matrix`` and ``clusters`` ``(movie_id, cluster)``, keeping any extra cluster columns."""
        movie_stats = matrix.movies.select(
            "movie_id", "n_rated", "square", matrix.row_mean
        )
        movies = checkpoint(
            lookup(movie_stats, clusters, "movie_id", rows=matrix.n_movies, unique=True)
        )
        return RatingModel(
            matrix.rated,
            movies,
            matrix.users.select("user_id"),
            matrix.n_movies,
            matrix.n_users,
        )

    @property
    def vectors(self) -> SparseVectors:
        """The movie rating vectors, grouped by cluster."""
        items = self.movies.withColumnsRenamed(
            {"movie_id": "id", "cluster": "group", "n_rated": "n_entries"}
        )
        return SparseVectors(to_sparse_entries(self.cells), items, self.n_movies)

    def vectors_for(self, requests: DataFrame) -> SparseVectors:
        """Return ``vectors``, reading only the buckets that contain a requested movie."""
        if self.n_buckets < 2:
            return self.vectors
        buckets = self.movies.select("movie_id", cluster_bucket(self.n_buckets))
        requested_buckets = (
            lookup(requests.select("movie_id"), buckets, "movie_id", rows=self.n_movies)
            .select("bucket")
            .distinct()
        )
        return replace(
            self,
            cells=self.cells.filter(
                col("bucket").isin([row[0] for row in requested_buckets.collect()])
            ),
        ).vectors

    def neighbors(self, requests: DataFrame) -> DataFrame:
        """Return ``(user_id, movie_id, neighbor_id, rating, dot, norm, neighbor_norm)`` rows for each requested pair."""
        schema = "dim bigint, a bigint, b bigint, value double, dot double, square_a double, square_b double"
        return reduce_neighbors(
            self.vectors_for(requests),
            _requests_to_probes(requests),
            iter,
            schema,
            ["square"],
        ).selectExpr(
            "dim AS user_id",
            "a AS movie_id",
            "b AS neighbor_id",
            "value AS rating",
            "dot",
            "sqrt(square_a) AS norm",
            "sqrt(square_b) AS neighbor_norm",
        )

    def predict(
        self, requests: DataFrame, weighting: str = "dot", *, held_out: bool = False
    ) -> DataFrame:
        """Add ``prediction``, ``reason`` and the total ``weight`` to rows with ``user_id`` and ``movie_id``.

        Set ``held_out`` if none of these pairs is in the model's cells, to skip looking them up.
        """
        if weighting not in WEIGHTINGS:
            raise ValueError(
                f"weighting must be one of {sorted(WEIGHTINGS)}, not {weighting!r}"
            )
        return self.predict_variants(
            requests, {weighting: WEIGHTINGS[weighting]}, held_out=held_out
        ).drop("variant")

    def predict_variants(
        self,
        requests: DataFrame,
        weightings: Mapping[str | int, Weighting],
        *,
        held_out: bool = False,
    ) -> DataFrame:
        """Predict with several weightings in one pass, returning one row per request and ``variant``."""
        requests, n_requests = checkpoint_and_count(requests)
        left_join = partial(lookup, how="left", sample_from=requests)
        enriched = left_join(
            requests,
            self.movies.select("movie_id", "row_mean"),
            "movie_id",
            rows=self.n_movies,
        )
        enriched = left_join(
            enriched,
            self.users.withColumn("is_known", lit(True)),
            "user_id",
            rows=self.n_users,
        )
        with_sums = left_join(
            enriched,
            self._sums(requests, list(weightings.values()), held_out),
            RATING_KEY,
            rows=n_requests,
        )
        variants = [
            (lit(name), f"weight_{index}", f"weighted_{index}")
            for index, name in enumerate(weightings)
        ]
        stacked = stack(
            lit(len(variants)), *(column for variant in variants for column in variant)
        )
        return with_sums.select(
            "*", stacked.alias("variant", "weight", "weighted")
        ).selectExpr(
            *requests.columns,
            "variant",
            "coalesce(try_divide(weighted, weight), row_mean, 0D) AS prediction",
            """CASE WHEN row_mean IS NULL THEN 'unknown_item'
                    WHEN is_known IS NULL THEN 'unknown_user'
                    WHEN weight > 0 THEN 'weighted'
                    ELSE 'zero_weight' END AS reason""",
            "coalesce(weight, 0D) AS weight",
        )

    def _sums(
        self, requests: DataFrame, weightings: Sequence[Weighting], held_out: bool
    ) -> DataFrame:
        """Sum the weights and weighted ratings under each weighting, for every requested pair that has neighbors."""

        def sum_batches(batches: Iterator[Columns]) -> Iterator[Columns]:
            for pairs in batches:
                starts = np.flatnonzero(run_starts(pairs["dim"], pairs["a"]))
                sums = {"user_id": pairs["dim"][starts], "movie_id": pairs["a"][starts]}
                for index, weighting in enumerate(weightings):
                    weights = weighting.weigh(pairs)
                    sums[f"weight_{index}"] = np.add.reduceat(weights, starts)
                    sums[f"weighted_{index}"] = np.add.reduceat(
                        weights * pairs["value"], starts
                    )
                yield sums

        sum_cols = [
            f"{prefix}_{index}"
            for index in range(len(weightings))
            for prefix in ("weight", "weighted")
        ]
        schema = ", ".join(
            [
                "user_id bigint, movie_id bigint",
                *(f"{name} double" for name in sum_cols),
            ]
        )
        item_cols = sorted(
            {name for weighting in weightings for name in weighting.traits}
        )
        vectors = self.vectors_for(requests)
        partial_sums = reduce_neighbors(
            vectors,
            _requests_to_probes(requests),
            sum_batches,
            schema,
            item_cols,
            at_gaps=held_out,
        )
        return partial_sums.groupBy(*RATING_KEY).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )


def cluster_bucket(n_buckets: int) -> Column:
    """Return the hash ``bucket`` in which the cells of a ``cluster`` are stored."""
    return pmod(xxhash64("cluster"), lit(n_buckets)).cast("int").alias("bucket")


def with_abs_error(predictions: DataFrame) -> DataFrame:
    """Add ``abs_error`` to predictions that include the true ``rating``."""
    return predictions.withColumn("abs_error", F.abs(col("prediction") - col("rating")))


def _requests_to_probes(requests: DataFrame) -> DataFrame:
    return requests.selectExpr("movie_id AS id", "user_id AS dim").dropna().distinct()
