"""Compute item-item movie similarity from raw rating vectors (no centring or scaling)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kinfold.functions.times import utc_midnight
from kinfold.operators.joins import lookup
from kinfold.operators.products import pair_products
from kinfold.operators.ratings import (
    RATING_KEY,
    RatingMatrix,
    to_sparse_entries,
    get_latest_ratings,
)
from kinfold.operators.similarity import find_most_similar, find_similar_pairs
from kinfold.operators.sparse_vectors import SparseVectors
from kinfold.plans.movies.models import get_genre_clusters, with_cluster
from kinfold.plans.run import RunContext
from kinfold.runtime import checkpoint, checkpoint_and_count, run_concurrently
from kinfold.sources.inputs import DataLocation

_MOVIE_PAIR = ["movie_a", "movie_b"]


def similar_movies(
    spark: SparkSession, data: DataLocation, output: str | None = None, *, n: int = 10
) -> DataFrame:
    """Return each movie's top ``n`` neighbors by cosine similarity, with the number of users who rated both."""
    run = RunContext(spark, data, output)
    vectors = RatingMatrix.from_events(
        run.inputs.read("ratings", by_key=True)
    ).vectors()
    return run.publish(
        "similar_movies",
        find_most_similar(vectors, n).withColumnRenamed("id", "movie_id"),
    )


def approx_similar_movies(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    min_cosine: float = 0.3,
) -> DataFrame:
    """Find movie pairs with a cosine similarity of at least ``min_cosine``.

    Candidate pairs must share a rater. Pairs that share only the most active users are compared only if
    those users carry enough weight in both vectors. This pruning produces no false negatives.
    """
    run = RunContext(spark, data, output)
    vectors = RatingMatrix.from_events(
        run.inputs.read("ratings", by_key=True)
    ).vectors()
    return run.result(
        "similar_pairs",
        find_similar_pairs(vectors, min_cosine).toDF(*_MOVIE_PAIR, "cosine"),
    )


def refresh_movie_products(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    *,
    stored_before: str = "2024-12-01",
) -> DataFrame:
    """Incrementally update the stored movie dot products within each main genre and return the changed pairs.

    A new output folder is initialized from the ratings before the UTC date ``stored_before``. ``product_cells``
    stores the rating snapshot used to compute ``products``, and only the contributions of users whose ratings
    have since changed are recomputed. Pairs without a common rater are deleted.
    """
    run = RunContext(spark, data, output)
    events = run.inputs.read("ratings")
    clusters = get_genre_clusters(run.inputs.read("movies"))
    cells = run.table("product_cells", (*RATING_KEY, "rating", "cluster"))
    products = run.table("products", _MOVIE_PAIR)

    def get_nonzero_cells(events_df: DataFrame) -> DataFrame:
        return with_cluster(
            get_latest_ratings(events_df).filter("rating != 0"), clusters
        ).select(*cells.keys)

    if not cells.exists():
        cells.replace(
            get_nonzero_cells(
                events.filter(col("rated_at") < utc_midnight(stored_before))
            )
        )
    cell_diff, _ = run_concurrently(
        spark,
        lambda: _diff_cells(cells.read(), get_nonzero_cells(events)),
        lambda: products.exists()
        or products.replace(_compute_dot_products(cells.read(0))),
    )
    is_stale = products.version < cells.version
    if not cell_diff.isEmpty():
        cells.upsert(
            cell_diff.filter("sign > 0").drop("sign"),
            deletes=cell_diff.filter("sign < 0").drop("sign"),
        )
    if products.version == cells.version:
        return (
            products.read()
            .limit(0)
            .selectExpr(
                *_MOVIE_PAIR, "product AS old_product", "product AS new_product"
            )
        )

    # Products are committed last, so if a run is interrupted before that commit, the next run applies its changes.
    old_cells = cells.read(products.version)
    changes = _compute_product_changes(
        products.read(),
        old_cells,
        _diff_cells(old_cells, cells.read()) if is_stale else cell_diff,
    )
    changed_pairs = changes.filter("product != old_product").selectExpr(
        *_MOVIE_PAIR, "old_product", "product AS new_product"
    )
    changed_pairs = run.result("changed_products", changed_pairs)
    updates = changes.drop("old_product")
    products.upsert(
        updates.filter("n_common > 0"),
        cells.version,
        deletes=updates.filter("n_common = 0"),
    )
    return changed_pairs


def _diff_cells(old_cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Return the cells found only in ``old_cells`` (``sign`` -1) or only in ``new_cells`` (``sign`` 1)."""
    signed = old_cells.withColumn("sign", lit(-1)).unionByName(
        new_cells.withColumn("sign", lit(1))
    )
    return checkpoint(
        signed.groupBy(*old_cells.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def _compute_product_changes(
    products: DataFrame, old_cells: DataFrame, cell_diff: DataFrame
) -> DataFrame:
    """Recompute the affected users' contributions and return the changed rows with their ``old_product``."""
    join_keys = ["user_id", "cluster"]
    before = checkpoint(
        lookup(old_cells, cell_diff.select(*join_keys).distinct(), join_keys, "semi")
    )
    signed = before.withColumn("sign", lit(1)).unionByName(cell_diff)
    after = (
        signed.groupBy(*old_cells.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign > 0")
    )
    removed, added = run_concurrently(
        old_cells.sparkSession,
        lambda: _compute_dot_products(before),
        lambda: _compute_dot_products(checkpoint(after)),
    )
    deltas = (
        added.union(removed.selectExpr(*_MOVIE_PAIR, "-product", "-n_common"))
        .groupBy(*_MOVIE_PAIR)
        .agg(
            F.sum("product").alias("more_product"),
            F.sum("n_common").alias("more_common"),
        )
        .filter("more_product != 0 OR more_common != 0")
    )
    joined = deltas.join(products, _MOVIE_PAIR, "left").fillna(0)
    return checkpoint(
        joined.selectExpr(
            *_MOVIE_PAIR,
            "product AS old_product",
            "if(n_common + more_common > 0, product + more_product, 0D) AS product",
            "n_common + more_common AS n_common",
        )
    )


def _compute_dot_products(cells: DataFrame) -> DataFrame:
    """Return ``(movie_a, movie_b, product, n_common)`` for pairs within each cluster, including self-pairs."""
    by_movie = cells.groupBy(col("movie_id").alias("id"), col("cluster").alias("group"))
    agg_exprs = expr("count(*) AS n_entries"), expr("sum(rating * rating) AS square")
    items, n_items = checkpoint_and_count(by_movie.agg(*agg_exprs))
    off_diagonal = pair_products(
        SparseVectors(to_sparse_entries(cells), items, n_items)
    )
    return off_diagonal.union(items.select("id", "id", "square", "n_entries")).toDF(
        *_MOVIE_PAIR, "product", "n_common"
    )
