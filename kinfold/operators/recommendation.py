"""Top-N recommendations of unrated movies for each user, based on a ``RatingModel``.

Within a cluster, the predictions are a product of two sparse matrices: users by rated movies (the
*neighbors*) and neighbors by candidates. Users and candidates are hash-partitioned into blocks, and each
user block and candidate block form a tile. A rating is replicated only to the tiles in which its movie has
a weight, and a weight only to those in which its neighbor is rated. Each tile sums just these products
and emits each user's top candidates.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, ceil, col, count, desc, explode, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from kinfold.functions.arrays import (
    Columns,
    factorize,
    array_lengths,
    iter_index_pairs,
    select_rows,
    run_starts,
    table,
    values,
)
from kinfold.operators.batches import pack_rows
from kinfold.operators.grid import JoinSide, grid_join
from kinfold.operators.joins import lookup
from kinfold.operators.ordering import top_per_group
from kinfold.operators.prediction import RatingModel
from kinfold.operators.products import symmetrize_pairs, reduce_products
from kinfold.runtime import checkpoint

# These tuning constants do not affect results. A tile holds at most one weight per rating-candidate pair.
TILE_RATINGS = 8192
TILE_CANDIDATES = 512
TILES_PER_SENDER = 256
PRODUCTS_AT_ONCE = 1 << 17

_TILE_KEY = ("cluster", "user_block", "movie_block")
_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(("user_id", "movie_id"), pa.int64())
    | dict.fromkeys(("prediction", "score", "weight"), pa.float64())
)


def recommend(model: RatingModel, n: int, users: DataFrame | None = None) -> DataFrame:
    """Return ``(user_id, rank, movie_id, prediction)`` for each user's top ``n`` movies, optionally only for ``users``.

    Only movies with positive weight qualify. They are ranked by prediction rounded to nine decimals,
    then by total weight, then by id.
    """
    ratings, weights = map(_group_by_tile, build_tile_inputs(model, users))
    candidates = ratings.cogroup(weights).applyInArrow(
        lambda tile_ratings, tile_weights: _top_n_in_tile(
            tile_ratings, tile_weights, n
        ),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )
    top_candidates = top_per_group(
        candidates, ["user_id"], [desc("score"), desc("weight"), "movie_id"], n
    )
    return top_candidates.select("user_id", "rank", "movie_id", "prediction")


def build_tile_inputs(
    model: RatingModel, users: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the ratings and packed weights, replicated to each tile ``(cluster, user_block, movie_block)`` that needs them."""
    cells = (
        model.cells if users is None else lookup(model.cells, users, "user_id", "semi")
    )
    ratings = cells.selectExpr("user_id", "movie_id AS neighbor_id", "rating")
    weights = checkpoint(_build_packed_weights(model, ratings))
    # Also send each rating to its own movie's block, so that already rated movies can be excluded there.
    blocks = explode(array("movie_block", _hash_block_id("neighbor_id"))).alias(
        "movie_block"
    )
    movie_blocks = checkpoint(
        weights.select("neighbor_id", "cluster", blocks).distinct()
    )

    ratings = lookup(
        ratings,
        movie_blocks.drop("movie_block").distinct(),
        "neighbor_id",
        rows=model.n_movies,
    )
    ratings = _with_block_count(ratings, "cluster", TILE_RATINGS, model.n_movies)
    ratings = checkpoint(
        ratings.withColumn("user_block", _hash_block_id("user_id")).drop("n_blocks")
    )
    user_blocks = checkpoint(ratings.select("neighbor_id", "user_block").distinct())

    def replicate_to_blocks(
        rows: JoinSide, target_blocks: DataFrame, block_col: str
    ) -> DataFrame:
        return grid_join(
            rows,
            JoinSide(target_blocks, [block_col], TILES_PER_SENDER),
            ["neighbor_id"],
        )

    return (
        replicate_to_blocks(
            JoinSide(ratings, ["user_id"], TILE_RATINGS),
            movie_blocks.drop("cluster"),
            "movie_block",
        ),
        replicate_to_blocks(
            JoinSide(
                weights.drop("n_blocks"), ["movie_block"], TILE_RATINGS, "size(dot)"
            ),
            user_blocks,
            "user_block",
        ),
    )


def _build_packed_weights(model: RatingModel, ratings: DataFrame) -> DataFrame:
    """Build ``movie_id`` and ``dot`` arrays for each neighbor and ``movie_block``, skipping pairs of two unrated movies."""
    rated = ratings.selectExpr("neighbor_id AS id", "true AS is_rated").distinct()
    items = model.vectors.items.withColumn("group", col("group").cast("bigint"))
    items = lookup(items, rated, "id", "left", rows=model.n_movies, unique=True)
    items = checkpoint(
        _with_block_count(items, "group", TILE_CANDIDATES, model.n_movies)
    )
    schema = "a bigint, b bigint, dot double, group_a bigint, n_blocks_a bigint"
    vectors = replace(model.vectors, items=items)
    pairs = reduce_products(
        vectors, iter, schema, ["group", "n_blocks"], wanted="is_rated IS NOT NULL"
    )
    weights = symmetrize_pairs(pairs).toDF(
        "movie_id", "neighbor_id", "dot", "cluster", "n_blocks"
    )
    return pack_rows(
        weights.withColumn("movie_block", _hash_block_id("movie_id")), "movie_id", "dot"
    )


def _with_block_count(
    rows: DataFrame, cluster_col: str, block_size: int, n_movies: int
) -> DataFrame:
    counts = rows.groupBy(cluster_col).agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    return lookup(rows, counts, cluster_col, rows=n_movies)


def _hash_block_id(key: str) -> Column:
    return pmod(xxhash64(key), "n_blocks")


def _group_by_tile(rows: DataFrame) -> GroupedData:
    # Re-alias the columns, as the two sides of a cogroup need distinct attribute ids.
    return rows.toDF(*rows.columns).groupBy(*_TILE_KEY)


def _top_n_in_tile(ratings: pa.Table, packed_weights: pa.Table, n: int) -> pa.Table:
    """Return each user's top ``n`` candidates in a tile, processing users in batches to limit memory use."""
    if not ratings.num_rows or not packed_weights.num_rows:
        return _CANDIDATE_SCHEMA.empty_table()
    ratings = ratings.sort_by([("user_id", "ascending"), ("neighbor_id", "ascending")])
    (user_ids, user_idx), (movie_ids, movie_idx) = factorize(
        values(ratings, "user_id")
    ), factorize(values(packed_weights, "movie_id"))
    rated_ids = values(ratings, "neighbor_id")
    rating_values = values(ratings, "rating")
    rated_cells = np.where(
        np.isin(rated_ids, movie_ids),
        user_idx * len(movie_ids) + np.searchsorted(movie_ids, rated_ids),
        -1,
    )

    neighbor_ids, dot = np.repeat(
        values(packed_weights, "neighbor_id"), array_lengths(packed_weights, "dot")
    ), values(packed_weights, "dot")
    order = np.lexsort((movie_idx, -dot, neighbor_ids))
    neighbor_ids, movie_idx, dot = neighbor_ids[order], movie_idx[order], dot[order]
    starts, ends = (
        np.searchsorted(neighbor_ids, rated_ids, side) for side in ("left", "right")
    )
    # A user with one rating in this tile gets the same prediction for every candidate, so keep only the top n by weight.
    ends = np.where(
        np.bincount(user_idx)[user_idx] == 1, np.minimum(ends, starts + n), ends
    )

    results = []
    batch_ids = np.cumsum(np.bincount(user_idx, ends - starts)) // PRODUCTS_AT_ONCE
    for batch in np.split(
        np.arange(len(user_idx)), np.flatnonzero(np.diff(batch_ids[user_idx])) + 1
    ):
        i, j = map(
            np.concatenate,
            zip(*iter_index_pairs(starts[batch], ends[batch]), strict=True),
        )
        cells, cell_idx = np.unique(
            user_idx[batch][i] * len(movie_ids) + movie_idx[j], return_inverse=True
        )
        sums = {
            "user_id": user_ids[cells // len(movie_ids)],
            "movie_id": movie_ids[cells % len(movie_ids)],
            "weight": np.bincount(cell_idx, dot[j]),
            "weighted": np.bincount(cell_idx, dot[j] * rating_values[batch][i]),
        }
        results.append(
            _top_n_from_sums(
                select_rows(
                    sums, (sums["weight"] > 0) & ~np.isin(cells, rated_cells[batch])
                ),
                n,
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _top_n_from_sums(sums: Columns, n: int) -> pa.Table:
    """Return each user's top ``n`` candidates. ``sums`` must be sorted by user and movie."""
    prediction = sums["weighted"] / sums["weight"]
    user_ids = sums["user_id"]
    scored = sums | {"prediction": prediction, "score": np.rint(prediction * 1e9)}
    order = np.lexsort((-scored["weight"], -scored["score"], user_ids))
    top_candidates = select_rows(
        scored,
        order[np.arange(len(user_ids)) - np.searchsorted(user_ids, user_ids) < n],
    )
    return table(top_candidates).select(_CANDIDATE_SCHEMA.names).cast(_CANDIDATE_SCHEMA)
