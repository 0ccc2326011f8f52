"""Cosine similarity between sparse vectors. Vectors without a common dimension are never compared."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from kinfold.functions.arrays import Columns, select_rows
from kinfold.functions.ranking import TopNeighborsAccumulator
from kinfold.functions.sparse import Tile, cosines
from kinfold.operators.ordering import top_per_group
from kinfold.operators.products import reduce_products
from kinfold.operators.sparse_vectors import SparseVectors


def find_most_similar(vectors: SparseVectors, n: int) -> DataFrame:
    """Return each vector's top ``n`` neighbors as ``(id, rank, neighbor_id, cosine, n_common)``.

    Only neighbors with a positive cosine are included. Cosines are compared to nine decimal places,
    and ties are broken by id. Each tile emits only its local top matches.
    """

    def select_top_neighbors(batches: Iterator[Columns]) -> list[Columns]:
        accumulator = TopNeighborsAccumulator(n)
        for pairs in batches:
            accumulator.add(_scored(pairs) | {"n_common": pairs["n_common"]})
        return accumulator.batches()

    schema = "a bigint, b bigint, score double, cosine double, n_common bigint"
    neighbors = top_per_group(
        reduce_products(vectors, select_top_neighbors, schema, ["square"]),
        ["a"],
        [desc("score"), "b"],
        n,
    )
    return neighbors.selectExpr(
        "a AS id", "rank", "b AS neighbor_id", "cosine", "n_common"
    )


def find_similar_pairs(vectors: SparseVectors, min_cosine: float) -> DataFrame:
    """Return ``(a, b, cosine)`` for all ``a < b`` with ``cosine >= min_cosine``. The threshold must be positive."""
    if min_cosine <= 0:
        raise ValueError("the smallest cosine must be above 0")

    def filter_by_cosine(batches: Iterator[Columns]) -> Iterator[Columns]:
        for pairs in map(_scored, batches):
            yield select_rows(pairs, pairs["cosine"] >= min_cosine - 1e-12)

    find_candidates = partial(Tile.close_products, min_cosine=min_cosine)
    return reduce_products(
        vectors,
        filter_by_cosine,
        "a bigint, b bigint, cosine double",
        ["square"],
        pairs_of=find_candidates,
    )


def _scored(pairs: Columns) -> Columns:
    cosine = np.minimum(cosines(pairs), 1.0)
    return {
        "a": pairs["a"],
        "b": pairs["b"],
        "cosine": cosine,
        "score": np.rint(cosine * 1e9),
    }
