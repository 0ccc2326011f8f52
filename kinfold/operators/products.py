"""Dot products between sparse vectors, as a tiled matrix multiplication.

A self-join on the shared dimension would write a row for every pair of a user's ratings. Instead, a task
multiplies two blocks of vectors (``operators.tiling``), and a *reducer* aggregates the products in
that same task. Only the products of sharded tiles are shuffled, so that their partial sums can be
combined before they reach the reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit
from pyspark.sql.types import StructType

from kinfold.functions.arrays import Columns, table, values
from kinfold.functions.sparse import Tile
from kinfold.operators.joins import lookup
from kinfold.operators.sparse_vectors import SparseVectors
from kinfold.operators.tiling import partition_into_tiles
from kinfold.runtime import checkpoint, checkpoint_and_count

Reducer = Callable[[Iterator[Columns]], Iterable[Columns | pa.Table]]
"""Maps batches of pairs to batches of result rows. There is no guarantee which pairs arrive together."""

_PRODUCTS_SCHEMA = "a bigint, b bigint, dot double, n_common bigint"


def reduce_products(
    vectors: SparseVectors,
    reducer: Reducer,
    schema: str,
    item_cols: Sequence[str] = (),
    *,
    wanted: str = "true",
    pairs_of: Callable[[Tile], Iterator[Columns]] = Tile.products,
) -> DataFrame:
    """Apply ``reducer`` to the pairs ``(a, b, dot, n_common)`` of all ids ``a < b`` that share a dimension.

    Each item column in ``item_cols`` is included as ``<column>_a`` and ``<column>_b``.
    Pairs in which neither item satisfies the predicate ``wanted`` are not multiplied. ``pairs_of`` may
    prune further pairs, but only in unsharded tiles.
    """
    unsharded, sharded = partition_into_tiles(vectors, item_cols, expr(wanted))
    reduced = _reduce_tile_pairs(unsharded, pairs_of, reducer, schema, item_cols)
    if sharded is None:
        return reduced
    return reduced.union(
        _reduce_pair_rows(
            _sum_partial_products(sharded), vectors, reducer, schema, item_cols
        )
    )


def pair_products(vectors: SparseVectors) -> DataFrame:
    """Return the unreduced pairs of ``reduce_products``, for jobs that need the pairs themselves."""
    return reduce_products(vectors, iter, _PRODUCTS_SCHEMA)


def reduce_neighbors(
    vectors: SparseVectors,
    probes: DataFrame,
    reducer: Reducer,
    schema: str,
    item_cols: Sequence[str] = (),
    *,
    at_gaps: bool = False,
) -> DataFrame:
    """Apply ``reducer`` to the neighbors of distinct ``probes`` ``(id, dim)``, such as requested movie-user pairs.

    A neighbor ``(a, dim, b, value, dot)`` is a vector ``b`` in the group of the probed ``a`` that has
    a ``value`` at ``dim``; it may be ``a`` itself. Only the rows of probed vectors are multiplied.
    Set ``at_gaps`` if no vector has a value at its probed dimensions, to skip a join with all entries.
    """
    probes, n_probes = checkpoint_and_count(probes)
    items = lookup(
        vectors.items,
        probes.groupBy("id").count(),
        "id",
        "left",
        rows=n_probes,
        unique=True,
    )
    items = items.withColumn("n_entries", expr("n_entries + coalesce(count, 0)"))
    entries = vectors.entries.unionByName(probes.withColumn("value", lit(0.0)))
    unsharded, sharded = partition_into_tiles(
        SparseVectors(entries, items, vectors.n_items), item_cols, isnotnull("count")
    )

    self_matches = lookup(
        vectors.entries.filter(lit(not at_gaps)),
        probes,
        ["id", "dim"],
        "semi",
        rows=n_probes,
        unique=True,
    )
    self_matches = lookup(
        self_matches, vectors.items.select("id", "square"), "id", rows=vectors.n_items
    )
    remaining = self_matches.selectExpr(
        "id AS a", "id AS b", "dim", "value", "square AS dot"
    )
    if sharded is not None:
        shard_neighbors = _reduce_tile_pairs(
            sharded,
            Tile.neighbors,
            iter,
            "a bigint, b bigint, dim bigint, value double",
        )
        dot_products = symmetrize_pairs(_sum_partial_products(sharded).drop("n_common"))
        remaining = remaining.unionByName(
            lookup(shard_neighbors, dot_products, ["a", "b"], "left").fillna(
                {"dot": 0.0}
            )
        )
    reduced = _reduce_tile_pairs(unsharded, Tile.neighbors, reducer, schema, item_cols)
    return reduced.union(
        _reduce_pair_rows(remaining, vectors, reducer, schema, item_cols)
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return every pair as both ``(a, b)`` and ``(b, a)``, keeping its other columns."""
    other_cols = (name for name in pairs.columns if name not in ("a", "b"))
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", *other_cols)


def _sum_partial_products(shards: GroupedData) -> DataFrame:
    partial_products = _reduce_tile_pairs(shards, Tile.products, iter, _PRODUCTS_SCHEMA)
    return checkpoint(
        partial_products.groupBy("a", "b").agg(
            F.sum("dot").alias("dot"), F.sum("n_common").alias("n_common")
        )
    )


def _reduce_tile_pairs(
    tiles: GroupedData,
    pairs_of: Callable[[Tile], Iterator[Columns]],
    reducer: Reducer,
    schema: str,
    item_cols: Sequence[str] = (),
) -> DataFrame:
    reduce_pairs = _make_arrow_reducer(reducer, schema)

    def reduce_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_pairs(pairs_of(Tile(pa.Table.from_batches(batches), item_cols)))

    return tiles.applyInArrow(reduce_tile, schema)


def _reduce_pair_rows(
    pairs: DataFrame,
    vectors: SparseVectors,
    reducer: Reducer,
    schema: str,
    item_cols: Sequence[str],
) -> DataFrame:
    """Join ``item_cols`` to a DataFrame of pairs and apply ``reducer`` to each partition."""
    enriched = pairs
    for side in ("a", "b") if item_cols else ():
        side_items = vectors.items.selectExpr(
            f"id AS {side}", *(f"{name} AS {name}_{side}" for name in item_cols)
        )
        enriched = lookup(
            enriched, side_items, side, rows=vectors.n_items, sample_from=pairs
        )
    reduce_pairs = _make_arrow_reducer(reducer, schema)
    columns = enriched.columns
    return enriched.mapInArrow(
        lambda batches: reduce_pairs(
            {name: values(batch, name) for name in columns} for batch in batches
        ),
        schema,
    )


def _make_arrow_reducer(
    reducer: Reducer, schema: str
) -> Callable[[Iterable[Columns]], Iterator[pa.RecordBatch]]:
    """Wrap ``reducer`` to skip empty batches and yield the columns of ``schema`` as Arrow batches."""
    columns = StructType.fromDDL(schema).names

    def reduce_pairs(batches: Iterable[Columns]) -> Iterator[pa.RecordBatch]:
        for rows in reducer(pairs for pairs in batches if len(pairs["a"])):
            yield from table({name: rows[name] for name in columns}).to_batches()

    return reduce_pairs
