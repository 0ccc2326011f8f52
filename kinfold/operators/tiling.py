"""Partition sparse vector multiplication into tasks of bounded size.

The vectors of a group are hash-partitioned into *blocks*, and each task processes a pair of blocks,
a *tile*. This spreads a very active user across all tiles. Two kinds of skew need extra handling:

- A *heavy* vector, such as a popular movie, can have more entries than a task should read. Heavy
  vectors get dedicated blocks, whose tiles are split by dimension into *shards*.
- A small group does not justify its own task. Small groups are combined into *bins*.

When only the products of some target vectors (``is_wanted``) are needed, those vectors are assigned
to the first blocks, and tiles without a target vector are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from kinfold.operators.batches import pack_rows
from kinfold.operators.joins import lookup
from kinfold.operators.sparse_vectors import SparseVectors
from kinfold.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    group_without_coalescing,
)

BLOCK_ITEMS = 8192
BLOCK_ENTRIES = 1_500_000
# A vector is heavy above this fraction of BLOCK_ENTRIES. A group is small below this fraction of a block.
SMALL_SHARE = 1 / 16
# Up to this many partner blocks per entry, replicating it to all of them is cheaper than finding those that need it.
FEW_BLOCKS = 8

_TILE_KEY = ("bin", "low", "high", "shard")
_BLOCKS_MET = """if(block < wanted_blocks OR is_heavy AND wants_heavy, blocks,
                    wanted_blocks + if(wants_heavy, blocks - light_blocks, 0))"""


def partition_into_tiles(
    vectors: SparseVectors, extra_columns: Sequence[str], is_wanted: Column
) -> tuple[GroupedData, GroupedData | None]:
    """Group the vector segments that make up each ``functions.sparse.Tile`` by task.

    Returns the unsharded tiles and the sharded tiles (None if there are no shards). Groups with a single
    vector or with no item matching ``is_wanted`` are skipped; their entries are dropped as they are read.
    """
    layout, metrics = checkpoint_with_metrics(
        _assign_block_layout(vectors, is_wanted),
        load=expr("sum(load / size)"),
        blocks=F.max("blocks"),
        shards=F.max("shards"),
        rows=F.count("*"),
        copies=expr(f"try_divide(sum(n_entries * {_BLOCKS_MET}), sum(n_entries))"),
    )
    load, max_blocks, max_shards = (
        metrics[name] or 1 for name in ("load", "blocks", "shards")
    )
    n_bins = math.ceil(load / (2 * SMALL_SHARE))
    item_columns = dict.fromkeys(("group", "id", "is_wanted", *extra_columns))
    layout = layout.selectExpr(
        *item_columns,
        *("block", "wanted_blocks", "wants_heavy", "light_blocks", "blocks", "shards"),
        f"if(load < {SMALL_SHARE} AND blocks = light_blocks, pmod(xxhash64(group), {n_bins}), xxhash64(group)) AS bin",
    )
    tiles = _build_vector_segments(
        vectors.entries, layout, metrics["rows"], metrics["copies"] or 1, max_shards
    ).selectExpr(
        "bin",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "if(high >= light_blocks AND shards > 1, lot % shards, NULL) AS shard",
        "tinyint(sign(block - partner)) AS side",
        *item_columns,
        *("dim", "value"),
    )
    n_tiles = n_bins * max_blocks * max_shards
    unsharded, sharded = (
        group_without_coalescing(tiles.filter(predicate("shard")), _TILE_KEY, n_tiles)
        for predicate in (isnull, isnotnull)
    )
    return unsharded, sharded if max_shards > 1 else None


def _assign_block_layout(vectors: SparseVectors, is_wanted: Column) -> DataFrame:
    """Add each vector's ``block`` and the block layout of its group.

    Of a group's ``blocks``, those from index ``light_blocks`` onward hold the heavy vectors and are split
    into ``shards``. The first ``wanted_blocks`` hold all non-heavy target vectors.
    ``load`` is the total size of the group's non-heavy vectors, measured in full blocks.
    """
    items = vectors.items.filter("n_entries > 0")
    items = items.withColumns(
        {
            "is_heavy": col("n_entries") > SMALL_SHARE * BLOCK_ENTRIES,
            "is_wanted": is_wanted,
        }
    )

    def compute_load(predicate: str) -> Column:
        n_items = expr(f"count_if({predicate})")
        n_entries = expr(f"sum(if({predicate}, n_entries, 0))")
        return greatest(n_items / BLOCK_ITEMS, n_entries / BLOCK_ENTRIES)

    group_stats = items.groupBy("group").agg(
        expr("count(*) AS size"),
        compute_load("NOT is_heavy").alias("load"),
        compute_load("is_wanted AND NOT is_heavy").alias("wanted_load"),
        expr("bool_or(is_wanted AND is_heavy) AS wants_heavy"),
        expr(f"ceil(count_if(is_heavy) / {BLOCK_ITEMS}) AS heavy_blocks"),
        expr(f"sum(if(is_heavy, n_entries, 0)) / {BLOCK_ENTRIES} AS heavy_load"),
        expr(f"max(n_entries) / {BLOCK_ENTRIES} AS heaviest"),
    )
    eligible_groups = group_stats.filter(
        "(wanted_load > 0 OR wants_heavy) AND size > 1"
    )
    # If there are fewer than four full blocks of vectors in total, underfill the blocks to increase parallelism.
    fill_factor = min(max(vectors.n_items / BLOCK_ITEMS / 4, 2 * SMALL_SHARE), 1)
    group_layouts = eligible_groups.selectExpr(
        "group",
        "size",
        "load",
        "wants_heavy",
        f"ceil(wanted_load / {fill_factor}) AS wanted_blocks",
        f"ceil(load / {fill_factor}) AS light_blocks",
        "light_blocks + heavy_blocks AS blocks",
        "ceil(greatest(try_divide(heavy_load, heavy_blocks), heaviest)) AS shards",
    )
    n_blocks_sql = "CASE WHEN is_heavy THEN blocks - light_blocks WHEN is_wanted THEN wanted_blocks ELSE light_blocks END"
    block_sql = f"if(is_heavy, light_blocks, 0) + pmod(xxhash64(id), {n_blocks_sql})"
    return lookup(items, group_layouts, "group", rows=vectors.n_items).withColumn(
        "block", expr(block_sql)
    )


def _build_vector_segments(
    entries: DataFrame,
    layout: DataFrame,
    count: int,
    avg_fanout: float,
    max_shards: int,
) -> DataFrame:
    """Return vector segments as ``dim`` and ``value`` arrays, joined to ``layout`` and replicated per ``partner`` block.

    The dimensions of a segment share a hash bucket (``lot``), which determines its shard.
    ``avg_fanout`` is the mean number of partner blocks per entry.
    """
    entries = entries.withColumn("lot", pmod(xxhash64("dim"), lit(max_shards)))
    join_on_id = partial(lookup, on="id", rows=count, sample_from=entries)
    is_needed = "least(block, partner) < wanted_blocks OR wants_heavy AND greatest(block, partner) >= light_blocks"
    if avg_fanout <= FEW_BLOCKS:
        with_layout = join_on_id(
            pack_rows(
                join_on_id(entries, layout).select(*entries.columns), "dim", "value"
            ),
            layout,
        )
        return with_layout.withColumn(
            "partner", expr("explode(sequence(0, blocks - 1))")
        ).filter(is_needed)

    block_layout = layout.select(
        "id", "group", "block", "wanted_blocks", "wants_heavy", "light_blocks"
    )
    with_layout = checkpoint(join_on_id(entries, block_layout))
    partners = with_layout.groupBy("group", "dim").agg(
        collect_set("block").alias("partners")
    )
    # Co-locate each vector's entries before replicating them, so that they are shuffled as packed arrays.
    by_vector = (
        lookup(with_layout, partners, ["group", "dim"])
        .repartition("id", "lot")
        .sortWithinPartitions("id")
    )
    replicated = by_vector.withColumn("partner", explode("partners")).filter(is_needed)
    return join_on_id(
        pack_rows(replicated.select(*entries.columns, "partner"), "dim", "value"),
        layout,
    )
