"""Approximate nearest neighbors of all points, with a measured recall.

Points are partitioned into cells around k-means centroids (``leaders``), fitted on all points level by level.
Each point is indexed in its nearest cell and queries its few nearest cells. Query points (``visitors``)
are compared only with the indexed points (``residents``) of those cells. The number of cells to search
is calibrated: one scan finds the exact neighbors of a small sample, and each level searches just
enough cells to reach the target recall on that sample.

Every cell searched shuffles a copy of the query vector, and in high dimensions small cells mean searching
many of them. Cell size therefore grows with the table, up to what fits in a task's memory, and the
queries are streamed against the indexed points.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode, expr, lit, xxhash64

from kinfold.functions.arrays import Rows, rebatch, matrix, iter_slices, table, values
from kinfold.functions.distances import NearestRowIndex, nearest_center
from kinfold.operators.copies import deduplicate_vectors
from kinfold.operators.grid import JoinSide, reduce_tiles
from kinfold.operators.joins import constant_join_key, lookup
from kinfold.operators.moments import pooled_means
from kinfold.operators.ordering import top_per_group, with_position
from kinfold.runtime import checkpoint, checkpoint_and_count, scratch_table

log = logging.getLogger(__name__)

CELL_POINTS = 256
LEADERS_PER_CELL = 256
CENTROID_PASSES = 3
TILE_POINTS = 4096
# Beyond this many cells of CELL_POINTS, cells grow in size before they grow in number.
FEW_CELLS = 32
# Approximate limit on indexed points per task (270 MB at 518 features). A task streams twice as many queries.
HELD_POINTS = 65536

_MATCHES_SCHEMA = "id bigint, neighbor_id bigint, distance double"
_BY_DISTANCE = ["distance", "neighbor_id"]


def nearest_neighbors(
    points: DataFrame, n: int, recall: float, sample_size: int, seed: int
) -> DataFrame:
    """Return ``(id, rank, neighbor_id, distance)`` for ``n`` neighbors per point, or all other points if there are fewer.

    Distances are exact. ``recall`` is the approximate fraction of the true ``n`` nearest neighbors found, measured
    on ``sample_size`` points. The search runs on deduplicated vectors; duplicates are joined back afterwards.
    """
    deduplicated = deduplicate_vectors(points)
    # Fetch one extra neighbor to allow for the self-match, which is only removed at the end.
    n_with_self = n + 1
    matches = _search(
        deduplicated.originals.select("id", "vec"),
        deduplicated.count,
        n_with_self,
        recall,
        sample_size,
        seed,
    )
    first_duplicates = top_per_group(
        deduplicated.members, ["original"], ["id"], n_with_self
    )
    duplicate_ids = first_duplicates.selectExpr("original AS neighbor_id", "id AS copy")
    expanded = lookup(
        matches, duplicate_ids, "neighbor_id", rows=deduplicated.count * n_with_self
    )
    expanded = expanded.selectExpr("id AS original", "copy AS neighbor_id", "distance")
    top_matches = top_per_group(expanded, ["original"], _BY_DISTANCE, n_with_self).drop(
        "rank"
    )
    neighbors = lookup(
        deduplicated.members,
        top_matches,
        "original",
        rows=deduplicated.count * n_with_self,
    ).filter("id != neighbor_id")
    return top_per_group(neighbors, ["id"], _BY_DISTANCE, n).select(
        "id", "rank", "neighbor_id", "distance"
    )


def _search(
    points: DataFrame, n_points: int, n: int, recall: float, sample_size: int, seed: int
) -> DataFrame:
    cell_size = max(CELL_POINTS, min(n_points // FEW_CELLS, HELD_POINTS // 3))
    levels = math.ceil(math.log(max(n_points / cell_size, 2), LEADERS_PER_CELL))
    queries = points.withColumns({"cell": constant_join_key(), "rank": lit(1)})
    ground_truth = _exact_probe_neighbors(points, n, sample_size, seed)
    for level in range(1, levels + 1):
        centroids = _fit_centroids(queries.filter("rank = 1"), cell_size, seed + level)
        cells_to_search = _estimate_cells_to_search(
            queries, centroids, ground_truth, recall ** (level / levels)
        )
        log.info(
            "neighbor search level %d: every point visits %d cells",
            level,
            cells_to_search,
        )
        assignments = scratch_table(
            _nearest_centroids(queries, centroids, cells_to_search).selectExpr(
                "id", "neighbor_id AS cell", "rank"
            )
        )
        cell_lists = assignments.groupBy("id").agg(
            expr("sort_array(collect_list(struct(rank, cell))).cell AS cells")
        )
        exploded = lookup(points, cell_lists, "id", unique=True).selectExpr(
            "id", "vec", "posexplode(cells) AS (stop, cell)"
        )
        queries = exploded.selectExpr("id", "vec", "cell", "stop + 1 AS rank")

    matches = checkpoint(_search_cells(queries, assignments, n))
    incomplete, n_incomplete = checkpoint_and_count(
        matches.groupBy("id").count().filter(col("count") < min(n, n_points))
    )
    if not n_incomplete:
        return matches
    # Fall back to a brute-force search for points with too few matches.
    all_points = points.withColumn("cell", constant_join_key())
    fallback_points = lookup(
        all_points, incomplete, "id", "semi", rows=n_incomplete, unique=True
    )
    exact_matches = _reduce_by_cell(
        all_points,
        checkpoint(fallback_points),
        lambda residents, query_rows: _nearest_in_tile(query_rows, residents, n),
        _MATCHES_SCHEMA,
    )
    return lookup(matches, incomplete, "id", "anti", rows=n_incomplete).unionByName(
        top_per_group(exact_matches, ["id"], _BY_DISTANCE, n)
    )


def _reduce_by_cell(
    large_df: DataFrame,
    small_df: DataFrame,
    reducer: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``reduce_tiles`` by ``cell``, or send the materialized ``small_df`` to every task if it fits in one tile."""
    large_df, small_df = (
        side.select("cell", "id", "vec") for side in (large_df, small_df)
    )
    if small_df.count() > TILE_POINTS:
        return reduce_tiles(
            *(JoinSide(side, ["id"], TILE_POINTS) for side in (large_df, small_df)),
            ["cell"],
            reducer,
            schema,
        )
    small_table = small_df.toArrow()
    batch_size = TILE_POINTS

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, batch_size):
            for cell in np.intersect1d(
                values(batch, "cell"), values(small_table, "cell")
            ):
                yield from reducer(
                    *(
                        side.filter(values(side, "cell") == cell)
                        for side in (batch, small_table)
                    )
                ).to_batches()

    return large_df.mapInArrow(reduce_partition, schema)


def _nearest_centroids(visitors: DataFrame, leaders: DataFrame, n: int) -> DataFrame:
    """Return each query point's ``n`` nearest centroids across the cells it searches, with their ``rank``."""
    return top_per_group(
        _reduce_by_cell(
            visitors, leaders, partial(_nearest_in_tile, n=n), _MATCHES_SCHEMA
        ),
        ["id"],
        _BY_DISTANCE,
        n,
    )


def _search_cells(queries: DataFrame, assignments: DataFrame, n: int) -> DataFrame:
    """Return each query point's ``n`` nearest indexed points in the cells it searches.

    ``assignments`` is ``queries`` without the vectors. In an oversized cell, the indexed points are
    split into ``parts`` and the queries into ``shifts``, with one task per combination.
    """
    split_counts = assignments.groupBy("cell").agg(
        expr(f"ceil(count_if(rank = 1) / {HELD_POINTS}) AS parts"),
        expr(f"ceil(count(*) / {2 * HELD_POINTS}) AS shifts"),
    )
    tiles = split_counts.filter("parts > 0").withColumn(
        "tile", expr("explode(sequence(0, parts * shifts - 1))")
    )
    tiles, n_tiles = checkpoint_and_count(with_position(tiles, ["cell", "tile"]))
    tiled_points = lookup(
        queries, tiles, "cell", rows=n_tiles, sample_from=assignments
    ).selectExpr(
        "int(position) AS task",
        "rank = 1 AND tile % parts = pmod(xxhash64(id), parts) AS lives",
        "tile DIV parts = pmod(xxhash64(cell, id), shifts) AS asks",
        *("id", "vec"),
    )
    partitioned = tiled_points.filter("lives OR asks").repartitionById(
        max(n_tiles, 1), "task"
    )
    tile_matches = partitioned.sortWithinPartitions(desc("lives")).mapInArrow(
        partial(_search_tile, n=n), _MATCHES_SCHEMA
    )
    return top_per_group(tile_matches, ["id"], _BY_DISTANCE, n)


def _search_tile(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Yield the matches for one tile. Indexed points must come first; only they are kept in memory."""
    indexed, query_batches = [], []
    for batch in batches:
        indexed.append(batch[: batch["lives"].true_count])
        if batch["lives"].false_count:
            query_batches = chain([batch[batch["lives"].true_count :]], batches)
            break
    if not sum(map(len, indexed)):
        return
    indexed = pa.concat_batches(indexed)
    ids = values(indexed, "id")
    vectors = matrix(indexed)
    query_indices = np.flatnonzero(values(indexed, "asks"))
    index = NearestRowIndex(vectors)
    indexed_queries = (
        (ids[query_indices[chunk]], vectors[query_indices[chunk]])
        for chunk in iter_slices(len(query_indices), TILE_POINTS)
    )
    streamed_queries = (
        (values(query_batch, "id"), matrix(query_batch))
        for query_batch in rebatch(query_batches, TILE_POINTS)
    )
    for query_ids, query_vectors in chain(indexed_queries, streamed_queries):
        row, column, distance = index.closest(query_vectors, n)
        yield from table(
            {"id": query_ids[row], "neighbor_id": ids[column], "distance": distance}
        ).to_batches()


def _nearest_in_tile(visitors: Rows, residents: Rows, n: int) -> pa.Table:
    row, column, distance = NearestRowIndex(matrix(residents)).closest(
        matrix(visitors), n
    )
    return table(
        {
            "id": visitors["id"].take(row),
            "neighbor_id": residents["id"].take(column),
            "distance": distance,
        }
    )


def _fit_centroids(residents: DataFrame, cell_size: int, seed: int) -> DataFrame:
    """Fit about one centroid ``(cell, id, vec)`` per ``cell_size`` points of a cell, using Lloyd's algorithm on all points.

    Centroids are means because, in high dimensions, a single low-norm vector is close to every point.
    """
    residents = residents.select("cell", "id", "vec")
    point_ids = checkpoint(residents.drop("vec"))
    sampled = top_per_group(
        point_ids, ["cell"], [xxhash64(lit(seed), "id"), "id"], LEADERS_PER_CELL
    )
    with_counts = lookup(sampled, point_ids.groupBy("cell").count(), "cell")
    cells, n_centroids = checkpoint_and_count(
        with_counts.filter(f"(rank - 1) * {cell_size} < count").select("cell", "id")
    )
    centroids = checkpoint(
        lookup(
            residents, cells.select("id"), "id", "semi", rows=n_centroids, unique=True
        )
    )
    for _ in range(CENTROID_PASSES):
        partial_means = _reduce_by_cell(
            residents,
            centroids,
            _update_centroids,
            "id bigint, n bigint, vec array<double>",
        )
        centroids = checkpoint(
            lookup(
                pooled_means(partial_means, "id"),
                cells,
                "id",
                rows=n_centroids,
                unique=True,
            ).drop("n")
        )
    return centroids


def _update_centroids(residents: pa.Table, leaders: pa.Table) -> pa.Table:
    vectors = matrix(residents)
    leaders = leaders.sort_by("id")
    labels, _ = nearest_center(vectors, matrix(leaders))
    unique_labels, sizes = np.unique(labels, return_counts=True)
    means = np.array([vectors[labels == label].mean(axis=0) for label in unique_labels])
    return table({"id": leaders["id"].take(unique_labels), "n": sizes, "vec": means})


def _exact_probe_neighbors(
    points: DataFrame, n: int, sample_size: int, seed: int
) -> DataFrame:
    sample = (
        points.orderBy(xxhash64(lit(seed), "id"), "id").limit(sample_size).toArrow()
    )

    def scan_partition(batches):
        for batch in filter(len, batches):
            yield from _nearest_in_tile(sample, batch, n).to_batches()

    nearest = top_per_group(
        points.mapInArrow(scan_partition, _MATCHES_SCHEMA), ["id"], _BY_DISTANCE, n
    )
    return checkpoint(nearest.filter("id != neighbor_id").select("id", "neighbor_id"))


def _estimate_cells_to_search(
    queries: DataFrame,
    leaders: DataFrame,
    ground_truth: DataFrame,
    target_recall: float,
) -> int:
    """Return how many of the new cells each point must search to reach ``target_recall`` on the sample."""
    ground_truth_ids = ground_truth.select(
        explode(array("id", "neighbor_id")).alias("id")
    )
    ranked = checkpoint(
        _nearest_centroids(
            lookup(queries, ground_truth_ids, "id", "semi"), leaders, LEADERS_PER_CELL
        )
    )
    neighbor_cells = ranked.filter("rank = 1").selectExpr(
        "id AS neighbor_id", "neighbor_id AS cell"
    )
    query_cells = ranked.selectExpr("id", "neighbor_id AS cell", "rank")
    joined = ground_truth.join(neighbor_cells, "neighbor_id").join(
        query_cells, ["id", "cell"], "left"
    )
    ranks = [row.rank for row in joined.select("rank").collect()]
    required_ranks = sorted(filter(None, ranks))[
        : math.ceil(target_recall * len(ranks))
    ]
    return max(required_ranks, default=1)
