"""Radius, diameter and density of given clusters, without computing all pairwise distances.

An initial pair, the outermost member (``rim``) and the member farthest from it, is found in linear
time. Its distance is a lower bound on the diameter that prunes all but a few members, and only
those *candidates* are compared pairwise, in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, min_by, struct

from kinfold.functions.arrays import Columns, factorize, matrix, table, values
from kinfold.functions.distances import squared_distances, squared_norms
from kinfold.functions.sparse import squared_distances_from_dots
from kinfold.functions.vectors import density, fingerprint, squared_distance_from_dot
from kinfold.operators.batches import map_vectors
from kinfold.operators.grid import JoinSide, reduce_tiles
from kinfold.operators.joins import lookup
from kinfold.operators.moments import group_moments
from kinfold.operators.products import reduce_products
from kinfold.operators.sparse_vectors import SparseVectors, entries_fingerprint
from kinfold.runtime import checkpoint, checkpoint_and_count

TILE_POINTS = 2048
# Dense candidates are bucketed into this many concentric shells by their distance from the centroid.
SHELLS = 16


def with_densities(extents: DataFrame) -> DataFrame:
    """Add ``density_r`` and ``density_d`` to rows with ``n``, ``radius`` and ``diameter``."""
    return extents.withColumns(
        {"density_r": density("n", "radius"), "density_d": density("n", "diameter")}
    )


def group_extents(members: DataFrame, accuracy: float = 1.0) -> DataFrame:
    """Compute ``(group, n, radius, a, b, diameter)`` from points ``(group, id, vec)``.

    ``diameter`` is the distance between the members ``a <= b`` and is guaranteed to be at least
    ``accuracy`` times the largest in the group. By the triangle inequality, a pair can only exceed the
    initial pair's distance if its distances from the centroid (``reach``) sum to more than that.
    """
    if not 0 < accuracy <= 1:
        raise ValueError("accuracy must be above 0 and at most 1")
    centroids = group_moments(members, "group").selectExpr("group", "mean AS mark")
    distances = checkpoint(_with_reference_distance(members, centroids, "reach"))
    pivots = distances.groupBy("group").agg(expr("max(struct(reach, id)).id AS id"))
    pivots = lookup(
        distances, pivots.select("id"), "id", "semi", unique=True
    ).selectExpr("group", "id AS rim", "vec AS mark")
    initial = checkpoint(
        _with_reference_distance(distances, pivots, "diameter", keep_vectors=False)
        .groupBy("group")
        .agg(
            expr("count(*) AS n"),
            expr("max(reach) AS radius"),
            expr(
                "max(struct(diameter, least(id, rim) AS a, greatest(id, rim) AS b)) AS pair"
            ),
        )
    )
    bounds = initial.select(
        "group", "radius", (col("pair.diameter") / accuracy).alias("to_beat")
    )
    candidates = lookup(distances, bounds, "group").filter("reach + radius > to_beat")
    combined = initial.unionByName(
        _farthest_dense_pairs(candidates), allowMissingColumns=True
    )
    extents = combined.groupBy("group").agg(
        *(F.max(name).alias(name) for name in ("n", "radius", "pair"))
    )
    return extents.select("group", "n", "radius", "pair.a", "pair.b", "pair.diameter")


def sparse_group_extents(vectors: SparseVectors) -> DataFrame:
    """Compute ``(group, n, radius, diameter)`` for each group of sparse vectors.

    ``rim`` is the member with the largest norm. Entries are positive, so two other members can only be
    farther apart than the initial pair if their squared norms sum to more than its squared distance.
    """
    members = checkpoint(_with_mean_and_rim_products(vectors))
    initial = checkpoint(
        members.groupBy("group", "n").agg(
            # The members' mean dot product with the centroid equals the centroid's squared norm.
            expr(
                "sqrt(greatest(max(square - 2 * dot_mean) + avg(dot_mean), 0)) AS radius"
            ),
            F.max(
                squared_distance_from_dot(expr("square + rim_square"), col("dot_rim"))
            ).alias("gap"),
            expr("max(square) FILTER (WHERE id != rim) AS second_square"),
        )
    )
    candidates = lookup(members, initial.drop("n"), "group", rows=vectors.n_items)
    candidates = candidates.filter(
        "id != rim AND gap > 0 AND square + second_square > gap"
    ).dropDuplicates(["group", "mark"])
    candidates, n_candidates = checkpoint_and_count(
        candidates.select("id", "group", "n_entries", "square")
    )
    combined = initial.unionByName(
        _farthest_sparse_pairs(vectors.entries, candidates, n_candidates),
        allowMissingColumns=True,
    )
    extents = combined.groupBy("group").agg(
        *(F.max(name).alias(name) for name in ("n", "radius", "gap"))
    )
    return extents.selectExpr(
        "group", "n", "least(radius, sqrt(gap)) AS radius", "sqrt(gap) AS diameter"
    )


def _with_reference_distance(
    members: DataFrame, references: DataFrame, name: str, *, keep_vectors: bool = True
) -> DataFrame:
    """Add a column ``name`` with each member's distance to its group's reference vector ``mark``."""

    def compute_distances(rows: np.ndarray, reference: np.ndarray) -> Columns:
        return {name: np.sqrt(squared_norms(rows - reference)), "vec": rows}

    schema = f"{name} double, vec array<double>" if keep_vectors else f"{name} double"
    return map_vectors(
        lookup(members, references, "group"), compute_distances, schema, "mark"
    )


def _farthest_dense_pairs(candidates: DataFrame) -> DataFrame:
    """Find the farthest ``pair`` per tile, comparing each shell with the candidates that could exceed the bound."""
    representative = min_by(struct(*candidates.columns), "id").alias("original")
    candidates = checkpoint(
        candidates.groupBy("group", fingerprint("vec"))
        .agg(representative)
        .select("original.*")
    )
    outer = candidates.filter("2 * reach > to_beat").withColumn(
        "shell", expr(f"int({SHELLS} * reach / radius)")
    )
    shells = outer.groupBy("group", "shell").agg(F.max("reach").alias("edge"))
    inner = lookup(candidates, shells, "group").filter(
        "reach <= edge AND reach + edge > to_beat"
    )

    def find_farthest_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        sq_distances = squared_distances(matrix(left), matrix(right))
        row, column = np.unravel_index(sq_distances.argmax(), sq_distances.shape)
        a, b = sorted((values(left, "id")[row], values(right, "id")[column]))
        return table(
            {
                "group": left["group"][:1],
                "diameter": [np.sqrt(sq_distances[row, column])],
                "a": [a],
                "b": [b],
            }
        )

    sides = (
        JoinSide(side.select("group", "shell", "id", "vec"), ["id"], TILE_POINTS)
        for side in (outer, inner)
    )
    schema = f"{candidates.select('group').schema.toDDL()}, diameter double, a bigint, b bigint"
    pairs = reduce_tiles(*sides, ["group", "shell"], find_farthest_pair, schema)
    return pairs.select("group", struct("diameter", "a", "b").alias("pair"))


def _with_mean_and_rim_products(vectors: SparseVectors) -> DataFrame:
    """Add the group's ``n``, ``rim`` and ``rim_square``, centroid and ``rim`` dot products, and a fingerprint ``mark``."""
    n_items = vectors.n_items
    groups = vectors.items.groupBy("group").agg(
        expr("count(*) AS n"),
        expr("max(struct(square, id)).id AS rim"),
        expr("max(square) AS rim_square"),
    )
    members = checkpoint(lookup(vectors.items, groups, "group", rows=n_items))
    entries = lookup(
        vectors.entries,
        members.filter("n > 1").select("id", "group", "n", "rim"),
        "id",
        rows=n_items,
    )
    dim_stats = entries.groupBy("group", "dim").agg(
        expr("sum(value / n) AS mean"), expr("sum(if(id = rim, value, 0)) AS rim_value")
    )
    dot_products = (
        lookup(entries, dim_stats, ["group", "dim"])
        .groupBy("id")
        .agg(
            expr("sum(value * mean) AS dot_mean"),
            expr("sum(value * rim_value) AS dot_rim"),
            entries_fingerprint().alias("mark"),
        )
    )
    # Dot products are missing only for empty vectors and singleton groups, where they equal the squared norm.
    defaults = {name: coalesce(name, "square") for name in ("dot_mean", "dot_rim")}
    return members.join(dot_products, "id", "left").withColumns(defaults)


def _farthest_sparse_pairs(
    entries: DataFrame, candidates: DataFrame, n_candidates: int
) -> DataFrame:
    """Return ``(group, gap)``: the largest squared distance between a group's candidates in each batch of pairs."""

    def find_max_distances(batches: Iterator[Columns]) -> Iterator[Columns]:
        for pairs in batches:
            sq_distances = squared_distances_from_dots(
                pairs["square_a"] + pairs["square_b"], pairs["dot"]
            )
            groups, group_codes = factorize(pairs["group_a"])
            max_sq_distances = np.zeros(len(groups))
            np.maximum.at(
                max_sq_distances, group_codes, sq_distances * (pairs["a"] != pairs["b"])
            )
            yield {"group": groups, "gap": max_sq_distances}

    # A shared zero entry leaves dot products unchanged, but lets candidates with no common dimension be paired.
    padded = entries.unionByName(
        candidates.selectExpr("id", "0L AS dim", "0D AS value")
    )
    vectors = SparseVectors(
        padded, candidates.withColumn("n_entries", col("n_entries") + 1), n_candidates
    )
    return reduce_products(
        vectors, find_max_distances, "group bigint, gap double", ["group", "square"]
    )
