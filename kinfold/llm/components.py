"""Connected components, computed within a task using NumPy or across the cluster using iterative joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from kinfold.llm.frames import compact
from kinfold.operators.joins import lookup
from kinfold.runtime import drop_scratch_table, scratch_table_with_metrics


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return updated ``roots`` (the smallest node in each node's component) after adding edges ``(left, right)``."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(pairs_df: DataFrame, num_nodes: int) -> DataFrame:
    """Given edges ``(a, b)`` over roughly ``num_nodes`` nodes, return ``(id, root)`` for nodes connected to a smaller one.

    Each iteration links a node's smaller neighbors to the smallest of them, then relinks every node to its
    parent's smallest neighbor: the small-star and large-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and high-degree nodes are aggregated or salted.
    """
    directed_df = pairs_df.filter("a != b").selectExpr(
        "greatest(a, b) AS id", "least(a, b) AS root", "true AS moved"
    )
    previous_df = directed_df
    while True:
        deduped_df = directed_df.groupBy("id", "root").agg(
            F.max("moved").alias("moved")
        )
        materialized_df, metrics = scratch_table_with_metrics(
            compact(deduped_df, num_nodes), rows=count("*"), moved=count_if("moved")
        )
        drop_scratch_table(previous_df)
        previous_df = materialized_df
        edges_df = materialized_df.drop("moved")
        num_edges = metrics["rows"]
        if not metrics["moved"]:
            return edges_df
        min_neighbor_df = edges_df.groupBy("id").agg(F.min("root").alias("least"))
        small_star_df = lookup(
            edges_df, min_neighbor_df, "id", rows=num_edges
        ).selectExpr(
            "if(root = least, id, root) AS id",
            "least AS root",
            "root != least AS moved",
        )
        large_star_df = lookup(
            small_star_df,
            min_neighbor_df.withColumnRenamed("id", "root"),
            "root",
            "left",
            rows=num_edges,
        )
        directed_df = large_star_df.selectExpr(
            "id", "coalesce(least, root) AS root", "moved OR least IS NOT NULL AS moved"
        )
