"""Exact Ward clustering of dense or sparse vectors.

A *tree* is a linkage table ``(left_id, right_id, height, n)`` with one row per merge. A cluster's id is
its smallest member id, ``left_id < right_id``, and ``MERGE_ORDER`` sorts the merges in the order they occur.
``operators.cuts`` converts a tree into flat clusters.
"""

from kinfold.operators.ward.dense import ward_tree, weighted_ward_tree
from kinfold.operators.ward.passes import MERGE_ORDER

__all__ = ["MERGE_ORDER", "ward_tree", "weighted_ward_tree"]
