"""Sparse vectors, such as the rows of the rating matrix, stored as two DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from kinfold.operators.joins import constant_join_key, lookup
from kinfold.runtime import checkpoint, checkpoint_and_count


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in long format.

    ``entries`` holds ``(id, dim, value)`` rows with positive values. ``items`` holds one
    ``(id, group, n_entries, square)`` row per vector, including empty vectors, and has at most
    ``n_items`` rows. Entries whose id is not in ``items`` are ignored. ``square`` is the squared
    L2 norm. Vectors are paired only within the same ``group``.
    """

    entries: DataFrame
    items: DataFrame
    n_items: int

    @staticmethod
    def of(entries: DataFrame) -> SparseVectors:
        """Build a single group of vectors from ``entries``, dropping any zero-valued entries."""
        aggregates = expr("count_if(value != 0) AS n_entries"), expr(
            "sum(value * value) AS square"
        )
        items, n_items = checkpoint_and_count(
            entries.groupBy("id")
            .agg(*aggregates)
            .withColumn("group", constant_join_key())
        )
        return SparseVectors(entries.filter("value != 0"), items, n_items)

    def in_groups(self, groups: DataFrame) -> SparseVectors:
        """Return the vectors regrouped by the ``(id, group)`` assignments in ``groups``."""
        items = lookup(
            self.items.drop("group"), groups, "id", rows=self.n_items, unique=True
        )
        return replace(self, items=checkpoint(items))


def entries_fingerprint() -> Column:
    """Return an aggregate 128-bit hash of a vector's entries. Duplicate vectors have the same hash."""
    return expr(
        "array(bit_xor(xxhash64(dim, value)), bit_xor(xxhash64(1, value, dim)))"
    )
