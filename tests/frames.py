"""Build small DataFrames with the operators' input schemas. Each ID is the row's index in the input matrix."""

import numpy as np

from kinfold.operators.batches import create_small_dataframe
from kinfold.operators.sparse_vectors import SparseVectors


def points(spark, rows):
    return create_small_dataframe(
        spark, enumerate(np.asarray(rows, dtype=float)), "id bigint, vec array<double>"
    ).repartition(3)


def make_sparse_vectors(spark, rows):
    entries = [
        (*index, value)
        for index, value in np.ndenumerate(np.asarray(rows, dtype=float))
    ]
    return SparseVectors.of(
        create_small_dataframe(
            spark, entries, "id bigint, dim bigint, value double"
        ).repartition(3)
    )
