"""Test that dot products for a few query vectors do not require sorting the entries by dimension first."""

import numpy as np

from kinfold.operators import tiling
from kinfold.operators.products import reduce_products
from tests import frames
from tests.compare import assert_rows_equal


def test_small_query_set_does_not_checkpoint_entries(spark, monkeypatch):
    rng = np.random.default_rng(0)
    rows = rng.integers(1, 4, size=(100, 30)) * (rng.random((100, 30)) < 0.3)
    checkpointed_dfs = []
    original_checkpoint = tiling.checkpoint
    monkeypatch.setattr(
        tiling,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(tiling, "BLOCK_ITEMS", 8)
    actual_df = reduce_products(
        frames.make_sparse_vectors(spark, rows),
        iter,
        "a bigint, b bigint, dot double",
        wanted="id < 4",
    )
    assert_rows_equal(
        actual_df,
        [
            (a, b, float(dot))
            for (a, b), dot in np.ndenumerate(rows[:4] @ rows.T)
            if a < b and dot
        ],
    )
    assert not checkpointed_dfs
