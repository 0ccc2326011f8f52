"""Test that approximate cross-block comparison prunes most pairs but never a minimum-cost pair."""

import numpy as np
import pytest

from kinfold.functions.arrays import table
from kinfold.functions.linkage import min_cost_candidate_mask, round_cost, ward_cost
from kinfold.operators.ward.dense import _find_cross_block_candidates


def pairwise_ward_costs(a, a_sizes, b, b_sizes):
    return round_cost(
        ward_cost(a_sizes[:, None], b_sizes, np.square(a[:, None] - b).sum(axis=2))
    )


@pytest.mark.parametrize(
    ("scale", "offset"),
    [(1, 0), (2.0**-200, 0), (2.0**200, 0), (1, 1e3), (1, 1e7), (0, 0)],
)
@pytest.mark.parametrize("largest", [1, 10**6])
def test_finds_min_cost_neighbors_and_breaks_ties_by_smallest_id(
    scale, offset, largest
):
    rng = np.random.default_rng(0)
    a, b = offset + scale * rng.integers(4, size=(2, 150, 9)).astype(float)
    a_sizes, b_sizes = (largest ** rng.random((2, 150))).astype(np.int64)
    costs = pairwise_ward_costs(a, a_sizes, b, b_sizes)
    ids = np.arange(150)
    blocks = table({"id": ids, "n": a_sizes, "vec": a}), table(
        {"id": ids + 150, "n": b_sizes, "vec": b}
    )
    nearest = (
        _find_cross_block_candidates(*blocks)
        .to_pandas()
        .sort_values(["id", "cost", "partner"])
        .drop_duplicates("id")
    )
    assert nearest.partner.tolist() == [
        *(costs.argmin(axis=1) + 150),
        *costs.argmin(axis=0),
    ]
    assert nearest.cost.tolist() == [*costs.min(axis=1), *costs.min(axis=0)]


def test_pruning_keeps_about_one_candidate_per_cluster():
    a, b = np.random.default_rng(1).normal(size=(2, 400, 100))
    assert min_cost_candidate_mask(a, np.ones(400), b, np.ones(400)).sum() < 1.1 * 800
