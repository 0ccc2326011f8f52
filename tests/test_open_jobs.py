"""Tests for the invariants and quality guarantees of jobs that have more than one valid output."""

import inspect

import numpy as np
import pandas as pd
import pytest
from kinfold.operators.coarse import k_means
from kinfold.operators.scaling import Scaler
from kinfold.sources.tables import Table
from tests import frames
from tests.brute_force import geometry


@pytest.fixture(
    params=[
        "sample",
        "awkward",
        *(
            pytest.param(name, marks=pytest.mark.slow)
            for name in ("empty", "beyond_limits")
        ),
    ]
)
def tables(request):
    if request.param == "beyond_limits":
        request.getfixturevalue("tiny_limits")
        return request.getfixturevalue("awkward")
    return request.getfixturevalue(request.param)


def assert_numbered_by_first_member(labels, k):
    assert list(dict.fromkeys(labels)) == list(range(k))


def assert_duplicates_agree(rows, results):
    assert len(
        {(row.tobytes(), result) for row, result in zip(rows, results, strict=True)}
    ) == count_distinct(rows)


def count_distinct(rows):
    return len({row.tobytes() for row in rows})


def ward_scores(vectors, k_values):
    merges = geometry.ward(geometry.distances(vectors))
    return {
        k: geometry.explained_sum_of_squares(
            vectors, geometry.labels(len(vectors), merges[: len(vectors) - k])
        )
        for k in k_values
    }


def test_k_means_raises_when_not_converged(spark):
    points = frames.points(spark, np.random.default_rng(0).uniform(size=(2000, 2)))
    with pytest.raises(RuntimeError, match="has not settled"):
        k_means(
            points,
            Scaler(np.zeros(2), np.ones(2)),
            3,
            seed=0,
            tolerance=0,
            max_passes=1,
        )
