"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kinfold.plans.deliveries import loading, merging
from kinfold.plans.movies import (
    clusters,
    evaluation,
    matrix,
    prediction,
    similarity,
    upkeep,
)
from kinfold.plans.movies import diagnostics as movie_diagnostics
from kinfold.plans.movies import learning as movie_learning
from kinfold.plans.music import assignment, genres, hierarchy, preparation
from kinfold.plans.music import diagnostics as music_diagnostics
from kinfold.plans.music import learning as music_learning
from kinfold.streaming import ratings, tracks

_MODULES = (
    *(preparation, hierarchy, assignment, music_diagnostics, genres, music_learning),
    *(
        matrix,
        clusters,
        upkeep,
        prediction,
        evaluation,
        movie_diagnostics,
        similarity,
        movie_learning,
    ),
    *(loading, merging, ratings, tracks),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
