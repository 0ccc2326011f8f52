import os

import pytest

from kinfold.session import build_session
from tests import made_up
from tests.brute_force.movies import Movies
from tests.brute_force.music import Music

# The tests run thousands of tiny stages, which are fastest with few partitions and only the C1 JIT compiler.
SESSION_CONFIG = {
    "spark.master": "local[4]",
    "spark.default.parallelism": "2",
    "spark.sql.shuffle.partitions": "2",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
}

TINY_LIMITS = {
    "operators.assignment.SHIPPED_SEEDS": 3,
    "operators.assignment.TILE_POINTS": 40,
    "operators.cuts.TASK_LINKS": 5,
    "operators.extents.TILE_POINTS": 3,
    "operators.joins.BROADCAST_BYTES": 256,
    "operators.joins.HOT_KEY_SAMPLE": 0.5,
    "operators.joins.ROWS_PER_SALT": 6,
    "operators.moments.FLAT_MERGE_CORES": 0,
    "operators.nearest.CELL_POINTS": 8,
    "operators.nearest.LEADERS_PER_CELL": 4,
    "operators.nearest.TILE_POINTS": 30,
    "operators.recommendation.PRODUCTS_AT_ONCE": 20,
    "operators.recommendation.TILE_CANDIDATES": 4,
    "operators.recommendation.TILE_RATINGS": 30,
    "operators.recommendation.TILES_PER_SENDER": 3,
    "operators.sampling.COPIES_PER_TASK": 7,
    "operators.sampling.DIGITS_PER_STEP": 1,
    "operators.sampling.SORTED_ROWS": 2,
    "operators.sweep.TILE_POINTS": 16,
    "operators.tiling.BLOCK_ENTRIES": 40,
    "operators.tiling.BLOCK_ITEMS": 8,
    "operators.tiling.FEW_BLOCKS": 4,
    "operators.ward.passes.BLOCK_CLUSTERS": 24,
    "plans.movies.prediction.ROWS_PER_TASK": 3,
}


class BruteForce(Music, Movies):
    """Brute-force reference results for every job, computed from the tables in one directory."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "kinfold-tests",
        SESSION_CONFIG
        | {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("OFF")
    # Use a non-UTC zone to verify that results do not depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the sample dataset at the scale factor set by ``TEST_SCALE``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return BruteForce(
        os.path.join(
            os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
        )
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return BruteForce(made_up.write_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    empty_tables = {name: [] for name in made_up.tables() if name != "feature_columns"}
    return BruteForce(
        made_up.write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)
    )


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the size limits so that small tables are split into blocks, tiles and passes like large ones."""
    for name, value in TINY_LIMITS.items():
        monkeypatch.setattr(f"kinfold.{name}", value)
