"""The building blocks that keep jobs balanced and recoverable on a cluster."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from kinfold.jobs import JOBS
from kinfold.operators.grid import JoinSide, grid_join, reduce_tiles
from kinfold.operators.joins import lookup
from kinfold.operators.moments import total_moments
from kinfold.operators.ordering import top_per_group, with_position
from kinfold.runtime import (
    drop_scratch_table,
    new_scratch_path,
    scratch_table,
    get_shared_dir,
    repartition_if_small,
)
from tests import frames
from tests.compare import assert_rows_equal


@pytest.fixture
def facts(spark):
    """A third of the rows have the key 0, and a few have none."""
    return spark.range(3000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 500), 7) AS key"
    )


@pytest.fixture
def plan_of(capsys):
    def explain(frame):
        frame.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def steps(spark, monkeypatch):
    """The DataFrames that are checkpointed during a test."""
    frame_class, saved = type(spark.range(1)), []
    save = frame_class.checkpoint
    monkeypatch.setattr(
        frame_class, "checkpoint", lambda frame: saved.append(frame) or save(frame)
    )
    return saved


@pytest.fixture
def many_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_a_salted_lookup_is_a_join(spark, facts, how):
    table = spark.range(0, 500, 2).selectExpr("id AS key", "string(id) AS name")
    assert_rows_equal(
        lookup(facts, table, "key", how), facts.join(table, "key", how).collect()
    )


@pytest.mark.usefixtures("many_partitions")
def test_a_hot_key_is_spread_over_tasks(spark, facts, monkeypatch):
    for name, value in {
        "BROADCAST_BYTES": 0,
        "HOT_KEY_SAMPLE": 0.5,
        "ROWS_PER_SALT": 12,
    }.items():
        monkeypatch.setattr(f"kinfold.operators.joins.{name}", value)
    loads = (
        lookup(facts, spark.range(500).toDF("key"), "key")
        .groupBy(spark_partition_id())
        .count()
    )
    assert loads.agg(F.max("count")).first()[0] < 3000 / 8


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1000, False)])
def test_broadcasts_go_by_bytes_and_not_by_rows(
    spark, facts, plan_of, length, is_broadcast
):
    table = spark.range(2).selectExpr("id AS key", f"repeat('x', {length}) AS name")
    plan = plan_of(lookup(facts, table, "key", rows=2))
    assert ("BroadcastHashJoin [key" in plan, "SortMergeJoin [key" in plan) == (
        is_broadcast,
        not is_broadcast,
    )


def test_tiles_are_small_and_cover_every_match_once(facts):
    def sizes(left, right):
        return pa.table({"left": [left.num_rows], "right": [right.num_rows]})

    others = facts.filter("id < 600").withColumnRenamed("id", "other")
    sides = (JoinSide(facts, ["id"], 100), JoinSide(others, ["other"], 50))
    expected = facts.join(others, "key").count()
    tiles = np.array(
        reduce_tiles(*sides, ["key"], sizes, "left bigint, right bigint").collect()
    )
    assert (tiles.max(axis=0) < [150, 75]).all()
    assert (
        tiles.prod(axis=1).sum()
        == grid_join(*sides, ["key"]).distinct().count()
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_positions_continue_across_partitions(facts):
    assert_rows_equal(
        with_position(facts.select("id"), [desc("id")]),
        [(number, 2999 - number) for number in range(3000)],
    )


def test_top_rows_are_limited_before_the_shuffle(facts, plan_of):
    assert (
        "Partial"
        in plan_of(top_per_group(facts, ["key"], ["id"], 3)).partition("Exchange")[2]
    )


@pytest.mark.usefixtures("tiny_limits")
def test_moments_merged_in_a_tree_survive_a_large_offset(spark):
    rows = np.random.default_rng(4).normal(size=(200, 3)) + 1e8
    moments = total_moments(frames.points(spark, rows), 3, cross=True)
    np.testing.assert_allclose(moments.scatter / 199, np.cov(rows.T), atol=1e-7)


@pytest.mark.parametrize("name", ["recommend_movies"])
def test_no_step_crosses_tables_or_calls_python_by_row(
    spark, awkward, plan_of, steps, name
):
    steps.append(JOBS[name](spark, awkward.folder))
    plans = "".join(map(plan_of, steps))
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plans
    ]


def test_one_request_reads_one_bucket_and_prunes_before_python(
    spark, awkward, tmp_path, plan_of, monkeypatch
):
    monkeypatch.setattr("kinfold.plans.movies.models.MOVIES_PER_BUCKET", 5)
    JOBS["movie_clusters"](spark, awkward.folder, tmp_path, height=12.0)
    answer = JOBS["predict_one_rating"](spark, awkward.folder, model=str(tmp_path))
    assert_rows_equal(answer, awkward.predict_one_rating(12.0))
    above_scan, is_pruned, _ = plan_of(answer).partition(
        "PartitionFilters: [isnotnull(bucket"
    )
    assert is_pruned and "BroadcastHashJoin" in above_scan.rpartition("MapInArrow")[2]


def fake_session(master, folder):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": folder})


def test_only_a_scan_of_few_tasks_is_spread(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow, wide = (spark.range(0, 100, 1, tasks) for tasks in (1, 2 * cores + 1))
    assert (
        repartition_if_small(narrow, "id", save=False).rdd.getNumPartitions() == cores
    )
    assert repartition_if_small(wide, "id", save=False) is wide


def test_only_a_scratch_table_itself_can_be_released(spark, facts):
    saved = scratch_table(facts)
    folder = Path(urlparse(saved.inputFiles()[0]).path).parent
    for other in (facts, saved.select("id"), spark.read.parquet(str(folder))):
        drop_scratch_table(other)
    assert saved.count() == 3000
    drop_scratch_table(saved)
    assert not folder.exists()
    assert folder.parent.exists()


def test_scratch_data_goes_to_the_configured_folder():
    assert new_scratch_path(fake_session("yarn", "hdfs:///shared/")).startswith(
        "hdfs:///shared/kinfold-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_must_name_its_shared_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_session(master, None))


def test_a_local_path_on_a_cluster_is_warned_of():
    with pytest.warns(UserWarning, match="local path"):
        get_shared_dir(fake_session("yarn", "file:///mnt/scratch"))
