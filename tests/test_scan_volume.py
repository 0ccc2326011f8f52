"""Test that features read multiple times are repartitioned only if their scan would leave cores idle."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from kinfold.plans.music.catalog import Catalog
from kinfold.plans.run import RunContext
from tests.shuffles import measure_shuffle_bytes

ROWS = np.random.default_rng(0).normal(size=(2000, 20))


def make_catalog(spark, folder, n_files):
    feature_names = [f"tone_mean_{band:02}" for band in range(ROWS.shape[1])]
    pq.write_table(
        pa.table(
            {
                "feature": feature_names,
                "feature_pos": pa.array(range(len(feature_names)), pa.int32()),
            }
        ),
        folder / "feature_columns.parquet",
    )
    (folder / "track_features.parquet").mkdir()
    for part, ids in enumerate(np.split(np.arange(len(ROWS)), n_files)):
        columns = {"track_id": ids} | dict(zip(feature_names, ROWS[ids].T, strict=True))
        pq.write_table(
            pa.table(columns), folder / "track_features.parquet" / f"{part}.parquet"
        )
    return Catalog(RunContext(spark, str(folder), None))


def test_balanced_scan_is_not_repartitioned(spark, tmp_path):
    catalog, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: make_catalog(spark, tmp_path, 4)
    )
    assert [row.vec for row in sorted(catalog.points.collect())] == ROWS.tolist()
    assert shuffle_bytes < 0.1 * ROWS.nbytes


def test_scan_with_all_rows_in_one_partition_is_repartitioned(spark, tmp_path):
    spark.conf.set("spark.sql.files.maxPartitionBytes", ROWS.nbytes)
    try:
        catalog = make_catalog(spark, tmp_path, 1)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row.vec for row in sorted(catalog.points.collect())] == ROWS.tolist()
    assert catalog.points.select(spark_partition_id()).distinct().count() > 1
