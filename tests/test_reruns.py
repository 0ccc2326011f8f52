"""Tests for rerunning jobs after a failure, with additional input, or from previously saved state."""

import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest

from kinfold.jobs import JOBS
from kinfold.plans.movies.models import load_model
from kinfold.sources.tables import Table
from tests import made_up
from tests.compare import assert_rows_equal

MERGE_JOBS = {
    "merge_track_files": "tracks",
    "merge_feature_files": "track_features",
    "merge_rating_files": "ratings",
}
# Maps each streaming job to its source table and one of the tables that its micro-batches write.
STREAMING_JOBS = {
    "stream_current_ratings": ("ratings", "ratings"),
    "stream_movie_means": ("ratings", "movie_totals"),
    "stream_request_predictions": ("rating_requests", "answers"),
    "stream_daily_error": ("ratings", "daily_totals"),
    "stream_track_assignment": ("feature_files", "assignments"),
    "stream_cluster_summaries": ("track_features", "summaries"),
}


@contextmanager
def power_cut(table, version, moment):
    """Inject a failure just ``before`` or ``after`` the given table version is upserted, and expect the job to fail."""
    original_upsert = Table.upsert

    def upsert_with_failure(self, *args, **kwargs):
        should_fail = self.path.endswith(f"/{table}") and self.version == version - 1
        if not should_fail or moment == "after":
            original_upsert(self, *args, **kwargs)
        if should_fail:
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Table, "upsert", upsert_with_failure)
        yield


def split_into_three_files(tables, table_name, folder):
    """Split one table's rows round-robin into three files and return the job's input paths."""
    for part in range(3):
        made_up.write_table(
            folder, table_name, tables.rows(table_name)[part::3], f"part-{part}"
        )
    return {"folder": tables.folder, table_name: f"{folder}/{table_name}.parquet"}


def test_adaptive_clusters_resume_after_failure(spark, awkward, tmp_path):
    job = JOBS["stream_adaptive_clusters"]
    inputs = split_into_three_files(awkward, "track_features", tmp_path)
    with power_cut("assignments", 2, "after"):
        job(spark, inputs, tmp_path / "out", files_per_batch=1)
    assert_rows_equal(
        job(spark, inputs, tmp_path / "out", files_per_batch=1),
        job(spark, inputs, files_per_batch=1).collect(),
    )


def test_refit_reads_previous_clusters_from_model_it_overwrites(
    spark, awkward, tmp_path
):
    JOBS["movie_clusters"](spark, awkward.folder, tmp_path, height=9.0)
    lineage = JOBS["refit_movie_model"](
        spark, awkward.folder, tmp_path, height=12.0, model=str(tmp_path)
    )
    expected = list(awkward.refit_movie_model(12.0, old_height=9.0))
    assert_rows_equal(lineage, expected)
    assert load_model(spark, str(tmp_path)).n_movies == len(expected)


def test_stream_quarantines_malformed_records_without_deduplicating(
    spark, awkward, tmp_path
):
    # The malformed records are synthetic.
    content = made_up.csv_text([*made_up.FEATURE_HEADER, *[("x", 1)] * 3])
    made_up.write_table(tmp_path, "feature_files", [(1, made_up.JANUARY, content)])
    inputs = {
        "folder": awkward.folder,
        "feature_files": f"{tmp_path}/feature_files.parquet",
    }
    JOBS["stream_track_assignment"](spark, inputs, tmp_path / "out")
    assert Table(spark, f"{tmp_path}/out/quarantined_feature_files").read().count() == 3
