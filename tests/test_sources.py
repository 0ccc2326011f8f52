"""Tests for CSV directory ingestion, bad record quarantine, and job output tables."""

from collections import Counter

import numpy as np
import pytest

from kinfold.jobs import JOBS
from kinfold.operators.batches import create_small_dataframe
from kinfold.sources.tables import Table
from tests import made_up
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def csv_folder(awkward, tmp_path_factory):
    """Write the edge-case tables as CSV files, with one directory of files per raw file table."""
    csv_dir = tmp_path_factory.mktemp("csv")
    ratings = [(*row[:3], int(row[3].timestamp())) for row in awkward.rows("ratings")]
    for name, rows in {
        "tracks": [
            *made_up.TRACK_HEADER,
            ("track_id", *[""] * 12),
            *awkward.rows("tracks"),
        ],
        "track_features": [*made_up.FEATURE_HEADER, *awkward.rows("track_features")],
        "ratings": [*made_up.RATING_HEADER, *ratings],
    }.items():
        (csv_dir / f"{name}.csv").write_bytes(made_up.csv_text(rows).encode())
    for name in ("track_files", "feature_files", "rating_files"):
        (csv_dir / name).mkdir()
        for file_id, _, content in awkward.rows(name):
            (csv_dir / name / f"{file_id}.csv").write_bytes(content.encode())
    return csv_dir


def make_amounts_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key bigint, amount bigint")


@pytest.mark.parametrize(
    "name", ["load_track_files", "load_feature_files", "load_rating_files"]
)
def test_directory_and_table_sources_load_same_rows(spark, awkward, csv_folder, name):
    directory_df, table_df = (
        JOBS[name](spark, source).drop("file_id")
        for source in (csv_folder, awkward.folder)
    )
    assert sorted(directory_df.collect(), key=repr) == sorted(
        table_df.collect(), key=repr
    )


def test_directory_audit_includes_files_without_records(spark, awkward, csv_folder):
    expected = [(kind, *counts) for kind, _, *counts in awkward.csv_delivery_audit()]
    assert_rows_equal(
        JOBS["csv_delivery_audit"](spark, csv_folder).drop("file_id"), expected
    )


@pytest.mark.parametrize(
    ("kind", "reasons"),
    [
        ("track", {"bad_id": 4, "wrong_width": 2, "bad_track_date_created": 1}),
        ("feature", {"bad_id": 1, "wrong_width": 2, "bad_value": 9}),
        (
            "rating",
            {"bad_id": 3, "wrong_width": 2, "bad_rating": 4, "bad_timestamp": 2},
        ),
    ],
)
def test_every_bad_record_is_quarantined_with_a_reason(
    spark, awkward, tmp_path, kind, reasons
):
    valid_count = JOBS[f"load_{kind}_files"](spark, awkward.folder, tmp_path).count()
    quarantined_rows = (
        Table(spark, f"{tmp_path}/quarantined_{kind}_files").read().collect()
    )
    assert Counter(row.reason for row in quarantined_rows) == reasons
    assert valid_count + len(quarantined_rows) == sum(
        len(records) for _, records in awkward.records(kind)
    )


def test_track_columns_are_resolved_by_header_name(spark, tmp_path):
    rows = [*made_up.TRACK_HEADER, made_up.make_track(5)]
    reordered = [
        (row[0], extra, *row[:0:-1])
        for row, extra in zip(rows, ("label", "name", "Other"), strict=True)
    ]
    (tmp_path / "tracks.csv").write_text(
        "\ufeff" + made_up.csv_text(reordered), "utf-8"
    )
    assert_rows_equal(
        JOBS["load_track_files"](spark, {"track_files": tmp_path / "tracks.csv"}).drop(
            "file_id"
        ),
        rows[2:],
    )


def test_track_header_with_missing_column_is_rejected(spark, tmp_path):
    content = made_up.csv_text([*made_up.TRACK_HEADER, made_up.make_track(5)])
    (tmp_path / "tracks.csv").write_text(content.replace("listens", "listen"))
    assert JOBS["load_track_files"](
        spark, {"track_files": tmp_path / "tracks.csv"}, tmp_path / "out"
    ).isEmpty()
    assert (
        Table(spark, f"{tmp_path}/out/quarantined_track_files").read().first().reason
        == "bad_header"
    )


@pytest.mark.parametrize("split_bytes", [1 << 27, 97])
def test_directory_and_table_readers_match_across_split_boundaries(
    spark, tmp_path, split_bytes
):
    # Synthetic edge cases: repeated headers, quoted line breaks, stray quotes and an unterminated quote.
    header = "userId,movieId,rating,timestamp"
    records = [
        "1,2,3,4",
        header,
        '5,6,"x\n7,8,4,9\ny",7',
        '1,2" disk,3',
        '"a""\r\n\n","\n"',
        "",
    ]
    records.append('"' + "z\n" * 150 + '"')
    contents = [
        "\n".join([header, *np.random.default_rng(seed).choice(records, 25), tail])
        for seed, tail in enumerate(["", '1,"never\n2,3,4,5\r\n', "9,9,1,9"])
    ]
    (tmp_path / "files").mkdir()
    for file_id, content in enumerate(contents):
        (tmp_path / "files" / f"{file_id}.csv").write_bytes(content.encode())
    made_up.write_table(
        tmp_path,
        "rating_files",
        [(i, made_up.JANUARY, text) for i, text in enumerate(contents)],
    )

    def load_ratings(source, output_dir):
        valid_rows = (
            JOBS["load_rating_files"](spark, source, output_dir)
            .drop("file_id")
            .collect()
        )
        quarantined_rows = (
            Table(spark, f"{output_dir}/quarantined_rating_files")
            .read()
            .select("reason", "record")
            .collect()
        )
        return Counter(valid_rows), Counter(quarantined_rows)

    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        directory_result = load_ratings(
            {"rating_files": tmp_path / "files"}, tmp_path / "a"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert directory_result == load_ratings(tmp_path, tmp_path / "b")
    assert {row.user_id for row in directory_result[0]} == {1, 2, 9}


def test_records_with_invalid_header_are_quarantined(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("userId,movieId,stars,timestamp\n1,2,3,4\n")
    assert JOBS["load_rating_files"](
        spark, {"rating_files": tmp_path / "ratings.csv"}, tmp_path / "out"
    ).isEmpty()
    (row,) = Table(spark, f"{tmp_path}/out/quarantined_rating_files").read().collect()
    assert (row.file.rpartition("/")[2], row.reason, row.record) == (
        "ratings.csv",
        "bad_header",
        "1,2,3,4",
    )


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="'ratings'"):
        JOBS["movie_means"](spark, tmp_path)


@pytest.mark.parametrize(
    ("compact_after", "share", "last"),
    [(8, 0, "changes"), (1, 100, "folded"), (1, 0, "full")],
)
def test_upserts_and_deletes(spark, tmp_path, monkeypatch, compact_after, share, last):
    monkeypatch.setattr("kinfold.sources.tables.REWRITE_SHARE", share)
    monkeypatch.setattr("kinfold.sources.tables.COMPACT_AFTER", compact_after)
    table = Table(spark, str(tmp_path), ["key"])
    table.upsert(make_amounts_df(spark, (1, 10), (2, 20), (3, 30)))
    table.upsert(
        make_amounts_df(spark, (1, 11), (4, 40)), deletes=make_amounts_df(spark, (2, 0))
    )
    table.upsert(
        make_amounts_df(spark, (2, 22)), deletes=make_amounts_df(spark, (4, 0))
    )
    table.upsert(make_amounts_df(spark, (1, 99)), version=2)
    assert_rows_equal(table.read(), [(1, 11), (2, 22), (3, 30)])
    assert_rows_equal(table.read(1), [(1, 11), (3, 30), (4, 40)])
    assert max(tmp_path.iterdir()).name.split("-")[1] == last
    table.upsert(
        make_amounts_df(spark, (4, 44)), deletes=make_amounts_df(spark, (1, 0))
    )
    assert_rows_equal(table.read(), [(2, 22), (3, 30), (4, 44)])


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr("kinfold.sources.tables.BUCKET_BYTES", 100)
    monkeypatch.setattr("kinfold.sources.tables.MAX_BUCKETS", 8)
    monkeypatch.setattr("kinfold.sources.tables.COMPACT_AFTER", 1)


@pytest.mark.usefixtures("small_buckets")
def test_key_lookup_prunes_buckets(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path), ["key"])
    expected_amounts = {}

    def upsert(keys, amount):
        expected_amounts.update(dict.fromkeys(keys, amount))
        table.upsert(make_amounts_df(spark, *((key, amount) for key in keys)))

    for amount in range(3):
        upsert(range(amount, 200), amount)
    monkeypatch.setattr("kinfold.sources.tables.REWRITE_SHARE", 100)
    upsert(range(50), 3)
    upsert([7], 4)
    monkeypatch.setattr("kinfold.sources.tables.COMPACT_AFTER", 8)
    upsert([8], 5)

    assert [path.name.split("-")[1] for path in sorted(tmp_path.glob("*-8"))] == [
        "full",
        "folded",
    ]
    assert_rows_equal(table.read(), expected_amounts.items())
    for key in (7, 8, 150):
        actual = dict(
            table.read(
                for_keys=make_amounts_df(spark, (key, 0)).selectExpr(
                    "smallint(key) AS key"
                )
            ).collect()
        )
        assert actual[key] == expected_amounts[key]
        assert len(actual) < len(expected_amounts) / 4


@pytest.mark.usefixtures("small_buckets")
def test_deletes_all_rows_from_bucketed_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"])
    amounts_df = make_amounts_df(spark, (1, 10), (2, 20))
    table.upsert(amounts_df)
    table.upsert(amounts_df)
    table.upsert(amounts_df.limit(0), deletes=amounts_df)
    assert table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_amounts_df(spark, (1, 10)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(4).selectExpr("id AS key", "1 DIV id AS amount"))
    assert_rows_equal(table.read(), [(1, 10)])
    assert_rows_equal(table.replace(make_amounts_df(spark, (2, 20))), [(2, 20)])
    assert table.version == 1
