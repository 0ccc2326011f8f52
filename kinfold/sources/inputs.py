"""Locate a job's input tables and read them with their declared schemas."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.vectors import assemble_vector
from kinfold.runtime import repartition_if_small
from kinfold.sources import deliveries
from kinfold.sources.csv_records import (
    read_header_names,
    parse_csv_records,
    read_csv_records,
)
from kinfold.sources.deliveries import FileFormat
from kinfold.sources.schemas import (
    TABLE_KEYS,
    SCHEMAS,
    STANDARD_FEATURES,
    feature_schema,
)
from kinfold.sources.tables import Table, find_paths

DataLocation = str | os.PathLike | Mapping[str, str]
"""A directory containing each table as ``<name>.parquet``, ``<name>.csv`` or ``<name>``, or a mapping of
table names to paths, with an optional ``"folder"`` entry as the directory for unlisted tables."""

TABLE_NAMES = (*SCHEMAS, "track_features")


class InputTables:
    """Reader for the tables at ``data``. Each may be Parquet, CSV (a file or directory), or a job's output table.

    Invalid CSV records are passed to the ``quarantine`` callback along with their table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: DataLocation,
        quarantine: Callable[[str, DataFrame], object],
    ):
        self.spark = spark
        self._paths = (
            dict(data) if isinstance(data, Mapping) else {"folder": os.fspath(data)}
        )
        self._quarantine = quarantine
        self._delivered: dict[str, DataFrame] = {}
        self._parsing = threading.Lock()

    @cached_property
    def features(self) -> tuple[str, ...]:
        """Feature names in vector order, from ``feature_columns``, else a CSV header, else ``STANDARD_FEATURES``."""
        if self._find("feature_columns"):
            feature_rows = (
                self.read("feature_columns").select("feature_pos", "feature").collect()
            )
            return tuple(name for _, name in sorted(feature_rows))
        path = self._find("track_features")
        if path and self._is_csv(path):
            return tuple(
                read_header_names(self.spark, path, deliveries.FEATURE_HEADER_ROWS)[1:]
            )
        return STANDARD_FEATURES

    def read(self, name: str, *, passes: int = 1, by_key: bool = False) -> DataFrame:
        """Read a table. ``track_features`` is returned in vector form as ``(track_id, vec)``.

        Set ``passes`` if the result will be scanned more than once, or ``by_key`` if it will be grouped by its key.
        """
        path = self._locate(name)
        if name in TABLE_KEYS and self._is_csv(path):
            return self.delivered(name).drop("file_id", "delivered_at")
        if self._is_csv(path):
            options = {
                "header": True,
                "enforceSchema": False,
                "escape": '"',
                "mode": "FAILFAST",
            }
            return self.spark.read.csv(path, SCHEMAS[name], **options)
        table = Table(self.spark, path, TABLE_KEYS.get(name, ()))
        if not path.endswith(".parquet") and table.exists():
            return table.read().select(
                *(SCHEMAS[name].names if name in SCHEMAS else ("track_id", "vec"))
            )
        scan_df = self._scan(self.spark.read, name, path)
        if by_key:
            return repartition_if_small(scan_df, *TABLE_KEYS[name], save=False)
        return (
            repartition_if_small(
                scan_df, scan_df.columns[0], unique=name == "track_features"
            )
            if passes > 1
            else scan_df
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a Parquet table as a file stream, oldest files first, with the same schema as ``read``."""
        parent_dir, _, basename = self._locate(name).rpartition("/")
        # A file stream requires a directory or a glob. This glob matches both directory and single-file tables.
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return self._scan(reader, name, f"{parent_dir or '.'}/{{{basename}}}")

    def records(self, name: str) -> DataFrame:
        """Read raw CSV records from a table of file contents or from a CSV file or directory."""
        path = self._locate(name)
        layout = self.kind(name).layout
        if self._is_csv(path):
            return read_csv_records(self.spark, path, layout)
        return parse_csv_records(self.read(name), layout)

    def delivered(self, name: str) -> DataFrame:
        """Return valid, typed CSV records with ``file_id`` and ``delivered_at``, and quarantine the invalid ones."""
        with self._parsing:
            if name not in self._delivered:
                delivery = self.kind(name).parse(self.records(name))
                self._quarantine(name, delivery.quarantine)
                self._delivered[name] = delivery.good
            return self._delivered[name]

    def kind(self, name: str) -> FileFormat:
        """Return the CSV file format for a table."""
        match name:
            case "tracks" | "track_files":
                return deliveries.TRACK_FILE_FORMAT
            case "track_features" | "feature_files":
                return deliveries.feature_files(self.features)
            case "ratings" | "rating_files":
                return deliveries.RATING_FILE_FORMAT
        raise ValueError(f"{name} is not delivered in files")

    def _scan(self, reader, name: str, path: str) -> DataFrame:
        if name != "track_features":
            return reader.schema(SCHEMAS[name]).parquet(path)
        wide_df = reader.schema(feature_schema(self.features)).parquet(path)
        return wide_df.select("track_id", assemble_vector(self.features).alias("vec"))

    def _locate(self, name: str) -> str:
        path = self._find(name)
        if path is None:
            raise FileNotFoundError(f"no input table {name!r} in {self._paths}")
        return path

    def _find(self, name: str) -> str | None:
        if name in self._paths:
            return os.fspath(self._paths[name]).rstrip("/")
        if "folder" not in self._paths:
            return None
        candidates = (
            f"{self._paths['folder']}/{name}{suffix}"
            for suffix in (".parquet", ".csv", "")
        )
        return next((path for path in candidates if find_paths(self.spark, path)), None)

    def _is_csv(self, path: str) -> bool:
        if path.endswith(".parquet"):
            return False
        return path.endswith((".csv", ".csv.gz")) or bool(
            find_paths(self.spark, f"{path}/*.{{csv,csv.gz}}")
        )
