"""Reference file ingestion jobs using Python's CSV reader. Methods named after a job return its expected rows."""

import csv
import io
import math
import re
from datetime import UTC, datetime
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

csv.field_size_limit(1 << 30)


def nullable_parser(parse):
    return lambda text: None if text in ("", "NA") else parse(text)


def require_match(pattern, text):
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return text


def integer(text):
    if not -(2**63) <= int(require_match(r"[+-]?\d+", text)) < 2**63:
        raise ValueError(text)
    return int(text)


def number(text, low=-math.inf, high=math.inf):
    value = float(require_match(r"[-+.\deE]+", text))
    if not math.isfinite(value) or not low <= value <= high:
        raise ValueError(text)
    return value


def clock_time(text):
    return datetime.strptime(
        require_match(r".{19}", text), "%Y-%m-%d %H:%M:%S"
    ).replace(tzinfo=UTC)


def epoch_time(text):
    return datetime.fromtimestamp(int(require_match(r"\d{1,10}", text)), UTC)


def latest_ratings(events):
    """Deduplicate ``(user, movie, rating, time)`` events to the latest ``{(user, movie): (time, rating)}``."""
    latest = {}
    for user, movie, rating, time in events:
        version = (time, rating or 0.0)
        latest[user, movie] = max(version, latest.get((user, movie), version))
    return latest


class Tables:
    def __init__(self, folder):
        self.folder = folder

    def rows(self, name):
        columns = pq.read_table(f"{self.folder}/{name}.parquet").columns
        return list(zip(*(column.to_pylist() for column in columns), strict=True))

    @cached_property
    def features(self):
        return [
            row[0]
            for row in sorted(self.rows("feature_columns"), key=lambda row: row[1])
        ]

    @cached_property
    def usable(self):
        """The IDs and raw vectors of the tracks whose features are all finite, sorted by ID."""
        features_pdf = (
            pq.read_table(f"{self.folder}/track_features.parquet")
            .to_pandas()
            .sort_values("track_id")
        )
        vectors = features_pdf[self.features].to_numpy(float)
        is_finite = np.isfinite(vectors).all(axis=1)
        return features_pdf.track_id.to_numpy()[is_finite], np.ascontiguousarray(
            vectors[is_finite]
        )


class Files(Tables):
    @cached_property
    def kinds(self):
        text = nullable_parser(str)
        count = nullable_parser(integer)
        time = nullable_parser(clock_time)
        return {
            "track": (
                2,
                [
                    integer,
                    count,
                    text,
                    count,
                    text,
                    text,
                    text,
                    time,
                    count,
                    text,
                    text,
                    count,
                    text,
                ],
            ),
            "feature": (3, [integer] + [number] * len(self.features)),
            "rating": (
                1,
                [
                    integer,
                    integer,
                    nullable_parser(lambda field: number(field, 0, 5)),
                    epoch_time,
                ],
            ),
        }

    def records(self, kind):
        """Yield ``(file_id, records)`` in delivery order."""
        for file_id, _, content in sorted(
            self.rows(f"{kind}_files"), key=lambda file: (file[1], file[0])
        ):
            records = [
                row for row in csv.reader(io.StringIO(content, newline="")) if row
            ][self.kinds[kind][0] :]
            has_key_row = (
                records and records[0][0] == "track_id" and not any(records[0][1:])
            )
            yield file_id, records[1:] if has_key_row else records

    def good(self, kind):
        valid_rows = []
        for file_id, records in self.records(kind):
            for record in records:
                try:
                    fields = zip(self.kinds[kind][1], record, strict=True)
                    valid_rows.append(
                        (file_id, *(parse(field) for parse, field in fields))
                    )
                except ValueError:
                    continue
        return valid_rows

    def load_track_files(self):
        return self.good("track")

    def load_feature_files(self):
        return [
            (file_id, track, list(vector))
            for file_id, track, *vector in self.good("feature")
        ]

    def load_rating_files(self):
        return self.good("rating")

    def csv_delivery_audit(self):
        for kind, (_, parsers) in self.kinds.items():
            for file_id, records in self.records(kind):
                well_formed = [
                    record for record in records if len(record) == len(parsers)
                ]
                valid = [
                    record
                    for record in well_formed
                    if re.fullmatch(r"[+-]?[0-9]+", record[0])
                ]
                yield kind, file_id, len(records), len(records) - len(well_formed), len(
                    well_formed
                ) - len(valid), len(valid)

    def merge_track_files(self):
        existing = {row[0]: row for row in self.rows("tracks")}
        incoming = {row[1]: row[1:] for row in self.good("track")}
        for track, row in (existing | incoming).items():
            action = (
                "kept"
                if track not in incoming
                else "replaced" if track in existing else "inserted"
            )
            yield track, row[6], row[9], row[12], action

    def merge_feature_files(self):
        before = dict(zip(*self.usable, strict=True))
        after = before | {
            track: vector for _, track, vector in self.load_feature_files()
        }
        snapshots = [np.array(list(snapshot.values())) for snapshot in (before, after)]
        for index, feature in enumerate(self.features):
            stats = (
                agg(snapshot[:, index]) if len(snapshot) else None
                for agg in (np.mean, np.std)
                for snapshot in snapshots
            )
            yield feature, len(before), len(after), *stats

    def merge_rating_files(self):
        events = self.rows("ratings")
        existing = latest_ratings(events)
        for key, (time, rating) in latest_ratings(
            events + [row[1:] for row in self.good("rating")]
        ).items():
            action = (
                "inserted"
                if key not in existing
                else "kept" if existing[key] == (time, rating) else "updated"
            )
            yield *key, rating, time, action
