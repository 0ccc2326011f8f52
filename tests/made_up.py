"""Small input tables that cover edge cases. All records, including the malformed ones, are synthetic.

The data includes cases missing from clean samples: a third of the tracks share one vector, ratings are
skewed toward one user and one movie, some IDs are negative or exceed 32 bits, and many merge heights tie.
"""

import csv
import io
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kinfold.sources.schemas import SCHEMAS, feature_schema

FEATURES = [
    f"{family}_{statistic}_01"
    for family in ("pitch", "tone")
    for statistic in ("max", "mean", "std")
]
LARGE_ID = 1 << 40
JANUARY = datetime(2025, 1, 1, tzinfo=UTC)
TRACK_HEADER = list(
    zip(
        ("", ""),
        *(name.split("_", 1) for name in SCHEMAS["tracks"].names[1:]),
        strict=True,
    )
)
FEATURE_HEADER = list(
    zip(
        ("feature", "statistic", "number"),
        *(name.split("_") for name in FEATURES),
        strict=True,
    )
)
RATING_HEADER = [("userId", "movieId", "rating", "timestamp")]


def write_table(folder, name, rows, file_stem="part-0"):
    """Write ``rows`` as a Parquet part file of the table ``name`` in ``folder``."""
    schema = to_arrow_schema(
        feature_schema(FEATURES) if name == "track_features" else SCHEMAS[name]
    )
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, folder / f"{name}.parquet" / f"{file_stem}.parquet")


def write_tables(folder, **overrides):
    """Write all tables, replacing the rows of those in ``overrides``, and return the folder path."""
    for name, rows in (tables() | overrides).items():
        write_table(folder, name, rows)
    return str(folder)


def csv_text(rows, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def make_track(
    track_id,
    subset="small",
    genre="Rock",
    title="Title",
    split="training",
    created=None,
):
    return (
        track_id,
        1,
        "Album",
        2,
        "Artist",
        split,
        subset,
        created,
        180,
        genre,
        None,
        7,
        title,
    )


def tables():
    """Return the synthetic rows of every table, keyed by table name."""
    rng = np.random.default_rng(7)
    columns = [
        (name, position, *name.split("_")) for position, name in enumerate(FEATURES)
    ]
    return (
        {"feature_columns": columns[::-1]}
        | _generate_music_tables(rng)
        | _generate_movie_tables(rng)
        | _files(rng)
    )


def _generate_music_tables(rng):
    ids = [-3, 0, LARGE_ID, *(int(number) for number in rng.permutation(400)[:117] + 1)]
    vectors = (
        rng.normal(size=(5, 6))[rng.integers(5, size=120)] * 2
        + rng.normal(size=(120, 6))
    ).round(2)
    vectors[rng.permutation(120)[:40]] = vectors[0]
    vectors[10] *= 15
    vectors = vectors * [1, 1000, 0.001, 1, 1, 1] + [0, 0, 0, 1e4, 0, 0]
    vectors[11] = (
        np.delete(vectors, 11, axis=0).mean(axis=0) + vectors.std(axis=0) * 0.5
    )
    features = [
        (track_id, *vector) for track_id, vector in zip(ids, vectors, strict=True)
    ]
    features += [
        (501, *[None] * 6),
        (502, np.nan, 1, 2, None, np.inf, 5),
        (503, 0, 1, 2, 3, 4, -np.inf),
    ]

    genres = [
        "Rock",
        "Rock",
        "Rock",
        "rock",
        "Rock ",
        "Étude",
        "Étude",
        "Ａ",
        "\U0001f3b5",
        "",
        None,
        None,
    ]
    subsets = ["small", "small", "small", "Small", "small ", "large", None]
    tracks = [
        make_track(
            track_id,
            rng.choice(subsets),
            rng.choice(genres),
            split=rng.choice(["training", "test", None]),
        )
        for track_id in ids[:-4]
    ]
    tracks += [
        make_track(ids[-4], genre="Solo", title=None),
        make_track(501),
        make_track(502, "large"),
        make_track(504),
        make_track(505, None),
    ]
    return {"tracks": tracks, "track_features": features}


def _generate_movie_tables(rng):
    movie_ids = [-7, 47, 319, LARGE_ID, *range(100, 132)]
    user_ids = [-1, 416, LARGE_ID, *range(1, 38)]
    start = datetime(2023, 6, 1, tzinfo=UTC)

    def make_event(user, movie, rating=None):
        event_time = start + timedelta(seconds=int(rng.integers(600 * 86400)))
        return (
            int(user),
            int(movie),
            rng.integers(1, 11) / 2 if rating is None else rating,
            event_time,
        )

    events = [
        make_event(rng.choice(user_ids), rng.choice(movie_ids)) for _ in range(170)
    ]
    events += [make_event(416, movie) for movie in movie_ids[::2]] + [
        make_event(user, 47) for user in user_ids
    ]
    events += [make_event(900 + movie, movie) for movie in range(200, 206)]
    events += [
        make_event(user, movie, 4.0) for user in (5, 950) for movie in (210, 211, 212)
    ]
    events += [
        make_event(960, 220, 0.0),
        make_event(6, 221, 0.0),
        (961, 222, None, start),
    ]
    events += [events[0]] * 60 + [
        (*events[1][:2], rating, events[1][3]) for rating in (None, 0.0, 0.5, 5.0)
    ]
    events += [
        (*retracted[:2], None, JANUARY + timedelta(days=60))
        for retracted in events[2:14]
    ]
    events += [
        (7, 100, 3.0, datetime(2024, 12, 1, tzinfo=UTC)),
        (8, 101, 2.0, datetime(2024, 1, 1, tzinfo=UTC)),
    ]

    primary_genres = ["Drama", "Drama", "drama", "Comedy", "(none)", None]
    genre_lists = ["Drama|Comedy", "Drama|Drama||War", "", "|", " Drama", None]
    movies = [
        (movie, "Title (2000)", rng.choice(primary_genres), rng.choice(genre_lists))
        for movie in movie_ids[:-3]
    ]
    movies += [
        (movie, "Title (2001)", "Drama", "Drama") for movie in (-9, 210, 211, 220, 999)
    ]

    request_users = [*user_ids, 950, 960, 777, None]
    request_movies = [*movie_ids, 200, 210, 220, 222, 888, 999]
    pairs = [
        (
            request_users[rng.integers(len(request_users))],
            int(rng.choice(request_movies)),
        )
        for _ in range(90)
    ]
    pairs += (
        [(416, movie) for movie in request_movies]
        + [(416, 47)] * 20
        + [(None, 888), (5, 220)]
    )
    requests = [(request_id, *pair, JANUARY) for request_id, pair in enumerate(pairs)]
    shuffled_events = [events[index] for index in rng.permutation(len(events))]
    return {
        "ratings": shuffled_events,
        "movies": movies,
        "rating_requests": requests + requests[:9],
    }


def _files(rng):
    def make_feature_row(track_id):
        return track_id, *(
            rng.normal(size=6) * [1, 1000, 1e-5, 1, 1, 1] + [0, 0, 0, 1e4, 0, 0]
        )

    def make_files(header, key_row, first_rows, second_rows, third_rows):
        contents = [
            csv_text([*header, *key_row, *first_rows]),
            csv_text([*header, (), *second_rows], "\r\n").removesuffix("\r\n"),
            csv_text([*header, *third_rows, ()]),
            csv_text([*header, *key_row]),
        ]
        day_offsets = (2, 2, 1, 3)
        return [
            (file_id, JANUARY + timedelta(day_offsets[file_id]), text)
            for file_id, text in enumerate(contents)
        ]

    track_files = make_files(
        TRACK_HEADER,
        [("track_id", *[""] * 12)],
        [
            make_track(0, title='a, "b"\r\n\nc\\'),
            make_track(700, genre="NA", created="2020-02-29 23:59:59"),
            make_track(701, title=" "),
        ],
        [
            make_track(0, None, None, " 音 "),
            make_track(702, title='"'),
            make_track("id7"),
            make_track(""),
            make_track(703)[:6],
            (*make_track(704), ""),
        ],
        [
            make_track(700, title="older"),
            make_track(705, created="2021-02-30 00:00:00"),
            make_track("1.0"),
            ("track_id", *[""] * 12),
        ],
    )
    malformed_rows = [
        (*make_feature_row(710)[:-1], value)
        for value in ("", "NA", "NaN", "inf", "1e999", "1f", "0x1p3", " 1", "error")
    ]
    feature_files = make_files(
        FEATURE_HEADER,
        [("track_id", *[""] * 6)],
        [
            make_feature_row(0),
            make_feature_row(700),
            make_feature_row(501),
            *malformed_rows,
        ],
        [
            make_feature_row(0),
            make_feature_row("x"),
            make_feature_row(711)[:3],
            (*make_feature_row(712), 1),
            (713, "1E+2", "-.5", "+3.", "10000", "1e-3", "0"),
        ],
        [make_feature_row(700), make_feature_row(701)],
    )
    malformed_rows = [
        (1, 2, 5.5, 1),
        (1, 2, -1, 1),
        (1, 2, "four", 1),
        (1, 2, "NaN", 1),
        (1, 2, 3, ""),
        (1, 2, 3, 10**10),
    ]
    rating_files = make_files(
        RATING_HEADER,
        [],
        [
            (416, 47, 1.5, 1900000000),
            (416, 47, 1.5, 1900000000),
            (1, 47, 5, 1),
            (2, 47, "NA", 1900000000),
            *malformed_rows,
        ],
        [
            (416, 47, 3.7, 1900000000),
            (800, 47, "", 0),
            ("", 47, 1, 1),
            (1, "x", 1, 1),
            (1, 2),
            (1, 2, 3, 4, 5),
        ],
        [
            (7, 100, 3.0, 1733011200),
            (8, 101, 2.5, 1704067200),
            (801, 900, 0, 9999999999),
            ("1,2", 3, 4, 5),
        ],
    )
    rating_files.append(
        (
            4,
            JANUARY,
            csv_text(RATING_HEADER) + '"802","47","4.5","1700000000"\r\n803,47,"",5\n',
        )
    )
    return {
        "track_files": track_files,
        "feature_files": feature_files,
        "rating_files": rating_files,
    }
