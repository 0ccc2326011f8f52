"""DuckDB reference queries for the final results of the rating streams, using the default options."""

from __future__ import annotations

from kinfold.plans.movies.sql import (
    PREDICT_WITHIN_GENRE,
    genre_prediction_ctes,
    latest_ratings_cte,
)

_IS_AFTER_CUTOFF = "rated_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'"

STREAM_CURRENT_RATINGS = f"WITH {latest_ratings_cte()} SELECT * FROM cells"

STREAM_MOVIE_MEANS = f"""
WITH {latest_ratings_cte()}
SELECT movie_id, count(nullif(rating, 0)) AS n_raters, sum(rating) AS rating_sum,
       sum(rating) / (SELECT count(DISTINCT user_id) FROM cells) AS row_mean
FROM cells GROUP BY movie_id
"""

STREAM_REQUEST_PREDICTIONS = f"SELECT * EXCLUDE (weight) FROM ({PREDICT_WITHIN_GENRE})"

STREAM_DAILY_ERROR = f"""
WITH {latest_ratings_cte("train", f"NOT {_IS_AFTER_CUTOFF}")},
later AS (SELECT DISTINCT * FROM ratings WHERE {_IS_AFTER_CUTOFF} AND rating > 0),
{genre_prediction_ctes("train", "later")}
SELECT make_timestamp(epoch_us(rated_at))::DATE AS day, count(*) AS n, avg(abs(prediction - rating)) AS mae
FROM answers WHERE method = 'dot' GROUP BY ALL
"""
