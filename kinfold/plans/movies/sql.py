"""DuckDB reference queries for the relational movie jobs, using their default options.

Tests compare job output against these queries. They are intended only as documentation and for small tables.
"""

from __future__ import annotations


def latest_ratings_cte(name: str = "cells", condition: str = "true") -> str:
    """Build a CTE that selects the latest rating per user and movie from the events matching ``condition``."""
    return f"""{name} AS (
    SELECT user_id, movie_id, coalesce(rating, 0) AS rating, rated_at
    FROM ratings WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, coalesce(rating, 0) DESC) = 1
)"""


def genre_prediction_ctes(train_table: str, query_table: str) -> str:
    """Build CTEs ending in ``answers``, which predicts ``query_table`` from ``train_table`` with each ``method``."""
    return f"""known AS (
    SELECT movie_id, coalesce('genre ' || any_value(main_genre), 'movie ' || movie_id) AS cluster,
           sum(rating) / (SELECT count(DISTINCT user_id) FROM {train_table}) AS row_mean, sqrt(sum(rating * rating)) AS norm
    FROM {train_table} LEFT JOIN movies USING (movie_id) GROUP BY movie_id
), rated AS (
    SELECT user_id, movie_id, rating, cluster, norm FROM {train_table} JOIN known USING (movie_id) WHERE rating != 0
), dots AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, sum(a.rating * b.rating) AS dot
    FROM rated a JOIN rated b USING (user_id, cluster) GROUP BY ALL
), neighbors AS (
    SELECT q.user_id, q.movie_id, k.norm, r.movie_id AS neighbor_id, r.rating, r.norm AS neighbor_norm,
           coalesce(d.dot, 0) AS dot
    FROM (SELECT DISTINCT user_id, movie_id FROM {query_table}) q
    JOIN known k ON k.movie_id = q.movie_id
    JOIN rated r ON r.user_id = q.user_id AND r.cluster = k.cluster
    LEFT JOIN dots d ON d.movie_id = q.movie_id AND d.neighbor_id = r.movie_id
), estimates AS (
    SELECT user_id, movie_id, method, sum(w) AS weight, sum(w * rating) / sum(w) AS estimate
    FROM (
        SELECT *, unnest(['dot', 'cosine', 'equal']) AS method,
               unnest([dot, if(norm > 0, dot / (norm * neighbor_norm), 0), 1]) AS w
        FROM neighbors
    ) GROUP BY ALL HAVING sum(w) > 0
), answers AS (
    SELECT q.*, coalesce(estimate, row_mean, 0) AS prediction, coalesce(weight, 0) AS weight,
           CASE WHEN row_mean IS NULL THEN 'unknown_item'
                WHEN NOT EXISTS (SELECT 1 FROM {train_table} t WHERE t.user_id = q.user_id) THEN 'unknown_user'
                WHEN estimate IS NULL THEN 'zero_weight'
                ELSE 'weighted' END AS reason
    FROM (SELECT *, unnest(['dot', 'cosine', 'equal']) AS method FROM {query_table}) q
    LEFT JOIN known USING (movie_id) LEFT JOIN estimates USING (user_id, movie_id, method)
)"""


_CELLS_CTE = latest_ratings_cte()
_REQUESTS_CTE = (
    "requests AS (SELECT DISTINCT request_id, user_id, movie_id FROM rating_requests)"
)
_SPLIT_CTES = f"""{_CELLS_CTE}, drawn AS (
    SELECT user_id, movie_id, rating,
           row_number() OVER (ORDER BY md5('42:' || user_id || ':' || movie_id), user_id, movie_id)
               <= (count(*) OVER () + 9) // 10 AS is_test
    FROM cells
), train AS (FROM drawn WHERE NOT is_test), test AS (FROM drawn WHERE is_test)"""
_REQUEST_PREDICTION_CTES = (
    f"{_CELLS_CTE}, {_REQUESTS_CTE}, {genre_prediction_ctes('cells', 'requests')}"
)
_TEST_PREDICTION_CTES = f"{_SPLIT_CTES}, {genre_prediction_ctes('train', 'test')}"
_COSINE_CTES = f"""{_CELLS_CTE}, rated AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY movie_id)) AS norm FROM cells WHERE rating != 0
), cosines AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, sum(a.rating * b.rating) / any_value(a.norm * b.norm) AS cosine,
           count(*) AS n_common
    FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id != b.movie_id GROUP BY ALL
)"""

RATING_KEY_CONFLICTS = """
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT (rating, rated_at)) AS n_versions,
       min(rated_at) AS first_at, max(rated_at) AS last_at,
       first(coalesce(rating, 0) ORDER BY rated_at DESC, coalesce(rating, 0) DESC) AS kept_rating
FROM ratings GROUP BY ALL HAVING count(*) > 1
"""

RATING_MATRIX_CELLS = f"""
WITH {_CELLS_CTE}
SELECT movie_id, user_id, dense_rank() OVER (ORDER BY movie_id) - 1 AS row_index,
       dense_rank() OVER (ORDER BY user_id) - 1 AS col_index, rating
FROM cells QUALIFY rating != 0
"""

MOVIE_MEANS = f"""
WITH {_CELLS_CTE}
SELECT movie_id, count(nullif(rating, 0)) AS n_raters,
       sum(rating) / (SELECT count(DISTINCT user_id) FROM cells) AS row_mean,
       avg(nullif(rating, 0)) AS rater_mean, sqrt(sum(rating * rating)) AS norm
FROM cells GROUP BY movie_id
"""

STANDARDIZED_RATINGS = f"""
WITH {_CELLS_CTE}, users AS (
    SELECT user_id, sum(rating) / n AS mean, nullif(sqrt(n * sum(rating * rating) - sum(rating) ** 2), 0) / n AS std
    FROM (SELECT *, count(DISTINCT movie_id) OVER () AS n FROM cells) GROUP BY user_id, n
)
SELECT user_id, movie_id, coalesce((rating - mean) / std, 0) AS z, coalesce(-mean / std, 0) AS z_unrated
FROM cells JOIN users USING (user_id)
"""

REQUESTER_HISTORIES = f"""
WITH {_CELLS_CTE}
SELECT * FROM cells WHERE rating != 0 AND user_id IN (SELECT user_id FROM rating_requests)
"""

COLD_START_REQUESTS = f"""
WITH {_REQUESTS_CTE}
SELECT *, CASE WHEN movie_id NOT IN (SELECT movie_id FROM ratings) THEN 'unknown_item'
               WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM ratings) THEN 'unknown_user' END AS reason
FROM requests WHERE reason IS NOT NULL
"""

REQUEST_NEIGHBORS = f"""
WITH {_REQUEST_PREDICTION_CTES}
SELECT request_id, neighbor_id, rating, dot,
       dot / nullif(norm, 0) / sqrt(sum(neighbor_norm ** 2) OVER (PARTITION BY request_id)) AS similarity,
       dot / nullif(norm, 0) / neighbor_norm AS cosine
FROM requests JOIN neighbors USING (user_id, movie_id)
"""

PREDICT_WITHIN_GENRE = f"""
WITH {_REQUEST_PREDICTION_CTES}
SELECT request_id, user_id, movie_id, prediction, reason, weight FROM answers WHERE method = 'dot'
"""

PREDICT_WITH_COSINE = f"""
WITH {_REQUEST_PREDICTION_CTES}
SELECT request_id, user_id, movie_id, prediction, reason FROM answers WHERE method = 'cosine'
"""

SPLIT_RATINGS = f"""
WITH {_SPLIT_CTES}
SELECT user_id, movie_id, rating, if(is_test, 'test', 'train') AS split FROM drawn
"""

HOLDOUT_ERROR_BY_REASON = f"""
WITH {_TEST_PREDICTION_CTES}
SELECT reason, count(*) AS n, avg(abs(prediction - rating)) AS mae, avg(prediction - rating) AS bias
FROM answers WHERE method = 'dot' GROUP BY reason
"""

HOLDOUT_WEIGHT_COMPARISON = f"""
WITH {_TEST_PREDICTION_CTES}
SELECT method, count(rating) AS n_test, avg(abs(prediction - rating)) AS mae,
       sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM (SELECT unnest(['dot', 'cosine', 'equal']) AS method) LEFT JOIN answers USING (method) GROUP BY method
"""

SIMILAR_MOVIES = f"""
WITH {_COSINE_CTES}
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY round(cosine, 9) DESC, neighbor_id))::INT AS rank,
       neighbor_id, cosine, n_common
FROM cosines QUALIFY rank <= 10
"""

APPROX_SIMILAR_MOVIES = f"""
WITH {_COSINE_CTES}
SELECT movie_id AS movie_a, neighbor_id AS movie_b, cosine
FROM cosines WHERE movie_id < neighbor_id AND cosine >= 0.3 - 1e-12
"""

REFRESH_MOVIE_PRODUCTS = f"""
WITH {_CELLS_CTE}, {latest_ratings_cte("old_cells", "rated_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'")}, states AS (
    SELECT is_new, user_id, movie_id, rating, coalesce('genre ' || main_genre, 'movie ' || movie_id) AS cluster
    FROM (SELECT *, true AS is_new FROM cells UNION ALL SELECT *, false FROM old_cells)
    LEFT JOIN movies USING (movie_id)
)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b,
       sum(if(is_new, 0, a.rating * b.rating)) AS old_product, sum(if(is_new, a.rating * b.rating, 0)) AS new_product
FROM states a JOIN states b USING (is_new, user_id, cluster)
WHERE a.movie_id <= b.movie_id GROUP BY ALL HAVING old_product != new_product
"""
