"""DuckDB reference queries for the relational music jobs, using their default options.

Tests compare job output against these queries. They are intended only as documentation and for small tables.
"""

from __future__ import annotations

_FEATURE_VALUE_CTES = """feature_values AS (
    FROM track_features UNPIVOT INCLUDE NULLS (x FOR feature IN (* EXCLUDE (track_id)))
), small AS (SELECT track_id FROM tracks WHERE set_subset = 'small')"""
_USABLE_TRACK_CTES = f"""{_FEATURE_VALUE_CTES}, usable AS MATERIALIZED (
    SELECT track_id, feature, feature_pos, x FROM feature_values JOIN feature_columns USING (feature)
    QUALIFY bool_and(coalesce(isfinite(x), false)) OVER (PARTITION BY track_id)
), scaling AS (
    SELECT feature, avg(x) AS mean, if(min(x) = max(x), 0, stddev_pop(x)) AS std FROM usable GROUP BY feature
), scores AS (
    SELECT track_id, feature, feature_pos, if(std > 0, (x - mean) / std, 0) AS score
    FROM usable JOIN scaling USING (feature)
)"""

INPUT_SHAPES = """
WITH small AS (SELECT track_id FROM tracks WHERE set_subset = 'small'),
width AS (SELECT count(*)::INT FROM feature_columns)
SELECT 'tracks' AS relation, count(*) AS n_rows, 12 AS n_cols, count(DISTINCT track_id) AS n_keys FROM tracks
UNION ALL SELECT 'track_features', count(*), (FROM width), count(DISTINCT track_id) FROM track_features
UNION ALL SELECT 'small_tracks', count(*), 12, count(DISTINCT track_id) FROM small
UNION ALL SELECT 'small_features', count(*), (FROM width), count(DISTINCT track_id)
          FROM track_features SEMI JOIN small USING (track_id)
UNION ALL SELECT 'ratings', count(*), 4, count(DISTINCT (user_id, movie_id)) FROM ratings
"""

TRACK_INPUT_AUDIT = f"""
WITH {_FEATURE_VALUE_CTES}, counts AS (
    SELECT track_id, (count(*) - count(x))::INT AS n_null,
           (count(*) FILTER (WHERE NOT isfinite(x)))::INT AS n_non_finite
    FROM feature_values GROUP BY track_id
), problems AS (
    SELECT track_id, 'no_features' AS problem FROM tracks ANTI JOIN counts USING (track_id)
    UNION ALL SELECT track_id, 'no_metadata' FROM counts ANTI JOIN tracks USING (track_id)
    UNION ALL SELECT track_id, 'bad_values' FROM counts WHERE n_null + n_non_finite > 0
)
SELECT track_id, problem, n_null, n_non_finite, track_id IN (FROM small) AS in_subset
FROM problems LEFT JOIN counts USING (track_id)
"""

SUBSET_FEATURE_VECTORS = f"""
WITH {_USABLE_TRACK_CTES}
SELECT track_id, list(x ORDER BY feature_pos) AS vec FROM usable SEMI JOIN small USING (track_id) GROUP BY track_id
"""

STANDARDIZED_TRACKS = f"""
WITH {_USABLE_TRACK_CTES}
SELECT track_id, list(score ORDER BY feature_pos) AS z, stddev_pop(score) AS spread FROM scores GROUP BY track_id
"""

SCALER_COMPARISON = f"""
WITH {_USABLE_TRACK_CTES}, subset AS (
    SELECT feature, avg(x) AS mean_small, if(min(x) = max(x), 0, stddev_pop(x)) AS std_small
    FROM usable SEMI JOIN small USING (track_id) GROUP BY feature
)
SELECT feature, mean AS mean_all, std AS std_all, mean_small, std_small,
       (mean_small - mean) / nullif(std, 0) AS mean_shift, std_small / nullif(std, 0) AS std_ratio
FROM feature_columns LEFT JOIN scaling USING (feature) LEFT JOIN subset USING (feature)
"""

GENRE_CENTROIDS = f"""
WITH {_USABLE_TRACK_CTES}
SELECT track_genre_top AS genre, feature, count(*) AS n, avg(score) AS centroid_value
FROM scores JOIN tracks USING (track_id) WHERE genre IS NOT NULL GROUP BY ALL
"""
