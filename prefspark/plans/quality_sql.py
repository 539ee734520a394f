"""DuckDB reference SQL for the data quality queries."""

from prefspark.plans.features_sql import nullable_features_sql
from prefspark.plans.shared_sql import KNOWN_RATINGS, union_per_feature
from prefspark.sources.delimited import FORMATS

_NULLS_PER_COLUMN = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
    f"count(*) - count({column}) AS n_missing FROM {table}"
    for table, file_format in FORMATS.items()
    for column in file_format.schema.names
)

TABLE_SHAPES = f"""
SELECT 'ratings' AS table_name, count(*) AS n_rows, 4 AS n_columns FROM ratings
UNION ALL SELECT 'movies', count(*), 24 FROM movies
UNION ALL SELECT 'users', count(*), 5 FROM users
UNION ALL SELECT 'wide_ratings', count(*), 32 FROM {KNOWN_RATINGS}"""

DUPLICATE_COUNTS = """
SELECT 'ratings' AS table_name, count(*) - count(DISTINCT [user_id, item_id, rating, rated_ts]) AS duplicates
FROM ratings
UNION ALL SELECT 'movies', count(*) - count(DISTINCT item_id) FROM movies
UNION ALL SELECT 'users', count(*) - count(DISTINCT user_id) FROM users
UNION ALL SELECT 'rating_feed', count(*) - count(DISTINCT event_id) FROM rating_feed
UNION ALL SELECT 'candidate_pairs', count(*) - count(DISTINCT [user_id, item_id]) FROM candidate_pairs"""

MISSING_CELLS = f"""
SELECT *, 100 * n_missing / nullif(n_rows, 0) AS missing_pct,
       (sum(n_missing) OVER (PARTITION BY table_name))::BIGINT AS table_missing
FROM ({_NULLS_PER_COLUMN})"""

DUPLICATE_RATINGS = """
SELECT min(line_no) AS first_line_no, user_id, item_id, rating, rated_ts, count(*) - 1 AS extra_copies
FROM ratings GROUP BY user_id, item_id, rating, rated_ts HAVING count(*) > 1"""

REPEATED_PAIRS = """
SELECT min(line_no) AS first_line_no, user_id, item_id, count(*) - 1 AS extra_rows,
       count(DISTINCT rating) AS n_distinct_ratings, min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings GROUP BY user_id, item_id HAVING count(*) > 1"""

INVALID_RATINGS = "SELECT * FROM ratings WHERE rating < 1 OR rating > 5"

JOIN_LOSS_REPORT = """
WITH classified AS (
    SELECT *,
           CASE WHEN user_id IS NULL THEN 'missing' WHEN user_id IN (SELECT user_id FROM users) THEN 'known'
                ELSE 'unknown' END AS user_status,
           CASE WHEN item_id IS NULL THEN 'missing' WHEN item_id IN (SELECT item_id FROM movies) THEN 'known'
                ELSE 'unknown' END AS movie_status
    FROM ratings),
causes AS (
    SELECT *, unnest(['known', 'unknown', 'missing']) AS movie_status
    FROM (SELECT unnest(['known', 'unknown', 'missing']) AS user_status))
SELECT user_status, movie_status, count(line_no) AS n_rows,
       100 * count(line_no) / nullif((SELECT count(*) FROM ratings), 0) AS row_pct,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_movies
FROM causes LEFT JOIN classified USING (user_status, movie_status) GROUP BY user_status, movie_status"""

NON_FINITE_FEATURES = f"""
WITH unfilled AS MATERIALIZED {nullable_features_sql(f"(SELECT user_id, item_id FROM {KNOWN_RATINGS})", "ratings")}
""" + union_per_feature(
    "SELECT '{f}' AS feature, count(*) AS n_rows, count(*) - count({f}) AS n_missing, "
    "count(*) FILTER (isinf({f}::DOUBLE)) AS n_infinite FROM unfilled"
)
