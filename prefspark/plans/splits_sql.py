"""DuckDB SQL equivalents of the non-random split queries."""

from prefspark.plans.shared_sql import RATINGS_WITH_SPLITS

_SPLIT_NAMES = "unnest(['fold1', 'fold2', 'fold3', 'fold4', 'fold5', 'holdout_a', 'holdout_b']) AS split_name"

_SPLIT_ASSIGNMENTS = f"""(
    SELECT * REPLACE (
        CASE WHEN split_name = 'fold' || fold OR split_name = 'holdout_a' AND user_position <= 10
                  OR split_name = 'holdout_b' AND user_position BETWEEN 11 AND 20
             THEN 'test' ELSE 'train' END AS side)
    FROM (SELECT *, {_SPLIT_NAMES} FROM {RATINGS_WITH_SPLITS}))"""

STANDARD_SPLITS_JOB = f"""
SELECT split_name, side, count(line_no) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_movies, coalesce(sum(rating), 0)::BIGINT AS rating_sum
FROM (SELECT *, unnest(['train', 'test']) AS side FROM (SELECT {_SPLIT_NAMES}))
LEFT JOIN {_SPLIT_ASSIGNMENTS} USING (split_name, side) GROUP BY split_name, side"""

PER_USER_HOLDOUT = f"""
SELECT line_no, user_id, user_position, CASE WHEN user_position <= 10 THEN 'test' ELSE 'train' END AS side_a,
       CASE WHEN user_position BETWEEN 11 AND 20 THEN 'test' ELSE 'train' END AS side_b
FROM {RATINGS_WITH_SPLITS}"""

CAPPED_HOLDOUT = f"""
SELECT line_no, user_id, eligible,
       CASE WHEN eligible AND (max_test = 0 OR count(*) FILTER (eligible) OVER (ORDER BY line_no) <= max_test)
            THEN 'test' ELSE 'train' END AS side
FROM (SELECT line_no, user_id, user_position <= 10 AS eligible, count(*) OVER () // 10 AS max_test
      FROM {RATINGS_WITH_SPLITS})"""

CONTIGUOUS_FOLDS = f"SELECT line_no, row_position, fold FROM {RATINGS_WITH_SPLITS}"

SORTED_FOLD_TRAINING_SET = f"""
SELECT line_no, user_id, item_id, rating, rated_ts,
       row_number() OVER (ORDER BY user_id NULLS FIRST, item_id NULLS FIRST, line_no) AS sort_position
FROM {RATINGS_WITH_SPLITS} WHERE fold <> 3"""

SPLIT_OVERLAP_AUDIT = f"""
WITH memberships AS {_SPLIT_ASSIGNMENTS}, train AS (SELECT * FROM memberships WHERE side = 'train')
SELECT split_name, count(line_no) AS n_test,
       count(user_id) FILTER (user_seen IS NULL) AS cold_user_rows,
       count(item_id) FILTER (movie_seen IS NULL) AS cold_movie_rows, count(pair_seen) AS leaked_pair_rows
FROM (SELECT {_SPLIT_NAMES})
LEFT JOIN (SELECT * FROM memberships WHERE side = 'test') USING (split_name)
LEFT JOIN (SELECT DISTINCT split_name, user_id, true AS user_seen FROM train) USING (split_name, user_id)
LEFT JOIN (SELECT DISTINCT split_name, item_id, true AS movie_seen FROM train) USING (split_name, item_id)
LEFT JOIN (SELECT DISTINCT split_name, user_id, item_id, true AS pair_seen FROM train)
    USING (split_name, user_id, item_id)
GROUP BY split_name"""
