"""DuckDB SQL equivalents of the table maintenance queries, written as full recomputations."""

from prefspark.plans.shared_sql import (
    DEDUPLICATED_EVENTS,
    parsed_lines_sql,
    render_per_genre,
    profile_aggregates_sql,
)


def _latest_records_sql(lines_table: str, table: str, key: str) -> str:
    return f"""(
    SELECT * EXCLUDE (line_no, rejected_line) FROM {parsed_lines_sql(lines_table, table)} WHERE {key} IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY {key}))"""


CLEANED_RELEASE = """
SELECT *, dense_rank() OVER (ORDER BY user_id) AS new_user_id, dense_rank() OVER (ORDER BY item_id) AS new_item_id
FROM (SELECT ratings.* FROM ratings JOIN movies USING (item_id) JOIN users USING (user_id)
      WHERE rating IS NOT NULL AND age IS NOT NULL AND gender <> '' AND occupation <> '' AND zip_code <> ''
      QUALIFY count(*) OVER (PARTITION BY user_id) >= 20)"""

USERS_UPSERT = f"""
WITH changed AS (SELECT * FROM {_latest_records_sql("user_lines", "users", "user_id")} EXCEPT SELECT * FROM users)
SELECT *, CASE WHEN user_id IN (SELECT user_id FROM users) THEN 'updated' ELSE 'inserted' END AS change_kind
FROM changed
UNION ALL SELECT *, 'unchanged' FROM users ANTI JOIN changed USING (user_id)"""

MOVIES_UPSERT = f"""
WITH changed AS (SELECT * FROM {_latest_records_sql("movie_lines", "movies", "item_id")} EXCEPT SELECT * FROM movies)
SELECT changed.item_id, CASE WHEN movies.item_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind,
       changed.title,
       movies.item_id IS NULL
           OR {render_per_genre("coalesce(changed.is_{g} = 1, false) <> coalesce(movies.is_{g} = 1, false)", " OR ")}
           AS genres_changed,
       CASE WHEN genres_changed THEN coalesce(n_users, 0) ELSE 0 END AS n_stale_users
FROM changed LEFT JOIN movies ON movies.item_id = changed.item_id
LEFT JOIN (SELECT item_id, count(DISTINCT user_id) AS n_users FROM ratings GROUP BY item_id) AS audiences
    ON audiences.item_id = changed.item_id"""

LATEST_RATINGS_MERGE = """
SELECT user_id, item_id, rating, rated_ts, origin
FROM (SELECT *, 'history' AS origin FROM ratings
      UNION ALL SELECT event_id, user_id, item_id, rating, rated_ts, 'feed' FROM rating_feed)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_ts DESC NULLS LAST, origin, line_no DESC) = 1"""

MOVIE_PROFILES_REFRESH = f"""
SELECT item_id, {profile_aggregates_sql("movie")}, count(rating) FILTER (is_new) AS n_added
FROM (SELECT item_id, rating, false AS is_new FROM ratings UNION ALL SELECT item_id, rating, true FROM {DEDUPLICATED_EVENTS})
WHERE item_id IS NOT NULL GROUP BY item_id"""
