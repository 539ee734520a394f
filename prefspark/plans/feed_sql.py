"""DuckDB reference SQL for the final results of the streaming queries, computed over the entire feed."""

from prefspark.plans.shared_sql import (
    DEDUPLICATED_EVENTS,
    LIKED,
    MOVIE_GENRES,
    MOVIE_MEANS,
    CLASSIFICATION_METRICS,
    floor_divide_sql,
    profile_aggregates_sql,
)

STREAM_RATINGS_INGEST = f"""
SELECT *, CASE WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR rated_ts IS NULL THEN 'incomplete'
               WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range' ELSE 'ok' END AS row_status
FROM {DEDUPLICATED_EVENTS}"""

STREAM_QUALITY_MONITOR = """
SELECT received_at::DATE AS received_date, count(*) AS n_events, sum(n_rows - 1)::BIGINT AS n_copies,
       4 * count(*) - count(user_id) - count(item_id) - count(rating) - count(rated_ts) AS missing_cells,
       count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS invalid_ratings,
       count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM users)) AS unknown_user_events,
       count(item_id) FILTER (item_id NOT IN (SELECT item_id FROM movies)) AS unknown_movie_events,
       count(*) FILTER (floor(epoch(received_at))::HUGEINT - rated_ts > 86400) AS late_events
FROM (SELECT *, count(*) AS n_rows FROM rating_feed GROUP BY ALL) GROUP BY received_date"""

STREAM_RULE_METRICS = f"""
SELECT received_date, {CLASSIFICATION_METRICS}
FROM (SELECT received_at::DATE AS received_date, {LIKED} AS liked, coalesce(movie_mean >= 3.5, false)::INT AS prediction
      FROM {DEDUPLICATED_EVENTS} LEFT JOIN {MOVIE_MEANS} USING (item_id))
GROUP BY received_date"""

STREAM_USER_PROFILES = f"""
SELECT user_id, {profile_aggregates_sql("user")}
FROM (SELECT user_id, rating FROM ratings UNION ALL SELECT user_id, rating FROM {DEDUPLICATED_EVENTS})
WHERE user_id IS NOT NULL GROUP BY user_id"""

STREAM_GENRE_PREFERENCES = f"""
SELECT user_id, genre, count(*) AS n_genre_events, n_user_events, 100 * count(*) / n_user_events AS genre_pct
FROM (SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS n_user_events
      FROM {DEDUPLICATED_EVENTS} JOIN movies USING (item_id) WHERE user_id IS NOT NULL)
JOIN {MOVIE_GENRES} USING (item_id) GROUP BY user_id, genre, n_user_events"""

STREAM_WEEKLY_POPULARITY = f"""
SELECT first_day, item_id, count(*) AS n_events, count(*) FILTER (rating >= 4) AS n_liked, avg(rating) AS mean_rating
FROM (SELECT *, {floor_divide_sql("rated_ts", 86400)} - unnest(range(7)) AS first_day FROM {DEDUPLICATED_EVENTS})
WHERE item_id IS NOT NULL AND rated_ts IS NOT NULL GROUP BY first_day, item_id"""

STREAM_HOLDOUT = f"""
SELECT event_id, user_id,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY received_at, event_id) <= 10
            THEN 'test' ELSE 'train' END AS side
FROM {DEDUPLICATED_EVENTS}"""
