"""DuckDB reference SQL for the exploration queries."""

from prefspark.plans.shared_sql import (
    KNOWN_RATINGS,
    MOVIE_GENRES,
    floor_divide_sql,
    render_per_genre,
)

HISTOGRAM_VALUES = """
    SELECT 'user_activity' AS subject, count(*) AS value FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL SELECT 'movie_popularity', count(*) FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id
    UNION ALL SELECT 'age', age FROM users WHERE age IS NOT NULL"""

EXPLORATORY_REPORT = f"""
WITH observed AS ({HISTOGRAM_VALUES} UNION ALL SELECT 'rating', rating FROM ratings WHERE rating IS NOT NULL),
quartiles AS (
    SELECT subject, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3
    FROM observed GROUP BY subject)
SELECT subject, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, q1, q2, q3, max(value) AS max_value,
       count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers,
       100 * n_outliers / nullif(n_values, 0) AS outlier_pct,
       CASE WHEN subject = 'rating' THEN
           (SELECT 1 - count(*) / nullif(count(DISTINCT user_id) * count(DISTINCT item_id), 0) FROM ratings)
       END AS sparsity
FROM (SELECT unnest(['rating', 'user_activity', 'movie_popularity', 'age']) AS subject)
LEFT JOIN observed USING (subject) LEFT JOIN quartiles USING (subject)
GROUP BY subject, q1, q2, q3"""

MATRIX_SPARSITY = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_movies,
       1 - n_rows / nullif(n_users * n_movies, 0) AS sparsity
FROM ratings"""

RATING_DISTRIBUTION = """
SELECT rating, count(*) AS n_ratings, 100 * count(*) / sum(count(*)) OVER () AS rating_pct,
       row_number() OVER (ORDER BY rating) AS sort_position
FROM ratings WHERE rating IS NOT NULL GROUP BY rating"""

MOVIE_POPULARITY_RANKING = """
SELECT item_id, title, count(*) AS n_rows, rank() OVER (ORDER BY count(*) DESC) AS popularity_rank
FROM ratings LEFT JOIN movies USING (item_id) WHERE item_id IS NOT NULL GROUP BY item_id, title"""

ACTIVITY_OUTLIERS = """
WITH sizes AS (
    SELECT 'user' AS subject, user_id AS subject_id, count(*) AS n_rows FROM ratings GROUP BY user_id
    UNION ALL SELECT 'movie', item_id, count(*) FROM ratings GROUP BY item_id),
quartiles AS (
    SELECT subject, quantile_cont(n_rows, 0.25) AS q1, quantile_cont(n_rows, 0.75) AS q3
    FROM sizes WHERE subject_id IS NOT NULL GROUP BY subject)
SELECT sizes.*, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       CASE WHEN n_rows < lower_fence THEN 'low' ELSE 'high' END AS direction
FROM sizes JOIN quartiles USING (subject)
WHERE subject_id IS NOT NULL AND n_rows NOT BETWEEN lower_fence AND upper_fence"""

DISTRIBUTION_HISTOGRAMS = f"""
WITH observed AS ({HISTOGRAM_VALUES}),
ranges AS (
    SELECT subject, CASE WHEN subject = 'age' THEN 30 ELSE 50 END AS n_bins, avg(value) AS subject_mean,
           CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END::DOUBLE AS margin,
           min(value) - margin AS lo, max(value) + margin AS hi
    FROM observed GROUP BY subject),
bins AS (
    SELECT subject, bin_index::INT AS bin_index, lo + bin_index * ((hi - lo) / n_bins) AS lower_edge,
           bin_index = n_bins - 1 AS is_last, subject_mean,
           CASE WHEN is_last THEN hi ELSE lo + (bin_index + 1) * ((hi - lo) / n_bins) END AS upper_edge
    FROM (SELECT *, unnest(range(n_bins)) AS bin_index FROM ranges))
SELECT subject, bin_index, lower_edge, upper_edge,
       count(*) FILTER (value >= lower_edge AND (value < upper_edge OR is_last)) AS n_values, subject_mean
FROM bins JOIN observed USING (subject) GROUP BY ALL"""

GENRE_TOTALS = f"""
SELECT *, (rank() OVER (ORDER BY n_movies DESC))::INT AS genre_rank
FROM ({render_per_genre("SELECT '{g}' AS genre, coalesce(sum(is_{g}), 0)::BIGINT AS n_movies FROM movies", " UNION ALL ")})"""

GENDER_SHARES = """
SELECT gender, count(*) AS n_users, 100 * count(*) / sum(count(*)) OVER () AS user_pct,
       rank() OVER (ORDER BY count(*) DESC) AS share_rank
FROM users WHERE gender IS NOT NULL GROUP BY gender"""

CLASS_BALANCE = f"""
SELECT count(*) AS n_rows, count(*) FILTER (rating >= 4) AS n_liked, n_rows - n_liked AS n_not_liked,
       100 * n_liked / nullif(n_rows, 0) AS liked_pct, 100 * n_not_liked / nullif(n_rows, 0) AS not_liked_pct,
       n_liked / nullif(n_not_liked, 0) AS imbalance_ratio
FROM {KNOWN_RATINGS}"""

GENRE_RATING_PROFILE = f"""
SELECT genre, count(line_no) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_movies,
       avg(rating) AS mean_rating, stddev_samp(rating) AS rating_std,
       100 * count(*) FILTER (rating >= 4) / nullif(n_rows, 0) AS liked_pct,
       1 - n_rows / nullif(n_users * n_movies, 0) AS sparsity
FROM (SELECT unnest([{render_per_genre("'{g}'")}]) AS genre)
LEFT JOIN (SELECT * FROM ratings JOIN {MOVIE_GENRES} USING (item_id)) USING (genre) GROUP BY genre"""

DEMOGRAPHIC_LIKE_RATES = f"""
SELECT genre, CASE WHEN gender IN ('M', 'F') THEN gender ELSE 'other' END AS gender_group,
       10 * {floor_divide_sql("age::BIGINT", 10)} AS age_decade, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (rating >= 4) AS n_liked, 100 * n_liked / n_rows AS liked_pct
FROM {KNOWN_RATINGS} JOIN {MOVIE_GENRES} USING (item_id) GROUP BY 1, 2, 3"""

TOP_MOVIES_PER_GENRE = f"""
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY avg(rating) DESC, count(*) DESC, item_id))::INT
           AS genre_position,
       item_id, title, avg(rating) AS mean_rating, count(*) AS n_ratings
FROM ratings JOIN movies USING (item_id) JOIN {MOVIE_GENRES} USING (item_id)
WHERE rating BETWEEN 1 AND 5 GROUP BY genre, item_id, title HAVING count(*) >= 20 QUALIFY genre_position <= 10"""
