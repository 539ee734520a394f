"""Brute-force DuckDB reference SQL for the rating graph queries."""

from prefspark.plans.shared_sql import RATINGS_WITH_SPLITS, render_per_genre

BEST_UNRATED_MATCHES = f"""
WITH tastes AS (
    SELECT user_id, count(*) AS n_rows, list(DISTINCT item_id) AS rated,
           {render_per_genre("count(*) FILTER (is_{g} = 1) AS n_{g}")}
    FROM ratings JOIN movies USING (item_id) WHERE user_id IS NOT NULL GROUP BY user_id),
catalogue AS (SELECT item_id, {render_per_genre("coalesce(is_{g}, 0) AS is_{g}")} FROM movies),
best AS (
    SELECT user_id, n_rows,
           min({{'cost': -({render_per_genre("n_{g} * movie.is_{g}", " + ")}), 'item_id': movie.item_id}}, 10) AS entries
    FROM (SELECT *, unnest((SELECT list(catalogue) FROM catalogue)) AS movie FROM tastes)
    WHERE NOT list_contains(rated, movie.item_id) GROUP BY user_id, n_rows)
SELECT user_id, list_position, entry.item_id, 100 * -entry.cost / n_rows AS genre_match_score
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS list_position FROM best)"""

RECOMMENDATION_BACKTEST = f"""
WITH train AS MATERIALIZED (SELECT user_id, item_id FROM {RATINGS_WITH_SPLITS} WHERE user_position > 10),
targets AS MATERIALIZED (
    SELECT DISTINCT user_id, item_id, true AS is_hit
    FROM {RATINGS_WITH_SPLITS} JOIN movies USING (item_id) ANTI JOIN train USING (user_id, item_id)
    WHERE user_position <= 10 AND rating >= 4 AND user_id IN (SELECT user_id FROM train JOIN movies USING (item_id))),
evaluated AS (SELECT user_id, count(*) AS n_targets FROM targets GROUP BY user_id),
popularity AS (SELECT item_id, (SELECT count(*) FROM train WHERE train.item_id = movies.item_id) AS n FROM movies),
lists AS MATERIALIZED (
    SELECT 'genre_match' AS recommender, user_id, list_position, item_id
    FROM ({BEST_UNRATED_MATCHES.replace("FROM ratings", "FROM train")}) JOIN evaluated USING (user_id)
    UNION ALL
    SELECT 'popularity', user_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) AS place, item_id
    FROM (SELECT * FROM evaluated, popularity) ANTI JOIN train USING (user_id, item_id) QUALIFY place <= 10),
per_user AS (
    SELECT recommender, user_id, n_targets, count(is_hit) AS hits,
           sum(if(is_hit, 1 / log2(list_position + 1), 0)) AS gain,
           list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(n_targets, 10))]) AS best_gain
    FROM lists JOIN evaluated USING (user_id) LEFT JOIN targets USING (user_id, item_id)
    GROUP BY recommender, user_id, n_targets)
SELECT recommender, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       (SELECT count(DISTINCT item_id) FROM lists WHERE lists.recommender = names.recommender) AS n_movies_listed,
       avg(hits / 10) AS precision_at_10, avg(hits / n_targets) AS recall_at_10, avg(gain / best_gain) AS ndcg_at_10
FROM (VALUES ('genre_match'), ('popularity')) names(recommender) LEFT JOIN per_user USING (recommender)
GROUP BY names.recommender"""

DENSE_CORE = """
WITH RECURSIVE passes AS (
    SELECT DISTINCT 0 AS pass, user_id, item_id FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
    UNION ALL
    SELECT pass + 1, CASE WHEN stays THEN user_id END, item_id
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) >= 20 AND count(*) OVER (PARTITION BY item_id) >= 20 AS stays
          FROM passes WHERE user_id IS NOT NULL)
    QUALIFY NOT bool_and(stays) OVER ()),
core AS (SELECT * FROM passes WHERE pass = (SELECT max(pass) FROM passes) AND user_id IS NOT NULL)
SELECT 'user' AS subject, user_id AS subject_id, count(*) AS n_partners FROM core GROUP BY user_id
UNION ALL SELECT 'movie', item_id, count(*) FROM core GROUP BY item_id"""

_BIAS_ITERATIONS = ",".join(
    f"""
movie_{step} AS (
    SELECT item_id, count(*) AS n, sum(residual - bias) / (count(*) + 5) AS bias
    FROM valid JOIN user_{step - 1} USING (user_id) GROUP BY item_id),
user_{step} AS (
    SELECT user_id, count(*) AS n, sum(residual - bias) / (count(*) + 5) AS bias
    FROM valid JOIN movie_{step} USING (item_id) GROUP BY user_id)"""
    for step in range(1, 11)
)

CRITIC_AND_ACCLAIM_BIASES = f"""
WITH valid AS MATERIALIZED (
    SELECT user_id, item_id, rating, rating - avg(rating) OVER () AS residual FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5),
user_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM valid),{_BIAS_ITERATIONS}
SELECT subject, subject_id, n AS n_ratings, (SELECT avg(rating) FROM valid) + bias AS adjusted_mean
FROM (SELECT 'user' AS subject, user_id AS subject_id, n, bias FROM user_10
      UNION ALL SELECT 'movie', item_id, n, bias FROM movie_10)"""
