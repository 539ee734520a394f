"""DuckDB reference SQL for the feature queries."""

from prefspark.plans.shared_sql import (
    KNOWN_RATINGS,
    LIKED,
    RATINGS_WITH_SPLITS,
    union_per_feature,
    render_per_genre,
    profile_aggregates_sql,
    safe_divide_sql,
)
from prefspark.schema import FEATURES, MOVIE_PROFILE, USER_PROFILE

_GENDER_CODE = "CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END"
_MATCH_SCORE = render_per_genre("coalesce(pct_{g} * is_{g}, 0)", " + ")


def _zero_fill_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(f"coalesce({column}, 0) AS {column}" for column in columns)


def _genre_preferences_sql(history: str) -> str:
    return f"""
    SELECT user_id, count(movies.item_id) AS n_known_rows,
           {render_per_genre(safe_divide_sql("100 * count(*) FILTER (is_{g} = 1)", "n_known_rows") + " AS pct_{g}")}
    FROM {history} AS history LEFT JOIN movies ON movies.item_id = history.item_id
    WHERE user_id IS NOT NULL GROUP BY user_id"""


def nullable_features_sql(pairs: str, history: str) -> str:
    """Build a subquery that adds features computed from ``history`` to ``pairs``, null where undefined."""
    return f"""(
    SELECT pairs.*, {", ".join(USER_PROFILE + MOVIE_PROFILE)}, age, {_GENDER_CODE} AS gender_encoded,
           {_MATCH_SCORE} AS genre_match_score, abs(user_avg_rating - movie_avg_rating) AS rating_diff,
           {render_per_genre("is_{g}")}
    FROM {pairs} AS pairs
    LEFT JOIN (SELECT user_id, {profile_aggregates_sql("user")} FROM {history} GROUP BY user_id) USING (user_id)
    LEFT JOIN (SELECT item_id, {profile_aggregates_sql("movie")} FROM {history} GROUP BY item_id) USING (item_id)
    LEFT JOIN ({_genre_preferences_sql(history)}) USING (user_id)
    LEFT JOIN users USING (user_id) LEFT JOIN movies USING (item_id))"""


def _features_sql(pairs: str, history: str = "ratings") -> str:
    return f"SELECT * REPLACE ({_zero_fill_sql(FEATURES)}) FROM {nullable_features_sql(pairs, history)}"


def _out_of_fold_profile_sql(subject: str, key: str) -> str:
    return f"""(
    SELECT own.{key}, own.fold, {profile_aggregates_sql(subject)}
    FROM (SELECT DISTINCT {key}, fold FROM placed) AS own
    JOIN placed AS other ON other.{key} = own.{key} AND other.fold <> own.fold GROUP BY own.{key}, own.fold)"""


def _point_in_time_profile_sql(subject: str) -> str:
    return (
        f"avg(rating) OVER {subject}_past AS {subject}_avg_rating, "
        f"stddev_samp(rating) OVER {subject}_past AS {subject}_rating_std, "
        f"count(rating) OVER {subject}_past AS {subject}_num_ratings"
    )


_TRAIN_TEST_PAIRS = f"""(
    SELECT line_no, user_id, item_id, side, {LIKED} AS liked
    FROM {RATINGS_WITH_SPLITS} JOIN movies USING (item_id) JOIN users USING (user_id))"""

WIDE_RATINGS = f"""
SELECT ratings.*, movies.* EXCLUDE (item_id), users.* EXCLUDE (user_id), {LIKED} AS liked FROM {KNOWN_RATINGS}"""

USER_PROFILES = f"""
SELECT user_id, {profile_aggregates_sql("user")}, age, {_GENDER_CODE} AS gender_encoded
FROM ratings LEFT JOIN users USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id, age, gender"""

MOVIE_PROFILES = f"SELECT item_id, {profile_aggregates_sql('movie')} FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id"

GENRE_PREFERENCES = _genre_preferences_sql("ratings")

GENRE_MATCH_SCORES = f"""
SELECT line_no, user_id, item_id, {render_per_genre("pct_{g} * is_{g} AS match_{g}")}, {_MATCH_SCORE} AS genre_match_score
FROM ratings JOIN movies USING (item_id) JOIN ({GENRE_PREFERENCES}) USING (user_id)"""

FEATURE_TABLE = _features_sql(
    f"(SELECT line_no, user_id, item_id, {LIKED} AS liked FROM {KNOWN_RATINGS})"
)

HOLDOUT_FEATURES = _features_sql(
    _TRAIN_TEST_PAIRS, f"(SELECT * FROM {RATINGS_WITH_SPLITS} WHERE side = 'train')"
)

CANDIDATE_FEATURES = _features_sql("""(
    SELECT user_id, item_id, count(line_no) > 0 AS already_rated
    FROM (SELECT DISTINCT * FROM candidate_pairs) LEFT JOIN ratings USING (user_id, item_id)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id)""")

OUT_OF_FOLD_FEATURES = f"""
WITH placed AS {RATINGS_WITH_SPLITS}
SELECT line_no, fold, {_zero_fill_sql(USER_PROFILE + MOVIE_PROFILE + ("rating_diff",))}
FROM (SELECT *, abs(user_avg_rating - movie_avg_rating) AS rating_diff
      FROM placed LEFT JOIN {_out_of_fold_profile_sql("user", "user_id")} USING (user_id, fold)
      LEFT JOIN {_out_of_fold_profile_sql("movie", "item_id")} USING (item_id, fold))"""

_POINT_IN_TIME_MATCH = safe_divide_sql(
    "100 * count(*) FILTER (is_{g} = 1) OVER user_past * is_{g}",
    "count(movies.item_id) OVER user_past",
)

POINT_IN_TIME_FEATURES = f"""
SELECT line_no, {_zero_fill_sql(USER_PROFILE + MOVIE_PROFILE)}, genre_match_score
FROM (SELECT ratings.*, {_point_in_time_profile_sql("user")}, {_point_in_time_profile_sql("movie")},
             {render_per_genre(_POINT_IN_TIME_MATCH, " + ")} AS genre_match_score
      FROM ratings LEFT JOIN movies ON movies.item_id = ratings.item_id WHERE rated_ts IS NOT NULL
      WINDOW user_past AS (PARTITION BY user_id ORDER BY rated_ts GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             movie_past AS (PARTITION BY ratings.item_id ORDER BY rated_ts
                            GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE user_id IS NOT NULL AND item_id IS NOT NULL"""

_LONG_FEATURES = union_per_feature(
    "SELECT '{f}' AS feature, {p} AS feature_position, side, liked, {f}::DOUBLE AS value FROM wide"
)
_FEATURE_NAMES = union_per_feature("SELECT '{f}' AS feature, {p} AS feature_position")

SCALER_STATISTICS = f"""
WITH wide AS MATERIALIZED ({_features_sql(_TRAIN_TEST_PAIRS)}), long AS ({_LONG_FEATURES}),
fitted AS (
    SELECT feature, avg(value) AS train_mean,
           CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS train_scale
    FROM long WHERE side = 'train' GROUP BY feature),
applied AS (
    SELECT feature, avg((value - train_mean) / train_scale) AS test_scaled_mean,
           stddev_pop((value - train_mean) / train_scale) AS test_scaled_std
    FROM long JOIN fitted USING (feature) WHERE side = 'test' GROUP BY feature)
SELECT * FROM ({_FEATURE_NAMES}) LEFT JOIN fitted USING (feature) LEFT JOIN applied USING (feature)"""

FEATURE_LABEL_CORRELATIONS = f"""
WITH wide AS MATERIALIZED ({_features_sql(_TRAIN_TEST_PAIRS)}), long AS ({_LONG_FEATURES})
SELECT feature, avg(value) FILTER (liked = 1) AS mean_liked, avg(value) FILTER (liked = 0) AS mean_not_liked,
       CASE WHEN min(value) < max(value) AND min(liked) < max(liked) THEN corr(value, liked) END AS correlation
FROM ({_FEATURE_NAMES}) LEFT JOIN long USING (feature) GROUP BY feature"""
