"""DuckDB reference SQL for the baseline queries, with one prediction per ratings row."""

from prefspark.plans.shared_sql import (
    KNOWN_RATINGS,
    LIKED,
    MOVIE_GENRES,
    MOVIE_MEANS,
    RATINGS_WITH_SPLITS,
    CLASSIFICATION_METRICS,
    safe_divide_sql,
)

_MODELS = "(SELECT unnest(['user_mean', 'movie_mean']) AS model)"


def _predictions_sql(history_filter: str = "true") -> str:
    return (
        "("
        + " UNION ALL ".join(
            f"""SELECT '{model}' AS model, fold, {LIKED} AS liked, coalesce(
                (SELECT avg(rating) FROM {RATINGS_WITH_SPLITS} AS other WHERE other.{key} = own.{key} AND {history_filter})
                >= 3.5, false)::INT AS prediction
            FROM {RATINGS_WITH_SPLITS} AS own"""
            for model, key in [("user_mean", "user_id"), ("movie_mean", "item_id")]
        )
        + ")"
    )


RULE_MODEL_COMPARISON = f"""
SELECT *, row_number() OVER (ORDER BY f1 DESC, model DESC) = 1 AS is_best
FROM (SELECT model, {CLASSIFICATION_METRICS} FROM {_MODELS} LEFT JOIN {_predictions_sql()} USING (model) GROUP BY model)"""

RULE_SCORES_BY_METRIC = f"""
SELECT model, metric, score
FROM ({RULE_MODEL_COMPARISON}) UNPIVOT (score FOR metric IN (accuracy, precision_score, recall_score, f1))"""

CONFUSION_MATRICES = f"""
SELECT model, actual_class, predicted_class,
       count(*) FILTER (liked = actual_class AND prediction = predicted_class) AS n_rows
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual_class, unnest([0, 1, 0, 1]) AS predicted_class FROM {_MODELS})
LEFT JOIN {_predictions_sql()} USING (model) GROUP BY model, actual_class, predicted_class"""

CLASSIFICATION_REPORT = f"""
WITH counted AS (
    SELECT model, label, count(*) FILTER (liked = label) AS support, count(*) FILTER (prediction = label) AS predicted,
           count(*) FILTER (liked = label AND prediction = label) AS correct
    FROM (SELECT *, unnest([0, 1]) AS label FROM {_MODELS}) LEFT JOIN {_predictions_sql()} USING (model)
    GROUP BY model, label),
scored AS (
    SELECT *, {safe_divide_sql("correct", "predicted")} AS p, {safe_divide_sql("correct", "support")} AS r,
           {safe_divide_sql("2 * p * r", "p + r")} AS f1
    FROM counted)
SELECT model, ['not_liked', 'liked'][label + 1] AS report_row, p AS precision_score, r AS recall_score, f1, support
FROM scored
UNION ALL SELECT model, 'accuracy', NULL, NULL, {safe_divide_sql("sum(correct)", "sum(support)")}, sum(support)::BIGINT
FROM scored GROUP BY model
UNION ALL SELECT model, 'macro_avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM scored GROUP BY model
UNION ALL SELECT model, 'weighted_avg', {safe_divide_sql("sum(p * support)", "sum(support)")},
    {safe_divide_sql("sum(r * support)", "sum(support)")}, {safe_divide_sql("sum(f1 * support)", "sum(support)")},
    sum(support)::BIGINT
FROM scored GROUP BY model"""

METRICS_BY_SEGMENT = f"""
WITH predicted AS (
    SELECT item_id, gender, occupation, {LIKED} AS liked, coalesce(movie_mean >= 3.5, false)::INT AS prediction
    FROM {KNOWN_RATINGS} JOIN {MOVIE_MEANS} USING (item_id))
SELECT segment_kind, segment_value, {CLASSIFICATION_METRICS}
FROM (SELECT 'gender' AS segment_kind, gender AS segment_value, liked, prediction FROM predicted
      UNION ALL SELECT 'occupation', occupation, liked, prediction FROM predicted
      UNION ALL SELECT 'genre', genre, liked, prediction FROM predicted JOIN {MOVIE_GENRES} USING (item_id))
GROUP BY segment_kind, segment_value"""

RULE_FOLD_SCORES = f"""
SELECT model, fold, tp + fp + fn + tn AS n_rows, f1,
       avg(f1) OVER (PARTITION BY model) AS f1_mean, stddev_pop(f1) OVER (PARTITION BY model) AS f1_std
FROM (SELECT model, fold, {CLASSIFICATION_METRICS}
      FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM {_MODELS})
      LEFT JOIN {_predictions_sql("other.fold <> own.fold")} USING (model, fold) GROUP BY model, fold)"""

THRESHOLD_SWEEP = f"""
WITH thresholds AS (SELECT unnest(range(10, 51))::INT AS threshold_tenths),
predicted AS (
    SELECT threshold_tenths, {LIKED} AS liked,
           coalesce(n > 0 AND 10 * total >= threshold_tenths * n, false)::INT AS prediction
    FROM (SELECT *, unnest(range(10, 51))::INT AS threshold_tenths FROM ratings)
    LEFT JOIN (SELECT item_id, sum(rating) AS total, count(rating) AS n FROM ratings GROUP BY item_id) USING (item_id))
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold_tenths) = 1 AS is_best
FROM (SELECT threshold_tenths, {CLASSIFICATION_METRICS}
      FROM thresholds LEFT JOIN predicted USING (threshold_tenths) GROUP BY threshold_tenths)"""
