"""Binary classification metrics, all derived from confusion matrix counts computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    desc,
    inline,
    lit,
    row_number,
    stddev_pop,
    struct,
    when,
)

from prefspark.functions.arithmetic import sum_columns, ratio_or_zero, sum_or_zero
from prefspark.schema import CLASS_NAMES

# Maps each outcome to its (actual, predicted) classes. Class 1 is the positive class.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
CLASS_METRICS = ("precision_score", "recall_score", "f1")
SCORES = ("accuracy", *CLASS_METRICS)


def outcome_counts(
    predictions: DataFrame,
    by: Sequence[Column | str] = (),
    label: str = "liked",
    prediction: str = "prediction",
    weight: str | None = None,
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, optionally weighted by the ``weight`` column."""
    row_weight = col(weight) if weight else lit(1)
    return predictions.groupBy(*by).agg(
        *(
            sum_or_zero(
                when(
                    (col(label) == actual) & (col(prediction) == predicted), row_weight
                )
            ).alias(name)
            for name, (actual, predicted) in OUTCOMES.items()
        )
    )


def fill_missing_groups(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return counts for every row of the small ``groups`` table, with zeros for groups without predictions."""
    return groups.join(broadcast(counts), groups.columns, "left").fillna(0)


def with_scores(counts: DataFrame) -> DataFrame:
    """Add accuracy and the precision, recall and F1 of class 1. A zero denominator gives 0."""
    metrics = _class_metrics(1)
    return counts.withColumns(
        {"accuracy": _accuracy(), **{name: metrics[name] for name in CLASS_METRICS}}
    )


def mark_best(
    scores: DataFrame, tiebreak: Column | str, metric: str = "f1"
) -> DataFrame:
    """Add ``is_best`` to a small table, flagging the highest ``metric`` and breaking ties by ``tiebreak``."""
    return scores.withColumn(
        "is_best", row_number().over(Window.orderBy(desc(metric), tiebreak)) == 1
    )


def compare_models(counts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute metrics for each ``model`` and flag the best F1, breaking ties by the order of ``models``."""
    return mark_best(
        with_scores(counts), array_position(lit(list(models)), col("model"))
    )


def scores_by_metric(scores: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Unpivot a score table to long format, suitable for a grouped bar chart."""
    return scores.unpivot(list(by), list(SCORES), "metric", "score")


def with_fold_spread(scores: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the mean and population standard deviation of ``f1`` to a small table with one row per fold."""
    window = Window.partitionBy(*within)
    return scores.withColumns(
        {"f1_mean": avg("f1").over(window), "f1_std": stddev_pop("f1").over(window)}
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Return four rows per group, with the count for each combination of actual and predicted class."""
    cells = (
        _named_struct(
            actual_class=lit(actual), predicted_class=lit(predicted), n_rows=col(name)
        )
        for name, (actual, predicted) in sorted(
            OUTCOMES.items(), key=lambda outcome: outcome[1]
        )
    )
    return counts.select(*by, inline(array(*cells)))


def classification_report(
    counts: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Return five rows per group: one per class, accuracy, macro average and weighted average."""
    null_score = lit(None).cast("double")
    report = {
        **{name: _class_metrics(label) for label, name in enumerate(CLASS_NAMES)},
        "accuracy": {
            "precision_score": null_score,
            "recall_score": null_score,
            "f1": _accuracy(),
            "support": n_rows(),
        },
        "macro_avg": {
            **{name: _macro_average(name) for name in CLASS_METRICS},
            "support": n_rows(),
        },
        "weighted_avg": {
            **{name: _weighted_average(name) for name in CLASS_METRICS},
            "support": n_rows(),
        },
    }
    rows = (
        _named_struct(report_row=lit(row_name), **metrics)
        for row_name, metrics in report.items()
    )
    return counts.select(*by, inline(array(*rows)))


def class_breakdown(counts: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Return one row per group and actual class, with prediction counts, class metrics and group metrics."""

    def build_class_row(label: int) -> Column:
        metrics = _class_metrics(label)
        return _named_struct(
            class_name=lit(CLASS_NAMES[label]),
            support=metrics.pop("support"),
            **{
                f"predicted_{name}": _confusion_cell(label, predicted)
                for predicted, name in enumerate(CLASS_NAMES)
            },
            **metrics,
        )

    return counts.select(
        *by,
        inline(array(build_class_row(0), build_class_row(1))),
        _accuracy().alias("accuracy"),
        _macro_average("f1").alias("macro_f1"),
        _weighted_average("f1").alias("weighted_f1"),
    )


def n_rows() -> Column:
    """Return the total row count as the sum of the four outcome counts."""
    return sum_columns(map(col, OUTCOMES))


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _confusion_cell(actual: int, predicted: int) -> Column:
    return next(
        col(name)
        for name, classes in OUTCOMES.items()
        if classes == (actual, predicted)
    )


def _accuracy() -> Column:
    return ratio_or_zero(col("tp") + col("tn"), n_rows())


def _class_metrics(label: int) -> dict[str, Column]:
    correct = _confusion_cell(label, label)
    support = correct + _confusion_cell(label, 1 - label)
    predicted = correct + _confusion_cell(1 - label, label)
    return {
        "precision_score": ratio_or_zero(correct, predicted),
        "recall_score": ratio_or_zero(correct, support),
        "f1": ratio_or_zero(2 * correct, support + predicted),
        "support": support,
    }


def _macro_average(metric: str) -> Column:
    return (_class_metrics(0)[metric] + _class_metrics(1)[metric]) / 2


def _weighted_average(metric: str) -> Column:
    return ratio_or_zero(
        sum_columns(
            stats[metric] * stats["support"] for stats in map(_class_metrics, (0, 1))
        ),
        n_rows(),
    )
