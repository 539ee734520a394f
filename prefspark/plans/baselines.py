"""Queries that evaluate the two mean-rating baseline rules with the same operators used for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prefspark.operators import baselines, evaluation, splits
from prefspark.sources.tables import read_base_tables, read_table


def rule_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both baselines on accuracy, precision, recall and F1, flagging the best F1."""
    return evaluation.compare_models(
        _load_rule_outcomes(spark, data_dir), list(baselines.RULES)
    )


def rule_scores_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores in long format (one row per baseline and metric) for a grouped bar chart."""
    return evaluation.scores_by_metric(
        evaluation.with_scores(_load_rule_outcomes(spark, data_dir))
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each baseline."""
    return evaluation.confusion_matrix(_load_rule_outcomes(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each baseline's per-class precision, recall, F1 and support, with accuracy and both averages."""
    return evaluation.classification_report(_load_rule_outcomes(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the movie baseline by gender, occupation and genre to show where it underperforms."""
    return evaluation.with_scores(
        baselines.segment_outcomes(*read_base_tables(spark, data_dir))
    )


def rule_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each baseline, reporting F1 on each standard fold after training on the other four."""
    ratings_with_folds = splits.contiguous_folds(read_table(spark, data_dir, "ratings"))
    scores = evaluation.with_scores(
        baselines.rule_fold_outcomes(ratings_with_folds, splits.N_FOLDS)
    )
    per_fold = scores.select("model", "fold", evaluation.n_rows().alias("n_rows"), "f1")
    return evaluation.with_fold_spread(per_fold, ["model"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the movie baseline at every threshold from 1.0 to 5.0, flagging the best F1."""
    outcomes = baselines.threshold_outcomes(read_table(spark, data_dir, "ratings"))
    return evaluation.mark_best(evaluation.with_scores(outcomes), "threshold_tenths")


def _load_rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.rule_outcomes(read_table(spark, data_dir, "ratings"))
