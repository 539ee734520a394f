"""Tests for data quality checks, distributions and metrics against hand-computed or NumPy reference values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from prefspark.functions.labels import liked
from prefspark.operators import distributions, evaluation
from prefspark.sources.tables import create_local_df
from tests.support import collect_sorted_rows, to_pandas


def make_frequency_table(spark, samples):
    rows = [
        (subject, int(value)) for subject, values in samples.items() for value in values
    ]
    return distributions.frequency_table(
        create_local_df(spark, rows, "subject string, value long")
    )


def random_samples():
    rng = np.random.default_rng(0)
    samples = {
        f"random{index}": rng.integers(-5, 1 + 3 * index, 1 + 2 * index)
        for index in range(120)
    }
    return samples | {"on_an_edge": np.array([0, 7, 14]), "constant": np.array([3, 3])}


def test_summary_statistics_match_numpy(spark):
    samples = random_samples()
    rows = distributions.summarize_distribution(
        make_frequency_table(spark, samples)
    ).collect()
    assert len(rows) == len(samples)
    for row in rows:
        values = samples[row.subject]
        assert [row.q1, row.q2, row.q3] == list(np.quantile(values, [0.25, 0.5, 0.75]))
        assert row.mean_value == pytest.approx(values.mean())
        assert row.std_value == (
            pytest.approx(values.std(ddof=1)) if len(values) > 1 else None
        )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    summary_df = distributions.summarize_distribution(
        make_frequency_table(spark, {"beyond": [1, 2, 3, 4, 8], "on": [1, 2, 3, 4, 7]})
    )
    assert collect_sorted_rows(summary_df, "subject", "upper_fence", "n_outliers") == [
        ("beyond", 7.0, 1),
        ("on", 7.0, 0),
    ]


def test_histograms_match_numpy(spark):
    samples = random_samples()
    bins = to_pandas(
        distributions.histogram(
            make_frequency_table(spark, samples), dict.fromkeys(samples, 50)
        )
    )
    for subject, values in samples.items():
        subject_bins = bins[bins["subject"] == subject].sort_values("bin_index")
        counts, edges = np.histogram(values, 50)
        assert list(subject_bins["n_values"]) == list(counts)
        assert [
            *subject_bins["lower_edge"],
            subject_bins["upper_edge"].iloc[-1],
        ] == list(edges)


def test_classification_metrics_for_known_confusion_matrix(spark):
    confusion_cells = [(1, 1, 4), (1, 0, 2), (0, 1, 1), (0, 0, 3)]
    counts_df = evaluation.outcome_counts(
        create_local_df(spark, confusion_cells, "liked int, prediction int, n long"),
        weight="n",
    )
    assert tuple(evaluation.with_scores(counts_df).first()) == pytest.approx(
        (4, 1, 2, 3, 0.7, 0.8, 2 / 3, 8 / 11)
    )
    assert dict(
        collect_sorted_rows(
            evaluation.classification_report(counts_df, []), "report_row", "f1"
        )
    ) == pytest.approx(
        {
            "not_liked": 2 / 3,
            "liked": 8 / 11,
            "accuracy": 0.7,
            "macro_avg": 23 / 33,
            "weighted_avg": 116 / 165,
        }
    )
    liked_row, not_liked_row = collect_sorted_rows(
        evaluation.class_breakdown(counts_df, [])
    )
    assert liked_row == pytest.approx(
        ("liked", 6, 2, 4, 0.8, 2 / 3, 8 / 11, 0.7, 23 / 33, 116 / 165)
    )
    assert not_liked_row[:7] == pytest.approx(("not_liked", 4, 3, 1, 0.6, 0.75, 2 / 3))


def test_no_positive_predictions_score_zero_and_first_model_wins_tie(spark):
    predictions_df = create_local_df(
        spark, [("z", 1), ("a", 1)], "model string, liked int"
    ).withColumn("prediction", lit(0))
    comparison_df = evaluation.compare_models(
        evaluation.outcome_counts(predictions_df, ["model"]), ["z", "a"]
    )
    assert collect_sorted_rows(
        comparison_df, "model", "precision_score", "f1", "is_best"
    ) == [("a", 0, 0, False), ("z", 0, 0, True)]
    assert evaluation.scores_by_metric(comparison_df).count() == 8
