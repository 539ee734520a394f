"""Tests for pairwise quality ranking on held-out texts. The low-quality texts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from prefspark.llm import queries
from prefspark.llm.quality import (
    QualitySettings,
    fit_bradley_terry,
    preferences_from_labels,
    quantile_threshold,
    rank_quality,
)
from prefspark.sources.tables import read_table, create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, sort_rows
from tests.support import sample_dir

LABELS = "doc_id long, label int"


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    weights = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), 1e-6
    )
    assert weights == pytest.approx(true_weights, abs=0.05)


@pytest.mark.parametrize("share", [0.0, 0.25, 1.0])
def test_threshold_is_a_quantile_of_all_rows(spark, share):
    strengths = spark.range(1000).select(
        col("id").alias("doc_id"), (col("id") / 100 - 3).alias("strength")
    )
    threshold, reject_share = quantile_threshold(
        strengths, create_local_df(spark, [], LABELS), share
    )
    assert (
        reject_share
        == share
        == strengths.filter(col("strength") < threshold).count() / 1000
    )


def test_rejects_unlabelled_low_quality_text_and_keeps_prose(spark):
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:12] * 40,
    ]
    texts = [
        (
            generate_text(n, 40 + n % 50)
            if n % 5
            else corruptions[n % 2](generate_text(n, 60))
        )
        for n in range(400)
    ]
    docs = documents(spark, texts)
    labels = create_local_df(spark, [(n, int(n % 5 > 0)) for n in range(100)], LABELS)
    model, scored = rank_quality(docs, labels)
    expected_ids = sort_rows((n,) for n in range(400) if n % 5)
    assert sort_rows(model.keep(docs).select("doc_id")) == expected_ids
    assert sort_rows(scored.filter("score >= 0.7").select("doc_id")) == expected_ids
    assert model.reject_share == 0.2


def test_preferences_respect_max_pairs(spark):
    labels = create_local_df(spark, [(n, int(n % 5 > 0)) for n in range(1000)], LABELS)
    pairs = preferences_from_labels(labels, QualitySettings(max_pairs=80)).collect()
    assert len(pairs) == 80 and all(
        winner % 5 and not loser % 5 for winner, loser in pairs
    )


def test_held_out_documents_are_classified_accurately(spark):
    scores = queries.quality_scores(spark, sample_dir("sf0.1"))
    held_out = scores.filter("held_out").join(
        read_table(spark, sample_dir("sf0.1"), "labels"), "doc_id"
    )
    keep_rates = dict(held_out.groupBy("quality").avg("predicted").collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_edge_case_rows_are_scored(spark, odd_docs):
    model, scored = rank_quality(
        odd_docs,
        create_local_df(spark, [(4, 1), (5, 1), (9, 0), (1, 0), (404, 0)], LABELS),
    )
    scores = dict(scored.select("doc_id", "score").collect())
    assert scored.count() == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] < 0.7 < scores[4]
    filtered = model.keep(odd_docs)
    assert (filtered.columns, filtered.count()) == (
        odd_docs.columns,
        scored.filter("score >= 0.7").count(),
    )


def test_keeps_all_documents_when_a_label_class_is_missing(spark, odd_docs, no_docs):
    model, scored = rank_quality(odd_docs, create_local_df(spark, [(4, 0)], LABELS))
    assert (
        model.keep(odd_docs).count()
        == scored.filter("score >= 0.7").count()
        == len(EDGE_CASE_ROWS)
    )
    assert rank_quality(no_docs, create_local_df(spark, [(4, 0), (5, 1)], LABELS))[
        1
    ].isEmpty()
