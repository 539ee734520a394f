"""Tests for the convolutional toxicity classifier on held-out texts. The toxic phrases are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct

from prefspark.llm import queries, toxicity
from prefspark.llm.convnet import ConvNet, ConvSettings
from prefspark.llm.labels import binary_labels
from prefspark.llm.toxicity import (
    ToxicitySettings,
    calibrate_thresholds,
    classify_toxicity,
)
from prefspark.sources.tables import read_table, create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, sort_rows
from tests.support import sample_dir

FAST_SETTINGS = ToxicitySettings(ConvSettings(n_steps=5, batch_size=4))


def make_text_with_phrases(seed, *phrases):
    words = generate_text(seed, 30, n_types=60).split()
    for phrase, position in zip(
        phrases, random.Random(seed).sample(range(0, 30, 5), len(phrases))
    ):
        words[position] = phrase
    return " ".join(words)


@pytest.fixture(scope="module")
def network():
    """Train a network on two classes that contain the same two words, which are toxic only when adjacent."""
    phrases = [("utter", "grobnik"), ("utter grobnik",)]
    texts = [make_text_with_phrases(seed, *phrases[seed % 2]) for seed in range(800)]
    return ConvNet(pa.array(texts), np.arange(800) % 2, ConvSettings(n_steps=1500))


def test_wide_filters_learn_toxic_phrase_made_of_neutral_words(network):
    phrase_scores = network.probabilities(
        pa.array(
            [
                make_text_with_phrases(seed, "Utter GROBNIK!")
                for seed in range(1000, 1100)
            ]
        )
    )
    separated_scores = network.probabilities(
        pa.array(
            [
                make_text_with_phrases(seed, "utter", "grobnik")
                for seed in range(1100, 1200)
            ]
        )
    )
    assert (phrase_scores > 0.5).mean() > 0.95 and (
        separated_scores < 0.5
    ).mean() > 0.95


def test_score_uses_full_text_and_ignores_other_texts_in_batch(network):
    long_text = "unheard " * 300_000
    texts = [long_text, long_text + "utter grobnik", "utter", "grobnik", ""]
    scores = network.probabilities(pa.array(texts))
    assert scores[1] > 0.5 > scores[0]
    assert scores == pytest.approx(
        [network.probabilities(pa.array([text]))[0] for text in texts], abs=1e-6
    )


def test_gradients_match_finite_differences():
    texts = pa.array([generate_text(seed, 20, n_types=30) for seed in range(12)])
    labels = np.arange(12) % 2
    net = ConvNet(texts, labels, ConvSettings(n_steps=3))
    buckets, offsets = net._hashed(texts)
    rows = net._rows(buckets)
    gradients, positions, position_gradients = net._gradients(
        net._embed(rows), offsets, labels
    )
    embedding_gradients = np.zeros_like(net.embeddings)
    np.add.at(embedding_gradients, rows[:, positions], position_gradients)
    parameters = net.filters, net.thresholds, net.readout, net.bias, net.embeddings[:-1]
    for parameter, gradient in zip(parameters, [*gradients, embedding_gradients[:-1]]):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for delta in (1e-3, -2e-3, 1e-3):
            parameter[max_index] += delta
            losses.append(-np.log(np.abs(1 - labels - net.probabilities(texts))).sum())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient[max_index], rel=0.05
        )


def test_thresholds_are_calibrated_per_language(spark):
    scores = {"en": (0.1, 0.9), "de": (0.605, 0.9), None: (0.01, 0.055)}
    rows = [
        (lang, score, label)
        for lang, class_scores in scores.items()
        for label, score in enumerate(class_scores)
    ] * 5
    scored = create_local_df(
        spark,
        [*rows, ("rare", 0.9, 0), ("rare", 0.95, 1)],
        "lang string, score double, label int",
    )
    thresholds = calibrate_thresholds(
        scored.withColumn("language", struct("lang"))
    ).select("language.lang", "threshold")
    assert dict(thresholds.collect()) == {"en": 0.3, "de": 0.61, None: 0.05}


def test_held_out_documents_are_classified_accurately(spark):
    scores = queries.toxicity_scores(spark, sample_dir("sf0.1"))
    held_out = scores.filter("held_out").join(
        read_table(spark, sample_dir("sf0.1"), "labels"), "doc_id"
    )
    flag_rates = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.03


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "ConvNet", lambda texts, labels, settings: (texts.to_pylist(), labels)
    )
    docs = documents(spark, [generate_text(seed, 50) for seed in range(200)])
    labels = docs.select("doc_id", (col("doc_id") % 10 == 0).cast("int").alias("label"))
    assert sorted(
        toxicity.train_network(docs, labels, ToxicitySettings(max_training_rows=6))[1]
    ) == [0, 0, 0, 1, 1, 1]
    texts, _ = toxicity.train_network(
        docs, labels, ToxicitySettings(max_training_bytes=2000)
    )
    assert 1500 < sum(map(len, texts)) <= 2000


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    raw_labels = [
        (1, 1),
        (2, 0),
        (4, 1),
        (4, 0),
        (5, 0),
        (7, None),
        (None, 1),
        (9, 1),
        (404, 1),
    ]
    labels = binary_labels(
        create_local_df(spark, raw_labels, "doc_id long, toxic int"), "toxic"
    )
    assert sort_rows(labels) == sort_rows(
        [(1, 1), (2, 0), (4, 1), (5, 0), (9, 1), (404, 1)]
    )
    rows = classify_toxicity(odd_docs, labels, FAST_SETTINGS).collect()
    assert sort_rows((row.doc_id, row.lang) for row in rows) == sort_rows(
        (row[0], row[2]) for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 and row.threshold == 0.3 for row in rows)


def test_handles_empty_tables(spark, odd_docs, no_docs):
    empty_labels = create_local_df(spark, [], "doc_id long, label int")
    assert {
        row.score for row in classify_toxicity(odd_docs, empty_labels).collect()
    } == {0.5}
    assert classify_toxicity(no_docs, empty_labels).isEmpty()
