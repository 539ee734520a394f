"""Tests for the Pitman-Yor language model against exact posteriors, raw counts and held-out perplexity."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier

from prefspark.functions.vectors import feature_vector
from prefspark.llm import bigram_blocks, language_model
from prefspark.llm.language_model import LanguageModel, ModelSettings
from prefspark.llm.seating import MAX_EXACT_CUSTOMERS, PitmanYor
from prefspark.llm.words import WordSpans
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, tokens, sort_rows

FAST_SETTINGS = ModelSettings(burn_in=1, n_samples=2)


def generate_phrases(seed, n_phrases, vocab_size=300):
    """Generate two-word phrases in which the first word determines the second."""
    return " ".join(
        f"{word} {word}s" for word in generate_text(seed, n_phrases, vocab_size).split()
    )


TRAINING_TEXTS = [generate_phrases(seed, 40) for seed in range(150)]
HELD_OUT_TEXTS = [
    generate_phrases(1000, 200),
    " ".join(reversed(generate_phrases(1000, 200).split())),
    generate_phrases(1001, 50, 10**6),
    "Unknown",
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, TRAINING_TEXTS), FAST_SETTINGS)


@pytest.fixture(scope="module")
def probability(model):
    """Return a function that computes a token's mean predictive probability from the model's tables."""
    rows_by_key = {row.key: row for row in model.keys.collect()}
    blocks, bigram_mass = model.cells.collect(), {}
    for block_id in {row.block for row in blocks}:

        def read_column(name, dtype, block_id=block_id):
            return np.frombuffer(
                b"".join(row[name] or b"" for row in blocks if row.block == block_id),
                dtype,
            )

        sorted_keys = np.sort(read_column("key", "i8"))
        mass_samples = read_column("mass", "f4").reshape(FAST_SETTINGS.n_samples, -1)
        singletons = zip(
            sorted_keys[read_column("single_context", "i4")],
            sorted_keys[read_column("single_word", "i4")],
        )
        repeated = zip(
            sorted_keys[read_column("context", "i4")],
            sorted_keys[read_column("word", "i4")],
        )
        bigram_mass |= dict.fromkeys(
            singletons, 1 - FAST_SETTINGS.contexts.discount
        ) | dict(zip(repeated, mass_samples.T))
    oov_probs = [root.probability(0.0, FAST_SETTINGS.root) for root in model.roots]

    def compute_probability(previous, word):
        root_probs = np.array(
            rows_by_key[word].factors if word in rows_by_key else oov_probs
        )
        if ~previous not in rows_by_key:
            return root_probs.mean()
        bigram_term = bigram_mass.get((~previous, word), 0) / (
            FAST_SETTINGS.contexts.strength + rows_by_key[~previous]["count"]
        )
        return (bigram_term + root_probs * rows_by_key[~previous].factors).mean()

    return compute_probability


def word_keys(text):
    return [int(value) >> 1 for value in WordSpans.split(pa.array([text])).hashes()]


@cache
def stirling(customers, tables, discount):
    if not 0 < tables < customers:
        return float(tables == customers)
    existing_table_term = (customers - 1 - tables * discount) * stirling(
        customers - 1, tables, discount
    )
    return stirling(customers - 1, tables - 1, discount) + existing_table_term


def test_gibbs_sampler_converges_to_exact_posterior():
    process = PitmanYor(0.6, 2.0)
    customers = (5, 3)
    parent_probs = (0.5, 0.2)
    rng = np.random.default_rng(0)
    posterior = {
        seating: math.prod(process.parent_mass(n) for n in range(sum(seating)))
        * math.prod(
            stirling(c, t, process.discount) * p**t
            for c, t, p in zip(customers, seating, parent_probs)
        )
        for seating in product(range(1, 6), range(1, 4))
    }
    tables = np.ones((40_000, 2))
    for _ in range(15):
        rates = process.draw_rates(tables.sum(axis=1), rng)[:, None] * parent_probs
        tables = process.draw_tables(
            np.tile(customers, len(tables)), rates.ravel(), rng
        ).reshape(-1, 2)
    sample_counts = Counter(map(tuple, tables.tolist()))
    for seating, weight in posterior.items():
        assert sample_counts[seating] / len(tables) == pytest.approx(
            weight / sum(posterior.values()), abs=0.006
        )


@pytest.mark.parametrize("rate", [0.01, 3.0, 80.0, 5000.0])
def test_approximate_sampling_matches_exact_sampling_at_cutoff(rate):
    process = PitmanYor(0.85, 10.0)
    rng = np.random.default_rng(0)
    exact, approximate = (
        process.draw_tables(np.full(20_000, size), np.full(20_000, rate), rng)
        for size in (MAX_EXACT_CUSTOMERS, MAX_EXACT_CUSTOMERS + 1)
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.02)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.2)


def test_probabilities_sum_to_one_for_each_context(probability):
    outcomes = {
        bigram_blocks.END,
        *word_keys(" ".join(TRAINING_TEXTS)),
        *word_keys("unknown"),
    }
    for previous in (
        bigram_blocks.END,
        *word_keys(TRAINING_TEXTS[0])[:4],
        *word_keys("unknown"),
    ):
        assert sum(probability(previous, word) for word in outcomes) == pytest.approx(
            1, abs=1e-5
        )


def test_scores_equal_summed_log_probabilities_regardless_of_partitioning(
    spark, probability, monkeypatch, without_broadcasts, tiny_batches
):
    monkeypatch.setattr(bigram_blocks, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(language_model, "LANE_SAMPLE", 1.0)
    monkeypatch.setattr(language_model, "TOKENS_PER_LANE", 50)
    texts = HELD_OUT_TEXTS + TRAINING_TEXTS[:10]
    refitted_model = LanguageModel.fit(
        documents(spark, TRAINING_TEXTS[::-1]).repartition(3), FAST_SETTINGS
    )
    scores = dict(
        refitted_model.score(documents(spark, texts), n_bands=2)
        .select("doc_id", "score")
        .collect()
    )
    for doc_id, text in enumerate(texts):
        keys = [bigram_blocks.END, *word_keys(text), bigram_blocks.END]
        assert scores[doc_id] == pytest.approx(
            sum(map(math.log10, map(probability, keys, keys[1:]))), rel=1e-6
        )


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(spark, model):
    original_doc, reversed_doc, rare_doc, _ = (
        model.score(documents(spark, HELD_OUT_TEXTS)).orderBy("doc_id").collect()
    )
    assert original_doc.score > 0.7 * original_doc.base_score
    assert reversed_doc.base_score == pytest.approx(original_doc.base_score)
    assert (
        original_doc.perplexity < min(reversed_doc.perplexity, rare_doc.perplexity) / 5
    )


def test_token_counts_and_base_scores_for_edge_case_rows(odd_docs):
    counts = Counter(
        token
        for row in EDGE_CASE_ROWS
        if row[3] == "web"
        for token in [*tokens(row[1]), None]
    )
    model = LanguageModel.fit(odd_docs.filter("source = 'web'"), FAST_SETTINGS)
    assert model.n_tokens == counts.total()

    def build_expected_row(doc_id, text, *_):
        token_counts = [counts[token] for token in [*tokens(text), None]]
        base_score = math.fsum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(count > 0 for count in token_counts),
            round(base_score, 4),
        )

    rows = model.score(odd_docs).collect()
    actual = sort_rows((*row[:3], round(row.base_score, 4)) for row in rows)
    assert actual == sort_rows(build_expected_row(*row) for row in EDGE_CASE_ROWS)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_empty_tables(spark, model, no_docs):
    assert model.score(no_docs).isEmpty()
    scored_df = LanguageModel.fit(no_docs, FAST_SETTINGS).score(
        documents(spark, ["a b"]), n_bands=1
    )
    assert sort_rows(scored_df) == [(0, 3, 0, 0.0, 0.0, 1.0)]


def test_tokenization_peak_memory_is_bounded():
    texts = pa.array([b"one two six ten " * 500] * 1000)
    tracemalloc.start()
    try:
        word_ids, keys, offsets = bigram_blocks._tokens(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        len(keys) == 5
        and len(word_ids) == 2_001_000
        and set(np.diff(offsets)) == {2001}
    )
    assert peak_bytes < 9 * texts.nbytes


def test_mllib_works_in_same_session_after_language_model_fit(spark, model):
    df = spark.range(2).withColumn("features", feature_vector(["id"]))
    assert (
        RandomForestClassifier(labelCol="id", numTrees=1, bootstrap=False)
        .fit(df)
        .evaluate(df)
        .accuracy
        == 1
    )
