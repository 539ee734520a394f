"""Tests for SimHash decontamination against a brute-force sliding-window comparison."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from prefspark.llm import decontamination, queries
from prefspark.llm.decontamination import decontaminate, find_contamination
from prefspark.llm.simhash import (
    ItemIndex,
    MatchSettings,
    WeightedShingles,
    tokenize_words,
)
from prefspark.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    sort_rows,
)
from tests.support import physical_plan, run_sql, sample_dir

ITEMS = [generate_text(500 + item_id, 12 + 9 * item_id) for item_id in range(12)]


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def max_window_similarity(text, item):
    def compute_shingle_weights(words):
        counts = Counter(zip(*(words[shift:] for shift in range(5))))
        return Counter(
            {
                shingle: count * len("".join(shingle))
                for shingle, count in counts.items()
            }
        )

    words = text.split()
    size = len(item.split())
    item_weights = compute_shingle_weights(item.split())
    windows = (
        compute_shingle_weights(words[start : start + size])
        for start in range(len(words) - size + 1)
    )
    return max(
        (
            (window & item_weights).total() / (window | item_weights).total()
            for window in windows
        ),
        default=0,
    )


@pytest.mark.parametrize("page_bytes", [decontamination.PAGE_BYTES, 25_000])
def test_contamination_matches_brute_force(spark, monkeypatch, page_bytes):
    monkeypatch.setattr(decontamination, "PAGE_BYTES", page_bytes)
    leaks = [
        replace_random_words(item, n_edits, n_edits)
        for item in ITEMS
        for n_edits in range(4)
    ]
    texts = [
        f"{generate_text(seed, seed % 3 * 10)} {leak} {generate_text(-seed, seed % 5 * 5)}"
        for seed, leak in enumerate(leaks)
    ]
    texts += [f"{ITEMS[0]} {ITEMS[7]}", generate_text(77, 200)]
    similarities = (
        (doc_id, item_id, max_window_similarity(text, item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(ITEMS)
    )
    expected = [match for match in similarities if match[2] >= 0.8]
    actual = find_contamination(
        documents(spark, texts), benchmark(spark, enumerate(ITEMS))
    ).collect()
    assert (
        sorted(
            (row.doc_id, m.item_id, m.similarity) for row in actual for m in row.matches
        )
        == expected
    )
    assert any(similarity < 1 for *_, similarity in expected)


def test_window_fingerprints_match_signs_of_weighted_bit_sums():
    shingles = WeightedShingles.of(tokenize_words(pa.array([generate_text(1, 300)])), 5)
    starts = np.array([0, 0, 7, 150, 160])
    sizes = np.array([10, 40, 5, 100, 1])
    signs = (
        2 * (shingles.hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int)
        - 1
    )
    window_sums = [
        shingles.weights[start:end] @ signs[start:end]
        for start, end in zip(starts, starts + sizes)
    ]
    expected = [
        sum(1 << bit for bit in range(64) if bit_sums[bit] > 0)
        for bit_sums in window_sums
    ]
    assert shingles.fingerprints(starts, sizes).tolist() == expected


@pytest.mark.parametrize(
    "settings", [MatchSettings(), MatchSettings(radius=3, n_blocks=4)]
)
def test_block_index_finds_all_fingerprints_within_hamming_radius(settings):
    index = ItemIndex(list(range(len(ITEMS))), pa.array(ITEMS), 5, settings)
    rng = np.random.default_rng(0)
    items = rng.integers(len(ITEMS), size=5000)
    distances = settings.radius + rng.integers(-1, 2, size=5000)
    noise = np.packbits(
        rng.random((5000, 64)).argsort(axis=1) < distances[:, None]
    ).view(np.uint64)
    actual = index.within_radius(index.fingerprints[items] ^ noise, index.sizes[items])
    expected_indices = np.flatnonzero(distances <= settings.radius)
    assert set(zip(*actual)) == set(
        zip(expected_indices, items[expected_indices], distances[expected_indices])
    )


def test_matching_ignores_case_and_punctuation_and_respects_document_boundaries(spark):
    words = ITEMS[3].split()
    texts = [
        'He asked:"' + ",\n".join(words).upper() + '"!',
        " ".join(words[:20]),
        " ".join(words[20:]),
    ]
    actual_df = find_contamination(
        documents(spark, texts).coalesce(1), benchmark(spark, enumerate(ITEMS))
    )
    assert sort_rows(actual_df) == [(0, [(3, 1.0, 0, 2, len(words))]), (1, []), (2, [])]
    assert "Exchange" not in physical_plan(actual_df)


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark):
    reference_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    flagged_df = (
        queries.benchmark_contamination(spark, sample_dir("sf0.01"))
        .filter("contaminated")
        .select("doc_id")
    )
    assert sort_rows(flagged_df) == sort_rows(
        zip(run_sql(reference_sql, sample_dir("sf0.01"))["doc_id"].to_pylist())
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    long_doc_suffix = " ".join(generate_text(5, 250_000).split()[-20:])
    items_df = benchmark(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            (None, long_doc_suffix),
            *[(4, "école ÉCOLE")] * 2,
        ],
    )
    actual = find_contamination(odd_docs, items_df).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert sort_rows(
        (row.doc_id, match.item_id) for row in actual for match in row.matches
    ) == [(7, 4), (8, None)]
    clean_df = decontaminate(odd_docs, items_df)
    assert (clean_df.columns, clean_df.count()) == (
        odd_docs.columns,
        len(EDGE_CASE_ROWS) - 2,
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert decontaminate(odd_docs, benchmark(spark, [])).count() == len(EDGE_CASE_ROWS)
    assert find_contamination(no_docs, benchmark(spark, enumerate(ITEMS))).isEmpty()
