"""Tests for source targets, checked against iterative reallocation, and for schedule balance."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from prefspark.llm.mixing import MixSettings, plan_mix
from prefspark.sources.tables import create_local_df
from tests.llm.corpus import COLUMNS, EDGE_CASE_ROWS, generate_text, tokens, sort_rows
from tests.support import physical_plan, to_pandas

WEIGHTS = (3, 1, 2)
SETTINGS = MixSettings(block_words=50)
SOURCES = ["web"] * 8 + ["books"] * 5 + [None] * 4 + ["Zines", "éditions", "éditions"]
ROWS = [
    (doc_id, generate_text(doc_id, 5 + doc_id * 7 % 90), "en", SOURCES[doc_id % 20])
    for doc_id in range(600)
]


def expected_source_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(tokens(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: WEIGHTS[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining = 1.5 * sizes.total() - sum(targets.values())
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(usage, rows):
    sizes = sort_rows((doc_id, len(tokens(text))) for doc_id, text, *_ in rows)
    assert sort_rows((row.doc_id, row.size) for row in usage) == sizes
    assert {row.source: row.target for row in usage} == pytest.approx(
        expected_source_targets(rows)
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source, target in expected_source_targets(rows).items():
        assert sum(row.taken for row in usage if row.source == source) == pytest.approx(
            target, abs=0.501
        )


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(create_local_df(spark, ROWS, COLUMNS), WEIGHTS, SETTINGS)


def test_every_source_meets_its_target(mix):
    assert_meets_targets(mix.usage().collect(), ROWS)
    assert "Python" not in physical_plan(mix.usage())


def test_blocks_have_equal_size_and_every_prefix_matches_target_mix(mix):
    blocks = to_pandas(
        mix.schedule().fillna("").groupBy("slot", "source").sum("n_words")
    ).sort_values("slot")
    assert blocks["slot"].is_unique
    assert (blocks["sum(n_words)"] != SETTINGS.block_words).sum() <= len(set(SOURCES))
    for source in set(blocks["source"]):
        is_source = (blocks["source"] == source).to_numpy()
        assert np.abs(np.cumsum(is_source - is_source.mean())).max() < 5


def test_mix_plan_is_independent_of_partitioning(spark, mix, without_broadcasts):
    repartitioned_mix = plan_mix(
        create_local_df(spark, ROWS[::-1], COLUMNS).repartition(5), WEIGHTS, SETTINGS
    )
    assert sort_rows(repartitioned_mix.schedule()) == sort_rows(mix.schedule())


def test_source_without_weight_is_excluded(spark):
    usage = plan_mix(
        create_local_df(spark, ROWS, COLUMNS),
        {"web": 1, None: 1},
        MixSettings(volume=0.2),
    ).usage()
    words_by_source = dict(usage.groupBy("source").sum("taken").collect())
    assert (
        words_by_source["web"] == words_by_source[None] > words_by_source["books"] == 0
    )


def test_edge_case_rows_are_mixed_and_resampled_as_whole_documents(odd_docs):
    mix = plan_mix(odd_docs, WEIGHTS)
    usage = mix.usage().collect()
    resampled = mix.resample(odd_docs)
    assert_meets_targets(usage, EDGE_CASE_ROWS)
    assert resampled.columns == odd_docs.columns
    expected = [
        (row.doc_id,)
        for row in usage
        if row.size
        for _ in range(int(row.taken / row.size + 0.5))
    ]
    assert sort_rows(resampled.select("doc_id")) == sort_rows(expected)


def test_empty_input_produces_empty_mix(no_docs):
    assert plan_mix(no_docs, WEIGHTS).usage().isEmpty()
