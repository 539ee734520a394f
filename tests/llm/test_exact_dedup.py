"""Tests for exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from prefspark.llm import queries, queries_sql
from prefspark.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import assert_same_rows, run_sql, sample_dir


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[A-Z]", lambda match: match[0].lower(), text or "")].append(
            doc_id
        )
    for ids in groups.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


def test_query_matches_reference_sql(spark):
    assert_same_rows(
        queries.exact_copies(spark, sample_dir()),
        run_sql(queries_sql.EXACT_COPIES, sample_dir()),
    )


@pytest.mark.parametrize(
    "digest", [sha256, lambda content: (length(content) % 2).cast("string")]
)
def test_groups_edge_case_rows_by_content_despite_hash_collisions(odd_docs, digest):
    assert sort_rows(
        find_exact_duplicates(odd_docs, digest=digest).drop("digest")
    ) == sort_rows(brute_force_dedup(EDGE_CASE_ROWS))


def test_merges_skewed_text_across_salts_with_ascii_only_case_folding(
    spark, without_broadcasts
):
    texts = [
        ("Été chaud", "Été CHAUD", "été chaud", f"text {i}")[i % 4] for i in range(4000)
    ]
    actual_df = find_exact_duplicates(
        documents(spark, texts).repartition(11), n_salts=4
    )
    assert sort_rows(actual_df.drop("digest")) == sort_rows(
        brute_force_dedup(enumerate(texts))
    )


def test_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sort_rows(deduplicated_df.select("doc_id")) == sort_rows(
        zip([None, 2, 3, 5, 5, 6, 7, 8, 9, 2**63 - 1])
    )


def test_empty_input_returns_no_duplicates(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
