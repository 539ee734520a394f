"""Tests for minimax sharding against a dynamic programming reference."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from prefspark.llm import sharding
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import physical_plan


def min_shard_capacity(texts, n_shards):
    bytes_by_hash = Counter()
    for text in texts:
        bytes_by_hash[hashlib.sha256((text or "").encode()).hexdigest()] += (
            len((text or "").encode()) + 1
        )
    ends = np.cumsum([0, *(size for _, size in sorted(bytes_by_hash.items()))])
    best = ends
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: end + 1], ends[end] - ends[: end + 1]).min()
                for end in range(len(ends))
            ]
        )
    return best[-1]


def shard_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    return sizes


def assert_contiguous_slots(rows):
    for shard, n_rows in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(n_rows)
        )


@pytest.mark.parametrize(("n_copies", "n_shards"), [(2, 1), (2, 7), (150, 16)])
def test_minimizes_largest_shard_size(spark, monkeypatch, n_copies, n_shards):
    monkeypatch.setattr(sharding, "STRETCH_BYTES", 300)
    rng = random.Random(n_shards)
    texts = [f"{i}é" + "x" * rng.randrange(400) for i in range(300)] + [
        "y" * 200
    ] * n_copies
    rows = sharding.assign_shards(documents(spark, texts), n_shards).collect()
    assert max(shard_sizes(rows).values()) == min_shard_capacity(texts, n_shards)
    assert len({row.shard for row in rows if row.doc_id >= 300}) == 1
    assert set(shard_sizes(rows)) == set(range(n_shards))
    assert_contiguous_slots(rows)


def test_every_edge_case_row_is_assigned_a_slot(odd_docs):
    manifest = sharding.assign_shards(odd_docs, 16)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert sort_rows(manifest.select("doc_id", "size", "text_crc32")) == sort_rows(
        expected
    )
    assert_contiguous_slots(manifest.collect())
    assert "Python" not in physical_plan(manifest)


def test_written_shards_match_manifest(spark, odd_docs, tmp_path):
    sharding.write_shards(odd_docs, str(tmp_path / "shards"), 3)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.columns == [*odd_docs.columns, "shard"]
    assignments = sharding.assign_shards(odd_docs, 3).select("doc_id", "shard")
    assert sort_rows(written.select(*assignments.columns)) == sort_rows(assignments)


def test_empty_input_produces_no_shards(no_docs):
    assert sharding.assign_shards(no_docs, 16).isEmpty()
