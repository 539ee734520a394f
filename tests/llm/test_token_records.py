"""Round-trip tests for token files, using the tokenizer's own output as the reference."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from prefspark.llm import encoding, record_format
from prefspark.llm.encoding import TextEncoder, tokenizer_file
from prefspark.llm.token_records import (
    read_token_records,
    shuffled_read_order,
    token_manifest,
    write_token_records,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, sort_rows

FRAGMENTS = [
    *"a9.' \n\t\r\x1c\x85\u00a0\u1680\u2003\u2028\u205f\u3000éà中\U0001f600",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def expected_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(encoding, "CACHE_SLOTS", 50)
    encoder = TextEncoder(tokenizer_file(name))
    reference = Tokenizer.from_file(tokenizer_file(name))

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        assert [[*ids, 0] for ids in encoder.encode(pa.array(texts))] == [
            expected_token_ids(reference, text) for text in texts
        ]
        ids = expected_token_ids(reference, texts[0])
        assert encoder.decode(np.array(ids)) == reference.decode(
            ids, skip_special_tokens=False
        )

    assert_matches_reference()


def test_multiple_files_round_trip_in_id_order_and_shuffled_order(
    spark, tokenizer, tmp_path
):
    texts = [generate_text(seed, seed % 70) for seed in range(300)]
    path = str(tmp_path / "tokens")
    write_token_records(
        documents(spark, texts).repartition(5), path, tokenizer_file(), file_bytes=5000
    )
    ids = [expected_token_ids(tokenizer, text) for text in texts]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    expected = [
        (n, starts[n], len(ids[n]), zlib.crc32(np.array(ids[n], "<u4")))
        for n in range(len(texts))
    ]
    assert sort_rows(token_manifest(spark, path)) == sort_rows(expected)

    files = {
        part.parts[-3].removeprefix("file="): part.read_bytes()
        for part in Path(path).glob("*/*=records/part-*")
    }
    entries = shuffled_read_order(spark, path, seed=1).collect()
    records = [
        record_format.read_record(files[entry.file], entry.offset) for entry in entries
    ]
    read_order = [doc_id for doc_id, *_ in records]
    assert len(files) > 5 and read_order != sorted(read_order) == list(
        range(len(texts))
    )
    assert all(token_ids.tolist() == ids[doc_id] for doc_id, token_ids, _ in records)


def test_32_bit_ids_round_trip_and_any_corrupted_byte_is_detected():
    records = [(7, [1, 2**16, 2**32 - 1]), (None, [10, 13]), (-1, [])]
    encoded = (
        record_format.encode_record(doc_id, np.array(ids, "u4"))
        for doc_id, ids in records
    )
    *blocks, index = (
        body + record_format.SYNC
        for *_, body in record_format.iter_file_segments(encoded, 1000)
    )
    content = b"".join(blocks)
    shuffled = record_format.shuffled_records(content, index, seed=3)
    assert sort_rows((doc_id, ids.tolist()) for doc_id, ids in shuffled) == sort_rows(
        records
    )
    for offset in range(len(content)):
        # Flip one bit to corrupt the file deliberately.
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )
        with pytest.raises(record_format.CorruptFileError):
            list(record_format.scan_records(corrupted))


@pytest.mark.parametrize("padding", [b"", b"\0"])
def test_encoded_token_ids_never_contain_sync_marker(padding):
    ids = np.frombuffer(padding + record_format.SYNC + padding, "<u2")
    assert record_format.SYNC not in record_format.encode_record(1, ids)


def test_multi_block_file_is_splittable(spark, tokenizer, tmp_path):
    texts = [generate_text(seed, 1500) for seed in range(150)]
    path = tmp_path / "tokens"
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    write_token_records(documents(session, texts), str(path), tokenizer_file())
    [content] = (part.read_bytes() for part in path.glob("*/*=records/part-*"))
    records = list(record_format.scan_records(content))
    assert [ids.tolist() for *_, ids in records] == [
        expected_token_ids(tokenizer, text) for text in texts
    ]
    assert content.count(record_format.SYNC) > 3
    for offset_in_marker in (0, 1, 15, 16):
        session.conf.set(
            "spark.sql.files.maxPartitionBytes",
            content.find(record_format.SYNC, 100) + offset_in_marker,
        )
        actual = read_token_records(session, str(path)).select("offset", "doc_id")
        assert sort_rows(actual) == sort_rows(record[:2] for record in records)


def test_writes_one_record_per_edge_case_row(spark, odd_docs, tokenizer, tmp_path):
    write_token_records(odd_docs, str(tmp_path / "tokens"), tokenizer_file())
    rows = (
        read_token_records(spark, str(tmp_path / "tokens"))
        .orderBy("file", "offset")
        .collect()
    )
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, expected_token_ids(tokenizer, text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        6,
        7,
        8,
        9,
        2**63 - 1,
    ]


def test_empty_input_produces_no_records(spark, no_docs, tmp_path):
    write_token_records(no_docs, str(tmp_path / "tokens"), tokenizer_file())
    assert token_manifest(spark, str(tmp_path / "tokens")).isEmpty()
