"""Tests for batched word splitting and hashing."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from prefspark.llm.arrays import iter_chunk_slices
from prefspark.llm.words import WordSpans, hash_shingles
from tests.llm.corpus import tokens

TEXTS = st.lists(
    st.lists(st.sampled_from([*"aB \t\n\x0b\x00é\u00a0", "abcdefgh"])).map("".join),
    min_size=1,
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_hashes_match_iff_words_or_shingles_are_equal(texts):
    words = WordSpans.split(pa.array(["cut off", *texts])[1:])
    for width in (1, 2):
        hashes, _, offsets = hash_shingles(words.hashes(), words.offsets, width)
        expected = [
            list(zip(*(tokens(text)[shift:] for shift in range(width))))
            for text in texts
        ]
        assert list(offsets[1:] - offsets[:-1]) == list(map(len, expected))
        shingles = [shingle for text_shingles in expected for shingle in text_shingles]
        assert len(set(zip(hashes, shingles))) == len(set(hashes)) == len(set(shingles))


def test_chunks_cover_batch_without_splitting_texts():
    texts = pa.array(["a" * 5000, "", "b" * 100, "c" * 3000, "d"])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 1000)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert len(chunks) == 3
