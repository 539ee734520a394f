"""Tokenize a batch of texts into hashed words and shingles without allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from prefspark.llm.arrays import splitmix64, offsets_of, concat_ranges, to_byte_buffer

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def _build_normalization_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    replacements = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(), replacements.encode()
    )


WHITESPACE_SPLIT_TABLE = _build_normalization_table(string.whitespace)
PUNCTUATION_SPLIT_TABLE = _build_normalization_table(
    string.whitespace + string.punctuation
)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a text batch. Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> WordSpans:
        """Split non-null texts on the ASCII separators in ``split_table``, lowercasing A-Z."""
        empty, space = (pa.scalar(value, texts.type) for value in ("", " "))
        padded, text_starts = to_byte_buffer(
            pc.binary_join_element_wise(empty, texts, space)
        )
        data = padded.tobytes().translate(split_table) + b" " * 8
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        return cls(
            data, starts, edges[1::2] - edges[::2], np.searchsorted(starts, text_starts)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally using only its first ``max_bytes`` bytes."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        return span_hashes(self.data, self.starts, lengths)


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash per span. Reads eight bytes at a time, so ``data`` needs eight trailing padding bytes."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def read_uint64(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] & _LOW_BYTE_MASKS.take(n_remaining, mode="clip")

    hashes = splitmix64(
        read_uint64(starts, lengths) + lengths.view(np.uint64) * _GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) >> 3
    span = np.repeat(long_spans, n_extra_blocks)
    offset = 8 * concat_ranges(1, n_extra_blocks)
    blocks = read_uint64(starts[span] + offset, lengths[span] - offset)
    np.add.at(
        hashes,
        span,
        splitmix64(
            splitmix64(blocks + offset.view(np.uint64) * _GOLDEN_RATIO_64)
            ^ hashes[span]
        ),
    )
    return hashes


def rolling_polynomial(
    values: np.ndarray, width: int, factor: np.integer | int = 1
) -> np.ndarray:
    """Evaluate each sliding window of ``width`` values as a polynomial in ``factor``; a rolling sum by default."""
    n_windows = max(len(values) - width + 1, 0)
    total = values[:n_windows].copy()
    for shift in range(1, width):
        total *= factor
        total += values[shift : shift + n_windows]
    return total


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and first word index of every ``width``-word shingle within a text, plus per-text offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    first_words = concat_ranges(offsets[:-1], counts)
    return (
        splitmix64(
            rolling_polynomial(word_hashes, width, _GOLDEN_RATIO_64)[first_words]
        ),
        first_words,
        offsets_of(counts),
    )
