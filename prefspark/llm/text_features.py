"""Language-agnostic text quality features based on character classes, word lengths and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from prefspark.llm.arrays import (
    offsets_of,
    offsets_to_parent_indices,
    to_byte_buffer,
    run_offsets,
)
from prefspark.llm.words import WordSpans, hash_shingles

# Each byte maps to the last class that lists it. Unlisted bytes go to a default class of other letters.
_BYTE_CLASSES = (
    "".join(map(chr, range(32))),
    string.punctuation,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "|",
    "'\"-",
    "()[]{}<>",
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_CLASS_OF_BYTE = bytes(
    max(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in members
        ),
        default=0,
    )
    for byte in range(256)
)
_SHORT_WORD, _LONG_WORD, _PHRASE_WORDS = 3, 20, 3


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature row per text, all zeros if empty. Each ratio's square root is included for a nonlinear fit."""
    data, offsets = to_byte_buffer(texts)
    classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    class_counts = np.stack(
        [
            np.bincount(text, minlength=_N_CLASSES)
            for text in np.split(classes, offsets[1:-1])
        ]
    )

    words = WordSpans.split(texts)
    hashes = words.hashes()
    n_words = np.diff(words.offsets)
    text_indices = offsets_to_parent_indices(words.offsets)
    repeats_previous = np.zeros(len(hashes), dtype=bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    phrases, _, phrase_offsets = hash_shingles(hashes, words.offsets, _PHRASE_WORDS)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(offsets_of(word_values)[words.offsets])

    word_counts = np.column_stack(
        [
            sum_per_text(words.lengths <= _SHORT_WORD),
            sum_per_text(words.lengths >= _LONG_WORD),
            sum_per_text(repeats_previous),
            *_count_repeats(hashes, words.offsets),
            *_count_repeats(phrases, phrase_offsets),
        ]
    )
    safe_n_words = np.maximum(n_words, 1)
    ratios = np.hstack(
        [
            class_counts / np.maximum(np.diff(offsets), 1)[:, None],
            word_counts / safe_n_words[:, None],
        ]
    )
    log_sizes = np.log1p(
        [n_words, np.minimum(n_words, 50), sum_per_text(words.lengths) / safe_n_words]
    )
    return np.hstack([ratios, np.sqrt(ratios), log_sizes.T])


def _count_repeats(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's duplicate values, both in total and for its most frequent value."""
    keys = np.sort(
        offsets_to_parent_indices(offsets) << 40 | (hashes >> 24).view(np.int64)
    )
    runs = run_offsets(keys)
    text_indices = keys[runs[:-1]] >> 40
    n_repeats = np.diff(runs) - 1
    max_repeats = np.zeros(len(offsets) - 1, dtype=np.int64)
    np.maximum.at(max_repeats, text_indices, n_repeats)
    return np.bincount(text_indices, n_repeats, len(max_repeats)), max_repeats
