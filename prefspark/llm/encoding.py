"""Batch text encoding with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from prefspark.llm.arrays import (
    to_binary_array,
    iter_chunk_slices,
    offsets_of,
    to_byte_buffer,
)
from prefspark.llm.words import span_hashes

BYTE_BPE = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")

# Cache limits per Python worker. The byte limit applies separately to text pieces and to their token ids.
CACHE_ENTRIES = 1 << 20
CACHE_BYTES = 20 << 20
CACHE_SLOTS = 1 << 22

# Approximate size of each chunk of whole texts to encode. Intermediate arrays use about 20x this much memory.
CHUNK_BYTES = 512 << 10
PIECES_PER_CALL = 200

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A)


def tokenizer_file(name: str = BYTE_BPE, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Give the tokenizers' folder, or set TOKENIZER_DIR")
    return str(Path(directory) / name)


class TextEncoder:
    """Caching tokenizer wrapper that returns the same ids as the tokenizer, without adding special tokens.

    A byte-level tokenizer never merges a word with the whitespace after it, so texts are split at
    those boundaries and the token ids of each piece are cached. Other tokenizers encode whole texts.
    If ``special_as_text`` is set, special token strings are encoded as ordinary text.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        self._by_piece = _splits_before_whitespace(json.loads(self._definition))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded by default because Spark allocates one core per task."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, without truncation. Texts must be non-null."""
        return [
            ids
            for chunk in iter_chunk_slices(texts, CHUNK_BYTES)
            for ids in self._encode_chunk(texts[chunk])
        ]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids into text."""
        if not self._by_piece:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return (
            to_byte_buffer(self._spellings.take(ids))[0]
            .tobytes()
            .decode(errors="replace")
        )

    @cached_property
    def _cache(self) -> _PieceCache:
        return _PieceCache()

    @cached_property
    def _spellings(self) -> pa.Array:
        """Raw bytes per token id. Byte-level tokens keep printable bytes as is and map the rest to U+0100 and up."""
        escaped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(escaped_bytes, 256))
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        token_bytes = {
            i: token.translate(byte_decoder).encode("latin-1", "replace")
            for token, i in vocabulary.items()
        }
        token_bytes |= {
            i: token.content.encode()
            for i, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        return pa.array(
            [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)]
        )

    def _encode_chunk(self, texts: pa.Array) -> list[np.ndarray]:
        if not self._by_piece:
            return [np.array(ids, TOKEN_ID) for ids in self._tokenize(texts)]
        data, offsets = to_byte_buffer(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._cache.get(pieces.dictionary, self._encode_pieces)
        id_bytes, piece_offsets = to_byte_buffer(encoded.take(pieces.indices))
        text_offsets = (
            piece_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID.itemsize
        )
        return np.split(id_bytes.view(TOKEN_ID), text_offsets[1:-1])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece. Tokenizer calls are expensive, so pieces are concatenated where it will re-split them."""
        data, offsets = to_byte_buffer(pieces)
        is_batch_boundary = ~_word_end_mask(data)[offsets]
        is_batch_boundary[::PIECES_PER_CALL] = True
        ids = np.fromiter(
            chain.from_iterable(
                self._tokenize(to_binary_array(data, offsets[is_batch_boundary]))
            ),
            TOKEN_ID,
        )
        token_offsets = offsets_of(pc.binary_length(self._spellings).to_numpy()[ids])
        if token_offsets[-1] != len(data):
            raise ValueError("The byte-level tokenizer has no token for some byte")
        return to_binary_array(ids, np.searchsorted(token_offsets, offsets))

    def _tokenize(self, texts: pa.Array) -> Iterator[list[int]]:
        for text in texts.cast(pa.string()).to_pylist():
            yield self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids


class _ByteStringPool:
    """Append-only list of byte strings in preallocated buffers, so appending never copies existing entries."""

    def __init__(self):
        self._data = np.zeros(CACHE_BYTES, np.uint8)
        self._offsets = np.zeros(CACHE_ENTRIES + 1, np.int32)
        self.values = pa.array([b""])

    def has_room_for(self, items: pa.Array) -> bool:
        size = len(self.values)
        return size + len(items) < len(self._offsets) and self._offsets[
            size
        ] + items.nbytes <= len(self._data)

    def extend(self, items: pa.Array) -> None:
        (data, offsets), size = to_byte_buffer(items), len(self.values)
        self._data[self._offsets[size] :][: len(data)] = data
        self._offsets[size:][: len(offsets)] = self._offsets[size] + offsets
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        self.values = pa.Array.from_buffers(pa.binary(), size + len(items), buffers)


class _PieceCache:
    """Direct-mapped cache from text pieces to token ids. It never evicts, since frequent pieces appear early."""

    def __init__(self):
        self._entries = np.zeros(CACHE_SLOTS, np.int32)
        self._pieces = _ByteStringPool()
        self._ids = _ByteStringPool()

    def get(self, pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the token ids of distinct, non-empty pieces, calling ``encode`` on cache misses."""
        data, offsets = to_byte_buffer(pieces)
        slots = span_hashes(
            data.tobytes() + bytes(8), offsets[:-1], np.diff(offsets)
        ) % len(self._entries)
        entries = self._entries[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._pieces.values.take(entries), pieces)
        ).to_numpy()
        cached_ids = self._ids.values.take(entries)
        new_ids = encode(pieces.take(misses))

        is_empty_slot = entries[misses] == 0
        self._remember(
            slots[misses[is_empty_slot]],
            pieces.take(misses[is_empty_slot]),
            new_ids.filter(is_empty_slot),
        )
        result_indices = np.arange(len(pieces))
        result_indices[misses] = len(pieces) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, new_ids]).take(result_indices)

    def _remember(self, slots: np.ndarray, pieces: pa.Array, ids: pa.Array) -> None:
        if (
            len(slots)
            and self._pieces.has_room_for(pieces)
            and self._ids.has_room_for(ids)
        ):
            self._entries[slots] = len(self._pieces.values) + np.arange(len(slots))
            self._pieces.extend(pieces)
            self._ids.extend(ids)


def _splits_before_whitespace(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not any(token["rstrip"] for token in config["added_tokens"])
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)``, true where a space or line feed follows non-whitespace."""
    separators = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    last = data[separators - 1]
    second_last = data[separators - 2]
    is_word_end = np.zeros(len(data) + 1, dtype=bool)
    is_word_end[separators] = (last > ord(" ")) & (
        (last < 0x80) | ~np.isin(second_last, _WIDE_SPACE_BYTES)
    )
    return is_word_end
