"""Per-task decontamination: match SimHash fingerprints of text windows against an index of benchmark items.

A window has as many shingles as the item it is compared with, and can start at any word. Its 64-bit
SimHash (Charikar, 2002) is looked up by multi-index hashing (Norouzi, Punjani and Fleet, 2012): two
fingerprints within ``radius`` bits differ in at most ``radius // n_blocks`` bits of some block, so
indexing each item under all such variants of its blocks finds every pair within the radius.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from prefspark.llm.arrays import concat_ranges, run_offsets
from prefspark.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WordSpans,
    rolling_polynomial,
    hash_shingles,
)

# Windows are fingerprinted in batches that cover at most about this many shingles.
_BATCH_SHINGLES = 1 << 16
_FILTER_BITS_PER_SHINGLE = 16
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class MatchSettings:
    """A window matches an item if their fingerprints are within ``radius`` and their similarity reaches ``threshold``.

    The default radius gives over 99% recall for windows right at the default threshold, and finds all exact matches.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 17
    n_blocks: int = 6

    def __post_init__(self) -> None:
        if not (
            0 <= self.threshold <= 1
            and self.shingle_words >= 1
            and self.radius >= 0
            and 4 <= self.n_blocks <= 64
        ):
            raise ValueError(
                "Expected a threshold in [0, 1], a positive shingle width, a radius, and 4 to 64 blocks"
            )

    def blocks(self) -> list[tuple[int, int]]:
        """Return the bit offset and mask of each block."""
        edges = [64 * block // self.n_blocks for block in range(self.n_blocks + 1)]
        return [(start, 2 ** (end - start) - 1) for start, end in pairwise(edges)]

    def flips(self, mask: int) -> np.ndarray:
        """Return every possible XOR difference in the closest block of two fingerprints within the radius."""
        return np.flatnonzero(
            np.bitwise_count(np.arange(mask + 1)) <= self.radius // self.n_blocks
        )


def tokenize_words(texts: pa.Array) -> WordSpans:
    """Lowercase the texts and split them on ASCII whitespace and punctuation."""
    return WordSpans.split(pc.utf8_lower(texts), PUNCTUATION_SPLIT_TABLE)


@dataclass(frozen=True)
class WeightedShingles:
    """Ordered shingles of a text batch, weighted by byte length because long words are rarer and more informative."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: WordSpans, width: int) -> WeightedShingles:
        """Build shingles of ``width`` words."""
        hashes, first_words, offsets = hash_shingles(
            words.hashes(), words.offsets, width
        )
        return cls(
            hashes, rolling_polynomial(words.lengths, width)[first_words], offsets
        )

    def fingerprints(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute each window's SimHash from prefix sums of shingle bit votes. ``starts`` must be ascending."""
        max_ends = np.maximum.accumulate(starts + sizes)
        disjoint_starts = np.maximum(starts, np.append(0, max_ends[:-1]))
        covered = concat_ranges(disjoint_starts, max_ends - disjoint_starts)
        signs = (
            2
            * np.unpackbits(self.hashes[covered].view(np.uint8))
            .reshape(-1, 64)
            .view(np.int8)
            - 1
        )
        votes = np.zeros((len(covered) + 1, 64), dtype=np.int32)
        np.cumsum(
            signs * self.weights[covered, None].astype(np.int32), axis=0, out=votes[1:]
        )
        start_idx = np.searchsorted(covered, starts)
        return np.packbits(
            votes.take(start_idx + sizes, axis=0) - votes.take(start_idx, axis=0) > 0
        ).view(np.uint64)

    def bag(self, start: int, size: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        bag = Counter()
        window = slice(start, start + size)
        for shingle, weight in zip(
            self.hashes[window].tolist(), self.weights[window].tolist()
        ):
            bag[shingle] += weight
        return bag


class ItemIndex:
    """Benchmark item fingerprints, indexed by size and block. Every item must have at least ``width`` words."""

    def __init__(
        self,
        item_ids: list[int | None],
        texts: pa.Array,
        width: int,
        settings: MatchSettings,
    ):
        self.item_ids = item_ids
        self.width = width
        self.settings = settings
        self.items = WeightedShingles.of(tokenize_words(texts), width)
        starts = self.items.offsets[:-1]
        self.sizes = np.diff(self.items.offsets)
        self.window_sizes = np.unique(self.sizes)
        batches = (
            slice(*bounds)
            for bounds in pairwise(run_offsets(starts // _BATCH_SHINGLES))
        )
        self.fingerprints = np.concatenate(
            [
                self.items.fingerprints(starts[batch], self.sizes[batch])
                for batch in batches
            ]
        )

        self.tables = []
        for shift, mask in settings.blocks():
            keys = _block_keys(self.fingerprints, self.sizes, shift, mask)[
                :, None
            ] ^ settings.flips(mask)
            order = np.argsort(keys, axis=None)
            bounds = run_offsets(keys.ravel()[order])
            self.tables.append(
                (
                    keys.ravel()[order[bounds[:-1]]],
                    bounds,
                    (order // keys.shape[1]).astype(np.int32),
                )
            )

        self.in_some_item = np.zeros(
            1 << (_FILTER_BITS_PER_SHINGLE * len(self.items.hashes)).bit_length(),
            dtype=bool,
        )
        self.in_some_item[self._filter_bits(self.items.hashes)] = True

    def search(self, words: WordSpans) -> Iterator[tuple[int, dict]]:
        """Return the text index and the most similar matching window for each text and item pair."""
        shingles = WeightedShingles.of(words, self.width)
        best_matches = {}
        for starts, sizes in self._windows(shingles):
            windows, items, distances = self.within_radius(
                shingles.fingerprints(starts, sizes), sizes
            )
            text_indices = (
                np.searchsorted(shingles.offsets, starts[windows], side="right") - 1
            )
            candidates_by_distance = np.unique(
                [distances, starts[windows], text_indices, items], axis=1
            )
            for distance, start, text_idx, item in candidates_by_distance.T.tolist():
                best_similarity = best_matches.get(
                    (text_idx, item), {"similarity": -1}
                )["similarity"]
                similarity = (
                    self._similarity(shingles, start, item)
                    if best_similarity < 1
                    else best_similarity
                )
                if (
                    similarity > best_similarity
                    and similarity >= self.settings.threshold
                ):
                    best_matches[text_idx, item] = {
                        "item_id": self.item_ids[item],
                        "similarity": similarity,
                        "distance": distance,
                        "first_word": start - int(shingles.offsets[text_idx]),
                        "n_words": int(self.sizes[item]) + self.width - 1,
                    }
        return ((text_idx, match) for (text_idx, _), match in best_matches.items())

    def within_radius(self, fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return rows of window, item and distance for same-size pairs within the radius; may contain duplicates."""
        matches = []
        for (shift, mask), (keys, bounds, postings) in zip(
            self.settings.blocks(), self.tables
        ):
            query_keys = _block_keys(fingerprints, sizes, shift, mask)
            bucket = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
            counts = (bounds[bucket + 1] - bounds[bucket]) * (
                keys[bucket] == query_keys
            )
            window = np.repeat(np.arange(len(sizes)), counts)
            item = postings[concat_ranges(bounds[bucket], counts)]
            distance = np.bitwise_count(fingerprints[window] ^ self.fingerprints[item])
            matches.append(
                np.stack([window, item, distance])[:, distance <= self.settings.radius]
            )
        return np.concatenate(matches, axis=1)

    def _windows(
        self, shingles: WeightedShingles
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of window starts and sizes, pruning windows that cannot pass verification.

        Similarity is at most the fraction of a window's weight that occurs in any item. Prefix sums
        give this upper bound far more cheaply than fingerprinting, with no false negatives.
        """
        in_filter = self.in_some_item[self._filter_bits(shingles.hashes)]
        surplus = np.append(
            0, np.cumsum(shingles.weights * (in_filter - self.settings.threshold))
        )
        suffix_max = np.maximum.accumulate(surplus[::-1])[::-1][self.window_sizes[0] :]
        candidate_starts = np.flatnonzero(
            suffix_max >= surplus[: len(suffix_max)] - _ROUNDING_TOLERANCE
        )
        batch_size = max(_BATCH_SHINGLES // self.window_sizes[-1], 1)
        for starts in (
            candidate_starts[i : i + batch_size, None]
            for i in range(0, len(candidate_starts), batch_size)
        ):
            ends = starts + self.window_sizes
            text_ends = shingles.offsets[
                np.searchsorted(shingles.offsets, starts, "right")
            ]
            can_match = (
                surplus.take(ends, mode="clip") >= surplus[starts] - _ROUNDING_TOLERANCE
            )
            start_idx, size_idx = np.nonzero(can_match & (ends <= text_ends))
            if len(start_idx):
                yield starts[start_idx, 0], self.window_sizes[size_idx]

    def _similarity(self, shingles: WeightedShingles, start: int, item: int) -> float:
        """Compute weighted Jaccard similarity: the sum of per-shingle minimum weights over the sum of maximums."""
        window_bag = shingles.bag(start, self.sizes[item])
        item_bag = self.items.bag(self.items.offsets[item], self.sizes[item])
        intersection = (window_bag & item_bag).total()
        return intersection / (window_bag.total() + item_bag.total() - intersection)

    def _filter_bits(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.in_some_item) - 1)


def index_items(
    item_ids: pa.Array, texts: pa.Array, settings: MatchSettings
) -> list[ItemIndex]:
    """Build one index per shingle width. An item shorter than a shingle becomes one shingle of its own width."""
    widths = np.minimum(np.diff(tokenize_words(texts).offsets), settings.shingle_words)
    return [
        ItemIndex(
            item_ids.filter(widths == width).to_pylist(),
            texts.filter(widths == width),
            width,
            settings,
        )
        for width in np.unique(widths[widths > 0]).tolist()
    ]


def _block_keys(
    fingerprints: np.ndarray, sizes: np.ndarray, shift: int, mask: int
) -> np.ndarray:
    return sizes << 16 | (fingerprints >> shift & mask).view(np.int64)
