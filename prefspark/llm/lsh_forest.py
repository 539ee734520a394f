"""Per-task computation for the Jaccard join: shingle sets, MinHash signatures and similar pairs in a tile.

Each tree of an LSH forest (Bawa, Condie and Ganesan, 2005) assigns a set a signature of MinHash values.
Sorting the signatures gives an implicit trie in which the sets under a node are contiguous.
Two sets with similarity ``s`` share a prefix of length ``d`` in one tree with probability ``s**d``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from prefspark.llm.arrays import splitmix64, offsets_of, offsets_to_parent_indices
from prefspark.llm.words import WordSpans, hash_shingles

# Number of elements per temporary matrix, small enough to fit in the CPU cache.
_CELLS = 1 << 17


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and LSH forest settings. The forest must reach ``target_recall`` for pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_trees: int = 32
    max_depth: int = 8
    target_recall: float = 0.99999
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_trees, self.max_depth) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and the sizes must be positive"
            )
        if self.recall_at(1) < self.target_recall:
            raise ValueError("No prefix reaches target_recall with so few trees")

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix of length ``depth`` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.n_trees

    def depths(self) -> list[int]:
        """Return the prefix lengths to search, from ``max_depth`` down to the first that meets the target recall."""
        depths = [self.max_depth]
        while self.recall_at(depths[-1]) < self.target_recall:
            depths.append(depths[-1] - 1)
        return depths


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of each text in a batch, sorted in ascending order. No set is empty."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Shingle the lowercased words. Texts with fewer than ``width`` words are padded to one shingle."""
        words = WordSpans.split(pc.utf8_lower(texts))
        pad_lengths = np.maximum(width - np.diff(words.offsets), 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_lengths), 1)
        hashes, _, offsets = hash_shingles(
            padded, words.offsets + offsets_of(pad_lengths), width
        )
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = np.append(True, hashes[1:] != hashes[:-1])
        is_first[offsets[:-1]] = True
        return cls(hashes[is_first], offsets_of(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint per set. Identical sets have the same fingerprint."""
        sums = [
            np.add.reduceat(values, self.offsets[:-1])
            for values in (self.hashes, splitmix64(self.hashes))
        ]
        return [halves.tobytes() for halves in np.column_stack(sums)]

    def labels(self, settings: JoinSettings, depth: int) -> np.ndarray:
        """Return the first ``depth`` 16-bit values of each MinHash signature, indexed by position, tree and set."""
        random_ints = np.random.default_rng(settings.seed).integers(
            2**32, size=settings.max_depth * settings.n_trees
        )
        multipliers = (
            random_ints[: depth * settings.n_trees, None].astype(np.uint32) | 1
        )
        values = self.hashes.astype(np.uint32)
        batch_size = max(_CELLS // len(self.hashes), 1)
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(
                    multipliers[start : start + batch_size] * values,
                    self.offsets[:-1],
                    axis=1,
                )
                for start in range(0, len(multipliers), batch_size)
            ]
        )
        return (
            splitmix64(minhashes.astype(np.uint64))
            .astype(np.uint16)
            .reshape(depth, settings.n_trees, -1)
        )

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair, using bitsets of shingles found in multiple sets."""
        _, shingle_ids, counts = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[shingle_ids]
        bit_offsets = offsets_of(counts > 1)
        bit_idx = bit_offsets[shingle_ids[is_shared]]
        bitsets = np.zeros(
            (len(self.sizes), bit_offsets[-1] // 64 + 1), dtype=np.uint64
        )
        np.add.at(
            bitsets,
            (offsets_to_parent_indices(self.offsets)[is_shared], bit_idx >> 6),
            1 << (bit_idx & 63).view(np.uint64),
        )
        intersection = np.zeros(len(left))
        batch_size = max(_CELLS // bitsets.shape[1], 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        ):
            intersection[batch] = np.bitwise_count(
                bitsets[left[batch]] & bitsets[right[batch]]
            ).sum(axis=1)
        return intersection / (self.sizes[left] + self.sizes[right] - intersection)


def node_keys(signatures: np.ndarray) -> np.ndarray:
    """Return a 64-bit key per set and tree that identifies the trie node for its signature prefix."""
    keys = splitmix64(np.arange(1, signatures.shape[1] + 1, dtype=np.uint64))[:, None]
    for minhashes in signatures:
        keys = splitmix64(keys + minhashes)
    return keys.T.view(np.int64)


def iter_candidate_pairs(
    signatures: np.ndarray, pair_mask: np.ndarray, depths: list[int]
) -> Iterator[np.ndarray]:
    """Traverse all tries bottom-up, yielding the pairs in ``pair_mask`` that first share a node at each depth.

    A set is skipped once all its eligible pairs have matched, since its recall is then complete.
    The remaining sets are compared on shorter prefixes, down to the last entry in ``depths``.
    """
    order = np.lexsort(signatures[::-1])
    sorted_signatures = np.take_along_axis(signatures, order[None], axis=2)
    prefix_lengths = np.logical_and.accumulate(
        sorted_signatures[..., 1:] == sorted_signatures[..., :-1]
    ).sum(axis=0)
    unmatched = pair_mask.copy()
    node_ids = np.zeros(order.shape, dtype=np.min_scalar_type(order.shape[1]))
    for depth in depths:
        active = np.flatnonzero(unmatched.any(axis=1))
        if not len(active):
            return
        np.put_along_axis(
            node_ids, order[:, 1:], np.cumsum(prefix_lengths < depth, axis=1), axis=1
        )
        matched = (node_ids[:, active, None] == node_ids[:, None, :]).any(
            axis=0
        ) & unmatched[active]
        unmatched[active] ^= matched
        left, right = np.nonzero(matched)
        yield np.stack([active[left], right])


def find_similar_pairs(
    texts: pa.Array, sides: np.ndarray, settings: JoinSettings
) -> tuple[np.ndarray, ...]:
    """Return the left indices, right indices and similarities of similar text pairs on different ``sides``."""
    sets = ShingleSets.of(texts, settings.shingle_words)
    max_similarity = np.minimum.outer(sets.sizes, sets.sizes) / np.maximum.outer(
        sets.sizes, sets.sizes
    )
    pair_mask = np.less.outer(sides, sides) & (max_similarity >= settings.threshold)
    candidates = iter_candidate_pairs(
        sets.labels(settings, settings.max_depth), pair_mask, settings.depths()
    )
    left, right = np.concatenate(
        [np.zeros((2, 0), dtype=np.int64), *candidates], axis=1
    )
    similarity = sets.similarities(left, right)
    is_similar = similarity >= settings.threshold
    return left[is_similar], right[is_similar], similarity[is_similar]


def find_component_roots(
    n_sets: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each set's connected component."""
    roots = np.arange(n_sets)
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
