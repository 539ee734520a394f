"""NumPy routines that Spark tasks run on row blocks to train and score gradient-boosted trees.

Residuals are aggregated as integers and all sampling is a hash of the seed, the tree and the row or
level, so the trees do not depend on how the rows are partitioned into blocks and tasks. Blocks and
trees are serialized between tasks as plain tuples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np

from prefspark.models.trees import splitmix64, take_rows, reuse_freed_memory

# Residuals lie between -4 and 4 and are quantized to 16 bits.
RESIDUAL_STEPS = 8191

# Features with few bins are bit-packed into a code of this width and aggregated together.
_CODE_BITS = 8

# One 64-bit accumulator packs both a row count and a residual sum, for up to 2**23 rows.
MAX_BLOCK_ROWS = 1 << 16
_BLOCKS_PER_SUM = 128
_COUNT_SHIFT = 39

# (leaf being split, feature, last bin of the left child, reduction in squared error)
Split = tuple[int, int, int, float]

# The codes and residuals of the rows sampled from a block for one tree.
RowSample = tuple[np.ndarray, np.ndarray]

# Maps a feature and a bin to a bitmap of the rows above that bin.
_Comparison = Callable[[int, int], np.ndarray]


class Tree(NamedTuple):
    """A regression tree. All rows start in leaf 0, and the n-th split moves some rows of a leaf to new leaf n."""

    splits: list[Split]
    values: np.ndarray


class Block(NamedTuple):
    """A block of training rows. ``codes`` has one array per feature group; ``signs`` holds labels as -1 or 1."""

    codes: np.ndarray
    hashes: np.ndarray
    signs: np.ndarray
    margins: np.ndarray | float = 0.0


class FeatureEncoding:
    """Maps each feature to its bit field in a row's packed codes and to its cells in a histogram."""

    def __init__(self, thresholds: list[list[float]]):
        self.thresholds = thresholds
        self._places = []
        self._code_bits = []
        for width in (len(edges).bit_length() for edges in thresholds):
            if all(used + width > _CODE_BITS for used in self._code_bits):
                self._code_bits.append(0)
            code_idx = next(
                i
                for i, used in enumerate(self._code_bits)
                if not used or used + width <= _CODE_BITS
            )
            self._places.append((code_idx, self._code_bits[code_idx], 1 << width))
            self._code_bits[code_idx] += width
        self.n_cells = np.array([n_cells for *_, n_cells in self._places])
        self.code_type = np.min_scalar_type(2 ** max(self._code_bits) - 1)

    def block(
        self, hashes: np.ndarray, labels: np.ndarray, *columns: np.ndarray
    ) -> Block:
        """Bin and encode at most ``MAX_BLOCK_ROWS`` rows as a block."""
        codes = np.zeros((len(self._code_bits), len(labels)), self.code_type)
        for bins, (code_idx, shift, _) in zip(
            to_bins(columns, self.thresholds), self._places
        ):
            codes[code_idx] |= bins.astype(codes.dtype) << shift
        return Block(codes, hashes.astype(np.uint32), 2 * labels.astype(np.int8) - 1)

    def advance(self, block: Block, trees: Sequence[Tree]) -> Block:
        """Return the block with the predictions of ``trees`` added to its margins."""
        block = Block(*block)
        margins = block.margins
        is_above = self._comparison(block.codes)
        for splits, values in trees:
            margins = margins + values.astype(np.float32).take(
                assign_leaves(splits, is_above, len(block.signs))
            )
        return block._replace(margins=margins)

    def draw(
        self, block: Block, trees: Sequence[Tree], tree_idx: int, row_share: float
    ) -> RowSample:
        """Sample codes and residuals for tree ``tree_idx``, applying the earlier ``trees`` not yet in the margins."""
        codes, hashes, signs, margins = self.advance(block, trees)
        residuals = (
            2 * (signs - np.tanh(margins)) if tree_idx else signs.astype(np.float32)
        )
        row_idx = np.flatnonzero(
            splitmix64(hashes + np.uint64(tree_idx + 1 << 32))
            <= np.uint64(int(row_share * 2**64) - 1)
        )
        return take_rows(codes, row_idx), take_rows(
            np.rint(residuals * RESIDUAL_STEPS).astype(np.int16), row_idx
        )

    def tally(
        self,
        samples: Iterable[RowSample],
        splits: Sequence[Split],
        target_leaves: Sequence[int],
    ) -> np.ndarray:
        """Build histograms of sampled row counts and residual sums per target leaf and cell."""
        reuse_freed_memory()
        samples = iter(samples)
        histograms = np.zeros((2, len(target_leaves), self.n_cells.sum()), np.int64)
        for first in samples:
            sums = np.zeros(
                (len(self._code_bits), len(target_leaves) << max(self._code_bits)),
                np.int64,
            )
            for codes, residuals in chain(
                [first], islice(samples, _BLOCKS_PER_SUM - 1)
            ):
                if splits:
                    slots = assign_leaves(
                        splits, self._comparison(codes), len(residuals), target_leaves
                    )
                    row_idx = np.flatnonzero(slots != 0)
                    slots = (
                        take_rows(slots, row_idx).astype(
                            np.min_scalar_type(sums.shape[1])
                        )
                        - 1
                    )
                    codes = take_rows(codes, row_idx) | slots << max(self._code_bits)
                    residuals = take_rows(residuals, row_idx)
                weights = residuals + np.int64(1 << _COUNT_SHIFT)
                for code_sums, cells in zip(sums, codes):
                    np.add.at(code_sums, cells.astype(np.intp), weights)
            by_code = np.ascontiguousarray(
                sums.reshape(len(sums), len(target_leaves), -1).transpose(0, 2, 1)
            )
            packed = np.concatenate(
                [
                    by_code[code_idx]
                    .reshape(-1, n_cells, 1 << shift, len(target_leaves))
                    .sum(axis=0)
                    .sum(axis=1)
                    for code_idx, shift, n_cells in self._places
                ]
            ).T
            counts = packed + (1 << _COUNT_SHIFT - 1) >> _COUNT_SHIFT
            histograms += [counts, packed - (counts << _COUNT_SHIFT)]
        return histograms

    def best_split(
        self, histogram: np.ndarray, is_candidate: np.ndarray
    ) -> tuple[int, int, float, np.ndarray, np.ndarray]:
        """Return the feature, bin, gain and left and right totals of the split that most reduces squared error."""
        offsets = self.n_cells.cumsum() - self.n_cells
        cumulative = histogram.cumsum(axis=1)
        features = np.repeat(np.arange(len(offsets)), self.n_cells)
        total = cumulative[:, self.n_cells[0] - 1, None]
        left = (cumulative - features * total).astype(float)
        right = ((features + 1) * total - cumulative).astype(float)
        contrast = (left[1] * right[0] - right[1] * left[0]) / RESIDUAL_STEPS
        gains = (
            is_candidate[features]
            * contrast**2
            / np.maximum(left[0] * right[0] * total[0], 1)
        )
        best = gains.argmax()
        feature = int(features[best])
        return (
            feature,
            int(best - offsets[feature]),
            float(gains[best]),
            left[:, best],
            right[:, best],
        )

    def _comparison(self, codes: np.ndarray) -> _Comparison:
        @cache
        def is_above(feature: int, split_bin: int) -> np.ndarray:
            code_idx, shift, n_cells = self._places[feature]
            return np.packbits(
                codes[code_idx] & (n_cells - 1 << shift) > split_bin << shift
            )

        return is_above


def to_bins(
    columns: Sequence[np.ndarray], thresholds: list[list[float]]
) -> list[np.ndarray]:
    """Return each value's bin index: the number of its feature's thresholds below it."""
    bins = [
        np.full(len(values), len(edges), np.min_scalar_type(len(edges)))
        for values, edges in zip(columns, thresholds)
    ]
    for feature_bins, values, edges in zip(bins, columns, thresholds):
        for edge in edges:
            feature_bins -= (values <= edge).view(np.uint8)
    return bins


def assign_leaves(
    splits: Sequence[Split],
    is_above: _Comparison,
    n_rows: int,
    target_leaves: Sequence[int] | None = None,
) -> np.ndarray:
    """Return each row's leaf index or, given ``target_leaves``, its leaf's 1-based position there (0 if absent).

    In a shallow tree, keeping a row bitmap per leaf is faster than traversing the tree for each row.
    """
    bitmaps = np.empty((len(splits) + 1, (n_rows + 7) // 8), np.uint8)
    bitmaps[0], leaf_views = 255, list(bitmaps)
    for right_bitmap, (leaf, feature, split_bin, _) in zip(leaf_views[1:], splits):
        leaf_views[leaf] ^= np.bitwise_and(
            leaf_views[leaf], is_above(feature, split_bin), right_bitmap
        )
    if target_leaves is not None:
        bitmaps = bitmaps[[0, *target_leaves]]
    leaf_idx = np.zeros(n_rows, np.min_scalar_type(len(bitmaps) - 1))
    for bit in range((len(bitmaps) - 1).bit_length()):
        bitmaps, odd = bitmaps[::2], bitmaps[1::2]
        leaf_idx |= np.unpackbits(
            np.bitwise_or.reduce(odd), count=n_rows
        ) * leaf_idx.dtype.type(1 << bit)
        bitmaps[: len(odd)] |= odd
    return leaf_idx


def margins(
    trees: Sequence[Tree], thresholds: list[list[float]], columns: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each row's margin (half the log odds of class 1) after each tree."""
    bins = to_bins(columns, thresholds)
    total = np.zeros(len(columns[0]))
    is_above = cache(lambda feature, split_bin: np.packbits(bins[feature] > split_bin))
    for tree in trees:
        total = total + tree.values.take(
            assign_leaves(tree.splits, is_above, len(total))
        )
        yield total
