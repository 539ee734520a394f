"""NumPy routines that a Spark task runs on its block of rows during random forest training and inference.

Rows are stored as a matrix of feature bins. The root of a tree is node 1 and the children of node i are
2i and 2i + 1. All randomness is derived by hashing the seed, the tree and the row or node, so every task
draws the same samples and the forest does not depend on how the data is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa

N_BINS = 256
NO_SPLIT = N_BINS - 1
MAX_FEATURES = 256
MAX_DEPTH = 22

# Large nodes are processed individually. Smaller ones are batched, about POOLED_VALUES candidate values at a time.
SMALL_NODE_ROWS = 2048
POOLED_VALUES = 120_000

PackedTree = tuple[np.ndarray, np.ndarray, int]

# Histogram increment for each packed label: row count, bootstrap draws and positive draws, in 21 bits each.
_WEIGHTS = np.array(
    [
        1 + (draws << 21) + (draws * label << 42)
        for draws in range(16)
        for label in (0, 1)
    ]
)
_FIELDS = np.array([[0], [21], [42]])
_ROWS_PER_SUM = 1 << 15
_ROWS_PER_WALK = 1 << 12

# Maximum number of binary features bit-packed into one word. The rest take a byte each, like other features.
_MAX_FLAGS = 32

# For each bit of a flag byte and each state of that bit, a mask of the byte values that match.
_FLAG_STATES = np.array(
    [np.arange(N_BINS) >> bit & 1 == state for bit in range(8) for state in (0, 1)],
    np.int64,
)

# A node uses a mask over an ancestor's rows instead of a copy, until it holds less than this fraction of them.
_MIN_MARKED_SHARE = 1 / 4
_MIN_ROUTED_SHARE = 1 / 64

# The CDF of a Poisson distribution with mean 1, scaled to the range of a 64-bit hash.
_POISSON_STEPS = (
    np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)]) * 2.0**64
).astype(np.uint64)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters, with the study's values as defaults."""

    n_trees: int = 100
    max_depth: int = 20
    features_per_split: int = 5
    min_rows_to_split: int = 5
    min_rows_per_leaf: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        # The depth limit guarantees that a single tree is small enough to broadcast.
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must lie between 0 and {MAX_DEPTH}")
        if min(self.n_trees, self.features_per_split, self.min_rows_per_leaf) < 1:
            raise ValueError(
                "n_trees, features_per_split and min_rows_per_leaf must be at least 1"
            )


def pack_tree(
    node: np.ndarray, feature: np.ndarray, split_bin: np.ndarray, value: np.ndarray
) -> PackedTree:
    """Pack the unordered nodes of a complete or partial tree into (steps, values, depth).

    A step encodes a node's left child index, ``NO_SPLIT - split_bin`` and feature in one integer. Adding
    a row's bin to the middle field carries into the child index if and only if the row goes right.
    """
    order = np.argsort(node)
    node, feature, split_bin = (
        column.take(order).astype(np.int64) for column in (node, feature, split_bin)
    )
    # A leaf points to itself, and no bin exceeds its split bin, so rows stay there.
    left = np.where(
        split_bin == NO_SPLIT, np.arange(len(node)), np.searchsorted(node, 2 * node)
    )
    return (
        left << 16 | NO_SPLIT - split_bin << 8 | feature,
        value.take(order),
        int(node[-1]).bit_length() - 1,
    )


def sum_leaf_values(trees: Sequence[PackedTree], bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf values, summed over all trees.

    Trees are traversed one at a time over small chunks of rows, so that both stay in the CPU cache.
    """
    shifted_bins = np.ascontiguousarray(bins, np.uint16) << 8
    total = np.zeros(len(bins))
    row_offsets = np.arange(_ROWS_PER_WALK) * bins.shape[1]
    for (steps, values, depth), start in product(
        trees, range(0, len(bins), _ROWS_PER_WALK)
    ):
        chunk = shifted_bins[start : start + _ROWS_PER_WALK]
        flat_bins = chunk.ravel()
        offsets = row_offsets[: len(chunk)]
        cursor = np.zeros(len(chunk), np.int64)
        for _ in range(depth):
            cursor = steps.take(cursor)
            flat_indices = cursor & 255
            flat_indices += offsets
            cursor += flat_bins.take(flat_indices)
            cursor >>= 16
        total[start : start + _ROWS_PER_WALK] += values.take(cursor)
    return total


def to_bins(columns: list[np.ndarray], edges: list[list[float]]) -> np.ndarray:
    """Bin features into one byte per value: the number of that feature's edges below the value."""
    return np.stack(
        [
            np.searchsorted(cuts, values).astype(np.uint8)
            for values, cuts in zip(columns, edges)
        ]
    ).T


def pack_bootstrap_labels(
    row_hashes: np.ndarray, labels: np.ndarray, tree: int
) -> np.ndarray:
    """Pack each row's bootstrap draw count for this tree and its label into one byte, as ``2 * draws + label``."""
    hashes = splitmix64(row_hashes.view(np.uint64) + np.uint64(tree))
    draws = sum((hashes > threshold).view(np.uint8) for threshold in _POISSON_STEPS[:5])
    tail_indices = np.flatnonzero(draws == 5)
    draws[tail_indices] = np.searchsorted(_POISSON_STEPS, hashes[tail_indices])
    return (2 * draws + labels).astype(np.uint8)


def sample_candidate_features(
    nodes: np.ndarray, tree: int, n_features: int, settings: ForestSettings
) -> np.ndarray:
    """Sample the features that each node may split on."""
    stream = splitmix64(
        np.array([settings.seed], dtype=np.int64).view(np.uint64)
    ) + np.uint64(tree << 40)
    hashes = splitmix64(
        splitmix64(stream + nodes.astype(np.uint64))[:, None]
        + np.arange(n_features, dtype=np.uint64)
    )
    return np.argsort(hashes, axis=1)[:, : settings.features_per_split]


class RecordLayout:
    """The byte layout of a row: one byte per feature, or one bit per binary flag, followed by the packed label.

    Large nodes store their rows in columnar *planes*, one array per byte of the record, so that a split
    reads a single plane. Small nodes store row-major records, which are reordered on each split.
    """

    def __init__(self, is_binary: np.ndarray):
        self.is_flag = is_binary & (is_binary.cumsum() <= _MAX_FLAGS)
        n_flags = int(self.is_flag.sum())
        self._n_wide = len(self.is_flag) - n_flags
        self.mark_byte = self._n_wide + math.ceil(n_flags / 8)
        self._bytes, self._bits = (~self.is_flag).cumsum() - 1, np.zeros(
            len(self.is_flag), np.uint32
        )
        offsets = self._bytes * N_BINS
        flag_indices = np.arange(n_flags)
        self._bytes[self.is_flag], self._bits[self.is_flag] = (
            self._n_wide + flag_indices // 8,
            1 << flag_indices,
        )
        offsets[self.is_flag] = self._n_wide * N_BINS + 2 * flag_indices
        self._widths = np.where(self.is_flag, 2, N_BINS)
        self._cells = [*map(slice, offsets.tolist(), (offsets + self._widths).tolist())]

    def as_records(self, planes: np.ndarray) -> np.ndarray:
        """Convert planes to row-major records, padded to a width that is fast to copy."""
        records = np.zeros(
            (
                planes.shape[1],
                8 * math.ceil(max(self.mark_byte + 1, self._n_wide + 4) / 8),
            ),
            np.uint8,
        )
        for column, plane in zip(records.T, planes):
            column[:] = plane
        return records

    def tally(self, planes: np.ndarray) -> np.ndarray:
        """Build one node's dense histogram of row counts, draws and positive draws per feature and bin."""
        return self._tally(dict(enumerate(planes[:-1])), planes[-1])

    def tried_cells(self, tally: np.ndarray, features: Sequence[int]) -> np.ndarray:
        """Select the cells of a :meth:`tally` histogram for ``features``, in the given order."""
        return np.concatenate(
            [tally[:, self._cells[feature]] for feature in features], axis=1
        )

    def tally_tried(
        self, planes: np.ndarray, row_indices: np.ndarray, features: Sequence[int]
    ) -> np.ndarray:
        """Compute :meth:`tried_cells` for the given rows, reading only the planes that hold ``features``."""
        planes_by_byte = {
            byte: take_rows(planes[byte], row_indices)
            for byte in set(self._bytes[features].tolist())
        }
        return self.tried_cells(
            self._tally(planes_by_byte, take_rows(planes[-1], row_indices)), features
        )

    def occupied(
        self, histograms: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the concatenated :meth:`tried_cells` of several nodes to the sparse :meth:`histogram` format."""
        nonempty = np.flatnonzero(histograms[0] > 0)
        widths = self._widths[candidates].ravel()
        return _to_padded_indices(nonempty, widths.cumsum() - widths), take_rows(
            histograms, nonempty
        ).cumsum(axis=1).astype(np.float64)

    def histogram(
        self, records: np.ndarray, sizes: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a sparse histogram by node, candidate feature and bin for consecutive nodes of the given sizes.

        Returns the non-empty cell indices in ascending order and the cumulative sums of their row counts,
        draws and positive draws.
        """
        is_flag = self.is_flag[candidates]
        node_starts = sizes.cumsum() - sizes
        widths = self._widths[candidates]
        offsets = widths.cumsum().reshape(candidates.shape) - widths
        sums = np.zeros(widths.sum(), np.int64)
        weights = self._weights(records)
        flags = self._flags(records)

        flag_masks = (
            flags & bits.repeat(sizes) != 0 for bits in self._bits[candidates.T]
        )
        flag_sums = np.column_stack(
            [np.add.reduceat(weights * mask, node_starts) for mask in flag_masks]
        )
        sums[offsets[is_flag]] = (
            np.add.reduceat(weights, node_starts)[:, None] - flag_sums
        )[is_flag]
        sums[offsets[is_flag] + 1] = flag_sums[is_flag]

        node, slot = np.nonzero(~is_flag)
        lengths = sizes[node]
        row_indices = np.arange(lengths.sum()) + (
            node_starts[node] + lengths - lengths.cumsum()
        ).repeat(lengths)
        bins = records.ravel().take(
            row_indices * records.shape[1]
            + self._bytes[candidates[node, slot]].repeat(lengths)
        )
        np.add.at(
            sums, offsets[node, slot].repeat(lengths) + bins, weights.take(row_indices)
        )

        nonempty = np.flatnonzero(sums != 0)
        return _to_padded_indices(nonempty, offsets.ravel()), (
            sums.take(nonempty).cumsum() >> _FIELDS & 2**21 - 1
        ).astype(np.float64)

    def bins(
        self, records: np.ndarray, sizes: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return each row's bin for its node's feature, for consecutive nodes of the given sizes."""
        byte_values = records.ravel().take(
            np.arange(0, records.size, records.shape[1])
            + self._bytes[features].repeat(sizes)
        )
        is_set = self._flags(records) & self._bits[features].repeat(sizes) != 0
        return byte_values * (~self.is_flag[features]).repeat(sizes) + is_set

    def goes_right(
        self, planes: np.ndarray, feature: int, split_bin: int
    ) -> np.ndarray:
        """Return a mask of the rows whose bin for ``feature`` exceeds ``split_bin``."""
        byte = int(self._bytes[feature])
        if self.is_flag[feature]:
            return (
                planes[byte]
                & (
                    int(self._bits[feature]) >> 8 * (byte - self._n_wide)
                    if split_bin < 1
                    else 0
                )
                != 0
            )
        return planes[byte] > int(split_bin)

    def descend(
        self,
        planes: np.ndarray,
        row_mask: np.ndarray,
        paths: Mapping[int, tuple],
        node: int = 1,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (target node, row indices) for the masked rows. ``paths`` maps nodes to splits and targets to ()."""
        if not (n_selected := np.count_nonzero(row_mask)):
            return
        if not paths[node]:
            yield node, np.flatnonzero(row_mask)
        elif n_selected < _MIN_ROUTED_SHARE * len(row_mask):
            row_indices = np.flatnonzero(row_mask)
            for target, local_indices in self.descend(
                take_rows(planes, row_indices), np.ones(n_selected, bool), paths, node
            ):
                yield target, take_rows(row_indices, local_indices)
        else:
            is_right = row_mask & self.goes_right(planes, *paths[node])
            for child, child_mask in enumerate(
                (row_mask ^ is_right, is_right), 2 * node
            ):
                if child in paths:
                    yield from self.descend(planes, child_mask, paths, child)

    def _tally(
        self, planes_by_byte: Mapping[int, np.ndarray], packed_labels: np.ndarray
    ) -> np.ndarray:
        partial_histograms = []
        for start in range(0, len(packed_labels), _ROWS_PER_SUM):
            chunk = slice(start, start + _ROWS_PER_SUM)
            sums = np.zeros((self.mark_byte, N_BINS), np.int64)
            weights = _decode_weights(packed_labels[chunk])
            for byte, plane in planes_by_byte.items():
                np.add.at(sums[byte], plane[chunk].astype(np.intp), weights)
            cells = np.concatenate(
                [sums[: self._n_wide], sums[self._n_wide :].dot(_FLAG_STATES.T)],
                axis=None,
            )
            partial_histograms.append(cells >> _FIELDS & 2**21 - 1)
        return reduce(np.add, partial_histograms)

    def _weights(self, records: np.ndarray) -> np.ndarray:
        return _decode_weights(records[:, self.mark_byte])

    def _flags(self, records: np.ndarray) -> np.ndarray:
        return (
            records[:, self._n_wide : self._n_wide + 4]
            .view("V4")[:, 0]
            .copy()
            .view("<u4")
        )


class BinnedColumns(RecordLayout):
    """Binned rows stored as one array per feature. Binary features are inferred from the data unless specified."""

    def __init__(self, columns: np.ndarray, is_binary: np.ndarray | None = None):
        super().__init__(columns.max(axis=1) <= 1 if is_binary is None else is_binary)
        self.lines = columns

    def planes(self, packed_labels: np.ndarray | int = 0) -> np.ndarray:
        """Return one plane per feature byte of the record, followed by the packed labels."""
        planes = np.zeros((self.mark_byte + 1, self.lines.shape[1]), np.uint8)
        planes[: self._n_wide], planes[-1] = self.lines[~self.is_flag], packed_labels
        for flag_index, flag in enumerate(self.lines[self.is_flag]):
            planes[self._n_wide + flag_index // 8] |= flag * (1 << flag_index % 8)
        return planes

    def marked(self, packed_labels: np.ndarray | int = 0) -> np.ndarray:
        """Return padded row-major records that include the packed labels."""
        return self.as_records(self.planes(packed_labels))

    def records(self) -> np.ndarray:
        """Return row-major records without labels, with flags packed eight to a byte."""
        return np.ascontiguousarray(self.marked()[:, : self.mark_byte])


def _decode_weights(packed_labels: np.ndarray) -> np.ndarray:
    # An array unpickled in a task has a copy of its dtype, which misses the np.add.at fast path without this view.
    return take_rows(_WEIGHTS.view(np.int64), packed_labels)


def _to_padded_indices(cells: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reindex sorted cells as if each feature, starting at its entry in ``offsets``, had ``N_BINS`` cells."""
    n_cells = np.diff(cells.searchsorted(offsets), append=len(cells))
    return cells + (np.arange(len(offsets)) * N_BINS - offsets).repeat(n_cells)


def records_to_columns(records: np.ndarray, is_flag: np.ndarray) -> np.ndarray:
    """Unpack row-major records into the per-feature arrays of :class:`BinnedColumns`."""
    columns = np.empty((len(is_flag), len(records)), np.uint8)
    n_wide = (~is_flag).sum()
    columns[~is_flag], flag_bytes = np.split(np.ascontiguousarray(records.T), [n_wide])
    for flag_index, feature in enumerate(np.flatnonzero(is_flag)):
        columns[feature] = flag_bytes[flag_index // 8] & 1 << flag_index % 8 != 0
    return columns


def find_best_splits(
    cells: np.ndarray,
    cumulative: np.ndarray,
    candidates: np.ndarray,
    settings: ForestSettings,
):
    """Find the split with the largest Gini impurity decrease in each node's histogram.

    Returns the feature, the last bin on the left, the gain, and the totals on the left and right.
    """
    n_nodes, n_candidates = candidates.shape
    starts = np.searchsorted(cells, np.arange(candidates.size + 1) * N_BINS)
    prefix_sums = np.column_stack([np.zeros(3), cumulative]).take(starts, axis=1)
    left = cumulative - np.repeat(prefix_sums[:, :-1], np.diff(starts), axis=1)
    right = np.repeat(prefix_sums[:, 1:], np.diff(starts), axis=1) - cumulative
    is_valid = np.minimum(left[0], right[0]) >= settings.min_rows_per_leaf
    contrast = left[2] * right[1] - right[2] * left[1]
    gain = (
        2
        * is_valid
        * contrast**2
        / np.maximum(left[1] * right[1] * (left[1] + right[1]), 1)
    )

    node_starts = starts[::n_candidates]
    max_gain = np.maximum.reduceat(gain, node_starts[:-1])
    max_indices = np.flatnonzero(gain == np.repeat(max_gain, np.diff(node_starts)))
    best = max_indices[np.searchsorted(max_indices, node_starts[:-1])]
    slot, split_bin = np.divmod(cells[best], N_BINS)
    return candidates.ravel()[slot], split_bin, max_gain, left[:, best], right[:, best]


def can_split(
    nodes: np.ndarray, totals: np.ndarray, settings: ForestSettings
) -> np.ndarray:
    """Return a mask of the nodes that are impure, have enough rows and have not reached the maximum depth."""
    n_rows, draws, positives = totals
    return (
        (nodes < 2**settings.max_depth)
        & (n_rows >= settings.min_rows_to_split)
        & (positives > 0)
        & (positives < draws)
    )


def split_nodes(
    nodes: np.ndarray,
    cells: np.ndarray,
    cumulative: np.ndarray,
    candidates: np.ndarray,
    settings: ForestSettings,
) -> dict[str, np.ndarray]:
    """Split one tree level. Return the nodes, then their children, with ``open_rows`` set for those to split next."""
    feature, split_bin, gain, left, right = find_best_splits(
        cells, cumulative, candidates, settings
    )
    is_split = (gain > 0) & can_split(nodes, left + right, settings)
    children = (2 * nodes[is_split, None] + [0, 1]).ravel()
    totals = np.stack([left[:, is_split], right[:, is_split]], axis=2).reshape(3, -1)
    _, draws, positives = np.column_stack([left + right, totals])
    zeros = np.zeros_like(children)
    return {
        "node": np.append(nodes, children),
        "feature": np.append(feature, zeros),
        "split_bin": np.append(
            np.where(is_split, split_bin, NO_SPLIT), zeros + NO_SPLIT
        ),
        "gain": np.append(gain * is_split, zeros),
        "like_share": positives / draws,
        "open_rows": np.append(
            np.zeros_like(nodes), totals[0] * can_split(children, totals, settings)
        ),
    }


def grow_branch_from_bins(
    bins: np.ndarray,
    packed_labels: np.ndarray,
    tree: int,
    root: int,
    settings: ForestSettings,
) -> dict[str, np.ndarray]:
    """Run :func:`grow_branch` on a matrix of bins."""
    columns = BinnedColumns(np.ascontiguousarray(bins.T))
    return grow_branch(columns, columns.planes(packed_labels), tree, root, settings)


def grow_branch(
    layout: RecordLayout,
    planes: np.ndarray,
    tree: int,
    root: int,
    settings: ForestSettings,
) -> dict[str, np.ndarray]:
    """Grow the subtree at node ``root`` from all of its rows, level by level.

    Large nodes use histogram subtraction: only the smaller child's rows are copied and aggregated. The
    larger child reuses the parent's remaining rows and the difference of the two histograms.
    """
    reuse_freed_memory()
    large_nodes, small_nodes, levels = (
        {root: (planes, np.ones(planes.shape[1], bool), layout.tally(planes))},
        {},
        [],
    )
    while large_nodes:
        nodes, node_states, large_nodes = np.array(list(large_nodes)), large_nodes, {}
        candidates = sample_candidate_features(
            nodes, tree, len(layout.is_flag), settings
        )
        histograms = [
            layout.tried_cells(tally, features)
            for (*_, tally), features in zip(node_states.values(), candidates.tolist())
        ]
        level = split_nodes(
            nodes,
            *layout.occupied(np.concatenate(histograms, axis=1), candidates),
            candidates,
            settings,
        )
        levels.append(level)
        open_nodes = set(level["node"][level["open_rows"] > 0].tolist())
        for node, *split in zip(
            nodes.tolist(), level["feature"].tolist(), level["split_bin"].tolist()
        ):
            parent = node_states.pop(node)
            if open_nodes.isdisjoint((2 * node, 2 * node + 1)):
                continue
            for child, (child_planes, row_mask, tally) in enumerate(
                _partition_children(layout, *parent, split), 2 * node
            ):
                if child in open_nodes and child_planes.shape[1] < SMALL_NODE_ROWS:
                    small_nodes[child] = child_planes
                elif child in open_nodes:
                    large_nodes[child] = child_planes, row_mask, tally

    nodes, sizes = np.array(list(small_nodes)), np.array(
        [node_planes.shape[1] for node_planes in small_nodes.values()]
    )
    batch_ids = sizes.cumsum() * candidates.shape[1] // POOLED_VALUES
    for in_batch in (batch_ids == batch_id for batch_id in np.unique(batch_ids)):
        records = layout.as_records(
            np.concatenate([small_nodes.pop(node) for node in nodes[in_batch]], axis=1)
        )
        levels += _grow_small_nodes(
            layout, records, sizes[in_batch], nodes[in_batch], tree, settings
        )
    is_done = np.concatenate([level["open_rows"] for level in levels]) == 0
    return {
        name: np.concatenate([level[name] for level in levels])[is_done]
        for name in levels[0]
    }


def _partition_children(
    layout: RecordLayout,
    planes: np.ndarray,
    row_mask: np.ndarray,
    tally: np.ndarray,
    split: list,
) -> list[tuple]:
    """Return (planes, row mask, histogram) for the left and right child. Histograms are None if both are small."""
    is_right = row_mask & layout.goes_right(planes, *split)
    child_masks = row_mask ^ is_right, is_right
    sizes = [*map(np.count_nonzero, child_masks)]
    smaller_side = sizes.index(min(sizes))
    children = []
    for side, (mask, size) in enumerate(zip(child_masks, sizes)):
        reuse_planes = side != smaller_side and size >= max(
            SMALL_NODE_ROWS, _MIN_MARKED_SHARE * len(row_mask)
        )
        children.append(
            (planes, mask)
            if reuse_planes
            else (take_rows(planes, mask.nonzero()[0]), np.ones(size, bool))
        )
    if max(sizes) < SMALL_NODE_ROWS:
        return [(*child, None) for child in children]
    smaller_tally = layout.tally(children[smaller_side][0])
    return [
        (*child, smaller_tally if side == smaller_side else tally - smaller_tally)
        for side, child in enumerate(children)
    ]


def _grow_small_nodes(
    layout: RecordLayout,
    records: np.ndarray,
    sizes: np.ndarray,
    nodes: np.ndarray,
    tree: int,
    settings: ForestSettings,
) -> Iterator[dict[str, np.ndarray]]:
    """Grow a batch of small ``nodes`` and yield each level. ``records`` holds their rows in runs of ``sizes``."""
    while n_nodes := len(nodes):
        candidates = sample_candidate_features(
            nodes, tree, len(layout.is_flag), settings
        )
        level = split_nodes(
            nodes, *layout.histogram(records, sizes, candidates), candidates, settings
        )
        yield level
        split_bins = level["split_bin"][:n_nodes].astype(np.uint8)
        open_rows = np.zeros((2, n_nodes), np.int64)
        open_rows[:, split_bins != NO_SPLIT] = (
            level["open_rows"][n_nodes:].reshape(-1, 2).T
        )
        is_open = open_rows > 0
        is_right = layout.bins(
            records, sizes, level["feature"][:n_nodes]
        ) > split_bins.repeat(sizes)
        open_indices = [
            np.flatnonzero(row_mask & open_mask.repeat(sizes))
            for row_mask, open_mask in zip((~is_right, is_right), is_open)
        ]
        records = records.take(np.concatenate(open_indices), axis=0)
        nodes, sizes = np.stack([2 * nodes, 2 * nodes + 1])[is_open], open_rows[is_open]


def iter_column_blocks(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[list[np.ndarray]]:
    """Yield a task's Arrow batches as NumPy columns, in blocks of up to ``n_rows`` rows."""
    reuse_freed_memory()
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= n_rows:
            table = pa.Table.from_batches(buffer)
            buffer = table[n_rows:].to_batches()
            yield [column.to_numpy() for column in table[:n_rows].columns]
    if sum(map(len, buffer)):
        yield [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]


def reuse_freed_memory() -> None:
    """Allocate and free a large block so that glibc stops returning each step's arrays to the kernel."""
    np.empty(30 << 20, dtype=np.uint8)


def take_rows(columns: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Select rows from one or more columns. The indices are known to be valid, so bounds checking is skipped."""
    return columns.take(row_indices, axis=-1, mode="wrap")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele, Lea and Flood, 2014)."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
