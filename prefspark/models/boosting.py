"""Gradient-boosted trees (Friedman, 2002). The trees are shallow, so the model stays small on any data.

The algorithm matches MLlib's ``GBTClassifier``: the first tree fits the labels and each later one the
gradient of the log loss. MLlib keeps several objects per row and aggregates every row at every level.
Here the rows are cached in blocks at about 18 bytes per row, and each tree's sample at half that
size. For each level, one Spark job reads the sample and builds the histogram of the smaller child of
every split. The sibling's histogram is derived by subtraction from the parent's.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from copy import copy
from dataclasses import dataclass, replace
from sys import modules

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from prefspark.models import boosted_steps, trees
from prefspark.models.binning import (
    FeatureHistograms,
    as_doubles,
    bin_edges,
    apply_block_udf,
    value_cells,
)
from prefspark.models.boosted_steps import (
    MAX_BLOCK_ROWS,
    RESIDUAL_STEPS,
    Block,
    FeatureEncoding,
    Split,
    Tree,
    margins,
)
from prefspark.session import share
from prefspark.sources.scratch import get_scratch_root
from prefspark.sources.tables import create_local_df, write_tables

# Pickle these modules by value so executors do not need this package installed.
for _module in (trees, boosted_steps, modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

# Every tree level is one Spark job, so tasks must be large enough to amortize their startup: 9 to 72 MB.
MIN_ROWS_PER_TASK = 500_000
MAX_ROWS_PER_TASK = 4_000_000
MAX_TALLIES_TO_DRIVER = 256
TREES_PER_CHECKPOINT = 20

# Reapplying a few trees for each sample is cheaper than re-caching all rows after every tree.
TREES_PER_UPDATE = 5

_BLOCKS = "folds binary, codes binary, hashes binary, signs binary"
_TREES = "tree int, splits array<struct<leaf int, feature int, split_bin int, gain double>>, values array<double>"


@dataclass(frozen=True)
class BoostingSettings:
    """The boosted model's hyperparameters, with the study's values as defaults.

    Each feature is discretized into at most ``max_bins`` bins, computed from all rows. Rows are
    sampled per tree and features per node.
    """

    n_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    max_bins: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_trees < 1 or self.max_depth < 0 or self.max_bins < 2:
            raise ValueError(
                "n_trees must be at least 1, max_depth at least 0 and max_bins at least 2"
            )
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_share, self.feature_share)
        ):
            raise ValueError(
                "learning_rate, row_share and feature_share must be above 0 and at most 1"
            )


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model that minimizes log loss: each feature's thresholds, and the trees in order."""

    thresholds: list[list[float]]
    trees: list[Tree]

    def with_probability(
        self, df: DataFrame, features: Sequence[Column], name: str
    ) -> DataFrame:
        """Add the probability of class 1 as column ``name``."""
        fitted_trees = self.trees
        thresholds = self.thresholds

        def predict_probability(values: list[np.ndarray]) -> pa.Array:
            [margin] = deque(margins(fitted_trees, thresholds, values), 1)
            return pa.array((1 + np.tanh(margin)) / 2)

        return df.withColumn(
            name,
            apply_block_udf(
                predict_probability, as_doubles(features), "double", MAX_BLOCK_ROWS
            ),
        )

    def feature_gains(self) -> dict[int, float]:
        """Return each feature's fraction of the total split gain, keyed by feature index."""
        gains = np.zeros(len(self.thresholds))
        for _, feature, _, gain in (
            split for tree in self.trees for split in tree.splits
        ):
            gains[feature] += gain
        return dict(enumerate((gains / (gains.sum() or 1)).tolist()))

    def log_loss_curve(
        self, df: DataFrame, features: Sequence[Column], label_col: str
    ) -> list[float]:
        """Compute the mean log loss on ``df`` after each tree, in a single pass."""
        fitted_trees = self.trees
        thresholds = self.thresholds

        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for labels, *values in trees.iter_column_blocks(batches, MAX_BLOCK_ROWS):
                error_logits = (
                    (2.0 - 4.0 * labels) * margin
                    for margin in margins(fitted_trees, thresholds, values)
                )
                losses = [
                    (np.maximum(logit, 0) + np.log1p(np.exp(-np.abs(logit)))).sum()
                    for logit in error_logits
                ]
                yield pa.record_batch(
                    {
                        "tree": range(len(losses)),
                        "loss": losses,
                        "n": [len(labels)] * len(losses),
                    }
                )

        losses_df = df.select(label_col, *as_doubles(features)).mapInArrow(
            sum_losses, "tree long, loss double, n long"
        )
        return [
            loss
            for _, loss in sorted(
                losses_df.groupBy("tree").agg(F.sum("loss") / F.sum("n")).collect()
            )
        ]

    def save(self, path: str) -> None:
        """Write the thresholds and the trees as two Parquet tables."""
        spark = SparkSession.active()
        indexed_trees = enumerate(self.trees)
        thresholds_df = create_local_df(
            spark, enumerate(self.thresholds), "feature int, thresholds array<double>"
        )
        trees_df = create_local_df(
            spark, ((i, tree.splits, tree.values) for i, tree in indexed_trees), _TREES
        )
        write_tables(
            {"thresholds": thresholds_df.coalesce(1), "trees": trees_df.coalesce(1)},
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Load a model written by :meth:`save`."""
        feature_rows, tree_rows = (
            sorted(spark.read.parquet(f"{path}/{name}").collect())
            for name in ("thresholds", "trees")
        )
        return cls(
            [row.thresholds for row in feature_rows],
            [
                Tree([*map(tuple, row.splits)], np.array(row.values))
                for row in tree_rows
            ],
        )


class BoostingTrainer(AbstractContextManager):
    """Trains boosted trees on rows that are binned and cached once. ``key_col`` and the seed determine the sampling.

    If ``n_fits`` fits run concurrently, each takes its share of the cores, in fewer and larger tasks.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[Column],
        label_col: str,
        key_col: str,
        settings: BoostingSettings,
        n_rows: int,
        fold: Column,
        histograms: FeatureHistograms | None = None,
        n_fits: int = 1,
    ):
        feature_cols = as_doubles(features)
        cores = df.sparkSession.sparkContext.defaultParallelism
        coding = FeatureEncoding(
            bin_edges(histograms or value_cells(df, features), settings.max_bins - 1)
        )

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for folds, *columns in trees.iter_column_blocks(batches, MAX_BLOCK_ROWS):
                block = coding.block(*columns)
                arrays = {
                    "folds": folds,
                    "codes": block.codes,
                    "hashes": block.hashes,
                    "signs": block.signs,
                }
                yield pa.record_batch(
                    {name: [array.tobytes()] for name, array in arrays.items()}
                )

        cores = max(math.ceil(cores / n_fits), min(cores, 2))
        full_wave_tasks = cores * math.ceil(n_rows / (cores * MAX_ROWS_PER_TASK))
        n_tasks = max(min(math.ceil(n_rows / MIN_ROWS_PER_TASK), full_wave_tasks), 1)
        meta_cols = (
            fold.cast("short"),
            xxhash64(lit(settings.seed), key_col).alias("hash"),
            col(label_col).cast("byte"),
        )
        blocks = df.select(*meta_cols, *feature_cols).mapInArrow(pack_batches, _BLOCKS)
        get_scratch_root(df.sparkSession)
        self._settings = settings
        self._coding = coding
        self._packed = blocks.repartition(n_tasks).persist()
        self._packed.count()

    def to_depth(self, max_depth: int) -> BoostingTrainer:
        """Return a trainer with a different ``max_depth`` that shares the cached rows."""
        trainer = copy(self)
        trainer._settings = replace(self._settings, max_depth=max_depth)
        return trainer

    def fit(self, without_fold: int = -1) -> BoostedTrees:
        """Fit on all rows except those in the held-out fold."""
        settings, coding = self._settings, self._coding

        def unpack_block(packed: Sequence[bytes]) -> Block:
            dtypes = np.int16, coding.code_type, np.uint32, np.int8
            folds, codes, hashes, signs = map(np.frombuffer, packed, dtypes)
            train_idx = np.flatnonzero(folds != without_fold)
            return Block(
                codes.reshape(-1, len(folds)).take(train_idx, 1),
                hashes[train_idx],
                signs[train_idx],
            )

        blocks = self._packed.rdd.map(unpack_block)
        if blocks.getNumPartitions() == 1:
            # A single partition's histograms are already global, so one task grows the same trees without a job per level.
            fitted_trees = blocks.mapPartitions(
                lambda partition: _fit_boosted_trees(
                    _SingleTaskBlocks(partition, coding), coding, settings
                )
            ).collect()
            return BoostedTrees(
                coding.thresholds, [Tree(*tree) for tree in fitted_trees]
            )
        with _DistributedBlocks(self._packed.sparkSession, blocks, coding) as dataset:
            return BoostedTrees(
                coding.thresholds,
                [Tree(*tree) for tree in _fit_boosted_trees(dataset, coding, settings)],
            )

    def __exit__(self, *_) -> None:
        self._packed.unpersist()


class _SingleTaskBlocks:
    """In-memory training blocks for a fit small enough to run in a single task."""

    def __init__(self, blocks: Iterable[Block], coding: FeatureEncoding):
        self._blocks = list(blocks)
        self._coding = coding
        self._draws = []

    def advance(self, prev_tree: Tree | None, tree_idx: int, row_share: float) -> None:
        if prev_tree:
            self._blocks = [
                self._coding.advance(block, [prev_tree]) for block in self._blocks
            ]
        self._draws = [
            self._coding.draw(block, [], tree_idx, row_share) for block in self._blocks
        ]

    def tally(
        self, splits: Sequence[Split], target_leaves: Sequence[int]
    ) -> np.ndarray:
        return self._coding.tally(self._draws, splits, target_leaves)


class _DistributedBlocks(AbstractContextManager):
    """Cached training blocks and the current tree's sample, kept as RDDs to avoid query planning on every job."""

    def __init__(self, spark: SparkSession, blocks: RDD, coding: FeatureEncoding):
        self._coding = share(spark, coding)
        self._cached = []
        self._recent = ()
        self._blocks = self._cache(blocks.map(tuple))
        self._draws = None

    def advance(self, prev_tree: Tree | None, tree_idx: int, row_share: float) -> None:
        if prev_tree:
            self._recent += (tuple(prev_tree),)
            if tree_idx % TREES_PER_CHECKPOINT == 0:
                self._update_margins()
                self._blocks.checkpoint()
            elif len(self._recent) == TREES_PER_UPDATE:
                self._update_margins()
        coding, pending_trees = self._coding, self._recent
        self._draws = self._cache(
            self._blocks.map(
                lambda block: coding.value.draw(
                    block, pending_trees, tree_idx, row_share
                )
            )
        )

    def tally(
        self, splits: Sequence[Split], target_leaves: Sequence[int]
    ) -> np.ndarray:
        coding = self._coding
        histograms_rdd = self._draws.mapPartitions(
            lambda samples: [coding.value.tally(samples, splits, target_leaves)]
        )
        use_tree_reduce = histograms_rdd.getNumPartitions() > MAX_TALLIES_TO_DRIVER
        totals = (
            histograms_rdd.treeReduce(np.add)
            if use_tree_reduce
            else sum(histograms_rdd.collect())
        )
        self._keep_only(self._blocks, self._draws)
        return totals

    def _update_margins(self) -> None:
        coding, pending_trees, self._recent = self._coding, self._recent, ()
        self._blocks = self._cache(
            self._blocks.map(
                lambda block: tuple(coding.value.advance(block, pending_trees))
            )
        )

    def _cache(self, rdd: RDD) -> RDD:
        self._cached.append(rdd)
        return rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def _keep_only(self, *active_rdds: RDD) -> None:
        for rdd in self._cached:
            if rdd not in active_rdds:
                rdd.unpersist()
        self._cached = list(active_rdds)

    def __exit__(self, *_) -> None:
        self._keep_only()
        self._coding.destroy()


def _fit_boosted_trees(
    dataset: _SingleTaskBlocks | _DistributedBlocks,
    coding: FeatureEncoding,
    settings: BoostingSettings,
) -> Iterator[tuple]:
    """Fit the trees sequentially, yielding the splits and leaf values of each."""
    tree = None
    for tree_idx in range(settings.n_trees):
        dataset.advance(tree, tree_idx, settings.row_share)
        tree = _grow_tree(dataset, coding, settings, tree_idx)
        yield tuple(tree)


def _grow_tree(
    dataset: _SingleTaskBlocks | _DistributedBlocks,
    coding: FeatureEncoding,
    settings: BoostingSettings,
    tree_idx: int,
) -> Tree:
    """Fit a regression tree to the residuals of the sampled rows, with one histogram pass per level."""
    rng = np.random.default_rng([settings.seed % 2**64, tree_idx])
    n_features = len(coding.thresholds)
    splits = []
    histograms = {0: dataset.tally([], [0])[:, 0]}
    totals = [histograms[0][:, : coding.n_cells[0]].sum(axis=1)]
    for depth in range(1, settings.max_depth + 1):
        siblings = []
        for leaf, histogram in histograms.items():
            is_candidate = (
                rng.permutation(n_features) < settings.feature_share * n_features
            )
            feature, split_bin, gain, left, right = coding.best_split(
                histogram, is_candidate
            )
            if gain > 0:
                splits.append((leaf, feature, split_bin, gain))
                totals[leaf] = left
                totals.append(right)
                siblings.append(
                    (
                        *sorted(
                            [leaf, len(splits)], key=lambda child: totals[child][0]
                        ),
                        histogram,
                    )
                )
        if not siblings or depth == settings.max_depth:
            break
        child_histograms = dataset.tally(splits, [smaller for smaller, *_ in siblings])
        histograms = {}
        for slot, (smaller, larger, parent) in enumerate(siblings):
            histograms |= {
                smaller: child_histograms[:, slot],
                larger: parent - child_histograms[:, slot],
            }
    counts, residuals = np.transpose(totals)
    return Tree(
        splits,
        (settings.learning_rate if tree_idx else 1)
        * residuals
        / RESIDUAL_STEPS
        / np.maximum(counts, 1),
    )
