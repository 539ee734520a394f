"""A deep random forest, trained with Spark jobs and stored as a table of nodes.

A hundred trees of depth 20 have millions of nodes. MLlib's forest holds them all as objects in one
JVM and ships them with every task, so its memory use and runtime grow with the model. This
implementation follows PLANET (Panda et al., VLDB 2009) instead:

1. While a node has too many rows for one task, every partition builds histograms by node, feature
   and bin, Spark sums them, and the best split is chosen from the totals. One pass over the rows
   covers all trees.
2. The rows are then shuffled once by tree and node, and each task grows its branches locally.

Both phases choose the same splits, so the threshold for switching phases does not change the forest.
"""

from __future__ import annotations

import heapq
import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from copy import copy
from dataclasses import dataclass, replace
from functools import cache, reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from prefspark.models import trees
from prefspark.models.binning import (
    FeatureHistograms,
    as_doubles,
    bin_edges,
    apply_block_udf,
    value_cells,
)
from prefspark.models.trees import ForestSettings, RecordLayout
from prefspark.session import parallel_map, overriding
from prefspark.sources.scratch import eager_shuffle_cleanup, materialize, supersede
from prefspark.sources.tables import create_local_df, write_tables

# Pickle the array routines by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(trees)

# A branch of at most this many rows (about 52 MB) is grown by one task. Smaller branches share a task.
MAX_BRANCH_ROWS = 4_000_000
BRANCH_ROWS_PER_TASK = 2_000_000

# Trees are broadcast in groups of at most this many nodes (about 100 MB).
MAX_BROADCAST_NODES = 8_000_000

# Every tree shuffles its own bootstrap sample. Each shuffle takes the minimum number of trees, or
# more if their combined samples fit within the row limit.
MIN_TREES_PER_SHUFFLE = 4
MAX_SHUFFLED_ROWS = 50_000_000

# Concurrent shuffles per trainer. Overlapping them keeps the cores busy while straggler tasks finish.
SHUFFLES_AT_ONCE = 3

# Send a branch to its task in small Arrow batches, or the JVM would hold several off-heap copies of it.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}

BLOCK_ROWS = 62_500
BLOCKS_PER_TASK = 32

# A task accumulates histograms across its blocks for at most this many nodes at a time (about 30 MB).
NODES_PER_TALLY = 1_000

# Expected fraction of rows that appear at least once in a bootstrap sample.
_DRAWN_SHARE = 1 - math.exp(-1)

# A node with open_rows > 0 has yet to be split.
_NODES = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int64(),
        "feature": pa.int32(),
        "split_bin": pa.int32(),
        "gain": pa.float32(),
        "like_share": pa.float32(),
        "open_rows": pa.int64(),
    }
)

# Schema of a shuffle chunk: the rows of one block that belong to one branch.
_PARCELS = pa.schema(
    {"task": pa.int32(), "tree": pa.int64(), "node": pa.int64(), "planes": pa.binary()}
)

# Runs in a task. Maps blocks to (tree, node, byte planes with that tree's bootstrap weights, the node's rows).
_Router = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]


@dataclass(frozen=True)
class Forest:
    """A fitted forest: each feature's bin edges and one row per node. Bins up to a node's ``split_bin`` go left."""

    edges: list[list[float]]
    nodes: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[Column],
        label_col: str,
        key_col: str,
        settings: ForestSettings,
    ) -> Forest:
        """Fit a forest on ``df``. ``key_col`` and the seed determine the bootstrap samples."""
        with ForestTrainer(
            df, features, label_col, key_col, settings, df.count(), lit(0)
        ) as trainer:
            return trainer.fit()

    def with_probability(
        self, df: DataFrame, features: Sequence[Column], name: str
    ) -> DataFrame:
        """Add column ``name`` with the like rate of each row's leaf, averaged over all trees.

        The trees are broadcast one group at a time, each with a bounded number of nodes. With multiple
        groups, only the row ID, packed bins and accumulated votes are carried between passes.
        """
        tree_sizes = dict(self.nodes.groupBy("tree").count().collect())
        if not tree_sizes:
            return df.withColumn(name, lit(0.5))
        tree_groups = _split_into_groups(
            sorted(tree_sizes), MAX_BROADCAST_NODES // max(tree_sizes.values())
        )
        if len(tree_groups) == 1:
            return df.withColumn(
                name,
                self._votes(self._shared(tree_groups[0]), self._records(features))
                / len(tree_sizes),
            )

        indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
        votes_df = indexed_df.select(
            "_row", self._records(features).alias("record"), lit(0.0).alias("votes")
        )
        for tree_ids in tree_groups:
            trees_bc = self._shared(tree_ids)
            votes_df = supersede(
                votes_df,
                votes_df.withColumn(
                    "votes", col("votes") + self._votes(trees_bc, col("record"))
                ),
            )
            trees_bc.destroy()
        probabilities_df = votes_df.select(
            "_row", (col("votes") / len(tree_sizes)).alias(name)
        )
        return indexed_df.drop(name).join(probabilities_df, "_row").drop("_row")

    def feature_gains(self) -> dict[int, float]:
        """Return each feature's total split gain, keyed by feature index."""
        return dict(self.nodes.groupBy("feature").agg(F.sum("gain")).collect())

    def save(self, path: str) -> None:
        """Write the edges and the nodes as two Parquet tables."""
        edges_df = create_local_df(
            self.nodes.sparkSession,
            enumerate(self.edges),
            "feature int, edges array<double>",
        )
        write_tables({"edges": edges_df.coalesce(1), "nodes": self.nodes}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a forest written by :meth:`save`."""
        edge_rows = sorted(spark.read.parquet(f"{path}/edges").collect())
        return cls(
            [row.edges for row in edge_rows], spark.read.parquet(f"{path}/nodes")
        )

    def _records(self, features: Sequence[Column]) -> Column:
        edges = self.edges
        is_flag = _layout(self.edges).is_flag

        def encode_records(values: list[np.ndarray]) -> pa.Array:
            matrix = trees.BinnedColumns(
                trees.to_bins(values, edges).T, is_flag
            ).records()
            records = pa.Array.from_buffers(
                pa.binary(matrix.shape[1]), len(matrix), [None, pa.py_buffer(matrix)]
            )
            return records.cast(pa.binary())

        return apply_block_udf(
            encode_records, as_doubles(features), "binary", BLOCK_ROWS
        )

    def _votes(self, trees_bc: Broadcast, records: Column) -> Column:
        is_flag = _layout(self.edges).is_flag

        def sum_votes(columns: list[np.ndarray]) -> pa.Array:
            matrix = np.frombuffer(b"".join(columns[0]), np.uint8).reshape(
                len(columns[0]), -1
            )
            return pa.array(
                trees.sum_leaf_values(
                    trees_bc.value, trees.records_to_columns(matrix, is_flag).T
                )
            )

        return apply_block_udf(sum_votes, [records], "double", BLOCK_ROWS)

    def _shared(self, tree_ids: Sequence[int]) -> Broadcast:
        """Pack the given trees into arrays on the executors and broadcast them."""

        def pack_nodes(nodes: pa.Table) -> pa.Table:
            columns = (
                nodes[name].to_numpy()
                for name in ("node", "feature", "split_bin", "like_share")
            )
            steps, values, depth = trees.pack_tree(*columns)
            arrays = [nodes["tree"][:1], [steps.tobytes()], [values.tobytes()], [depth]]
            return pa.table(arrays, names=["tree", "steps", "shares", "depth"])

        nodes_by_tree = (
            self.nodes.where(col("tree").between(tree_ids[0], tree_ids[-1]))
            .drop("gain")
            .groupBy("tree")
        )
        packed = nodes_by_tree.applyInArrow(
            pack_nodes, "tree int, steps binary, shares binary, depth long"
        ).toArrow()
        return self.nodes.sparkSession.sparkContext.broadcast(
            [
                (
                    np.frombuffer(tree["steps"], np.int64),
                    np.frombuffer(tree["shares"], np.float32),
                    tree["depth"],
                )
                for tree in packed.sort_by("tree").to_pylist()
            ]
        )


class ForestTrainer(AbstractContextManager):
    """Bins and caches the training rows once, then fits forests on all rows or with a fold held out."""

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[Column],
        label_col: str,
        key_col: str,
        settings: ForestSettings,
        n_rows: int,
        fold: Column,
        histograms: FeatureHistograms | None = None,
    ):
        if len(features) > trees.MAX_FEATURES:
            raise ValueError(f"A forest takes at most {trees.MAX_FEATURES} features")
        meta_cols = (
            xxhash64(lit(settings.seed), key_col).alias("hash"),
            col(label_col).cast("byte"),
            fold.cast("short"),
        )
        self._settings, self._n_rows = settings, n_rows
        self._edges = bin_edges(histograms or value_cells(df, features), trees.NO_SPLIT)
        self._layout = _layout(self._edges)
        self._shuffles = threading.Semaphore(SHUFFLES_AT_ONCE)
        self._blocks = _pack_blocks(
            df.select(*meta_cols, *as_doubles(features)), self._edges, n_rows
        ).persist()
        self._blocks.count()

    def to_depth(self, max_depth: int) -> ForestTrainer:
        """Return a trainer with a different ``max_depth`` that shares the cached rows."""
        trainer = copy(self)
        trainer._settings = replace(self._settings, max_depth=max_depth)
        return trainer

    def fit(self, without_fold: int = -1) -> Forest:
        """Fit a forest in broadcast-sized groups of trees, growing the top levels first and then the branches."""
        settings = self._settings
        n_sampled = math.ceil(_DRAWN_SHARE * max(self._n_rows, 1))
        max_top_nodes = min(
            2 ** (settings.max_depth + 1),
            1 + 2 * settings.max_depth * self._n_rows // MAX_BRANCH_ROWS,
        )
        trees_per_shuffle = max(MAX_SHUFFLED_ROWS // n_sampled, MIN_TREES_PER_SHUFFLE)
        node_dfs = []
        for tree_ids in _split_into_groups(
            range(settings.n_trees), MAX_BROADCAST_NODES // max_top_nodes
        ):
            top = self._grow_top(tree_ids, n_sampled, without_fold)
            batches = [
                top[top["tree"].isin(batch_ids)]
                for batch_ids in _split_into_groups(tree_ids, trees_per_shuffle)
            ]
            node_dfs += parallel_map(
                self._blocks.sparkSession,
                lambda batch: self._finish(batch, without_fold),
                batches,
            )
        return Forest(self._edges, reduce(DataFrame.union, node_dfs))

    def _grow_top(
        self, tree_ids: Sequence[int], n_sampled: int, without_fold: int
    ) -> pd.DataFrame:
        blocks = self._blocks
        spark = self._blocks.sparkSession
        layout = self._layout
        roots = {
            "tree": tree_ids,
            "node": 1,
            "split_bin": trees.NO_SPLIT,
            "open_rows": n_sampled,
        }
        top = pd.DataFrame({name: roots.get(name, 0) for name in _NODES.names})
        while (is_large := top["open_rows"] > MAX_BRANCH_ROWS).any():
            with _row_router(spark, layout, top, is_large, without_fold) as route:
                level = _split_large_nodes(blocks, route, layout, self._settings)
            top = pd.concat([top[~is_large], level], ignore_index=True)
        return top

    def _finish(self, top: pd.DataFrame, without_fold: int) -> DataFrame:
        blocks = self._blocks
        spark = self._blocks.sparkSession
        layout = self._layout
        is_open = top["open_rows"] > 0
        task_by_branch = _assign_branches_to_tasks(
            top[is_open], spark.sparkContext.defaultParallelism
        )
        finished_df = spark.createDataFrame(
            pa.Table.from_pandas(top[~is_open], _NODES, preserve_index=False)
        )
        with self._shuffles, _row_router(
            spark, layout, top, is_open, without_fold
        ) as route:
            branches_df = _grow_branches(
                blocks, route, layout, self._settings, task_by_branch
            )
            with eager_shuffle_cleanup(spark), overriding(spark, _SMALL_BATCHES):
                return materialize(branches_df.union(finished_df).drop("open_rows"))

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()


def _split_into_groups(items: Sequence[int], size: int) -> list[Sequence[int]]:
    size = max(size, 1)
    return [items[start : start + size] for start in range(0, len(items), size)]


def _layout(edges: list[list[float]]) -> RecordLayout:
    return RecordLayout(np.array([len(feature_edges) <= 1 for feature_edges in edges]))


def _pack_blocks(df: DataFrame, edges: list[list[float]], n_rows: int) -> DataFrame:
    """Pack the binned training rows and their labels into binary blocks, repartitioned across all cores."""
    block_rows = BLOCK_ROWS
    is_flag = _layout(edges).is_flag

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, labels, folds, *values in trees.iter_column_blocks(
            batches, block_rows
        ):
            planes = trees.BinnedColumns(
                trees.to_bins(values, edges).T, is_flag
            ).planes(labels)
            arrays = {"hashes": hashes, "folds": folds, "planes": planes}
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    cores = df.sparkSession.sparkContext.defaultParallelism
    n_blocks = n_rows // BLOCK_ROWS + 1
    n_tasks = min(n_blocks, cores * math.ceil(n_blocks / (cores * BLOCKS_PER_TASK)))
    return df.mapInArrow(
        pack_batches, "hashes binary, folds binary, planes binary"
    ).repartition(n_tasks)


@contextmanager
def _row_router(
    spark: SparkSession,
    layout: RecordLayout,
    top: pd.DataFrame,
    is_wanted: pd.Series,
    without_fold: int,
) -> Iterator[_Router]:
    """Yield an executor-side function that routes sampled rows to the selected nodes, per block and tree."""
    splits = {
        (row.tree, row.node): (row.feature, row.split_bin) for row in top.itertuples()
    }
    paths: dict[int, dict[int, tuple]] = {}
    for tree, node in top.loc[is_wanted, ["tree", "node"]].itertuples(index=False):
        ancestor_splits = {
            node >> shift: splits[tree, node >> shift]
            for shift in range(1, node.bit_length())
        }
        paths.setdefault(tree, {}).update({**ancestor_splits, node: ()})
    paths_bc = spark.sparkContext.broadcast(paths)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        trees.reuse_freed_memory()
        for block in (block for batch in batches for block in zip(*batch.columns)):
            hashes, folds, planes = map(
                np.frombuffer,
                (field.as_py() for field in block),
                (np.int64, np.int16, np.uint8),
            )
            labels = planes[-len(hashes) :]
            is_train = folds != without_fold
            planes = planes.reshape(-1, len(hashes)).copy()
            for tree, tree_paths in paths_bc.value.items():
                planes[-1] = bootstrap_labels = trees.pack_bootstrap_labels(
                    hashes, labels, tree
                )
                for node, rows in layout.descend(
                    planes, is_train & (bootstrap_labels > 1), tree_paths
                ):
                    yield tree, node, planes, rows

    try:
        yield route
    finally:
        paths_bc.destroy()


def _split_large_nodes(
    blocks: DataFrame, route: _Router, layout: RecordLayout, settings: ForestSettings
) -> pd.DataFrame:
    """Split the routed nodes in a single pass and return them with their children."""
    schema = _NODES
    max_buffered_nodes = NODES_PER_TALLY
    n_features = len(layout.is_flag)

    def to_record_batch(
        histograms: dict[tuple[int, int], np.ndarray],
    ) -> pa.RecordBatch:
        rows = [
            {"tree": tree, "node": node, "tally": histogram.tobytes()}
            for (tree, node), histogram in histograms.items()
        ]
        return pa.RecordBatch.from_pylist(rows)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_candidates = cache(
            lambda tree, node: trees.sample_candidate_features(
                np.array([node]), tree, n_features, settings
            )[0]
        )
        histograms = {}
        for tree, node, planes, rows in route(batches):
            histograms[tree, node] = histograms.get(
                (tree, node), 0
            ) + layout.tally_tried(planes, rows, get_candidates(tree, node))
            if len(histograms) == max_buffered_nodes:
                yield to_record_batch(histograms)
                histograms = {}
        if histograms:
            yield to_record_batch(histograms)

    def choose_split(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree = key[0].as_py()
        nodes = np.array([key[1].as_py()])
        histogram = sum(
            np.frombuffer(partial.as_py(), np.int64)
            for batch in batches
            for partial in batch["tally"]
        )
        candidates = trees.sample_candidate_features(nodes, tree, n_features, settings)
        level = trees.split_nodes(
            nodes,
            *layout.occupied(histogram.reshape(3, -1), candidates),
            candidates,
            settings,
        )
        yield pa.record_batch(
            {"tree": np.full(len(level["node"]), tree), **level}
        ).cast(schema)

    histograms_df = blocks.mapInArrow(
        build_histograms, "tree long, node long, tally binary"
    )
    return (
        histograms_df.groupBy("tree", "node")
        .applyInArrow(choose_split, from_arrow_schema(schema))
        .toArrow()
        .to_pandas()
    )


def _assign_branches_to_tasks(
    branches: pd.DataFrame, cores: int
) -> dict[tuple[int, int], int]:
    """Map each (tree, node) to a task, greedily assigning the largest remaining branch to the least-loaded task."""
    n_tasks = cores * max(
        math.ceil(branches["open_rows"].sum() / (cores * BRANCH_ROWS_PER_TASK)), 2
    )
    loads = [(0, task) for task in range(n_tasks)]
    task_by_branch = {}
    for branch in branches.sort_values("open_rows", ascending=False).itertuples():
        n_rows, task = loads[0]
        task_by_branch[branch.tree, branch.node] = task
        heapq.heapreplace(loads, (n_rows + branch.open_rows, task))
    return task_by_branch


def _grow_branches(
    blocks: DataFrame,
    route: _Router,
    layout: RecordLayout,
    settings: ForestSettings,
    task_by_branch: dict[tuple[int, int], int],
) -> DataFrame:
    """Shuffle each routed node's rows to one task, which grows the subtree below that node."""
    schema, chunk_schema = _NODES, _PARCELS
    # This many chunks hold one block's rows for roughly one tree.
    chunks_per_batch = max(
        Counter(tree for tree, _ in task_by_branch).values(), default=1
    )

    def split_by_branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            {
                "task": task_by_branch[tree, node],
                "tree": tree,
                "node": node,
                "planes": trees.take_rows(planes, rows).tobytes(),
            }
            for tree, node, planes, rows in route(batches)
        )
        while batch := list(islice(chunks, chunks_per_batch)):
            yield pa.RecordBatch.from_pylist(batch, chunk_schema)

    def grow_branch(key: tuple, chunks: pa.Table) -> pa.Table:
        tree = key[1].as_py()
        root = key[2].as_py()
        n_planes = layout.mark_byte + 1
        arrays = [
            np.frombuffer(chunk.as_buffer(), np.uint8).reshape(n_planes, -1)
            for chunk in chunks["planes"]
        ]
        branch = trees.grow_branch(
            layout, np.concatenate(arrays, axis=1), tree, root, settings
        )
        return pa.table({"tree": np.full(len(branch["node"]), tree), **branch}).cast(
            schema
        )

    chunks_df = blocks.mapInArrow(
        split_by_branch, from_arrow_schema(_PARCELS)
    ).repartitionById(len({0, *task_by_branch.values()}), "task")
    return chunks_df.groupBy("task", "tree", "node").applyInArrow(
        grow_branch, from_arrow_schema(schema)
    )
