"""Tests for random forest split selection, partitioning invariance and accuracy parity with MLlib."""

from __future__ import annotations

import pickle
import time
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, signum, when, xxhash64

from prefspark.functions.vectors import feature_vector
from prefspark.models import forest, trees
from prefspark.models.forest import Forest, ForestSettings, ForestTrainer
from prefspark.sources.scratch import materialize
from tests.support import assert_same_rows, to_pandas

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=6, max_depth=7, features_per_split=2)
FEATURE_NAMES = ["strong", "weak", "noise", "flag", "constant"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic data whose label depends on ``strong`` and, to a lesser extent, ``weak``."""
    uniform_cols = {
        name: xxhash64("id", lit(name)) / 2.0**63
        for name in ("strong", "weak", "noise", "chance")
    }
    df = (
        spark.range(6000)
        .withColumns(uniform_cols)
        .withColumns(
            {
                "flag": col("id") % 2,
                "constant": lit(1),
                "liked": (2 * col("strong") + col("weak") + col("chance") > 0).cast(
                    "int"
                ),
            }
        )
    )
    return materialize(df)


def fit(df, settings=SMALL_FOREST_SETTINGS):
    return Forest.fit(
        df, [col(name) for name in FEATURE_NAMES], "liked", "id", settings
    )


def score(model, df):
    return model.with_probability(
        df, [col(name) for name in FEATURE_NAMES], "p"
    ).select("id", "liked", "p")


def weighted_gini_impurity(weights, labels):
    positive_rate = np.average(labels, weights=weights)
    return weights.sum() * 2 * positive_rate * (1 - positive_rate)


def test_node_splits_match_brute_force_search():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, [2, 5, 40, 256, 1], (400, 5)).astype(np.uint8)
    labels = (bins[:, 2] + rng.integers(0, 40, 400) > 40).astype(int)
    weights = rng.integers(1, 4, 400)
    branch = trees.grow_branch_from_bins(
        bins, (2 * weights + labels).astype(np.uint8), 3, 1, SMALL_FOREST_SETTINGS
    )
    node_to_index = {node: index for index, node in enumerate(branch["node"])}

    def check_subtree(node, in_node):
        index = node_to_index.pop(node)
        assert branch["like_share"][index] == pytest.approx(
            np.average(labels[in_node], weights=weights[in_node])
        )
        gains = {None: 0.0}
        if (
            node < 2**SMALL_FOREST_SETTINGS.max_depth
            and in_node.sum() >= SMALL_FOREST_SETTINGS.min_rows_to_split
        ):
            for feature in trees.sample_candidate_features(
                np.array([node]), 3, 5, SMALL_FOREST_SETTINGS
            )[0]:
                for split_bin in np.unique(bins[in_node, feature]):
                    child_masks = [
                        in_node & (bins[:, feature] <= split_bin),
                        in_node & (bins[:, feature] > split_bin),
                    ]
                    if (
                        min(mask.sum() for mask in child_masks)
                        >= SMALL_FOREST_SETTINGS.min_rows_per_leaf
                    ):
                        child_impurity = sum(
                            weighted_gini_impurity(weights[mask], labels[mask])
                            for mask in child_masks
                        )
                        gains[feature, split_bin] = (
                            weighted_gini_impurity(weights[in_node], labels[in_node])
                            - child_impurity
                        )
        assert branch["gain"][index] == pytest.approx(max(gains.values()), abs=1e-9)
        feature = branch["feature"][index]
        split_bin = branch["split_bin"][index]
        if split_bin != trees.NO_SPLIT:
            assert gains[feature, split_bin] == pytest.approx(branch["gain"][index])
            check_subtree(2 * node, in_node & (bins[:, feature] <= split_bin))
            check_subtree(2 * node + 1, in_node & (bins[:, feature] > split_bin))

    check_subtree(1, np.ones(400, dtype=bool))
    assert not node_to_index


@pytest.mark.parametrize("branch_rows", [700, 1])
def test_forest_is_independent_of_partitioning(rows, monkeypatch, branch_rows):
    baseline_model = fit(rows)
    expected = score(baseline_model, rows)
    monkeypatch.setattr(forest, "MAX_BRANCH_ROWS", branch_rows)
    monkeypatch.setattr(forest, "MAX_BROADCAST_NODES", 800)
    distributed_model = fit(rows.repartition(3))
    assert_same_rows(distributed_model.nodes, baseline_model.nodes)
    assert_same_rows(score(distributed_model, rows), expected)


def test_held_out_accuracy_matches_mllib(rows):
    train_df = rows.where(col("id") < 4000)
    test_df = rows.where(col("id") >= 4000)
    model = fit(
        train_df,
        ForestSettings(
            n_trees=30, max_depth=8, features_per_split=2, min_rows_to_split=4
        ),
    )
    scored_pdf = to_pandas(score(model, test_df))

    vector = feature_vector(FEATURE_NAMES)
    mllib_model = RandomForestClassifier(
        labelCol="liked",
        numTrees=30,
        maxDepth=8,
        minInstancesPerNode=2,
        featureSubsetStrategy="2",
        seed=1,
    ).fit(train_df.withColumn("features", vector))
    assert scored_pdf["p"].between(0, 1).all()
    mllib_accuracy = mllib_model.evaluate(
        test_df.withColumn("features", vector)
    ).accuracy
    assert (
        (scored_pdf["p"] > 0.5) == scored_pdf["liked"]
    ).mean() > mllib_accuracy - 0.015
    gains = model.feature_gains()
    assert gains[0] > gains[1] > gains[2] > gains.get(4, 0) == 0


@pytest.mark.parametrize("rare_value", [-9.0, 0.0])
def test_learns_rare_feature_value(spark, rare_value):
    is_rare = col("id") % 10_000 == 77
    uniform = xxhash64("id") / 2.0**63
    value = when(is_rare, rare_value).otherwise(signum(uniform) + uniform)
    df = spark.range(100_000).select(
        "id", value.alias("value"), is_rare.cast("int").alias("liked")
    )
    model = Forest.fit(
        df, [col("value")], "liked", "id", ForestSettings(n_trees=4, max_depth=3)
    )
    scored_df = model.with_probability(df, [col("value")], "p")
    assert dict(scored_df.groupBy("liked").avg("p").collect()) == {0: 0.0, 1: 1.0}


def test_holding_out_fold_matches_training_on_remaining_rows(rows):
    features = [F.round("strong", 1), F.round("weak", 1)]
    fold = col("id") % 3
    with ForestTrainer(
        rows, features, "liked", "id", SMALL_FOREST_SETTINGS, rows.count(), fold
    ) as trainer:
        assert_same_rows(
            trainer.fit(1).nodes,
            Forest.fit(
                rows.where(fold != 1), features, "liked", "id", SMALL_FOREST_SETTINGS
            ).nodes,
        )


def test_different_seed_produces_different_forest(rows):
    reseeded_settings = ForestSettings(
        n_trees=6, max_depth=7, features_per_split=2, seed=-1
    )
    assert fit(rows).feature_gains() != fit(rows, reseeded_settings).feature_gains()


@pytest.mark.parametrize(
    "setting", [{"max_depth": 23}, {"n_trees": 0}, {"min_rows_per_leaf": 0}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        ForestSettings(**setting)


def test_single_class_is_predicted_with_probability_one(rows):
    assert set(to_pandas(score(fit(rows.where(col("liked") == 1)), rows))["p"]) == {1.0}


def test_per_node_and_batched_histograms_produce_same_splits(monkeypatch):
    rng, branches = np.random.default_rng(1), []
    bins = rng.integers(0, [2, 5, 40, 256, 1], (3000, 5)).astype(np.uint8)
    weighted_labels = (
        2 * rng.integers(1, 13, 3000) + (bins[:, 2] + rng.integers(0, 40, 3000) > 40)
    ).astype(np.uint8)
    monkeypatch.setattr(trees, "POOLED_VALUES", 1000)
    for small_node_rows in (0, 200, 3000):
        monkeypatch.setattr(trees, "SMALL_NODE_ROWS", small_node_rows)
        branches.append(
            sorted(
                zip(
                    *trees.grow_branch_from_bins(
                        bins, weighted_labels, 0, 1, SMALL_FOREST_SETTINGS
                    ).values()
                )
            )
        )
    assert branches[0] == branches[1] == branches[2]


def test_binary_features_are_bit_packed_for_shuffle():
    feature_bins = (
        np.random.default_rng(2)
        .integers(0, [2] * 11 + [256, 3, 1], (500, 14))
        .astype(np.uint8)
        .T
    )
    columns = trees.BinnedColumns(feature_bins)
    assert columns.records().shape == (500, 4)
    assert (
        trees.records_to_columns(columns.records(), columns.is_flag) == feature_bins
    ).all()


def test_trees_in_same_task_keep_own_root_and_depth(rows):
    nodes_df = fit(rows, ForestSettings(n_trees=40, max_depth=2)).nodes
    assert sorted(map(tuple, nodes_df.select("tree", "node").collect())) == list(
        product(range(40), range(1, 8))
    )


def test_learns_binary_features_beyond_word_size():
    bins = np.random.default_rng(3).integers(0, 2, (3000, 40)).astype(np.uint8)
    for feature in (0, 31, 39):
        branch = trees.grow_branch_from_bins(
            bins, 2 + bins[:, feature], 0, 1, ForestSettings(features_per_split=40)
        )
        assert branch["feature"][0] == feature and branch["like_share"][
            1:
        ].tolist() == [0, 1]


def test_weights_keep_native_dtype_after_pickling(monkeypatch):
    monkeypatch.setattr(trees, "_WEIGHTS", pickle.loads(pickle.dumps(trees._WEIGHTS)))
    columns = trees.BinnedColumns(np.zeros((1, 3), np.uint8))
    assert columns._weights(columns.marked(2)).dtype is np.dtype(np.int64)


def test_large_node_builds_histogram_only_for_smaller_child(monkeypatch):
    rng = np.random.default_rng(4)
    row_counts = []
    original_tally = trees.BinnedColumns.tally
    bins = rng.integers(0, 200, (50_000, 5)).astype(np.uint8)
    weighted_labels = rng.integers(2, 8, 50_000).astype(np.uint8)
    monkeypatch.setattr(
        trees.BinnedColumns,
        "tally",
        lambda *args: row_counts.append(max(args[1].shape)) or original_tally(*args),
    )
    trees.grow_branch_from_bins(bins, weighted_labels, 0, 1, SMALL_FOREST_SETTINGS)
    assert (
        len(bins)
        < sum(row_counts)
        <= len(bins) * (1 + (SMALL_FOREST_SETTINGS.max_depth - 1) / 2)
    )


def test_all_tree_batches_share_one_pass_per_upper_level(rows, monkeypatch):
    settings = ForestSettings(n_trees=9, max_depth=2)
    passes = []
    original_split = forest._split_large_nodes
    expected = fit(rows, settings).nodes
    monkeypatch.setattr(forest, "MAX_BRANCH_ROWS", 2500)
    monkeypatch.setattr(forest, "MAX_SHUFFLED_ROWS", 1)
    monkeypatch.setattr(
        forest,
        "_split_large_nodes",
        lambda *args: passes.append(1) or original_split(*args),
    )
    assert_same_rows(fit(rows, settings).nodes, expected)
    assert 1 <= len(passes) <= settings.max_depth


def test_bootstrap_shuffle_files_are_removed_after_fit(spark, rows, monkeypatch):
    local_dirs = [
        Path(str(local_dir))
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.rglob("shuffle_*.data")
        }

    monkeypatch.setattr(forest, "MAX_SHUFFLED_ROWS", 1)
    settings = ForestSettings(n_trees=20, max_depth=2)
    with ForestTrainer(
        rows, [*map(col, FEATURE_NAMES)], "liked", "id", settings, rows.count(), lit(0)
    ) as trainer:
        files_before = list_shuffle_files()
        trainer.fit()
        deadline = time.monotonic() + 5
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not list_shuffle_files() - files_before


def test_packed_tree_scores_match_row_by_row_traversal(monkeypatch):
    monkeypatch.setattr(trees, "_ROWS_PER_WALK", 300)
    rng = np.random.default_rng(5)
    expected = np.zeros(2000)
    packed_trees = []
    bins = rng.integers(0, [2, 256, 256], (2000, 3)).astype(np.uint8)
    weighted_labels = rng.integers(2, 4, 2000).astype(np.uint8)
    for branch in (
        trees.grow_branch_from_bins(
            bins, weighted_labels, tree, 1, SMALL_FOREST_SETTINGS
        )
        for tree in range(3)
    ):
        columns = [
            branch[name] for name in ("node", "feature", "split_bin", "like_share")
        ]
        packed_trees.append(trees.pack_tree(*columns))
        nodes = {node: fields for node, *fields in zip(*columns)}
        for row_index, row in enumerate(bins):
            node = 1
            while nodes[node][1] != trees.NO_SPLIT:
                node = 2 * node + (row[nodes[node][0]] > nodes[node][1])
            expected[row_index] += nodes[node][2]
    assert (trees.sum_leaf_values(packed_trees, bins) == expected).all()


def test_binary_features_stay_bit_packed_between_scoring_batches(rows, monkeypatch):
    model = fit(rows)
    record_widths = set()
    original_supersede = forest.supersede
    unseen_df = rows.withColumn("flag", 5 * col("flag") - 1)
    expected = score(model, rows)

    def spy_supersede(df, replacement_df):
        record_widths.update(
            width for (width,) in df.select(length(df.columns[1])).distinct().collect()
        )
        return original_supersede(df, replacement_df)

    monkeypatch.setattr(forest, "MAX_BROADCAST_NODES", 500)
    monkeypatch.setattr(forest, "supersede", spy_supersede)
    assert_same_rows(score(model, unseen_df), expected)
    assert record_widths == {4}
