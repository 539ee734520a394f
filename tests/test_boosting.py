"""Tests that boosting reproduces MLlib's trees at lower cost and is independent of partitioning."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit, pmod, xxhash64

from prefspark.functions.vectors import feature_vector
from prefspark.models import binning, boosted_steps, boosting
from prefspark.models.boosting import BoostingSettings, BoostingTrainer
from prefspark.sources.scratch import materialize
from tests.support import collect_sorted_rows

FEATURE_CARDINALITIES = {"strong": 20, "weak": 7, "noise": 30, "flag": 2, "constant": 1}


@pytest.fixture(scope="module")
def rows(spark):
    columns = {
        name: pmod(xxhash64("id", lit(name)), lit(n))
        for name, n in {**FEATURE_CARDINALITIES, "chance": 25}.items()
    }
    liked = col("strong") + col("weak") + 3 * col("flag") + col("chance") > 26
    return materialize(
        spark.range(4000, numPartitions=2)
        .withColumns(columns)
        .withColumn("liked", liked.cast("int"))
    )


def fit(df, settings, without_fold=-1):
    with BoostingTrainer(
        df,
        [*map(col, FEATURE_CARDINALITIES)],
        "liked",
        "id",
        settings,
        df.count(),
        df.id % 3,
    ) as trainer:
        return trainer.fit(without_fold)


def score(model, df):
    return collect_sorted_rows(
        model.with_probability(df, [*map(col, FEATURE_CARDINALITIES)], "p"), "id", "p"
    )


def test_probabilities_match_mllib_without_subsampling(rows):
    model = fit(
        rows, BoostingSettings(n_trees=5, max_depth=3, row_share=1, feature_share=1)
    )
    vectors = rows.withColumn("features", feature_vector(list(FEATURE_CARDINALITIES)))
    mllib_predictions = (
        GBTClassifier(labelCol="liked", maxIter=5, maxDepth=3)
        .fit(vectors)
        .transform(vectors)
    )
    expected = collect_sorted_rows(
        mllib_predictions.select(
            "id", vector_to_array(col("probability"))[1].alias("p")
        )
    )
    np.testing.assert_allclose(score(model, rows), expected, atol=1e-4)


def test_trees_are_independent_of_partitioning(rows, monkeypatch):
    settings = BoostingSettings(n_trees=5, max_depth=3)
    expected = score(fit(rows.filter(rows.id % 3 != 1), settings), rows)
    monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(boosting, "MAX_TALLIES_TO_DRIVER", 2)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    assert score(fit(rows.repartition(5), settings, without_fold=1), rows) == expected


def test_small_fit_does_not_start_a_job_per_tree_level(spark, rows):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "small-fit")
    try:
        assert len(fit(rows, BoostingSettings(n_trees=10)).feature_gains()) == len(
            FEATURE_CARDINALITIES
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("small-fit")) < 20


@pytest.mark.parametrize("setting", [{"n_trees": 0}, {"max_bins": 1}, {"row_share": 0}])
def test_invalid_settings_raise_value_error(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        BoostingSettings(**setting)


def test_tree_level_reads_under_nine_bytes_per_training_row():
    rng, n_rows = np.random.default_rng(0), 20_000
    encoding = boosted_steps.FeatureEncoding(
        [np.linspace(0, 1, 31).tolist()] * 9 + [[0.5]] * 19
    )
    block = encoding.block(
        np.arange(n_rows), rng.integers(0, 2, n_rows), *rng.random((28, n_rows))
    )
    assert len(pickle.dumps(encoding.draw(block, [], 0, 0.8))) < 9 * n_rows


@pytest.mark.parametrize(("n_bins", "n_splits"), [(32, 1), (256, 12), (700, 300)])
def test_histograms_match_per_row_tree_traversal(monkeypatch, n_bins, n_splits):
    monkeypatch.setattr(boosted_steps, "_BLOCKS_PER_SUM", 2)
    rng = np.random.default_rng(1)
    sizes = [n_bins, 2, 7, 2]
    bins = rng.integers(0, sizes, (999, 4)).T
    labels = rng.integers(0, 2, 999)
    leaf_ids = np.zeros(999, int)
    splits = []
    for new_leaf in range(1, n_splits + 1):
        leaf, split_bin = int(rng.choice(leaf_ids)), int(
            rng.integers(sizes[new_leaf % 4] - 1)
        )
        splits.append((leaf, new_leaf % 4, split_bin, 1.0))
        leaf_ids[(leaf_ids == leaf) & (bins[new_leaf % 4] > split_bin)] = new_leaf
    encoding = boosted_steps.FeatureEncoding([list(range(size - 1)) for size in sizes])
    target_leaves = range(n_splits, 0, -1)
    blocks = (
        encoding.block(ids, labels[ids], *bins[:, ids])
        for ids in np.split(np.arange(999), [0, 5, 300, 600])
    )
    histograms = encoding.tally(
        (encoding.draw(block, [], 0, 1) for block in blocks), splits, target_leaves
    )
    for index, leaf in enumerate(target_leaves):
        for totals, weights in zip(
            histograms, (np.ones(999), (2 * labels - 1) * boosted_steps.RESIDUAL_STEPS)
        ):
            expected = [
                np.bincount(bin_ids, weights * (leaf_ids == leaf), n)
                for bin_ids, n in zip(bins, encoding.n_cells)
            ]
            assert (totals[index] == np.concatenate(expected)).all()


def test_task_aggregates_value_counts_across_blocks(rows, monkeypatch):
    monkeypatch.setattr(binning, "ROWS_PER_COUNT", 70)
    [value_counts] = binning.value_cells(rows, [col("noise") - 9])
    assert list(zip(*value_counts)) == collect_sorted_rows(
        rows.groupBy(col("noise") - 9).count()
    )


@pytest.mark.parametrize("n_inputs", [1, 2])
def test_rows_are_scored_in_blocks_spanning_arrow_batches(spark, n_inputs):
    distance_to_end = binning.apply_block_udf(
        lambda ids: pa.array(ids[0][-1] - ids[-1]),
        [col("id")] * n_inputs,
        "long",
        25_000,
    )
    actual = collect_sorted_rows(
        spark.range(60_000, numPartitions=1)
        .groupBy((distance_to_end + col("id")).alias("last"))
        .count()
    )
    assert actual == [(24_999, 25_000), (49_999, 25_000), (59_999, 10_000)]
