"""Tests that concurrent model fits share cores, cached training data and disk."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from prefspark.jobs.retraining import retrain
from prefspark.models import boosting, validation
from prefspark.models.boosting import BoostingSettings
from prefspark.models.forest import ForestSettings
from prefspark.models.like_model import TrainingSet
from prefspark.operators.features import feature_table

STUMP_SETTINGS = BoostingSettings(n_trees=1, max_depth=1)


@pytest.fixture
def tasks_per_fit(monkeypatch):
    """Record the task count of each boosting fit, with eight cores and a minimum of one row per task."""
    task_counts = []
    original_fit = boosting.BoostingTrainer.fit

    def spy_fit(trainer, *args):
        task_counts.append(trainer._packed.rdd.getNumPartitions())
        return original_fit(trainer, *args)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(boosting.BoostingTrainer, "fit", spy_fit)
    return task_counts


def test_leakage_comparison_fits_each_use_half_the_cores(
    ratings, movies, users, tasks_per_fit
):
    validation.compare_leakage(ratings, movies, users, STUMP_SETTINGS)
    assert tasks_per_fit == [4, 4]


@pytest.mark.parametrize(("rows_at_once", "n_tasks"), [(50, 2), (20, 4)])
def test_concurrent_folds_share_cores_within_row_limit(
    ratings, movies, users, tasks_per_fit, monkeypatch, rows_at_once, n_tasks
):
    monkeypatch.setattr(validation, "ROWS_IN_TRAINING_AT_ONCE", rows_at_once)
    validation.evaluate_folds(ratings, movies, users, STUMP_SETTINGS, k=4)
    assert tasks_per_fit == [n_tasks] * 4


def test_current_and_retrained_models_each_use_half_the_cores(
    ratings, movies, users, tasks_per_fit, tmp_path
):
    feed_df = ratings.withColumnsRenamed(
        {"line_no": "event_id", "rated_ts": "received_at"}
    )
    retrain(ratings, movies, users, feed_df, str(tmp_path), STUMP_SETTINGS)
    assert tasks_per_fit == [4, 4]


def test_models_differing_only_in_depth_share_cached_data(ratings, movies, users):
    settings_classes = {"forest": ForestSettings, "boosted": BoostingSettings}
    models = {
        f"{name}{depth}": cls(n_trees=8, max_depth=depth)
        for name, cls in settings_classes.items()
        for depth in (0, 1)
    }
    with TrainingSet(
        feature_table(ratings, movies, users).withColumn("fold", lit(0)), models
    ) as training_set:
        trainers = training_set._trainers
        ensembles = {name: training_set.fit(name).ensemble for name in models}
    assert trainers["forest0"]._blocks is trainers["forest1"]._blocks
    assert trainers["boosted0"]._packed is trainers["boosted1"]._packed
    assert [
        ensembles[f"forest{depth}"].nodes.agg(F.max("node")).first()[0]
        for depth in (0, 1)
    ] == [1, 3]
    assert [len(ensembles[f"boosted{depth}"].trees[0].splits) for depth in (0, 1)] == [
        0,
        1,
    ]


def test_full_fit_and_cross_validation_fits_share_cores(
    ratings, movies, users, tasks_per_fit
):
    validation.fit_and_cross_validate(
        feature_table(ratings, movies, users), {"boosted": STUMP_SETTINGS}, k=3
    )
    assert tasks_per_fit == [2] * 4
