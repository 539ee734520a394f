"""End-to-end tests for training, validation and scoring, using small tree ensembles."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, lit
from prefspark.models import boosting, forest, like_model, validation
from prefspark.models.boosting import BoostingSettings
from prefspark.models.forest import ForestSettings
from prefspark.models.like_model import LikeModel
from prefspark.operators.features import feature_table
from prefspark.plans.features_sql import CANDIDATE_FEATURES
from prefspark.plans.shared_sql import RATINGS_WITH_SPLITS
from prefspark.schema import FEATURES
from prefspark.sources.tables import read_base_tables, read_table
from tests.support import collect_sorted_rows, run_sql, sample_dir, to_pandas

SMALL_MODEL_SETTINGS = {
    "random_forest": ForestSettings(n_trees=15),
    "boosted_trees": BoostingSettings(n_trees=4, max_depth=3),
}
BOOSTING_SETTINGS = SMALL_MODEL_SETTINGS["boosted_trees"]


@pytest.fixture
def small_query(spark, monkeypatch):
    """Return a function that runs a predefined query on the sample tables with the small ensembles."""
    for name, settings in SMALL_MODEL_SETTINGS.items():
        monkeypatch.setitem(like_model.MODELS, name, settings)
    return lambda query: to_pandas(query(spark, sample_dir()))


@pytest.fixture(scope="module")
def split(spark):
    return validation.split_feature_table(*read_base_tables(spark, sample_dir()))


@pytest.fixture(scope="module")
def fitted(split):
    return like_model.fit_models(validation.get_train_rows(split), SMALL_MODEL_SETTINGS)


def accuracy_gain_over_majority(confusion_counts):
    """Return the pooled accuracy minus the majority-class baseline."""
    tp, fp, fn, tn = (confusion_counts[name].sum() for name in ("tp", "fp", "fn", "tn"))
    return (tp + tn - max(tp + fn, fp + tn)) / (tp + fp + fn + tn)


def known_rows_by(column):
    sql = f"""SELECT {column}, count(*) AS n, count(*) FILTER (rating >= 4) AS n_liked
              FROM {RATINGS_WITH_SPLITS} JOIN movies USING (item_id) JOIN users USING (user_id) GROUP BY 1 ORDER BY 1"""
    return run_sql(sql, sample_dir()).to_pandas().set_index(column)


@pytest.mark.parametrize("name", SMALL_MODEL_SETTINGS)
def test_reloaded_model_produces_identical_scores(spark, split, fitted, tmp_path, name):
    assert not LikeModel.saved_at(spark, str(tmp_path))
    fitted[name].save(spark, str(tmp_path))
    original_scores, reloaded_scores = (
        collect_sorted_rows(model.predict(split), "line_no", "like_probability")
        for model in (fitted[name], LikeModel.load(spark, str(tmp_path)))
    )
    assert (
        LikeModel.saved_at(spark, str(tmp_path)) and original_scores == reloaded_scores
    )


def test_boosting_is_independent_of_cluster_size(split, monkeypatch):
    monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", 500)
    features = [col(name) for name in FEATURES]
    scores = []
    for n_cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        trainer_args = (
            split.repartition(n_cores),
            features,
            "liked",
            "line_no",
            BOOSTING_SETTINGS,
            split.count(),
            lit(0),
        )
        with boosting.BoostingTrainer(*trainer_args) as trainer:
            scores.append(
                collect_sorted_rows(
                    trainer.fit().with_probability(split, features, "p"), "line_no", "p"
                )
            )
    assert scores[0] == scores[1]


@pytest.mark.parametrize("name", SMALL_MODEL_SETTINGS)
@pytest.mark.parametrize("n_rows", [0, 1])
def test_model_without_splits_predicts_constant_probability(
    spark, split, tmp_path, name, n_rows
):
    LikeModel.fit(
        split.orderBy("line_no").limit(n_rows), SMALL_MODEL_SETTINGS[name]
    ).save(spark, str(tmp_path))
    model = LikeModel.load(spark, str(tmp_path))
    [(probability,)] = collect_sorted_rows(
        model.predict(split).select("like_probability").distinct()
    )
    assert 0 <= probability <= 1 and set(model.importances().values()) == {0}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivery")
    for entity in ("rating", "movie", "user"):
        lines = pq.read_table(f"{sample_dir('sf0.01')}/{entity}_lines.parquet").sort_by(
            "line_no"
        )["raw_line"]
        (input_dir / f"{entity}s.txt").write_bytes(
            b"".join(line + b"\n" for line in lines.to_pylist())
        )
    return input_dir


def test_feature_values_are_counted_once_for_all_models(
    ratings, movies, users, monkeypatch
):
    scans = []
    original_value_cells = boosting.value_cells
    for module in (like_model, boosting, forest):
        monkeypatch.setattr(
            module,
            "value_cells",
            lambda *args: scans.append(args) or original_value_cells(*args),
        )
    features_df = feature_table(ratings, movies, users).withColumn("fold", lit(0))
    with like_model.TrainingSet(features_df, SMALL_MODEL_SETTINGS) as training_set:
        assert (training_set.n_rows, len(scans)) == (10, 1)
