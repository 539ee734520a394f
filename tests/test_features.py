"""Tests for feature values, data leakage and feature scaling."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from prefspark.operators import features, profiles, splits
from prefspark.operators.scaling import Scaler
from prefspark.plans import features as plans
from prefspark.plans.features_sql import FEATURE_TABLE
from prefspark.schema import FEATURES
from prefspark.sources.tables import create_local_df
from tests.awkward_tables import INT_MAX
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, to_pandas


def with_rating(ratings, line_no, rating):
    return ratings.withColumn(
        "rating", when(col("line_no") == line_no, rating).otherwise(col("rating"))
    )


def test_feature_values_for_ten_ratings(ratings, movies, users):
    table = to_pandas(features.feature_table(ratings, movies, users)).sort_values(
        "line_no"
    )
    assert list(table["liked"]) == [1, 1, 0, 0, 1, 0, 0, 0, 1, 1]
    assert list(table["gender_encoded"]) == [1, 0, 1, 0, 1, 0, 0, 1, 0, 0]
    assert list(table["genre_match_score"]) == pytest.approx(
        [75, 100, 25, 150, 75, 100 / 3, 200, 0, 150, 100]
    )
    assert list(table["rating_diff"]) == pytest.approx(
        [0.75, 1.25, 1.5, 1 / 6, 1 / 6, 1, 1.25, 1.5, 0.75, 1 / 3]
    )
    assert list(table.iloc[6][list(FEATURES[:7])]) == pytest.approx(
        [3, 0, 1, 4.25, math.sqrt(11 / 12), 4, 61]
    )


def test_identical_large_ratings_have_zero_stddev(spark):
    large_ratings = create_local_df(
        spark, [(1, INT_MAX)] * 5, "user_id long, rating int"
    )
    assert collect_sorted_rows(profiles.rating_profiles(large_ratings, "user")) == [
        (1, INT_MAX, 0.0, 5)
    ]


def test_holdout_features_do_not_leak_test_ratings(ratings, movies, users):
    before, after = (
        features.holdout_features(splits.head_split(df), movies, users).drop("liked")
        for df in (ratings, with_rating(ratings, 1, 1))
    )
    assert_same_rows(before, after)


def test_out_of_fold_features_do_not_leak_same_fold_ratings(ratings):
    before, after = (
        set(
            collect_sorted_rows(
                features.out_of_fold_features(splits.contiguous_folds(df))
            )
        )
        for df in (ratings, with_rating(ratings, 1, INT_MAX))
    )
    assert before != after
    assert all(fold != 1 for _, fold, *_ in before ^ after)


def test_point_in_time_features_do_not_leak_future_ratings(ratings, movies):
    is_early = col("line_no") <= 6
    assert_same_rows(
        features.point_in_time_features(ratings, movies).where(is_early),
        features.point_in_time_features(ratings.where(is_early), movies),
    )


def test_scaler_uses_population_stddev_and_only_centers_constant_columns(spark):
    train = create_local_df(spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "a int, b double")
    scaled = Scaler.fit(train, ["a", "b"]).transform(
        create_local_df(spark, [(4, 2.1)], "a int, b double")
    )
    assert tuple(scaled.first()) == pytest.approx((math.sqrt(6), 2.0))


def test_training_matrix_scales_features_with_train_split_statistics(
    spark, awkward_dir, tmp_path
):
    matrix = (
        to_pandas(plans.training_matrix(spark, awkward_dir, str(tmp_path)))
        .set_index("line_no")
        .sort_index()
    )
    table = (
        run_sql(FEATURE_TABLE, awkward_dir)
        .to_pandas()
        .set_index("line_no")
        .sort_index()
    )
    assert matrix["liked"].equals(table["liked"])

    values = table[list(FEATURES)].astype(float)
    train = values[matrix["side"] == "train"]
    expected = (values - train.mean()) / train.std(ddof=0).where(
        train.nunique() > 1, 1.0
    )
    np.testing.assert_allclose(matrix[list(FEATURES)], expected, rtol=1e-9, atol=1e-9)
    assert spark.read.parquet(
        str(tmp_path / "training_matrix/side=train")
    ).count() == len(train)
    assert spark.read.parquet(
        str(tmp_path / "training_matrix/side=test")
    ).count() == math.ceil(len(table) / 5)


def test_training_matrix_writes_both_splits_without_sorting(
    spark, awkward_dir, tmp_path
):
    matrix = plans.training_matrix(spark, awkward_dir, str(tmp_path))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "training_matrix" in write_plan and ") Sort" not in write_plan
    row_counts = [
        (name, len(pq.read_table(tmp_path / "training_matrix" / f"side={name}")))
        for name in ("test", "train")
    ]
    assert row_counts == collect_sorted_rows(matrix.groupBy("side").count())
