"""Tests that train/test splits have exact sizes, are reproducible and are written in the documented order."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from prefspark.jobs.split_files import sort_interactions, split_rating_files
from prefspark.operators import sizing, splits
from prefspark.plans import splits as plans
from prefspark.plans.shared_sql import KNOWN_RATINGS, LIKED
from tests.support import (
    assert_same_rows,
    read_part_files,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    to_pandas,
)


def make_labelled_df(spark, n_rows, n_liked):
    return spark.range(n_rows).select(
        col("id").alias("line_no"), (col("id") < n_liked).cast("int").alias("liked")
    )


def held_out_lines(split_df):
    return [
        line_no
        for line_no, in collect_sorted_rows(
            split_df.where(col("side") == "test"), "line_no"
        )
    ]


@pytest.fixture
def many_parts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_per_user_holdout_respects_range_and_cap(ratings):
    assert held_out_lines(splits.per_user_holdout(ratings, 2, 3)) == [3, 5, 6, 9, 10]
    assert held_out_lines(splits.capped_holdout(ratings, 1, 1, max_test=3)) == [1, 2, 4]
    for no_cap in (0, 99):
        assert held_out_lines(
            splits.capped_holdout(ratings, 1, 1, max_test=no_cap)
        ) == [1, 2, 4, 7]


@pytest.mark.parametrize("n_rows", [1, 3, 13])
def test_contiguous_folds_with_few_rows(spark, n_rows):
    folds = collect_sorted_rows(
        splits.contiguous_folds(make_labelled_df(spark, n_rows, 0)), "line_no", "fold"
    )
    assert folds == [(line_no, 1 + line_no * 5 // n_rows) for line_no in range(n_rows)]


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 5, 1: 5}, {0: 1, 1: 1}),
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({0: 1, 1: 2}, {0: 0, 1: 1}),
        ({1: 15}, {1: 3}),
        ({}, {}),
    ],
)
def test_class_quotas_use_largest_remainder_method(sizes, quotas):
    assert splits.class_quotas(sizes, 0.2) == quotas


def test_stratified_split_is_exact_random_and_reproducible(spark):
    df = make_labelled_df(spark, 20_003, 7001)
    split_df = splits.stratified_split(df)
    test_pdf = to_pandas(split_df).query("side == 'test'")
    assert test_pdf["liked"].value_counts().to_dict() == {0: 2601, 1: 1400}
    assert (test_pdf["line_no"] // 2001).value_counts().between(330, 470).all()
    assert_same_rows(splits.stratified_split(df.repartition(7)), split_df)
    assert held_out_lines(splits.stratified_split(df, seed=1)) != sorted(
        test_pdf["line_no"]
    )


@pytest.mark.parametrize(("n_rows", "n_liked"), [(6, 3), (1004, 502), (17, 0)])
def test_stratified_folds_are_balanced(spark, n_rows, n_liked):
    folds_pdf = to_pandas(
        splits.stratified_folds(make_labelled_df(spark, n_rows, n_liked))
    )
    counts = pd.crosstab(folds_pdf["fold"], folds_pdf["liked"], margins=True).drop(
        "All"
    )
    assert list(counts.index) == [1, 2, 3, 4, 5]
    assert (counts.max() - counts.min() <= 1).all()


def test_stratified_splits_cover_all_labelled_ratings(spark, awkward_dir):
    expected = run_sql(
        f"SELECT line_no, {LIKED} AS liked FROM {KNOWN_RATINGS}", awkward_dir
    )
    split_df = plans.stratified_split(spark, awkward_dir)
    assert_same_rows(split_df.drop("side"), expected)
    assert len(held_out_lines(split_df)) == math.ceil(len(expected) / 5)
    folds_df = plans.stratified_folds(spark, awkward_dir)
    assert_same_rows(folds_df.where(col("fold").between(1, 5)).drop("fold"), expected)


def test_standard_split_outputs_are_sorted_and_match_summary(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BYTES_PER_TASK", 1000)
    stale_dir = tmp_path / "fold2" / "test" / "_temporary"
    stale_dir.mkdir(parents=True)
    summary = plans.standard_splits_job(spark, awkward_dir, str(tmp_path)).collect()
    assert len(summary) == 14 and not stale_dir.exists()
    for row in summary:
        lines = read_part_files(tmp_path / row.split_name / row.side).splitlines()
        records = [
            [int(field) if field else -math.inf for field in line.split(b"\t")]
            for line in lines
        ]
        pairs = [fields[:2] for fields in records]
        assert pairs == sorted(pairs)
        assert len(records) == row.n_rows
        assert (
            sum(rating for _, _, rating, _ in records if rating != -math.inf)
            == row.rating_sum
        )


def test_holdout_files_preserve_all_lines_and_are_overwritten_on_rerun(
    spark, tmp_path, many_parts
):
    # The malformed lines are synthetic test data.
    (tmp_path / "b").write_bytes(b"7\ta\n007\tb\n\n 7 \xe9\r\n")
    (tmp_path / "a").write_bytes(b"\t\n7\n007 c\n")
    paths = [str(tmp_path / "b"), str(tmp_path / "a")]
    split_rating_files(spark, str(tmp_path), 1, 10, 0, paths)
    assert read_part_files(tmp_path / "train") == b""
    split_rating_files(spark, str(tmp_path), 2, 3, 3, paths)
    assert read_part_files(tmp_path / "test") == b" 7 \xe9\r\n\t\n7\n"
    assert read_part_files(tmp_path / "train") == b"7\ta\n007\tb\n\n007 c\n"


def test_split_overlap_scales_shuffle_partitions_with_row_count(spark, monkeypatch):
    original_supersede = splits.supersede
    original_conf = spark.conf.getAll
    partition_counts = []

    def spy_supersede(*dfs):
        partition_counts.append(sizing.shuffle_partitions(spark))
        return original_supersede(*dfs)

    monkeypatch.setattr(splits, "supersede", spy_supersede)
    monkeypatch.setattr(sizing, "NARROW_ROWS_PER_TASK", 10)
    df = spark.range(200).withColumns({"user_id": col("id") % 150, "item_id": lit(1)})
    assert collect_sorted_rows(splits.split_overlap(df, {"head": col("id") < 60})) == [
        ("head", 60, 10, 0, 50)
    ]
    assert partition_counts == [20] and spark.conf.getAll == original_conf


def test_single_shuffle_partitions_and_sorts_rows_despite_user_skew(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr("prefspark.operators.ordering.NARROW_ROWS_PER_TASK", 500)
    line_no = col("id")
    user_id = when(line_no % 3 == 0, 7).when(line_no % 3 == 1, line_no % 100)
    df = spark.range(6000).select(
        line_no.alias("line_no"),
        user_id.alias("user_id"),
        (F.hash(line_no) % 9).alias("item_id"),
    )
    sorted_df = sort_interactions(splits.with_standard_splits(df))
    assert "SortMergeJoin" not in physical_plan(
        sorted_df
    ) and "rangepartitioning" not in physical_plan(sorted_df)
    actual = to_pandas(sorted_df.withColumn("task", spark_partition_id()))
    assert actual.equals(
        actual.sort_values(["user_id", "item_id", "line_no"], na_position="first")
    )
    assert (
        actual["user_position"]
        == actual.groupby("user_id", dropna=False)["line_no"].rank().clip(upper=21)
    ).all()
    assert actual["task"].value_counts().max() < 1000
