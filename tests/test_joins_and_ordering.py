"""Tests for operators that avoid single-task bottlenecks from skewed keys and global ordering."""

from __future__ import annotations

import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from prefspark.operators import ordering
from prefspark.operators.joins import (
    HotKeys,
    RepeatedLookupJoin,
    denormalize_ratings,
    lookup,
)
from prefspark.operators.ordering import (
    RangeBuckets,
    with_row_number,
    with_exclusive_prefix_sums,
    top_k_per_group,
    with_point_in_time_totals,
)
from prefspark.operators.selection import OrderStatistics
from prefspark.operators.sizing import (
    repartition_across_cores,
    fits_broadcast_threshold,
)
from prefspark.sources.tables import read_base_tables, create_local_df
from tests.awkward_tables import LONG_MAX, LONG_MIN
from tests.support import assert_same_rows, physical_plan, sample_dir

N_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: key 1 and the null key each hold a third of the rows, and half share one timestamp."""
    key = when(col("id") % 3 == 0, 1).when(col("id") % 3 == 1, col("id") % 500)
    time = (
        when(col("id") % 2 == 0, 77)
        .otherwise(pmod(F.hash("id"), lit(5000)))
        .cast("long")
    )
    return spark.range(N_ROWS).select(
        xxhash64("id").alias("line_no"), key.alias("key"), time.alias("time")
    )


def max_group_size(df, *columns):
    return df.groupBy(*columns).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, without_broadcasts, how):
    lookup_df = spark.range(1, 300).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    assert_same_rows(
        lookup(skewed, lookup_df, "key", "line_no", how),
        skewed.join(lookup_df, "key", how),
    )


def test_repeated_lookup_shuffles_only_lookup_table(spark, skewed, without_broadcasts):
    lookup_df = spark.range(1, 300).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    with RepeatedLookupJoin(skewed, "key", "line_no") as facts:
        assert_same_rows(facts.join(lookup_df), skewed.join(lookup_df, "key"))
        plan = physical_plan(facts.join(lookup_df))
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_salting_splits_hot_and_null_keys_into_small_groups(skewed):
    hot_keys = HotKeys(skewed, "key", "time")
    for key in ("key", "time"):
        assert (
            max_group_size(hot_keys.spread(skewed, key, "line_no"), key, "_piece")
            < N_ROWS / 16
        )


def test_salted_join_count_reads_only_join_keys_and_row_key(spark, without_broadcasts):
    plan = physical_plan(
        denormalize_ratings(*read_base_tables(spark, sample_dir())).groupBy().count()
    )
    assert set(
        re.findall(r"(\w+):\w+[,>]", " ".join(re.findall(r"ReadSchema: \S+", plan)))
    ) == {"line_no", "user_id", "item_id"}


def test_movie_text_is_shuffled_only_with_movies_table(spark, without_broadcasts):
    plan = physical_plan(denormalize_ratings(*read_base_tables(spark, sample_dir())))
    assert re.findall(r"SortMergeJoin \[(\w+)#", plan) == ["item_id", "user_id"]


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast_threshold(spark.range(1000))
    assert not fits_broadcast_threshold(spark.range(10**9))


def test_only_medium_tables_are_repartitioned_across_cores(spark):
    partition_counts = [
        repartition_across_cores(spark.range(n, numPartitions=1)).rdd.getNumPartitions()
        for n in (10, 10**5, 10**9)
    ]
    assert partition_counts == [1, spark.sparkContext.defaultParallelism, 1]


@pytest.mark.parametrize(
    ("within", "order"),
    [
        ([], ["line_no"]),
        (["key"], ["line_no"]),
        ([], ["key", "time", "line_no"]),
    ],
)
def test_row_numbers_match_window_function(skewed, within, order):
    expected = skewed.withColumn(
        "n", row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("long")
    )
    assert_same_rows(
        with_row_number(skewed.repartition(5), order, "n", within), expected
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_exclusive_prefix_sums_match_window_function(skewed, within):
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("time", "line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumn(
        "start", coalesce(F.sum("time").over(preceding_window), lit(0))
    )
    assert_same_rows(
        with_exclusive_prefix_sums(
            skewed, ["time"], {"start": col("time")}, within, ["line_no"]
        ),
        expected,
    )


def test_row_numbering_handles_thousands_of_bucket_boundaries(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 10)
    numbered_df = with_row_number(skewed, ["line_no"], "n")
    assert tuple(numbered_df.agg(count_distinct("n"), F.max("n")).first()) == (
        N_ROWS,
        N_ROWS,
    )


def test_range_buckets_split_hot_keys(skewed):
    assert (
        max_group_size(
            RangeBuckets(skewed, ["key"], ["line_no"]).assign(skewed), "key", "_slice"
        )
        < N_ROWS / 16
    )


def test_point_in_time_totals_exclude_rows_with_same_timestamp(skewed):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumn(
        "total", coalesce(F.sum("time").over(preceding_window), lit(0))
    )
    assert_same_rows(
        with_point_in_time_totals(
            skewed, "key", "time", {"total": col("time")}, "line_no"
        ),
        expected,
    )


def test_top_k_applies_limit_before_shuffle(skewed):
    plan = physical_plan(top_k_per_group(skewed, ["key"], ["line_no"], 10, "n"))
    assert "row_number(), 10, Partial" in plan


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(LONG_MIN, LONG_MAX), min_size=1, max_size=12))
@example([LONG_MIN, LONG_MAX, 0, 0, 0, -1, 1, 2**62, 2**62 + 1, 2**62 + 2, 2**62 + 3])
def test_order_statistics_match_sorted_values(spark, values):
    statistics = OrderStatistics(
        create_local_df(spark, zip(values), "value long"), col("value")
    )
    actual = statistics.values_at((None, rank) for rank in range(1, len(values) + 1))
    assert list(actual.values()) == sorted(values)


def test_rejects_out_of_range_rank(spark):
    with pytest.raises(ValueError, match="rank"):
        OrderStatistics(spark.range(3), col("id")).values_at([(None, 4)])
