"""Jobs that write train and test sets as text files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    decode,
    explode,
    getbit,
    isnotnull,
    lit,
    regexp_extract,
    when,
)

from prefspark.functions.arithmetic import sum_columns, sum_or_zero
from prefspark.functions.labels import side
from prefspark.operators import splits
from prefspark.schema import RATINGS
from prefspark.session import parallel_map
from prefspark.sources.delimited import ENCODING, write_delimited
from prefspark.sources.lines import read_lines, write_lines
from prefspark.sources.tables import create_local_df

SIDES = ("train", "test")

_FIRST_TOKEN = r"[^ \t\n\x0B\f\r]+"


def split_rating_files(
    spark: SparkSession,
    output: str,
    start: int,
    stop: int,
    max_test: int,
    paths: str | Sequence[str],
) -> DataFrame:
    """Split raw lines into ``output/test`` and ``output/train``, preserving their content and order.

    The first token of a line identifies its user. Each user's lines ``start`` to ``stop`` are held out until
    the test set has ``max_test`` lines (0 for no cap). A rerun overwrites both datasets. Returns every
    line's position, user and side.
    """
    user_token = regexp_extract(decode("raw_line", ENCODING), _FIRST_TOKEN, 0)
    lines = read_lines(spark, paths).withColumn("user_token", user_token)
    split_lines = splits.capped_holdout(lines, start, stop, max_test, key="user_token")

    def write_side(name: str) -> None:
        write_lines(
            split_lines.filter(col("side") == name),
            f"{output}/{name}",
            mode="overwrite",
        )

    parallel_map(spark, write_side, SIDES)
    return split_lines.select(
        col("line_no").alias("line_position"), "user_token", "side"
    )


def write_standard_splits(ratings: DataFrame, output: str) -> DataFrame:
    """Write train and test sets for the five folds and two holdouts, and return a summary of all fourteen.

    Each dataset is a directory ``output/<split>/<side>`` of tab-separated part files that, in filename
    order, are sorted by user and movie. All are filtered from one cached, sorted DataFrame. A rerun
    overwrites them, including partial output from an interrupted run. No intermediate tables are written.
    """
    dataset_filters = {
        (name, side_name): side(is_test) == side_name
        for name, is_test in splits.standard_test_conditions().items()
        for side_name in SIDES
    }
    sorted_ratings = sort_interactions(splits.with_standard_splits(ratings)).persist()

    def write_dataset(dataset_key: tuple[str, str]) -> None:
        subset = sorted_ratings.filter(dataset_filters[dataset_key]).select(
            *RATINGS.names
        )
        write_delimited(subset, "/".join([output, *dataset_key]), mode="overwrite")

    try:
        summary = _summarize_splits(sorted_ratings, dataset_filters)
        parallel_map(ratings.sparkSession, write_dataset, dataset_filters)
        return summary
    finally:
        sorted_ratings.unpersist()


def sort_interactions(ratings: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Sort numerically by user and movie, nulls first. ``line_no`` lets Spark split a skewed pair across partitions.

    Without ``n_partitions``, the input must already be range-partitioned in ascending order, and no shuffle occurs.
    """
    sort_keys = ["user_id", "item_id", "line_no"]
    range_partitioned = (
        ratings
        if n_partitions is None
        else ratings.repartitionByRange(n_partitions, *sort_keys)
    )
    return range_partitioned.sortWithinPartitions(*sort_keys)


def _summarize_splits(
    ratings: DataFrame, dataset_filters: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Compute the row count, distinct id counts and rating sum per dataset in a single scan.

    A row's dataset membership is encoded as a bitmask. An id's membership is the bitwise OR of its rows' masks.
    """
    with_membership = ratings.withColumn(
        "sets",
        sum_columns(
            condition.cast("int") * 2**bit
            for bit, condition in enumerate(dataset_filters.values())
        ),
    )
    keys = [col("user_id"), col("item_id"), col("sets")]
    groups = with_membership.groupingSets([[key] for key in keys], *keys).agg(
        bit_or("sets").alias("all_sets"),
        count("*").alias("n_rows"),
        F.sum("rating").alias("rating_sum"),
    )
    is_mask_group = isnotnull("sets")
    set_bits = F.filter(
        lit(list(range(len(dataset_filters)))), lambda bit: getbit("all_sets", bit) == 1
    )
    mask_totals = groups.groupBy("all_sets").agg(
        sum_or_zero(when(is_mask_group, col("n_rows"))).alias("n_rows"),
        count("user_id").alias("n_users"),
        count("item_id").alias("n_movies"),
        sum_or_zero(when(is_mask_group, col("rating_sum"))).alias("rating_sum"),
    )
    dataset_totals = (
        mask_totals.withColumn("bit", explode(set_bits))
        .groupBy("bit")
        .sum(*mask_totals.columns[1:])
    )
    stats_by_bit = {bit: stats for bit, *stats in dataset_totals.collect()}
    summary = [
        (*dataset_key, *stats_by_bit.get(bit, [0] * 4))
        for bit, dataset_key in enumerate(dataset_filters)
    ]
    summary_schema = "split_name string, side string, n_rows long, n_users long, n_movies long, rating_sum long"
    return create_local_df(ratings.sparkSession, summary, summary_schema)
