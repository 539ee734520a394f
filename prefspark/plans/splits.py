"""Queries that split the ratings into train and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prefspark.functions.labels import side
from prefspark.jobs.split_files import write_standard_splits
from prefspark.operators import splits
from prefspark.operators.joins import label_known_ratings
from prefspark.operators.ordering import with_row_number
from prefspark.sources.scratch import materialize, new_scratch_path
from prefspark.sources.tables import read_base_tables, read_table


def standard_splits_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the five folds and two per-user holdouts as fourteen sorted datasets and return summary statistics."""
    return write_standard_splits(
        read_table(spark, data_dir, "ratings"),
        output or new_scratch_path(spark, "splits"),
    )


def per_user_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign two disjoint test sets: each user's first ten rows in file order, and their next ten."""
    ratings = read_table(spark, data_dir, "ratings").select("line_no", "user_id")
    position = col("user_position")
    split_columns = {
        f"side_{name}": side(position.between(*bounds))
        for name, bounds in splits.HOLDOUT_RANGES.items()
    }
    return with_row_number(
        ratings, ["line_no"], "user_position", within=["user_id"]
    ).withColumns(split_columns)


def capped_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's first ten rows, capping the test set at 10% of all ratings."""
    ratings = read_table(spark, data_dir, "ratings").select("line_no", "user_id")
    return splits.capped_holdout(
        ratings, *splits.HOLDOUT_RANGES["a"], max_test=ratings.count() // 10
    )


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the ratings in file order and assign each to one of five contiguous folds."""
    ratings = read_table(spark, data_dir, "ratings").select("line_no")
    numbered = with_row_number(ratings, ["line_no"], "row_position")
    return numbered.withColumn(
        "fold", splits.fold_of_position(col("row_position"), ratings.count())
    )


def sorted_fold_training_set(
    spark: SparkSession, data_dir: str, fold: int = 3
) -> DataFrame:
    """Return the ratings outside ``fold``, with row numbers ordered by user and movie."""
    train = splits.fold_training_set(
        splits.contiguous_folds(read_table(spark, data_dir, "ratings")), fold
    )
    return with_row_number(
        train.drop("fold"), ["user_id", "item_id", "line_no"], "sort_position"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 split of the labelled ratings, with exact sizes and class proportions."""
    return splits.stratified_split(_load_labels(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled ratings to five reproducible folds of equal size and class proportions."""
    return splits.stratified_folds(_load_labels(spark, data_dir))


def split_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows per standard split with a cold-start user or movie, or a user-movie pair also in training."""
    ratings = read_table(spark, data_dir, "ratings").select(
        "line_no", "user_id", "item_id"
    )
    return splits.split_overlap(
        splits.with_standard_splits(ratings), splits.standard_test_conditions()
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        label_known_ratings(*read_base_tables(spark, data_dir)).select(
            "line_no", "liked"
        )
    )
