"""Data quality checks to run on the base tables before downstream processing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from prefspark.jobs.load_files import DUPLICATE_KEYS
from prefspark.operators import features, joins, quality
from prefspark.schema import BASE_TABLES, FEATURES
from prefspark.sources.tables import read_base_tables, read_table, read_tables

_IDENTITIES = {
    **DUPLICATE_KEYS,
    "rating_feed": ["event_id"],
    "candidate_pairs": features.PAIR_KEYS,
}


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the three base tables and the denormalized ratings table."""
    tables = read_base_tables(spark, data_dir)
    tables_by_name = {
        **dict(zip(BASE_TABLES, tables)),
        "wide_ratings": joins.denormalize_ratings(*tables),
    }
    return quality.table_shapes(
        {name: df.drop("line_no") for name, df in tables_by_name.items()}
    )


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of ratings, movies and users, with per-table totals."""
    counts = (
        quality.missing_counts(df.drop("line_no")).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in zip(BASE_TABLES, read_base_tables(spark, data_dir))
    )
    return reduce(DataFrame.union, counts)


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's duplicate rows by ID, or by all values if it has no ID, excluding first occurrences."""
    counts = (
        quality.duplicate_count(df, keys).select(
            lit(name).alias("table_name"), "duplicates"
        )
        for (name, keys), df in zip(
            _IDENTITIES.items(), read_tables(spark, data_dir, *_IDENTITIES)
        )
    )
    return reduce(DataFrame.union, counts)


def duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated ratings with the number of extra copies of each."""
    return quality.duplicate_rows(read_table(spark, data_dir, "ratings"))


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-movie pairs with multiple ratings rows; more than one distinct rating indicates a conflict."""
    return quality.repeated_pairs(read_table(spark, data_dir, "ratings"))


def invalid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings below 1 or above 5. Null ratings count as missing, not invalid."""
    return quality.out_of_range(read_table(spark, data_dir, "ratings"))


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ratings dropped by the user and movie joins: nine rows, one per combination of join key statuses."""
    return quality.join_loss(*read_base_tables(spark, data_dir))


def non_finite_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model feature's missing and infinite values, which are replaced with 0 before training."""
    return quality.non_finite_counts(
        features.unfilled_features(*read_base_tables(spark, data_dir)), FEATURES
    )
