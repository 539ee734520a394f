"""Approximate queries that trade a bounded error for a much smaller shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prefspark.jobs.exploration import charted_values
from prefspark.operators import features, sketches
from prefspark.schema import SUBJECT_KEYS
from prefspark.sources.tables import read_base_tables, read_table, read_tables

CONTINUOUS_FEATURES = (
    "user_avg_rating",
    "user_rating_std",
    "movie_avg_rating",
    "movie_rating_std",
    "genre_match_score",
    "rating_diff",
)
TAILS_AND_QUARTILES = (1, 25, 50, 75, 99)


def approx_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, movies and rated pairs, and the rating matrix sparsity."""
    return sketches.approx_sparsity(read_table(spark, data_dir, "ratings"))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences for activity, popularity and age, with exact outlier counts."""
    return sketches.approx_fences(
        charted_values(*read_tables(spark, data_dir, "ratings", "users"))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail percentiles and quartiles of features whose cardinality is too high for exact quantiles."""
    features_df = features.feature_table(*read_base_tables(spark, data_dir))
    return sketches.approx_quantiles(
        features_df, CONTINUOUS_FEATURES, TAILS_AND_QUARTILES
    )


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct user counts per genre."""
    return sketches.approx_genre_audience(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters (users and movies with at least 0.5% of all ratings) with estimated counts."""
    return sketches.approx_heavy_keys(
        read_table(spark, data_dir, "ratings"), SUBJECT_KEYS
    )
