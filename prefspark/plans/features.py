"""Queries that build profiles and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prefspark.models import validation
from prefspark.operators import features, joins, profiles, scaling, splits
from prefspark.schema import FEATURES
from prefspark.session import overriding
from prefspark.sources.scratch import new_scratch_path
from prefspark.sources.tables import (
    read_base_tables,
    read_table,
    read_tables,
    write_table,
)


def wide_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to its movie and user, and add the ``liked`` label."""
    return joins.denormalize_ratings(*read_base_tables(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating mean, standard deviation and count per user, with age and encoded gender for known users."""
    return profiles.user_profiles(*read_tables(spark, data_dir, "ratings", "users"))


def movie_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating mean, standard deviation and count per rated movie."""
    return profiles.rating_profiles(read_table(spark, data_dir, "ratings"), "movie")


def genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each user's rated movies in each genre."""
    return profiles.genre_preferences(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def genre_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each rated movie against the user's genre preferences, with per-genre contributions."""
    return features.genre_match_scores(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the label and 28 training features for every rating of a known user and movie."""
    features_df = features.feature_table(*read_base_tables(spark, data_dir))
    return write_table(
        features_df, f"{output or new_scratch_path(spark, 'features')}/feature_table"
    )


def training_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a stratified 80/20 split of the features, standardized on the training set and partitioned by ``side``."""
    split_df = validation.split_feature_table(*read_base_tables(spark, data_dir))
    scaler = scaling.Scaler.fit(validation.get_train_rows(split_df))
    scaled_df = scaler.transform(split_df).select("line_no", "side", "liked", *FEATURES)
    # Concurrent writers keep a file open per partition, so tasks avoid sorting wide rows by `side` and spilling.
    with overriding(spark, {"spark.sql.maxConcurrentOutputFileWriters": 4}):
        return write_table(
            scaled_df,
            f"{output or new_scratch_path(spark, 'features')}/training_matrix",
            "side",
        )


def holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features with the first 20% of the ratings file held out, so no test rating leaks into them."""
    ratings, movies, users = read_base_tables(spark, data_dir)
    return features.holdout_features(splits.head_split(ratings), movies, users)


def out_of_fold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's user and movie profiles from the other four folds."""
    return features.out_of_fold_features(
        splits.contiguous_folds(read_table(spark, data_dir, "ratings"))
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's profiles and genre match score from strictly earlier ratings."""
    return features.point_in_time_features(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 28 features for the candidate pairs to be scored, including cold-start users and movies."""
    candidates = read_table(spark, data_dir, "candidate_pairs")
    return features.candidate_features(candidates, *read_base_tables(spark, data_dir))


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaler parameters fitted with the file's first 20% held out, and statistics of the scaled holdout."""
    ratings, movies, users = read_base_tables(spark, data_dir)
    return scaling.scaler_statistics(
        features.feature_table(splits.head_split(ratings), movies, users, keep=["side"])
    )


def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's per-class means and its correlation with the label."""
    return scaling.label_correlations(
        features.feature_table(*read_base_tables(spark, data_dir))
    )
