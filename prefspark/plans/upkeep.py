"""Queries that publish or update stored tables. Merges are idempotent for the same ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prefspark.jobs import merges, release
from prefspark.sources.scratch import new_scratch_path
from prefspark.sources.tables import read_base_tables, read_tables


def cleaned_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish users with complete demographics and at least 20 ratings; return their ratings with old and new ids."""
    published = release.write_cleaned_release(
        *read_base_tables(spark, data_dir), output or new_scratch_path(spark, "release")
    )
    return published.select(
        "line_no",
        col("source_user_id").alias("user_id"),
        col("source_item_id").alias("item_id"),
        "rating",
        "rated_ts",
        col("user_id").alias("new_user_id"),
        col("item_id").alias("new_item_id"),
    )


def users_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the incoming user file into a stored copy of the users; return all users with their ``change_kind``."""
    users, lines = read_tables(spark, data_dir, "users", "user_lines")
    table = merges.dimension_table(
        spark, output or new_scratch_path(spark, "users"), "users"
    )
    table.initialize(users)
    changes = merges.merge_dimension_file(table, "users", lines, users).select(
        "user_id", "change_kind"
    )
    return (
        table.read()
        .join(changes, "user_id", "left")
        .fillna("unchanged", ["change_kind"])
    )


def movies_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the incoming movie file into a stored catalogue; return the changes with affected user counts."""
    movies, lines, ratings = read_tables(
        spark, data_dir, "movies", "movie_lines", "ratings"
    )
    table = merges.dimension_table(
        spark, output or new_scratch_path(spark, "movies"), "movies"
    )
    table.initialize(movies)
    return merges.catalogue_impact(
        merges.merge_dimension_file(table, "movies", lines, movies), ratings
    )


def latest_ratings_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the historical ratings, merge in the feed and return the latest rating per user-movie pair."""
    history, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    current_ratings = merges.CurrentRatings(
        spark, output or new_scratch_path(spark, "current-ratings")
    )
    current_ratings.initialize(history)
    current_ratings.merge(feed)
    return current_ratings.read()


def movie_profiles_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize movie profiles from the historical ratings, then update them incrementally from the feed."""
    history, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    profiles = merges.MovieProfiles(
        spark, output or new_scratch_path(spark, "movie-profiles")
    )
    profiles.initialize(history)
    profiles.merge(feed)
    return profiles.read()
