"""Queries that describe how ratings, users, movies and genres are distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prefspark.jobs import exploration
from prefspark.operators import distributions, joins, profiles
from prefspark.schema import SUBJECT_KEYS
from prefspark.sources.scratch import new_scratch_path
from prefspark.sources.tables import read_base_tables, read_table, read_tables


def exploratory_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return moments, exact quartiles and outlier counts for rating, activity, popularity and age, plus sparsity.

    Also writes the rating distribution, the histograms, the genre totals and the gender shares.
    """
    return exploration.write_exploration(
        *read_base_tables(spark, data_dir),
        output or new_scratch_path(spark, "exploration"),
    )


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of ratings and their distinct users and movies, and the rating matrix sparsity."""
    return distributions.matrix_sparsity(read_table(spark, data_dir, "ratings"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each rating value, ordered by value."""
    return exploration.rating_distribution(read_table(spark, data_dir, "ratings"))


def movie_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rated movies by ratings row count, including those not in the catalogue; ties share a rank."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    movie_counts = distributions.value_counts(ratings, "item_id").join(
        movies.select("item_id", "title"), "item_id", "left"
    )
    ranking = distributions.rank_by_count(movie_counts, "n_rows", "popularity_rank")
    return ranking.select("item_id", "title", "n_rows", "popularity_rank")


def activity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and movies whose rating count is outside the IQR fences."""
    ratings = read_table(spark, data_dir, "ratings")
    counts_by_subject = {
        subject: distributions.value_counts(ratings, key).withColumnRenamed(
            key, "subject_id"
        )
        for subject, key in SUBJECT_KEYS.items()
    }
    return distributions.iqr_outliers(
        distributions.union_by_subject(counts_by_subject), "n_rows"
    )


def distribution_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-width histograms of user activity, movie popularity and age, each with its mean."""
    values = exploration.charted_values(
        *read_tables(spark, data_dir, "ratings", "users")
    )
    return distributions.histogram(
        distributions.frequency_table(values), exploration.HISTOGRAM_BINS
    )


def genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by their number of movies in the catalogue."""
    return exploration.genre_ranking(read_table(spark, data_dir, "movies"))


def gender_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count, percentage and rank for each gender value."""
    return exploration.gender_shares(read_table(spark, data_dir, "users"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the liked/not-liked class balance for ratings of known users and movies."""
    return distributions.class_balance(
        joins.label_known_ratings(*read_base_tables(spark, data_dir))
    )


def genre_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's rating and user counts, rating mean and standard deviation, like rate and sparsity."""
    return profiles.genre_rating_profile(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def demographic_like_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return like rates by genre, gender and ten-year age bucket."""
    return profiles.demographic_like_rates(*read_base_tables(spark, data_dir))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top 10 movies by mean rating, among those with at least 20 valid ratings."""
    return profiles.top_movies_per_genre(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
