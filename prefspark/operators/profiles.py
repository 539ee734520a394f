"""Aggregate rating statistics for users, movies and genres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    when,
)

from prefspark.functions.arithmetic import floor_div, percent, sparsity
from prefspark.functions.genres import (
    genre_bits,
    genre_mask,
    genre_names,
    genre_preference_percentages,
)
from prefspark.functions.labels import encode_category, liked
from prefspark.functions.moments import (
    MOMENTS,
    mean_rating,
    profile_columns,
    rating_std,
    sum_moments,
)
from prefspark.operators.joins import HotKeys, with_genre_mask
from prefspark.operators.ordering import top_k_per_group
from prefspark.schema import GENDER_CODES, GENRES, MAX_RATING, MIN_RATING, SUBJECT_KEYS
from prefspark.sources.tables import create_local_df


def rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate rating moments, row count and like count per key, including null keys."""
    return ratings.groupBy(*keys).agg(
        *sum_moments(), count("*").alias("n_rows"), F.sum(liked()).alias("n_liked")
    )


def out_of_fold_totals(ratings_with_folds: DataFrame, key: str) -> DataFrame:
    """Compute :func:`rating_totals` per key and ``fold``, replacing the moments with out-of-fold moments."""
    key_window = Window.partitionBy(key)
    return rating_totals(ratings_with_folds, key, "fold").withColumns(
        {name: F.sum(name).over(key_window) - col(name) for name in MOMENTS}
    )


def rating_moments(ratings: DataFrame, key: str) -> DataFrame:
    """Aggregate rating moments for each non-null key."""
    return ratings.filter(isnotnull(key)).groupBy(key).agg(*sum_moments())


def rating_profiles(ratings: DataFrame, subject: str) -> DataFrame:
    """Compute the rating mean, sample standard deviation and count per 'user' or 'movie'."""
    key = SUBJECT_KEYS[subject]
    return rating_moments(ratings, key).select(key, *profile_columns(subject))


def encode_demographics(users: DataFrame) -> DataFrame:
    """Return each user's age and encoded gender. Unmapped genders are encoded as null."""
    return users.select(
        "user_id",
        "age",
        encode_category("gender", GENDER_CODES).alias("gender_encoded"),
    )


def user_profiles(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Build a profile for each user in ``ratings``, left-joined to :func:`encode_demographics`."""
    return rating_profiles(ratings, "user").join(
        encode_demographics(users), "user_id", "left"
    )


def aggregate_user_history(
    ratings: DataFrame,
    movies: DataFrame,
    genres: Sequence[str] = GENRES,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute rating moments, ``n_known_rows`` and ``n_<genre>`` per user in a single aggregation.

    The moments cover all of a user's ratings; the counts only include rows whose movie is in ``movies``.
    """
    user_ratings = ratings.filter(isnotnull("user_id")).select(
        "line_no", "user_id", "item_id", "rating"
    )
    ratings_with_genres = with_genre_mask(user_ratings, movies, "left", genres, hot)
    return (
        ratings_with_genres.withColumn("_genres", coalesce("genre_mask", lit(0)))
        .groupBy("user_id")
        .agg(
            *sum_moments(),
            count("genre_mask").alias("n_known_rows"),
            *(
                F.sum(bit).alias(f"n_{genre}")
                for genre, bit in genre_bits(col("_genres"), genres).items()
            ),
        )
    )


def genre_preferences(
    ratings: DataFrame, movies: DataFrame, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Compute the percentage of each user's rating rows in each genre, counting only known movies."""
    pct_cols = genre_preference_percentages(col("n_known_rows"), genres)
    return (
        aggregate_user_history(ratings, movies, genres)
        .withColumns(pct_cols)
        .select("user_id", "n_known_rows", *pct_cols)
    )


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode ``genre_mask`` into one row per genre, with the genre name in ``genre``."""
    return df.withColumn("genre", explode(genre_names(col("genre_mask"))))


def genre_rating_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute counts, rating mean and standard deviation, like rate and sparsity for every genre.

    Ratings are pre-aggregated by movie and by user before the genres are exploded.
    """
    movie_genres = movies.select("item_id", genre_mask().alias("genre_mask"))
    per_movie = rating_totals(ratings, "item_id").join(movie_genres, "item_id")
    genre_totals = (
        explode_genres(per_movie)
        .groupBy("genre")
        .agg(
            count("*").alias("n_movies"),
            *(F.sum(name).alias(name) for name in (*MOMENTS, "n_rows", "n_liked")),
        )
    )
    pairs = ratings.filter(isnotnull("user_id")).select("line_no", "user_id", "item_id")
    per_user = (
        with_genre_mask(pairs, movies)
        .groupBy("user_id")
        .agg(bit_or("genre_mask").alias("genre_mask"))
    )
    user_counts = (
        explode_genres(per_user).groupBy("genre").agg(count("*").alias("n_users"))
    )

    genres = create_local_df(ratings.sparkSession, zip(GENRES), "genre string")
    report = genres.join(broadcast(genre_totals), "genre", "left").join(
        broadcast(user_counts), "genre", "left"
    )
    count_cols = ["n_rows", "n_users", "n_movies"]
    return report.fillna(0, count_cols).select(
        "genre",
        *count_cols,
        mean_rating().alias("mean_rating"),
        rating_std().alias("rating_std"),
        percent(col("n_liked"), col("n_rows")).alias("liked_pct"),
        sparsity(*map(col, count_cols)).alias("sparsity"),
    )


def demographic_like_rates(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute row, user and like counts and the like rate by genre, gender group and age decade."""
    labelled_ratings = ratings.select(
        "line_no", "user_id", "item_id", liked().alias("liked")
    )
    per_user = (
        explode_genres(with_genre_mask(labelled_ratings, movies))
        .groupBy("user_id", "genre")
        .agg(count("*").alias("n_rows"), F.sum("liked").alias("n_liked"))
    )
    user_segments = users.select(
        "user_id",
        when(col("gender").isin(*GENDER_CODES), col("gender"))
        .otherwise("other")
        .alias("gender_group"),
        (10 * floor_div(col("age"), 10)).alias("age_decade"),
    )
    segment_totals = (
        per_user.join(user_segments, "user_id")
        .groupBy("genre", "gender_group", "age_decade")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_users"),
            F.sum("n_liked").alias("n_liked"),
        )
    )
    return segment_totals.withColumn(
        "liked_pct", percent(col("n_liked"), col("n_rows"))
    )


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = 20
) -> DataFrame:
    """Return each genre's top ``k`` movies by mean rating, requiring at least ``min_ratings`` valid ratings."""
    valid_ratings = ratings.filter(col("rating").between(MIN_RATING, MAX_RATING))
    movie_moments = rating_moments(valid_ratings, "item_id").filter(
        col("n_ratings") >= min_ratings
    )
    movie_genres = movies.select("item_id", "title", genre_mask().alias("genre_mask"))
    candidates = explode_genres(movie_moments.join(movie_genres, "item_id")).withColumn(
        "mean_rating", mean_rating()
    )
    order_by = [desc("mean_rating"), desc("n_ratings"), "item_id"]
    top_movies = top_k_per_group(candidates, ["genre"], order_by, k, "genre_position")
    return top_movies.select(
        "genre", "genre_position", "item_id", "title", "mean_rating", "n_ratings"
    )
