"""Model features for user-movie pairs.

Features are consolidated into one user table and one movie table, so the pairs need only
two joins regardless of the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, isnotnull, lit

from prefspark.functions.arithmetic import percent
from prefspark.functions.genres import (
    genre_bits,
    genre_match_score,
    genre_matches,
    pack_genre_flags,
    genre_preference_percentages,
    unpack_genre_flags,
)
from prefspark.functions.labels import liked
from prefspark.functions.missing import finite_or_zero
from prefspark.functions.moments import profile_columns, rating_diff, row_moment_terms
from prefspark.operators import profiles
from prefspark.operators.joins import HotKeys, find_hot_keys, lookup, star_join
from prefspark.operators.ordering import with_point_in_time_totals
from prefspark.operators.sizing import repartition_across_cores
from prefspark.schema import FEATURES, MOVIE_PROFILE, SUBJECT_KEYS, USER_PROFILE
from prefspark.session import parallel_map, run_concurrently
from prefspark.sources.scratch import materialize
from prefspark.sources.tables import write_tables

PAIR_KEYS = ["user_id", "item_id"]


@dataclass(frozen=True)
class EntityFeatures:
    """Feature tables with one row per user or movie found in the rating history or dimension tables."""

    users: DataFrame
    movies: DataFrame

    @classmethod
    def build(
        cls,
        history: DataFrame,
        movies: DataFrame,
        users: DataFrame,
        path: str | None = None,
        hot: HotKeys | None = None,
    ) -> EntityFeatures:
        """Compute both tables from the ratings in ``history``, and write them to ``path`` if given."""
        preferences = genre_preference_percentages(col("n_known_rows"))
        user_features = (
            profiles.aggregate_user_history(history, movies, hot=hot)
            .select(
                "user_id",
                *profile_columns("user"),
                *(expr.alias(name) for name, expr in preferences.items()),
            )
            .join(
                profiles.encode_demographics(users).withColumn("is_listed", lit(True)),
                "user_id",
                "full",
            )
        )
        movie_features = profiles.rating_profiles(history, "movie").join(
            movies.select("item_id", *pack_genre_flags(), lit(True).alias("is_listed")),
            "item_id",
            "full",
        )
        if path:
            return cls(user_features, movie_features).save(path)
        return cls(
            *parallel_map(
                history.sparkSession, materialize, [user_features, movie_features]
            )
        )

    def save(self, path: str) -> EntityFeatures:
        """Write both tables and return an instance backed by the written files."""
        return EntityFeatures(
            **write_tables({"users": self.users, "movies": self.movies}, path)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EntityFeatures:
        """Read the tables written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/movies")
        )

    def for_known_pairs(
        self, pairs: DataFrame, hot: HotKeys | None = None
    ) -> DataFrame:
        """Return pairs whose user and movie are in the dimension tables, with features (null if undefined)."""
        return self._attach(
            pairs,
            self.movies.filter("is_listed"),
            self.users.filter("is_listed"),
            "inner",
            hot,
        )

    def for_any_pairs(self, pairs: DataFrame) -> DataFrame:
        """Return all pairs with their features (null if undefined)."""
        return self._attach(pairs, self.movies, self.users, "left", None)

    @staticmethod
    def _attach(
        pairs: DataFrame,
        movie_dim: DataFrame,
        user_dim: DataFrame,
        how: str,
        hot: HotKeys | None,
    ) -> DataFrame:
        dimensions = movie_dim.drop("is_listed"), user_dim.drop("is_listed")
        joined = star_join(
            repartition_across_cores(pairs),
            *dimensions,
            how,
            hot or find_hot_keys(pairs),
        )
        derived = {
            "genre_match_score": genre_match_score(),
            "rating_diff": rating_diff(),
        }
        return (
            joined.select("*", unpack_genre_flags())
            .withColumns(derived)
            .select(*pairs.columns, *FEATURES)
        )


def zero_fill(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Replace null, NaN and infinite values in ``columns`` with 0."""
    return df.withColumns({name: finite_or_zero(df.schema[name]) for name in columns})


def labelled_pairs(ratings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select each rating's line number, user and movie ids, the columns in ``keep`` and the label."""
    return ratings.select("line_no", *PAIR_KEYS, *keep, liked().alias("liked"))


def unfilled_features(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    history: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the :func:`feature_table` without replacing undefined values with 0."""
    hot = find_hot_keys(ratings)
    entity_features = EntityFeatures.build(
        ratings if history is None else history, movies, users, hot=hot
    )
    return entity_features.for_known_pairs(labelled_pairs(ratings, keep), hot)


def feature_table(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    history: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the label and the 28 features for every rating of a known user and movie.

    Profiles are computed from ``history``, which defaults to ``ratings``. That default leaks each row's
    label into its features, so evaluation metrics are optimistic; use :func:`holdout_features` to
    avoid this target leakage. ``keep`` lists additional rating columns to pass through.
    """
    return zero_fill(unfilled_features(ratings, movies, users, history, keep))


def holdout_features(
    split: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Build the feature table for ratings with a ``side`` column, using only 'train' rows for the profiles."""
    return feature_table(
        split,
        movies,
        users,
        history=split.filter(col("side") == "train"),
        keep=["side"],
    )


def candidate_features(
    candidates: DataFrame, ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return distinct candidate pairs with non-null ids, adding ``already_rated`` and zero-filled features."""
    entity_features, pairs = run_concurrently(
        ratings.sparkSession,
        lambda: EntityFeatures.build(ratings, movies, users),
        lambda: materialize(mark_rated(candidates, ratings)),
    )
    return zero_fill(entity_features.for_any_pairs(pairs))


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate user-movie pairs, dropping those with a null id."""
    return (
        pairs.select(*PAIR_KEYS)
        .filter(isnotnull("user_id") & isnotnull("item_id"))
        .distinct()
    )


def mark_rated(candidates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Deduplicate candidate pairs and add ``already_rated``, using one aggregation instead of two plus a join."""
    tagged = candidates.select(*PAIR_KEYS, lit(False).alias("is_rating")).union(
        ratings.select(*PAIR_KEYS, lit(True))
    )
    pairs = (
        tagged.filter(isnotnull("user_id") & isnotnull("item_id"))
        .groupBy(*PAIR_KEYS)
        .agg(
            bool_or("is_rating").alias("already_rated"),
            bool_and("is_rating").alias("only_rated"),
        )
    )
    return pairs.filter(~col("only_rated")).drop("only_rated")


def genre_match_scores(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Score each rated catalogue movie against the user's genre preferences, per genre and in total."""
    pairs = ratings.select("line_no", *PAIR_KEYS)
    preferences = materialize(profiles.genre_preferences(ratings, movies))
    matches = [match.alias(name) for name, match in genre_matches().items()]
    joined = star_join(
        repartition_across_cores(pairs),
        movies.select("item_id", *pack_genre_flags()),
        preferences,
    )
    score = genre_match_score().alias("genre_match_score")
    return joined.select("*", unpack_genre_flags()).select(
        *pairs.columns, *matches, score
    )


def out_of_fold_features(ratings: DataFrame) -> DataFrame:
    """Compute out-of-fold user and movie profiles for ratings with a ``fold`` column."""

    def build_out_of_fold_profile(subject: str) -> DataFrame:
        key = SUBJECT_KEYS[subject]
        totals = profiles.out_of_fold_totals(ratings.filter(isnotnull(key)), key)
        return totals.select(key, "fold", *profile_columns(subject))

    pairs = joined = ratings.select("line_no", "fold", *PAIR_KEYS)
    hot = HotKeys(pairs, *([key, "fold"] for key in PAIR_KEYS))
    for subject, key in SUBJECT_KEYS.items():
        joined = lookup(
            joined,
            build_out_of_fold_profile(subject),
            [key, "fold"],
            "line_no",
            "left",
            hot,
        )
    columns = [*USER_PROFILE, *MOVIE_PROFILE, "rating_diff"]
    return zero_fill(
        joined.withColumn("rating_diff", rating_diff()).select(
            "line_no", "fold", *columns
        ),
        columns,
    )


def point_in_time_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute profiles and genre match from strictly earlier rows, for ratings with both ids and a timestamp."""
    timestamped = repartition_across_cores(ratings.filter(isnotnull("rated_ts")))
    base_df = materialize(
        lookup(
            timestamped,
            movies.select("item_id", *pack_genre_flags()),
            "item_id",
            "line_no",
            "left",
        )
    )
    genre_measures = {
        f"n_{genre}": bit for genre, bit in genre_bits(col("genre_mask")).items()
    }
    user_measures = {
        **row_moment_terms(),
        **genre_measures,
        "n_known_rows": isnotnull("genre_mask").cast("int"),
    }

    movie_totals = with_point_in_time_totals(
        base_df, "item_id", "rated_ts", row_moment_terms(), "line_no"
    )
    with_movie = movie_totals.select(*base_df.columns, *profile_columns("movie"))
    user_totals = with_point_in_time_totals(
        with_movie, "user_id", "rated_ts", user_measures, "line_no", same_rows=base_df
    )

    score = percent(genre_match_score(weight_prefix="n_"), col("n_known_rows"))
    features = (
        user_totals.dropna(subset=PAIR_KEYS)
        .select("*", unpack_genre_flags())
        .select(
            "line_no",
            *profile_columns("user"),
            *MOVIE_PROFILE,
            score.alias("genre_match_score"),
        )
    )
    return zero_fill(features, features.columns[1:])
