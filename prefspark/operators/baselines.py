"""Baseline rules that predict a like from a mean rating, used to benchmark trained models.

A rule gives all rows of one user or movie the same prediction, so it is scored on per-key aggregates
without joining back to the ratings.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    when,
)

from prefspark.functions.arithmetic import floor_div
from prefspark.functions.genres import genre_mask, genre_names
from prefspark.functions.labels import liked
from prefspark.operators.evaluation import fill_missing_groups, outcome_counts
from prefspark.operators.joins import star_join
from prefspark.operators.profiles import (
    out_of_fold_totals,
    rating_moments,
    rating_totals,
)
from prefspark.schema import MAX_RATING, MIN_RATING
from prefspark.sources.scratch import materialize
from prefspark.sources.tables import create_local_df

# The grouping key for each rule's mean rating, and the minimum mean that predicts a like.
RULES = {"user_mean": "user_id", "movie_mean": "item_id"}
RULE_THRESHOLD = Fraction(7, 2)


def mean_rule(key: str, threshold: Fraction = RULE_THRESHOLD) -> Column:
    """Return 1 if the key is non-null and its mean rating is at least ``threshold``, else 0, using exact arithmetic."""
    meets_threshold = (
        col("rating_sum") * threshold.denominator
        >= col("n_ratings") * threshold.numerator
    )
    return when(_has_mean(key) & meets_threshold, 1).otherwise(0)


def predict_liked_movies(ratings: DataFrame) -> DataFrame:
    """Return the movies for which the movie-mean rule predicts a like, with ``prediction`` set to 1."""
    predictions = rating_moments(ratings, "item_id").select(
        "item_id", mean_rule("item_id").alias("prediction")
    )
    return predictions.filter(col("prediction") == 1)


def rule_outcomes(ratings: DataFrame) -> DataFrame:
    """Return confusion matrix counts for each rule, fitted and evaluated on all ratings."""
    counts = _count_rule_outcomes(lambda key: rating_totals(ratings, key))
    return fill_missing_groups(
        counts, create_local_df(ratings.sparkSession, zip(RULES), "model string")
    )


def rule_fold_outcomes(folds_df: DataFrame, k: int) -> DataFrame:
    """Return confusion matrix counts for each rule on each of ``k`` folds, fitted on the other folds."""
    counts = _count_rule_outcomes(lambda key: out_of_fold_totals(folds_df, key), "fold")
    groups = create_local_df(
        folds_df.sparkSession, product(RULES, range(1, k + 1)), "model string, fold int"
    )
    return fill_missing_groups(counts, groups)


def threshold_outcomes(ratings: DataFrame, key: str = "item_id") -> DataFrame:
    """Return a rule's confusion matrix counts for each rating threshold in steps of 0.1, aggregating the ratings once."""
    min_tenths = 10 * MIN_RATING
    max_tenths = 10 * MAX_RATING
    mean_tenths = when(
        _has_mean(key), floor_div(10 * col("rating_sum"), col("n_ratings"))
    )
    max_threshold_met = least(
        greatest(mean_tenths, lit(min_tenths - 1)), lit(max_tenths)
    ).cast("int")
    class_counts = (
        rating_totals(ratings, key)
        .groupBy(max_threshold_met.alias("threshold_tenths"))
        .agg(
            F.sum("n_liked").alias("liked"),
            F.sum(col("n_rows") - col("n_liked")).alias("other"),
        )
    )
    thresholds = create_local_df(
        ratings.sparkSession,
        zip(range(min_tenths - 1, max_tenths + 1)),
        "threshold_tenths int",
    )
    window = Window.orderBy("threshold_tenths")
    positive_window = window.rowsBetween(0, Window.unboundedFollowing)
    negative_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        fill_missing_groups(class_counts, thresholds)
        .select(
            "threshold_tenths",
            F.sum("liked").over(positive_window).alias("tp"),
            F.sum("other").over(positive_window).alias("fp"),
            F.sum("liked").over(negative_window).alias("fn"),
            F.sum("other").over(negative_window).alias("tn"),
        )
        .filter(col("threshold_tenths") >= min_tenths)
    )


def segment_outcomes(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return confusion matrix counts for the movie-mean rule per gender, occupation and genre."""
    catalogue = movies.select("item_id", genre_mask().alias("genre_mask"))
    movie_predictions = materialize(
        catalogue.join(predict_liked_movies(ratings), "item_id", "left").fillna(
            0, ["prediction"]
        )
    )
    joined_df = star_join(
        ratings.select("line_no", "user_id", "item_id", liked().alias("liked")),
        movie_predictions,
        users.select("user_id", "gender", "occupation"),
    )
    segment_values = concat(
        array("gender", "occupation"), genre_names(col("genre_mask"))
    )
    segments = joined_df.select(
        "liked",
        "prediction",
        posexplode(segment_values).alias("place", "segment_value"),
    )
    segment_kind = (
        when(col("place") == 0, "gender")
        .when(col("place") == 1, "occupation")
        .otherwise("genre")
    )
    return outcome_counts(
        segments, [segment_kind.alias("segment_kind"), "segment_value"]
    )


def _has_mean(key: str) -> Column:
    return isnotnull(key) & (col("n_ratings") > 0)


def _count_rule_outcomes(
    get_totals: Callable[[str], DataFrame], *group_cols: str
) -> DataFrame:
    class_counts = posexplode(array(col("n_rows") - col("n_liked"), "n_liked")).alias(
        "liked", "n"
    )
    predictions = (
        get_totals(key).select(
            lit(model).alias("model"),
            *group_cols,
            mean_rule(key).alias("prediction"),
            class_counts,
        )
        for model, key in RULES.items()
    )
    return outcome_counts(
        reduce(DataFrame.union, predictions), ["model", *group_cols], weight="n"
    )
