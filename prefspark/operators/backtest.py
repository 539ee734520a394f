"""Offline evaluation of recommenders against the movies that users liked in held-out ratings."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, avg, col, count, least, lit, log2, sequence

from prefspark.functions.arithmetic import sum_or_zero
from prefspark.functions.labels import liked
from prefspark.operators.features import PAIR_KEYS, mark_rated
from prefspark.operators.joins import lookup
from prefspark.operators.matching import best_unrated_matches, most_popular_unrated
from prefspark.operators.sizing import limit_task_size
from prefspark.session import parallel_map
from prefspark.sources.scratch import materialize

# Takes ratings, movies and k, and returns top-k recommendations as ``user_id``, ``list_position`` and ``item_id``.
Recommender = Callable[[DataFrame, DataFrame, int], DataFrame]

RECOMMENDERS: Mapping[str, Recommender] = {
    "genre_match": best_unrated_matches,
    "popularity": most_popular_unrated,
}


def backtest(
    split_df: DataFrame,
    movies: DataFrame,
    recommenders: Mapping[str, Recommender] = RECOMMENDERS,
    k: int = 10,
) -> DataFrame:
    """Return one row of :func:`compute_ranking_metrics` per ``recommender``, each given only the training ratings.

    A user's targets are the catalogue movies that they liked in a 'test' row and have no 'train' row
    for. Only users with a target and a 'train' row for a catalogue movie are evaluated.
    """
    with limit_task_size(split_df.sparkSession, split_df.count()):
        return materialize(_compare_recommenders(split_df, movies, recommenders, k))


def _compare_recommenders(
    split_df: DataFrame,
    movies: DataFrame,
    recommenders: Mapping[str, Recommender],
    k: int,
) -> DataFrame:
    is_train = col("side") == "train"
    ratings = materialize(
        split_df.select("line_no", *PAIR_KEYS, liked().alias("liked"), "side")
    )
    catalogue_ratings = lookup(
        ratings, movies.select("item_id"), "item_id", "line_no", "left_semi"
    )
    test_likes = mark_rated(
        catalogue_ratings.filter(~is_train & (col("liked") == 1)),
        ratings.filter(is_train),
    )
    train_users = catalogue_ratings.filter(is_train).select("user_id").distinct()
    targets = materialize(
        test_likes.filter(~col("already_rated"))
        .join(train_users, "user_id")
        .select(*PAIR_KEYS)
    )

    def evaluate_recommender(name: str) -> DataFrame:
        recommendations = recommenders[name](ratings.filter(is_train), movies, k)
        return compute_ranking_metrics(recommendations, targets, k).select(
            lit(name).alias("recommender"), "*"
        )

    return reduce(
        DataFrame.union,
        parallel_map(split_df.sparkSession, evaluate_recommender, recommenders),
    )


def compute_ranking_metrics(
    recommendations: DataFrame, targets: DataFrame, k: int = 10
) -> DataFrame:
    """Return one row with the hit count, distinct movies recommended, and mean precision, recall and NDCG at ``k``.

    Only users with ``targets`` count, scoring 0 if they have no recommendations. With no users, the means are null.
    """
    target_counts = targets.groupBy("user_id").agg(count("*").alias("n_targets"))
    eligible_recs = materialize(
        recommendations.select(*PAIR_KEYS, "list_position").join(
            target_counts, "user_id", "left_semi"
        )
    )
    hits = (
        eligible_recs.join(targets, PAIR_KEYS)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_hits"),
            F.sum(_dcg_discount(col("list_position"))).alias("gain"),
        )
    )
    ideal_positions = sequence(lit(1), least("n_targets", lit(k)))
    ideal_dcg = aggregate(
        ideal_positions, lit(0.0), lambda acc, position: acc + _dcg_discount(position)
    )
    return (
        target_counts.join(hits, "user_id", "left")
        .fillna(0)
        .agg(
            count("*").alias("n_users"),
            sum_or_zero(col("n_hits")).alias("n_hits"),
            lit(eligible_recs.select("item_id").distinct().count())
            .cast("long")
            .alias("n_movies_listed"),
            avg(col("n_hits") / k).alias(f"precision_at_{k}"),
            avg(col("n_hits") / col("n_targets")).alias(f"recall_at_{k}"),
            avg(col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )
    )


def _dcg_discount(position: Column) -> Column:
    return 1 / log2(position + 1)
