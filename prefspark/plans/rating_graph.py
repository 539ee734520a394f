"""Queries on the bipartite user-movie rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prefspark.jobs import release
from prefspark.operators import backtest, matching, rating_graph, splits
from prefspark.sources.scratch import new_scratch_path
from prefspark.sources.tables import read_table, read_tables


def best_unrated_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated movies from the full catalogue by genre match score."""
    return matching.best_unrated_matches(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the genre-match and popularity recommenders on held-out likes from each user's first 10 ratings."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return backtest.backtest(
        splits.per_user_holdout(ratings, *splits.HOLDOUT_RANGES["a"]), movies
    )


def dense_core(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the users and movies in the rating graph's k-core (k = 20) and write their ratings."""
    return release.write_dense_core(
        read_table(spark, data_dir, "ratings"),
        output or new_scratch_path(spark, "dense-core"),
    )


def critic_and_acclaim_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user and movie rating biases, each adjusted for the other."""
    return rating_graph.rating_biases(read_table(spark, data_dir, "ratings"))
