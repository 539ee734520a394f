"""Recommend each user's top unrated movies by genre match, without a user-movie cross join.

Movies with identical genre flags form a *genre group* (the ``shelf`` column). They have the same
score for any user, so only their position by id within the group (``place``) matters. The search
therefore selects the few groups that can contribute to a user's top k, then takes the first unrated
positions from each. The result is exact over the whole catalogue.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
)

from prefspark.operators import shelf_search
from prefspark.operators.joins import HotKeys, lookup
from prefspark.operators.ordering import with_row_number, top_k_per_group
from prefspark.operators.sizing import repartition_across_cores
from prefspark.schema import GENRE_FLAGS
from prefspark.session import share
from prefspark.sources.scratch import materialize, supersede
from prefspark.sources.tables import create_local_df

cloudpickle.register_pickle_by_value(shelf_search)

# Approximate number of genre groups per broadcast page (about 60 MB). Binary flags fit in one page.
SHELVES_PER_PAGE = 2 ** len(GENRE_FLAGS)

# Users are searched in blocks whose sum of k + n_rated is roughly this size.
REACH_PER_BLOCK = 20_000

_TASTES = [f"taste_{flag}" for flag in GENRE_FLAGS]


def best_unrated_matches(
    ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` unrated movies by genre match for each user who rated a catalogue movie."""
    groups, positions = _group_movies_by_genres(movies)
    rated = _get_rated_positions(ratings, positions)
    candidate_groups = _select_candidate_groups(
        repartition_across_cores(
            materialize(_aggregate_user_genre_counts(rated, groups))
        ),
        groups,
        k,
    )
    candidates = _expand_to_unrated_movies(candidate_groups, rated, positions, k)
    top_k = top_k_per_group(
        candidates, ["user_id"], [desc("points"), "item_id"], k, "list_position"
    )
    score = 100.0 * col("points") / col("n_rows")
    return top_k.select(
        "user_id", "list_position", "item_id", score.alias("genre_match_score")
    )


def most_popular_unrated(
    ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` unrated movies by rating count for each user who rated a catalogue movie.

    The whole catalogue is treated as one group, ordered by descending popularity and then id.
    """
    rating_counts = movies.select("item_id").join(
        ratings.groupBy("item_id").count(), "item_id", "left"
    )
    grouped_movies = materialize(
        rating_counts.select(
            "item_id",
            lit(0).alias("shelf"),
            (-coalesce("count", lit(0))).alias("descending"),
        )
    )
    positions = supersede(
        grouped_movies,
        with_row_number(grouped_movies, ["descending", "item_id"], "place").drop(
            "descending"
        ),
    )
    rated = _get_rated_positions(ratings, positions)
    candidate_groups = (
        rated.select("user_id", "shelf")
        .distinct()
        .withColumn("n_movies", lit(positions.count()))
    )
    top_k = top_k_per_group(
        _expand_to_unrated_movies(candidate_groups, rated, positions, k),
        ["user_id"],
        ["place"],
        k,
        "list_position",
    )
    return top_k.select("user_id", "list_position", "item_id")


def _get_rated_positions(ratings: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the group, position and rating count (``n_rows``) per user and rated catalogue movie."""
    user_item_counts = (
        ratings.where(isnotnull("user_id"))
        .groupBy("user_id", "item_id")
        .agg(F.count("*").alias("n_rows"))
    )
    return materialize(
        lookup(
            user_item_counts,
            positions,
            "item_id",
            "user_id",
            hot=HotKeys(ratings, "item_id"),
        ).drop("item_id")
    )


def _expand_to_unrated_movies(
    choices: DataFrame, rated: DataFrame, positions: DataFrame, k: int
) -> DataFrame:
    """Expand each (user, group) row in ``choices`` to the user's first ``k`` unrated movies in that group."""
    # The j-th unrated position in a group is j plus the number of rated positions before it.
    unrated_positions = array(
        *(coalesce(col("skipped")[j], lit(0)) + (j + 1) for j in range(k))
    )
    candidates = materialize(
        choices.join(_count_skipped_positions(rated, k), ["user_id", "shelf"], "left")
        .withColumn("place", explode(unrated_positions))
        .where(col("place") <= col("n_movies"))
        .drop("skipped", "n_movies")
    )
    return lookup(candidates, positions, ["shelf", "place"], "user_id")


def _group_movies_by_genres(movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the genre groups, keyed by their lowest movie id, and each movie's group and position."""
    movie_flags = movies.select("item_id", *GENRE_FLAGS).fillna(0)
    groups = materialize(
        movie_flags.groupBy(*GENRE_FLAGS).agg(
            F.min("item_id").alias("shelf"), F.count("*").alias("n_movies")
        )
    )
    grouped_movies = materialize(
        lookup(movie_flags, groups, GENRE_FLAGS, "item_id").select("item_id", "shelf")
    )
    return groups, materialize(
        with_row_number(grouped_movies, ["item_id"], "place", within=["shelf"])
    )


def _aggregate_user_genre_counts(rated: DataFrame, groups: DataFrame) -> DataFrame:
    """Count each user's total ratings, ratings per genre and distinct rated movies."""
    genre_counts = (
        F.sum((col(flag) == 1).cast("int") * col("n_rows")) for flag in GENRE_FLAGS
    )
    return (
        lookup(rated, groups.drop("n_movies"), "shelf", ["user_id", "place"])
        .groupBy("user_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_rated"),
            *(count.alias(name) for count, name in zip(genre_counts, _TASTES)),
        )
    )


def _count_skipped_positions(rated: DataFrame, k: int) -> DataFrame:
    """Count the rated positions before each of the first ``k`` unrated positions, per user and group."""
    numbered = with_row_number(
        rated.drop("n_rows"), ["place"], "nth_rated", within=["user_id", "shelf"]
    )
    n_unrated_before = col("place") - col("nth_rated")
    skipped = array(*(count_if(n_unrated_before <= j) for j in range(k)))
    return (
        numbered.where(n_unrated_before < k)
        .groupBy("user_id", "shelf")
        .agg(skipped.alias("skipped"))
    )


def _select_candidate_groups(
    user_profiles: DataFrame, groups: DataFrame, k: int
) -> DataFrame:
    """Select the genre groups that can contribute to each user's top ``k``, one page of groups at a time."""
    n_pages = max(math.ceil(groups.count() / SHELVES_PER_PAGE), 1)
    pages = (
        groups.where(pmod(F.hash("shelf"), lit(n_pages)) == page)
        for page in range(n_pages)
    )
    return reduce(
        DataFrame.union, (_search_group_page(user_profiles, page, k) for page in pages)
    )


def _search_group_page(user_profiles: DataFrame, page: DataFrame, k: int) -> DataFrame:
    """Search one page of genre groups and materialize each user's candidate groups.

    A user's top ``k`` unrated movies are always among their top ``k + n_rated`` movies overall.
    """
    output_schema = "user_id long, n_rows long, shelf long, n_movies long, points long"
    page_table = page.toArrow()
    if not len(page_table):
        return create_local_df(user_profiles.sparkSession, [], output_schema)
    flags = np.column_stack([page_table[flag].to_numpy() for flag in GENRE_FLAGS])
    tree = shelf_search.GenreGroupTree(
        page_table["shelf"].to_numpy(), page_table["n_movies"].to_numpy(), flags
    )
    broadcast_tree = share(user_profiles.sparkSession, tree)
    genre_count_columns = _TASTES
    block_size = REACH_PER_BLOCK

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group_tree = broadcast_tree.value
        for batch in batches:
            for _, users in batch.groupby(
                (k + batch["n_rated"]).cumsum() // block_size
            ):
                user_idx, group_idx, scores = group_tree.search(
                    users[genre_count_columns].to_numpy(),
                    k + users["n_rated"].to_numpy(),
                )
                yield users[["user_id", "n_rows"]].iloc[user_idx].assign(
                    shelf=group_tree.names[group_idx],
                    n_movies=group_tree.sizes[group_idx],
                    points=scores,
                )

    candidate_groups = materialize(
        user_profiles.mapInPandas(search_batches, output_schema)
    )
    broadcast_tree.destroy()
    return candidate_groups
