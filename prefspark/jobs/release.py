"""Jobs that publish filtered subsets of the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from prefspark.operators import rating_graph
from prefspark.operators.distributions import value_counts
from prefspark.operators.joins import find_hot_keys, lookup
from prefspark.operators.ordering import with_row_number
from prefspark.operators.quality import table_shapes
from prefspark.sources.scratch import materialize
from prefspark.sources.tables import write_table, write_tables

DEMOGRAPHICS = ("age", "gender", "occupation", "zip_code")


def write_cleaned_release(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    output: str,
    min_ratings: int = 20,
) -> DataFrame:
    """Write the users with complete demographics and at least ``min_ratings`` ratings, plus their ratings and movies.

    Only non-null ratings of movies in the catalogue are counted and kept. Users and movies get sequential
    ids from 1, ordered by their original ids, which are preserved as ``source_user_id`` and ``source_item_id``.
    Returns the written ratings.
    """
    hot_keys = find_hot_keys(ratings)
    non_null_ratings = ratings.filter(isnotnull("rating"))
    valid_ratings = lookup(
        non_null_ratings,
        movies.select("item_id"),
        "item_id",
        "line_no",
        "left_semi",
        hot_keys,
    )
    active_users = value_counts(valid_ratings, "user_id").filter(
        col("n_rows") >= min_ratings
    )
    complete_users = users
    for name in DEMOGRAPHICS:
        complete_users = complete_users.filter(col(name).cast("string") != "")

    release_users = _assign_new_ids(
        complete_users.join(active_users, "user_id", "left_semi"), "user_id"
    )
    release_ratings = lookup(
        valid_ratings,
        release_users.select("user_id", "new_user_id"),
        "user_id",
        "line_no",
        hot=hot_keys,
    )
    release_movies = _assign_new_ids(
        movies.join(release_ratings.select("item_id").distinct(), "item_id"), "item_id"
    )
    release_ratings = lookup(
        release_ratings,
        release_movies.select("item_id", "new_item_id"),
        "item_id",
        "line_no",
        hot=hot_keys,
    )

    release_tables = {
        "ratings": _select_with_new_ids(
            release_ratings, ratings.columns, "user_id", "item_id"
        ),
        "users": _select_with_new_ids(release_users, users.columns, "user_id"),
        "movies": _select_with_new_ids(release_movies, movies.columns, "item_id"),
    }
    written_tables = write_tables(release_tables, output)
    write_table(table_shapes(written_tables), f"{output}/row_counts")
    return written_tables["ratings"]


def write_dense_core(
    ratings: DataFrame, output: str, min_degree: int = 20
) -> DataFrame:
    """Write the vertices of the rating graph's k-core and the non-null ratings between them, and return the vertices."""
    core_vertices = rating_graph.dense_core(ratings, min_degree)
    core_ratings = rating_graph.filter_to_subgraph(
        ratings.filter(isnotnull("rating")), core_vertices
    )
    return write_tables({"members": core_vertices, "ratings": core_ratings}, output)[
        "members"
    ]


def _assign_new_ids(df: DataFrame, key: str) -> DataFrame:
    return materialize(with_row_number(materialize(df), [key], f"new_{key}"))


def _select_with_new_ids(df: DataFrame, columns: list[str], *keys: str) -> DataFrame:
    remapped_columns = (
        col(f"new_{name}").alias(name) if name in keys else name for name in columns
    )
    return df.select(
        *remapped_columns, *(col(key).alias(f"source_{key}") for key in keys)
    )
