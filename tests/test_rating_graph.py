"""Tests for k-core and match search edge cases not covered by the reference SQL comparison on the shared tables."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql.functions import spark_partition_id

from prefspark.operators import joins, matching, rating_graph
from prefspark.operators.shelf_search import GenreGroupTree
from prefspark.plans import rating_graph as plans
from prefspark.plans.rating_graph_sql import BEST_UNRATED_MATCHES
from prefspark.schema import GENRE_FLAGS
from prefspark.sources.tables import create_local_df
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def make_ratings_df(spark, pairs):
    rows = [(line_no, *pair, 3) for line_no, pair in enumerate(pairs)]
    return create_local_df(
        spark, rows, "line_no long, user_id long, item_id long, rating int"
    )


def test_dense_core_iteratively_prunes_attached_chain(spark):
    core_edges = list(product([1, 2], [1, 2]))
    chain_edges = [(user, movie) for user in range(3, 8) for movie in (user - 1, user)]
    members_df = rating_graph.dense_core(
        make_ratings_df(spark, core_edges + chain_edges + core_edges), min_partners=2
    )
    assert collect_sorted_rows(members_df) == [
        ("movie", 1, 2),
        ("movie", 2, 2),
        ("user", 1, 2),
        ("user", 2, 2),
    ]


def test_later_pruning_iterations_read_few_edges(spark, monkeypatch):
    row_counts = []

    def spy_lookup(facts_df, *args):
        row_counts.append(facts_df.count())
        return joins.lookup(facts_df, *args)

    monkeypatch.setattr(rating_graph, "lookup", spy_lookup)
    ring_edges = [
        (user, (user + offset) % 1000) for user in range(1000) for offset in range(3)
    ]
    assert (
        rating_graph.dense_core(
            make_ratings_df(spark, [*ring_edges, (-1, 0), (-1, -1)]), min_partners=2
        ).count()
        == 2000
    )
    assert len(row_counts) == 2 and max(row_counts) < len(ring_edges) / 5


def test_search_cost_per_user_is_sublinear_in_genre_group_count(monkeypatch):
    rng = np.random.default_rng(0)
    original_bounds = GenreGroupTree.bounds
    node_counts = []
    preferences = rng.poisson(rng.exponential(4, (50, 18)))

    def spy_bounds(tree, preferences, nodes):
        node_counts[-1] += len(nodes)
        return original_bounds(tree, preferences, nodes)

    monkeypatch.setattr(GenreGroupTree, "bounds", spy_bounds)
    for n_groups in (2**12, 2**18):
        node_counts.append(0)
        flags = rng.permutation(2**18)[:n_groups, None] >> np.arange(18) & 1
        tree = GenreGroupTree(np.arange(n_groups), np.ones(n_groups, dtype=int), flags)
        user_indices, group_indices, _ = tree.search(
            preferences, np.full(len(preferences), 20)
        )
        assert list(tree.names[group_indices[user_indices == 7]]) == list(
            np.argsort(-flags @ preferences[7], kind="stable")[:20]
        )
    assert node_counts[1] < 2 * node_counts[0] < len(preferences) * 2**11


def test_finds_unrated_matches_regardless_of_rated_movie_count(spark):
    schema = "item_id long, " + ", ".join(f"{flag} int" for flag in GENRE_FLAGS)
    movies_df = create_local_df(
        spark, [(movie, 1, *[0] * 17) for movie in range(500)], schema
    )
    pairs = [(1, movie) for movie in range(500) if movie not in (250, 499)] + [
        (2, movie) for movie in range(500)
    ]
    assert collect_sorted_rows(
        matching.best_unrated_matches(make_ratings_df(spark, pairs), movies_df)
    ) == [(1, 1, 250, 100), (1, 2, 499, 100)]


def test_matches_are_unchanged_when_genre_groups_span_multiple_pages(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(matching, "SHELVES_PER_PAGE", 20)
    monkeypatch.setattr(matching, "REACH_PER_BLOCK", 100)
    assert_same_rows(
        plans.best_unrated_matches(spark, awkward_dir),
        run_sql(BEST_UNRATED_MATCHES, awkward_dir),
    )


def test_each_aggregation_key_spans_few_partitions(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "FACTS_PER_TASK", 300)
    facts_df = make_ratings_df(spark, product(range(60), range(60)))
    with joins.RepeatedLookupJoin(
        facts_df, "user_id", "line_no", summed_by="item_id"
    ) as facts_by_user:
        joined_df = facts_by_user.join(spark.range(60).toDF("user_id")).select(
            "item_id", spark_partition_id().alias("task")
        )
        item_partitions = collect_sorted_rows(joined_df)
    assert (
        len(item_partitions) == 3600
        and len({partition_id for _, partition_id in item_partitions})
        > joins.MIN_TASKS_PER_BAND
    )
    assert len(set(item_partitions)) <= 60 * joins.MIN_TASKS_PER_BAND
