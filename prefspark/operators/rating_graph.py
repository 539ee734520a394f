"""Iterative algorithms on the bipartite user-movie rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    pmod,
    stack,
    try_divide,
    when,
    xxhash64,
)

from prefspark.operators.distributions import union_by_subject
from prefspark.operators.features import PAIR_KEYS, distinct_pairs
from prefspark.operators.joins import (
    RepeatedLookupJoin,
    find_hot_keys,
    lookup,
    star_join,
)
from prefspark.schema import MAX_RATING, MIN_RATING, SUBJECT_KEYS
from prefspark.sources.scratch import materialize, release, supersede

LINKS_PER_BUCKET = 10_000_000
MIN_BUCKETS, MAX_BUCKETS = 32, 20_000

_NODE = ["is_user", "subject_id"]


def dense_core(ratings: DataFrame, min_partners: int = 20) -> DataFrame:
    """Return the nodes of the k-core: the largest subgraph in which every degree is at least ``min_partners``.

    Each iteration removes the low-degree nodes and decrements the degrees of their neighbours, until
    convergence. Edges are partitioned into hash buckets by node, so an iteration reads only the buckets
    of the nodes it removes. The edge table is compacted once more than half of it has lost an endpoint.
    """
    pairs = distinct_pairs(ratings.filter(isnotnull("rating")))
    both_directions = stack(
        lit(2), lit(True), "user_id", "item_id", lit(False), "item_id", "user_id"
    )
    n_buckets = min(
        max(2 * ratings.count() // LINKS_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS
    )
    bucket = pmod(xxhash64(*_NODE), lit(n_buckets))
    is_low_degree = col("n_partners") < min_partners

    def materialize_edges(edges_df: DataFrame) -> DataFrame:
        return materialize(
            edges_df.withColumn("bucket", bucket).hint("rebalance", "bucket"), "bucket"
        )

    def reverse_edges_from(source_nodes: DataFrame, edges_df: DataFrame) -> DataFrame:
        """Return the outgoing edges of ``source_nodes`` with their direction reversed."""
        return lookup(
            edges_df, source_nodes.select(*_NODE), _NODE, "partner_id", "left_semi"
        ).select(
            (~col("is_user")).alias("is_user"),
            col("partner_id").alias("subject_id"),
            col("subject_id").alias("partner_id"),
        )

    edges = materialize_edges(pairs.select(both_directions.alias(*_NODE, "partner_id")))
    nodes = materialize(edges.groupBy(*_NODE).agg(count("*").alias("n_partners")))
    n_stored_edges = None
    while True:
        n_active_edges, affected_buckets = nodes.agg(
            F.sum("n_partners"), collect_set(when(is_low_degree, bucket))
        ).first()
        if not affected_buckets:
            break
        n_stored_edges = n_stored_edges or n_active_edges
        if 2 * n_active_edges < n_stored_edges:
            stale_edges = edges
            edges = materialize_edges(
                reverse_edges_from(nodes, reverse_edges_from(nodes, edges))
            )
            n_stored_edges = n_active_edges
            release(stale_edges)
        removed_nodes = materialize(nodes.filter(is_low_degree))
        removed_edges = reverse_edges_from(
            removed_nodes, edges.filter(col("bucket").isin(affected_buckets))
        )
        remaining_nodes = (
            nodes.filter(~is_low_degree)
            .join(removed_edges.groupBy(*_NODE).count(), _NODE, "left")
            .fillna(0, ["count"])
        )
        updated_degree = (col("n_partners") - col("count")).alias("n_partners")
        nodes = supersede(nodes, remaining_nodes.select(*_NODE, updated_degree))
        release(removed_nodes)
    release(edges)
    subject = when(col("is_user"), "user").otherwise("movie")
    return nodes.select(subject.alias("subject"), "subject_id", "n_partners")


def filter_to_subgraph(df: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the rows whose user and movie are both in ``members`` (``subject``, ``subject_id``)."""
    ids_by_subject = {
        subject: members.filter(col("subject") == subject).select(
            col("subject_id").alias(key)
        )
        for subject, key in SUBJECT_KEYS.items()
    }
    return star_join(
        df, ids_by_subject["movie"], ids_by_subject["user"], "left_semi"
    ).select(*df.columns)


def rating_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Compute the bias-adjusted mean rating of each movie and each user.

    Each iteration sets every movie bias to its damped mean residual given the user biases, then fits
    the user biases given the movie biases. ``adjusted_mean`` is the global mean plus the final bias.
    """
    if iterations < 1:
        raise ValueError("The biases need at least one iteration")
    valid_ratings = ratings.dropna(subset=PAIR_KEYS).filter(
        col("rating").between(MIN_RATING, MAX_RATING)
    )
    edges = materialize(
        valid_ratings.groupBy(*PAIR_KEYS).agg(
            count("*").alias("n"), F.sum("rating").alias("total")
        )
    )
    global_mean = edges.agg(try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0

    def fit_biases(key: str, edges_with_other_bias: DataFrame) -> DataFrame:
        residual_sum = F.sum(col("total") - col("n") * (global_mean + col("bias")))
        agg_exprs = [
            F.sum("n").alias("n_ratings"),
            (residual_sum / (F.sum("n") + damping)).alias("bias"),
        ]
        return edges_with_other_bias.groupBy(key).agg(*agg_exprs)

    def select_adjusted_means(key: str, biases: DataFrame) -> DataFrame:
        return biases.select(
            col(key).alias("subject_id"),
            "n_ratings",
            (global_mean + col("bias")).alias("adjusted_mean"),
        )

    hot_keys = find_hot_keys(edges)
    edges_by_user, edges_by_movie = (
        RepeatedLookupJoin(edges, join_key, PAIR_KEYS, hot_keys, summed_by=group_key)
        for join_key, group_key in (PAIR_KEYS, PAIR_KEYS[::-1])
    )
    with edges_by_user, edges_by_movie:
        movie_biases = materialize(
            fit_biases("item_id", edges.withColumn("bias", lit(0.0)))
        )
        user_biases = materialize(
            fit_biases("user_id", edges_by_movie.join(movie_biases))
        )
        for _ in range(iterations - 1):
            movie_biases = supersede(
                movie_biases, fit_biases("item_id", edges_by_user.join(user_biases))
            )
            user_biases = supersede(
                user_biases, fit_biases("user_id", edges_by_movie.join(movie_biases))
            )
    return union_by_subject(
        {
            "user": select_adjusted_means("user_id", user_biases),
            "movie": select_adjusted_means("item_id", movie_biases),
        }
    )
