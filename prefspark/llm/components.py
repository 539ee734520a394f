"""Connected components of a graph stored as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from prefspark.operators.joins import lookup
from prefspark.sources.scratch import materialize, release, supersede


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges between ``a`` and ``b``.

    Roots have no row of their own. Each iteration hooks every node to its smallest neighbour, compresses
    paths and contracts the resulting trees. This at least halves the node count every two iterations.
    """
    edges_df = materialize(_normalize_edges(edges_df))
    roots_df = None
    while roots_df is None or not edges_df.isEmpty():
        parents_df = _compress_paths(
            edges_df.groupBy(col("b").alias("node")).agg(F.min("a").alias("root"))
        )
        edges_df = supersede(
            edges_df,
            _normalize_edges(
                _replace_with_parents(
                    _replace_with_parents(edges_df, "a", "b", parents_df),
                    "b",
                    "a",
                    parents_df,
                )
            ),
        )
        if roots_df is None:
            roots_df = parents_df
        else:
            roots_df = supersede(
                roots_df,
                _replace_with_parents(roots_df, "root", "node", parents_df).unionByName(
                    parents_df
                ),
            )
            release(parents_df)
    release(edges_df)
    return roots_df.drop("moved")


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered_df.filter(col("a") < col("b")).distinct()


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    """Point every node at its tree's root by pointer jumping, which halves path lengths on each iteration."""
    parents_df = materialize(parents_df)
    while True:
        parents_df = supersede(
            parents_df, _replace_with_parents(parents_df, "root", "node", parents_df)
        )
        if parents_df.filter("moved").isEmpty():
            return parents_df


def _replace_with_parents(
    df: DataFrame, node_col: str, row_key: str, parents_df: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if it has one, and flag updated rows in ``moved``."""
    lookup_df = parents_df.select(
        col("node").alias(node_col), col("root").alias("parent")
    )
    joined_df = lookup(df, lookup_df, node_col, row_key, "left")
    return joined_df.withColumns(
        {node_col: coalesce("parent", node_col), "moved": isnotnull("parent")}
    ).drop("parent")
