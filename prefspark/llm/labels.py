"""Label preparation and sampling for the document classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, xxhash64


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id`` by majority vote. Nulls are ignored and ties resolve to 1."""
    votes = labels.select(
        "doc_id", (col(column).cast("int") != 0).cast("int").alias("vote")
    ).dropna()
    return votes.groupBy("doc_id").agg((avg("vote") >= 0.5).cast("int").alias("label"))


def sample_ids(labels: DataFrame, label: int, limit: int, seed: int) -> list[int]:
    """Sample up to ``limit`` ids from one class, in a seeded order that is independent of partitioning."""
    sampled = (
        labels.filter(col("label") == label)
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(limit)
    )
    return sampled.toArrow()["doc_id"].to_pylist()
