"""Skew-resistant exact deduplication of documents, ignoring ASCII case.

Duplicates are aggregated in three stages, each grouping by digest and full content: within each
input partition, then per salt, then across salts. Even a text that dominates the corpus is
therefore shuffled once per partition and reaches the final task as one row per salt. Uses only
built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from prefspark.llm.documents import ascii_lower, select_rows_by_key, text
from prefspark.operators.joins import lookup
from prefspark.sources.scratch import eager_shuffle_cleanup, materialize

N_SALTS = 256

Digest = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 bytes as lowercase hex."""
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, n_salts: int = N_SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id`` (its group's largest id), ``group_size``, ``kept`` and ``digest``.

    Null text is treated as empty. A null id is kept only if its group has no non-null id. Rows with
    the same id and text all count towards the group size and get the same result. Different texts
    are never merged, even if their digests collide.
    """
    groups = _winners(docs, n_salts, digest)
    hashed_docs = _normalize_and_hash(docs, digest)
    doc_digests = materialize(hashed_docs.drop("content"))
    results = lookup(
        doc_digests,
        groups.filter(isnull("content")).drop("content"),
        "digest",
        "doc_id",
    )
    collisions = groups.filter(isnotnull("content"))
    if not collisions.isEmpty():
        results = results.unionByName(
            lookup(hashed_docs, collisions, ["digest", "content"], "doc_id").drop(
                "content"
            )
        )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return results.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_exact_duplicates(docs: DataFrame, n_salts: int = N_SALTS) -> DataFrame:
    """Keep exactly one row per group found by :func:`find_exact_duplicates`, preserving all columns."""
    canonical_key = struct(col("keep_id").alias("doc_id"), "digest").alias("identity")
    selected_keys = _winners(docs, n_salts, sha256).select(
        canonical_key, lit(1).alias("n_copies")
    )
    return select_rows_by_key(
        docs,
        selected_keys,
        struct("doc_id", sha256(ascii_lower(text())).alias("digest")),
    )


def _normalize_and_hash(docs: DataFrame, digest: Digest) -> DataFrame:
    return docs.select("doc_id", ascii_lower(text()).alias("content")).withColumn(
        "digest", digest(col("content"))
    )


def _winners(docs: DataFrame, n_salts: int, digest: Digest) -> DataFrame:
    """Materialize one row per distinct text. ``content`` is null unless another text has the same digest."""
    # Each partition gets a single salt, so Spark's partial aggregation before the shuffle is the first stage.
    salted = _normalize_and_hash(docs, digest).withColumn(
        "salt", spark_partition_id() % n_salts
    )
    per_salt = salted.groupBy("digest", "salt", "content").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    groups = (
        per_salt.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    with eager_shuffle_cleanup(docs.sparkSession):
        return materialize(
            groups.withColumn("content", when(has_collision, col("content")))
        )
