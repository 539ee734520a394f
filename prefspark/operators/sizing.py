"""Partitioning and broadcast heuristics based on Spark's size estimates. None of them triggers a job."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from prefspark.session import overriding, shuffle_partitions

MIN_BYTES_PER_TASK = 64 << 10
MAX_BYTES_PER_TASK = 16 << 20
SELF_SPLITTING_BYTES_PER_CORE = 4 << 20

# A row of a few IDs takes about 10 bytes on disk but over 100 in a hash table or a sort.
NARROW_ROWS_PER_TASK = 1_000_000
NARROW_BYTES_PER_TASK = 8 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for stored tables but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_row_bytes(df: DataFrame) -> int:
    """Return Spark's default row size for ``df``, based only on its schema."""
    return df._jdf.schema().defaultSize()


def fits_broadcast_threshold(table: DataFrame, n_chunks: int = 1) -> bool:
    """Check whether each of ``n_chunks`` equal chunks of ``table`` is within Spark's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold * n_chunks


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count for ``df``, for shuffles that adaptive query execution cannot resize."""
    size_bytes = estimate_size_bytes(df)
    spark = df.sparkSession
    usable_cores = min(
        size_bytes // (8 * MIN_BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return min(
        max(usable_cores, size_bytes // MAX_BYTES_PER_TASK, 1),
        shuffle_partitions(spark),
    )


def limit_task_size(spark: SparkSession, n_rows: int) -> AbstractContextManager:
    """Return a context manager that caps scan and shuffle partition sizes for about ``n_rows`` narrow rows."""
    conf = spark._jsparkSession.sessionState().conf()
    return overriding(
        spark,
        {
            "spark.sql.shuffle.partitions": max(
                shuffle_partitions(spark), n_rows // NARROW_ROWS_PER_TASK
            ),
            "spark.sql.files.maxPartitionBytes": min(
                conf.filesMaxPartitionBytes(), NARROW_BYTES_PER_TASK
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": NARROW_BYTES_PER_TASK,
        },
    )


def repartition_across_cores(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a table that is too small for Spark to split, to parallelize expensive per-row work.

    Rows are hash-partitioned by ``partition_cols``, or by all columns if none are given.
    """
    size_bytes = estimate_size_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(size_bytes // MIN_BYTES_PER_TASK, n_cores)
    if n_partitions < 2 or size_bytes > n_cores * SELF_SPLITTING_BYTES_PER_CORE:
        return df
    return df.repartition(n_partitions, *(partition_cols or df.columns))
