"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import AbstractContextManager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from prefspark.session import overriding
from prefspark.sources import filesystem

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths of the scratch tables written by this run. Only these are ever deleted.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory set by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root_dir:
        if not sc._jsc.isLocal():
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root_dir = tempfile.mkdtemp(prefix="prefspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/prefspark/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch table, kept until :func:`release` or application exit, and read it back.

    This truncates the lineage like a checkpoint, and also gives downstream steps column pruning and
    accurate size statistics for join planning. Columns in ``partition_by`` move to the end.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.partitionBy(*partition_by).parquet(path)
    filesystem.remove_at_exit(spark, path)
    materialized = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`, which must no longer be in use. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            filesystem.remove(table.sparkSession, path)


def supersede(table: DataFrame, successor: DataFrame) -> DataFrame:
    """Materialize ``successor`` as the next iteration's state, then release the previous state in ``table``."""
    materialized = materialize(successor)
    release(table)
    return materialized


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted after each action instead of at the next JVM GC."""
    return overriding(spark, {_SHUFFLE_CLEANUP: True})


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, truncating its lineage but preserving partitions and their row order."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()
