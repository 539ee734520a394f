"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_completed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match a glob pattern and contain a ``_SUCCESS`` marker."""
    fs, marker_glob = _get_filesystem_and_path(spark, f"{pattern}/_SUCCESS")
    return sorted(
        status.getPath().toString().removesuffix("/_SUCCESS")
        for status in fs.globStatus(marker_glob) or []
    )


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this run for deletion on application exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
