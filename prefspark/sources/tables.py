"""Helpers for reading and writing Parquet tables and creating small in-memory DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prefspark.schema import BASE_TABLES
from prefspark.session import parallel_map

# Readers rely on the _SUCCESS marker to distinguish committed writes from interrupted ones.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir`` concurrently."""
    return parallel_map(spark, lambda name: read_table(spark, data_dir, name), names)


def read_base_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the ratings, movies and users tables from ``data_dir``."""
    return read_tables(spark, data_dir, *BASE_TABLES)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by).parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns) if partition_by else stored


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the DataFrames concurrently, each under its name in ``output_dir``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    stored = parallel_map(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )
    return dict(zip(tables, stored))


def to_struct_type(schema: str | StructType) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting Python workers."""
    struct = to_struct_type(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
