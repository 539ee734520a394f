"""Helpers that compare Spark results with DuckDB and pandas."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def sample_dir(scale: str = "sf0.001") -> str:
    """Return the directory of the sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    schemas = [[(field.name, field.type) for field in table.schema] for table in tables]
    assert schemas[0] == schemas[1]
    assert len(tables[0]) == len(tables[1])
    sort_fields = sorted(schemas[0], key=lambda field: pa.types.is_floating(field[1]))
    left, right = (
        table.sort_by([(name, "ascending") for name, _ in sort_fields])
        for table in tables
    )
    for name, dtype in schemas[0]:
        if pa.types.is_floating(dtype):
            assert left[name].is_null() == right[name].is_null(), name
            np.testing.assert_allclose(
                left[name].to_numpy(), right[name].to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        elif left[name] != right[name]:
            mismatch_index = next(
                i for i in range(len(left)) if left[name][i] != right[name][i]
            )
            assert (
                left.slice(mismatch_index, 1).to_pylist()
                == right.slice(mismatch_index, 1).to_pylist()
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, in Spark's ascending sort order."""
    selected = df.select(*columns) if columns else df
    return [tuple(row) for row in selected.orderBy(*selected.columns).collect()]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_part_files(directory: str | Path) -> bytes:
    """Return the bytes of a text dataset's part files, concatenated in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(Path(directory).glob("part-*"))
    )
