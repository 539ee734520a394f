"""Fixtures for the edge-case and empty corpora that every operator must handle."""

from __future__ import annotations

import pytest

from prefspark.sources.scratch import materialize
from prefspark.sources.tables import create_local_df
from tests.llm.corpus import COLUMNS, EDGE_CASE_ROWS, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, empty and very long texts, duplicate rows and IDs, and column name collisions."""
    return materialize(
        with_clashing_columns(create_local_df(spark, EDGE_CASE_ROWS, COLUMNS))
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return materialize(odd_docs.limit(0))


@pytest.fixture
def tiny_batches(spark):
    """Limit the Arrow batch size so that partitions and groups span many batches, as they do at scale."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1k")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
