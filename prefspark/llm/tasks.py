"""Helpers for passing full document texts to Python UDFs."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from prefspark.llm.arrays import iter_chunk_slices
from prefspark.llm.documents import valid_utf8_text
from prefspark.operators.sizing import repartition_across_cores

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def use_small_batches(docs: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size, unless the user has set one.

    Spark's default allows 64 MB of text per batch, and each task holds several copies of a batch
    off-heap.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return docs


def prepare_for_python_udf(docs: DataFrame) -> DataFrame:
    """Repartition documents across all cores and use small Arrow batches for an expensive Python UDF."""
    return repartition_across_cores(use_small_batches(docs), "doc_id")


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Return a column that applies ``func`` to the full texts, one bounded chunk of rows at a time."""

    @arrow_udf(result_type)
    def per_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    # Mark as nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return per_text.asNondeterministic()(valid_utf8_text())
