"""Compute a forest's candidate split thresholds from all training rows.

Values are counted in histogram cells with nine significant bits. There are at most 2**18 cells per
feature regardless of row count, and the counts do not depend on partitioning. Resolution is highest
near zero, which suits standardized features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from prefspark.models import trees

cloudpickle.register_pickle_by_value(trees)

DROPPED_BITS = 14
ROWS_PER_COUNT = 200_000

# Fraction of thresholds spaced by value range rather than by quantile, so that even a few rows
# can be split off when a gap separates them from the rest.
RANGE_SHARE = 0.25

# Per feature, the maximum value and row count of each non-empty cell, in ascending order.
FeatureHistograms = list[tuple[np.ndarray, np.ndarray]]


def as_doubles(features: Sequence[Column]) -> list[Column]:
    """Cast features to double, the type that binning tasks expect."""
    return [
        feature.cast("double").alias(f"x{index}")
        for index, feature in enumerate(features)
    ]


def apply_block_udf(
    func: Callable[[list], pa.Array],
    inputs: Sequence[Column],
    result_type: str,
    n_rows: int,
) -> Column:
    """Return a column that applies ``func`` to blocks of ``n_rows`` input rows, regardless of Spark's batch size."""

    def per_block(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        columns = (batch if isinstance(batch, tuple) else (batch,) for batch in batches)
        record_batches = (
            pa.record_batch({f"x{i}": column for i, column in enumerate(arrays)})
            for arrays in columns
        )
        yield from map(func, trees.iter_column_blocks(record_batches, n_rows))

    return arrow_udf(per_block, result_type)(*inputs)


def value_cells(rows: DataFrame, features: Sequence[Column]) -> FeatureHistograms:
    """Build feature histograms in a single scan of all rows, reusable across :func:`bin_edges` calls."""
    dropped_bits = DROPPED_BITS
    n_rows = ROWS_PER_COUNT

    def find_cell_ends(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = sorted_values.astype(np.float32).view(np.int32) >> dropped_bits
        return cells, np.append(np.flatnonzero(cells[1:] != cells[:-1]), len(cells) - 1)

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = {}
        for block in trees.iter_column_blocks(batches, n_rows):
            for feature, column in enumerate(block):
                values = np.sort(column) + 0.0
                ends = find_cell_ends(values)[1]
                maxima, counts = map(
                    np.append,
                    histograms.get(feature, ([], [])),
                    (values[ends], np.diff(ends, prepend=-1)),
                )
                order = maxima.argsort(kind="stable")
                ends = find_cell_ends(maxima[order])[1]
                histograms[feature] = maxima[order[ends]], np.diff(
                    counts[order].cumsum()[ends], prepend=0
                )
        for feature, (maxima, counts) in histograms.items():
            cells = {
                "cell": find_cell_ends(maxima)[0],
                "top": maxima,
                "n_rows": counts.astype(np.int64),
            }
            yield pa.record_batch({"feature": np.full(len(maxima), feature), **cells})

    doubles = rows.select(*as_doubles(features))
    partial = doubles.mapInArrow(
        build_partial_histograms, "feature long, cell int, top double, n_rows long"
    )
    totals = (
        partial.groupBy("feature", "cell")
        .agg(F.max("top").alias("top"), F.sum("n_rows"))
        .drop("cell")
    )
    feature, maxima, counts = (
        column.to_numpy() for column in totals.toArrow().sort_by("top").columns
    )
    return [(maxima[feature == n], counts[feature == n]) for n in range(len(features))]


def bin_edges(histograms: FeatureHistograms, max_edges: int) -> list[list[float]]:
    """Return each feature's inclusive upper bin edges. With at most ``max_edges`` cells, each gets its own bin.

    The overall maximum is omitted because it would not split any rows.
    """
    return [
        [
            edge
            for edge in _downsample_thresholds(*hist, max_edges)
            if edge < hist[0][-1]
        ]
        for hist in histograms
    ]


def _downsample_thresholds(
    maxima: np.ndarray, counts: np.ndarray, max_edges: int
) -> list[float]:
    """Keep the first and last possible thresholds, spacing the rest evenly by a blend of quantile and value range."""
    if len(maxima) <= max_edges:
        return maxima.tolist()
    row_frac = counts.cumsum()[:-1] / counts.sum()
    range_frac = (maxima[1:] - maxima[0]) / (maxima[-1] - maxima[0])
    blended_cdf = (1 - RANGE_SHARE) * row_frac + RANGE_SHARE * range_frac
    return np.unique(
        maxima[np.searchsorted(blended_cdf, np.linspace(0, blended_cdf[-1], max_edges))]
    ).tolist()
