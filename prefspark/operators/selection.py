"""Exact order statistics of an integer column, computed without sorting or shuffling the input rows.

A positional split only needs the values at a few ranks. Once those are known, the split is a predicate
that each task evaluates independently and that can be pushed down to a Parquet scan.
"""

from __future__ import annotations

import operator
from collections.abc import Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright

BUCKET_BITS = 12


@dataclass(frozen=True)
class _RankBucket:
    """A histogram bucket of ``size`` values from ``low`` to ``high``, with the 1-based target ``rank`` within it."""

    low: int
    high: int
    size: int
    rank: int

    def value(self) -> int | None:
        if self.rank == 1 or self.low == self.high:
            return self.low
        return self.high if self.rank == self.size else None


class OrderStatistics:
    """Find the values at given ranks of a non-null integer expression, for a small number of groups.

    Each pass builds a histogram of about 4,096 buckets per target rank and narrows the search to the
    bucket containing that rank, so 64-bit values take at most six passes regardless of distribution.
    """

    def __init__(self, df: DataFrame, value: Column, group: Column | None = None):
        group = lit(None).cast("int") if group is None else group
        self._values = df.select(
            group.alias("group"), value.cast("long").alias("value")
        )
        self._extents = {
            row.group: row for row in self._summarize(self._values, lit(0))
        }
        self.sizes = {group: extent.size for group, extent in self._extents.items()}

    def values_at(
        self, ranks: Iterable[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], int]:
        """Return the value for each (group, rank). Ranks range from 1 to the group size."""
        buckets = {
            (group, rank): self._holding([self._extents[group]], rank)
            for group, rank in ranks
        }
        while unresolved := {
            target: bucket
            for target, bucket in buckets.items()
            if bucket.value() is None
        }:
            range_filter = reduce(
                operator.or_,
                (
                    col("group").eqNullSafe(group)
                    & col("value").between(bucket.low, bucket.high)
                    for (group, _), bucket in unresolved.items()
                ),
            )
            max_width = max(bucket.high - bucket.low for bucket in unresolved.values())
            shift = max(max_width.bit_length() - BUCKET_BITS, 0)
            histogram = self._summarize(
                self._values.filter(range_filter), shiftright("value", shift)
            )
            for (group, rank), bucket in unresolved.items():
                sub_buckets = [
                    row
                    for row in histogram
                    if row.group == group and bucket.low <= row.low <= bucket.high
                ]
                buckets[group, rank] = self._holding(sub_buckets, bucket.rank)
        return {target: bucket.value() for target, bucket in buckets.items()}

    @staticmethod
    def _summarize(values_df: DataFrame, bucket: Column) -> list:
        return (
            values_df.groupBy("group", bucket.alias("bucket"))
            .agg(
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                count("*").alias("size"),
            )
            .collect()
        )

    @staticmethod
    def _holding(buckets: list, rank: int) -> _RankBucket:
        for bucket in sorted(buckets, key=lambda bucket: bucket.low):
            if 1 <= rank <= bucket.size:
                return _RankBucket(bucket.low, bucket.high, bucket.size, rank)
            rank -= bucket.size
        raise ValueError("A rank must lie between 1 and the size of its group")
