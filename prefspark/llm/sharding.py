"""Split a corpus into shards of near-equal byte size, keeping identical texts in the same shard.

Identical texts form an atomic group, and groups are assigned contiguous byte ranges in digest
order. A binary search finds the smallest capacity at which greedy packing fits in the given number
of shards, and boundaries are chosen so that no shard exceeds it. Each greedy step only looks up the
group at one byte offset, so the groups stay in a DataFrame and the search collects just a few short
ranges. Only built-in functions are used.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    when,
)

from prefspark.llm.documents import text
from prefspark.operators.ordering import with_row_number, with_exclusive_prefix_sums
from prefspark.sources.scratch import materialize, release, supersede

# Each read prefetches this many bytes on either side of the next few expected boundaries. Groups
# have at least one byte, so this bounds the number of groups collected regardless of corpus size.
STRETCH_BYTES = 64 << 10
STRETCHES_PER_READ = 16
MAX_REMEMBERED_GROUPS = 200_000


@dataclass(frozen=True)
class ShardPlan:
    """The minimum possible size of the largest shard, and the starting digest of each shard after the first."""

    capacity: int
    first_digests: tuple[str, ...]

    def shard_of(self, digest: Column) -> Column:
        """Return a digest's shard index: the number of boundaries at or before it, found by binary search."""
        boundaries = lit(list(self.first_digests)).cast("array<string>")
        steps = lit(
            [2**power for power in range(len(self.first_digests).bit_length(), -1, -1)]
        )
        return aggregate(
            steps,
            lit(0),
            lambda n, step: when(
                get(boundaries, n + step - 1) <= digest, n + step
            ).otherwise(n),
        )


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return the shard manifest: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` per row.

    A row's size is its text's UTF-8 byte length plus one. Null and empty texts form one group. Slots
    start at 0 in each shard, ordered by group and then id, nulls first; duplicate rows get
    consecutive slots. Some shards stay empty if there are too few groups to fill them.
    """
    checksum = crc32(text()).alias("text_crc32")
    row_no = monotonically_increasing_id().alias("row_no")
    rows = materialize(
        docs.select("doc_id", _size_column(), checksum, _digest_column(), row_no)
    )
    sharded = rows.withColumn(
        "shard", plan_shards(rows, n_shards).shard_of(col("digest"))
    )
    numbered = with_row_number(
        sharded, ["digest", "doc_id", "row_no"], "place", within=["shard"]
    )
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (col("place") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> ShardPlan:
    """Write the rows to ``path/shard=<n>`` partitions in slot order, replacing any existing ``shard`` column."""
    plan = plan_shards(docs.select(_digest_column(), _size_column()), n_shards)
    ordered = docs.withColumn("shard", plan.shard_of(_digest_column())).orderBy(
        "shard", _digest_column(), "doc_id"
    )
    ordered.write.partitionBy("shard").parquet(path)
    return plan


def plan_shards(rows: DataFrame, n_shards: int) -> ShardPlan:
    """Compute the minimax partition of rows with a positive ``size``, grouped and ordered by ``digest``."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    groups = materialize(rows.groupBy("digest").agg(F.sum("size").alias("size")))
    total, max_group_size = groups.agg(F.sum("size"), F.max("size")).first()
    if not total:
        return ShardPlan(0, ())
    with_offsets = with_exclusive_prefix_sums(
        groups, ["digest"], {"start": col("size")}
    )
    groups = supersede(
        groups,
        with_offsets.select(
            "start", (col("start") + col("size")).alias("end"), "digest"
        ),
    )
    index = _GroupOffsetIndex(groups, total)
    capacity = _find_min_capacity(index, n_shards, max_group_size)
    boundaries = [
        offset
        for offset in _find_shard_boundaries(index, n_shards, capacity)
        if offset < total
    ]
    plan = ShardPlan(
        capacity,
        tuple(index.group_at(offset, capacity).digest for offset in boundaries),
    )
    release(groups)
    return plan


class _GroupOffsetIndex:
    """Cached lookup of groups by byte offset. ``stride``, the expected gap between lookups, guides prefetching."""

    def __init__(self, groups: DataFrame, total: int):
        self.total = total
        self._groups = groups
        self._known = []

    def floor(self, offset: int, stride: int) -> int:
        """Return the last group boundary at or before ``offset``."""
        return (
            self.total if offset >= self.total else self.group_at(offset, stride).start
        )

    def ceiling(self, offset: int, stride: int) -> int:
        """Return the first group boundary at or after ``offset``."""
        return 0 if offset <= 0 else self.group_at(offset - 1, stride).end

    def group_at(self, offset: int, stride: int) -> Row:
        """Return the group that contains ``offset``."""
        if not self._recall(offset):
            targets = range(offset, offset + STRETCHES_PER_READ * stride, stride)
            filters = [
                (col("start") <= pos + STRETCH_BYTES)
                & (col("end") > pos - STRETCH_BYTES)
                for pos in targets
            ]
            cached = self._known if len(self._known) < MAX_REMEMBERED_GROUPS else []
            self._known = sorted(
                {*cached, *self._groups.filter(reduce(or_, filters)).collect()}
            )
        return self._recall(offset)

    def _recall(self, offset: int) -> Row | None:
        pos = bisect_right(self._known, offset, key=itemgetter(0))
        return (
            self._known[pos - 1] if pos and offset < self._known[pos - 1].end else None
        )


def _find_min_capacity(
    index: _GroupOffsetIndex, n_shards: int, max_group_size: int
) -> int:
    avg_shard_size = -(-index.total // n_shards)
    low = max(avg_shard_size, max_group_size)
    high = avg_shard_size + max_group_size
    while low < high:
        capacity, packed_bytes = (low + high) // 2, 0
        for _ in range(n_shards):
            packed_bytes = index.floor(packed_bytes + capacity, capacity)
        low, high = (
            (low, capacity) if packed_bytes == index.total else (capacity + 1, high)
        )
    return low


def _find_shard_boundaries(
    index: _GroupOffsetIndex, n_shards: int, capacity: int
) -> list[int]:
    """Return balanced boundaries within ``capacity``; greedy packing would leave all slack in the last shards.

    Packing greedily from the end gives each boundary's lower bound, and packing from the previous
    boundary gives its upper bound. Within that range, pick the offset closest to an even split of
    the remaining bytes.
    """
    lower_bounds = [index.total]
    for _ in range(n_shards - 1):
        lower_bounds.append(index.ceiling(lower_bounds[-1] - capacity, -capacity))
    boundaries = [0]
    for n_remaining in range(n_shards, 1, -1):
        prev = boundaries[-1]
        target_size = max((index.total - prev) // n_remaining, 1)
        target_offset = min(prev + target_size, index.total)
        before = index.floor(target_offset, target_size)
        after = index.ceiling(target_offset, target_size)
        nearest = (
            after
            if before == prev or after - target_offset < target_offset - before
            else before
        )
        boundaries.append(
            min(
                max(nearest, lower_bounds[n_remaining - 1]),
                index.floor(prev + capacity, target_size),
            )
        )
    return boundaries[1:]


def _digest_column() -> Column:
    return sha2(text(), 256).alias("digest")


def _size_column() -> Column:
    return (octet_length(text()).cast("long") + 1).alias("size")
