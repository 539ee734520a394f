"""Skew-resistant row numbers and running totals that never put a whole table or hot key in one task.

Rows are split into range buckets (the ``_slice`` column) on (key, order), using boundaries sampled
once. A window runs within each key and bucket, and offsets from preceding buckets are added from a
table with at most a few rows per boundary. The result is exact for any choice of boundaries; the
bounded-size sample only balances the load.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    from_json,
    get,
    isnotnull,
    least,
    lit,
    nullif,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from prefspark.operators.sizing import NARROW_ROWS_PER_TASK, estimate_num_partitions
from prefspark.session import shuffle_partitions

ROWS_PER_SLICE = 100_000
SLICES_PER_TASK = 3
SAMPLED_ROWS_PER_SLICE = 16
MIN_BOUNDARIES = 60
MAX_BOUNDARIES = 50_000

_LOWEST_LONG = -(2**63)


class RangeBuckets:
    """Range buckets on ``(*keys, *order)``, each holding a small fraction of the rows of ``df``."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_boundaries: int = MAX_BOUNDARIES,
    ):
        self.df, self.keys = df, list(keys)
        sort_keys = df.select(*keys, *order)
        self._point = struct(*sort_keys.columns)
        self._point_type = sort_keys.schema
        n_rows = max(sort_keys.count(), 1)
        min_for_parallelism = SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
        target_boundaries = min(
            max(n_rows // ROWS_PER_SLICE, min_for_parallelism, MIN_BOUNDARIES),
            max_boundaries,
        )
        sample = sort_keys.sample(
            min(SAMPLED_ROWS_PER_SLICE * target_boundaries / n_rows, 1.0), seed=0
        )
        sorted_sample = sort_array(collect_list(self._point))
        boundaries = F.filter(
            sorted_sample, lambda _, index: index % SAMPLED_ROWS_PER_SLICE == 0
        )
        boundaries_json = array_distinct(
            transform(boundaries, lambda boundary: to_json(boundary))
        )
        self._boundaries = sample.agg(boundaries_json).first()[0]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the bucket id ``_slice`` by binary search. Rows equal to a boundary get their own odd-numbered bucket."""
        bucket_id = col("_slice")
        sort_key = col("_point")
        df = df.withColumns({"_slice": lit(0), "_point": self._point})
        for power in reversed(range(len(self._boundaries).bit_length())):
            midpoints = self._as_array(
                self._boundaries[2**power - 1 :: 2 ** (power + 1)]
            )
            df = df.withColumn(
                "_slice",
                2 * bucket_id
                + when(get(midpoints, bucket_id) < sort_key, 1).otherwise(0),
            )
        on_boundary = get(self._as_array(self._boundaries), bucket_id).eqNullSafe(
            sort_key
        )
        # explode() stops the optimizer from inlining all steps into one exponentially large expression.
        return df.withColumn(
            "_slice", explode(array(2 * bucket_id + on_boundary.cast("int")))
        ).drop("_point")

    def deal(self, df: DataFrame, n_partitions: int) -> DataFrame:
        """Repartition into ``n_partitions`` ranges of consecutive buckets, adding the partition id as ``_part``."""
        partition_id = floor(
            col("_slice") / (2 * len(self._boundaries) + 1) * n_partitions
        ).cast("int")
        return (
            self.assign(df)
            .withColumn("_part", partition_id)
            .drop("_slice")
            .repartitionById(n_partitions, "_part")
        )

    def with_earlier(
        self, df: DataFrame, measures: Mapping[str, Column], total: Callable = F.sum
    ) -> DataFrame:
        """Add ``_earlier_<name>``: each measure aggregated with ``total`` over the key's preceding buckets, if any."""
        join_keys = [*self.keys, "_slice"]
        bucket_totals = (
            self.assign(self.rows_of_divided_keys())
            .groupBy(*join_keys)
            .agg(*(total(measure).alias(name) for name, measure in measures.items()))
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = bucket_totals.select(
            *(col(name).alias(f"_at_{name}") for name in join_keys),
            *(
                total(name).over(preceding_window).alias(f"_earlier_{name}")
                for name in measures
            ),
        )
        join_condition = [
            col(name).eqNullSafe(col(f"_at_{name}")) for name in join_keys
        ]
        return df.join(broadcast(offsets), join_condition, "left").drop(
            "_slice", *(f"_at_{name}" for name in join_keys)
        )

    def add_earlier(self, df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
        """Add the totals of preceding buckets to the per-bucket running sums in the columns named by ``measures``."""
        zero = lit(0)
        sums = {
            name: coalesce(name, zero) + coalesce(f"_earlier_{name}", zero)
            for name in measures
        }
        return (
            self.with_earlier(df, measures)
            .withColumns(sums)
            .drop(*(f"_earlier_{name}" for name in measures))
        )

    def _as_array(self, points: list[str]) -> Column:
        return from_json(lit(f"[{','.join(points)}]"), ArrayType(self._point_type))

    def rows_of_divided_keys(self) -> DataFrame:
        """Return the rows whose key appears in a boundary; only these keys can span multiple buckets."""
        if not self.keys:
            return self.df
        single_row_df = self.df.sparkSession.range(1, numPartitions=1)
        boundaries = single_row_df.select(
            explode(self._as_array(self._boundaries)).alias("_at")
        )
        join_condition = [col(key).eqNullSafe(col("_at")[key]) for key in self.keys]
        return self.df.join(broadcast(boundaries), join_condition, "left_semi")


def with_row_number(
    df: DataFrame, order: Sequence[str], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``name``, sorted by ``order`` (ascending, nulls first, without ties).

    Numbering restarts for each value of the ``within`` columns, treating null as a single value.
    ``df`` is scanned several times and shuffled once, so materialize it first if it is expensive.
    """
    buckets = RangeBuckets(df, within, order)
    bucket_window = Window.partitionBy(*within, "_slice").orderBy(*order)
    numbered = buckets.assign(df).withColumn(
        name, F.row_number().over(bucket_window).cast("long")
    )
    return buckets.add_earlier(numbered, {name: lit(1)})


def with_capped_row_number(
    df: DataFrame, key: str, order: str, k: int, name: str, then: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per ``key`` as ``name``, sorted by ``order`` and capped at ``k + 1``.

    Rows are shuffled once, into ascending ranges of ``(key, *then, order)``. For the few keys that
    may span multiple ranges, the first ``k`` rows are precomputed and broadcast.
    """
    buckets = RangeBuckets(df, [key], [*then, order])
    split_key_top_k = top_k_per_group(
        buckets.rows_of_divided_keys().select(key, order), [key], [order], k, name
    )
    top_k_lookup = split_key_top_k.groupBy(col(key).alias("_key")).agg(
        sort_array(collect_list(order)).alias("_firsts")
    )
    partitioned = buckets.deal(
        df, max(estimate_num_partitions(df), df.count() // NARROW_ROWS_PER_TASK)
    )
    numbered = partitioned.withColumn(
        name, F.row_number().over(Window.partitionBy("_part", key).orderBy(order))
    )
    position = nullif(
        coalesce(array_position("_firsts", col(order)).cast("int"), name), lit(0)
    )
    joined = numbered.join(
        broadcast(top_k_lookup), col(key).eqNullSafe(col("_key")), "left"
    )
    return joined.select(*df.columns, least(position, lit(k + 1)).alias(name))


def with_exclusive_prefix_sums(
    df: DataFrame,
    order: Sequence[str],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's sum over the preceding rows, sorted by ``order`` (ascending, nulls first).

    Sums restart for each value of ``within``. Rows with equal ``order`` values go to the same task
    and are sorted by ``ties``. ``df`` is scanned several times and shuffled once.
    """
    buckets = RangeBuckets(df, within, order)
    preceding_window = (
        Window.partitionBy(*within, "_slice")
        .orderBy(*order, *ties)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_sums = buckets.assign(df).withColumns(
        {
            name: F.sum(measure).over(preceding_window)
            for name, measure in measures.items()
        }
    )
    return buckets.add_earlier(partial_sums, measures)


def with_point_in_time_totals(
    df: DataFrame,
    key: str,
    time_col: str,
    measures: Mapping[str, Column],
    row_key: str,
    same_rows: DataFrame | None = None,
) -> DataFrame:
    """Add each measure's sum over the rows with the same ``key`` and a strictly earlier ``time_col``.

    ``time_col`` must hold non-null integers. When many rows share a key and timestamp, they form their
    own bucket, in which no row precedes another, and are spread across tasks by salting on ``row_key``.
    If ``df`` is expensive, pass a materialized table of its rows as ``same_rows`` for the extra scans.
    """
    buckets = RangeBuckets(df if same_rows is None else same_rows, [key], [time_col])
    salt = when(
        col("_slice") % 2 == 1, pmod(F.hash(row_key), lit(MAX_BOUNDARIES))
    ).otherwise(0)
    # The frame ends at time - 1, which would overflow for the minimum long. Map it to null, which still sorts first.
    event_time = nullif(col(time_col).cast("long"), lit(_LOWEST_LONG))
    preceding_window = (
        Window.partitionBy(key, "_slice", "_piece")
        .orderBy("_moment")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_after_min_time = isnotnull("_moment")
    partial_sums = (
        buckets.assign(df)
        .withColumns({"_piece": salt, "_moment": event_time})
        .withColumns(
            {
                name: when(is_after_min_time, F.sum(measure).over(preceding_window))
                for name, measure in measures.items()
            }
        )
    )
    return buckets.add_earlier(partial_sums, measures).drop("_piece", "_moment")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int, name: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``name``.

    Spark applies the limit in every task before the shuffle, so a skewed group stays small. This holds
    for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= k)


def with_rank(
    summary: DataFrame,
    order: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Sort a small aggregated table and add each row's rank as ``name``; ties share a rank."""
    rank = F.rank().over(Window.partitionBy(*within).orderBy(*order))
    return summary.withColumn(name, rank).orderBy(*within, name)


def get_latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Return the row with the highest ``order`` value for each non-null key."""
    return top_k_per_group(
        df.filter(isnotnull(key)), [key], [desc(order)], 1, "_age"
    ).drop("_age")
