"""Train/test splits with exact sizes, independent of input partitioning.

``order_col`` and ``row_key`` must name a unique, non-null integer column. These operators scan their
input several times, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from prefspark.functions.arithmetic import sum_or_zero
from prefspark.functions.labels import side
from prefspark.operators.ordering import with_capped_row_number, with_row_number
from prefspark.operators.selection import OrderStatistics
from prefspark.operators.sizing import limit_task_size
from prefspark.sources.scratch import materialize, supersede

# The study's default settings: fold count, test share, seed, and per-user row range for each holdout.
N_FOLDS = 5
TEST_SHARE = Fraction(1, 5)
SEED = 42
HOLDOUT_RANGES = {"a": (1, 10), "b": (11, 20)}


def fold_of_position(position: Column, n_rows: int, k: int = N_FOLDS) -> Column:
    """Return the 1-based fold of the row at ``position`` when ``n_rows`` rows are split into ``k`` equal blocks."""
    return (call_function("div", (position - 1) * k, lit(max(n_rows, 1))) + 1).cast(
        "int"
    )


def contiguous_folds(
    df: DataFrame, order_col: str = "line_no", k: int = N_FOLDS
) -> DataFrame:
    """Add ``fold``, splitting rows by ``order_col`` into ``k`` contiguous folds whose sizes differ by at most one."""
    order_stats = OrderStatistics(df, col(order_col))
    n = order_stats.sizes.get(None, 0)
    fold_sizes = [
        math.ceil(Fraction(n * (fold + 1), k)) - math.ceil(Fraction(n * fold, k))
        for fold in range(k)
    ]
    return df.withColumn(
        "fold",
        _assign_stratified_bucket(order_stats, col(order_col), {None: fold_sizes}),
    )


def fold_training_set(df: DataFrame, fold: int) -> DataFrame:
    """Return the training set for ``fold``: all rows in the other folds."""
    return df.filter(col("fold") != fold)


def head_split(
    df: DataFrame, order_col: str = "line_no", test_share: Fraction = TEST_SHARE
) -> DataFrame:
    """Add ``side``, marking the first ``test_share`` of rows by ``order_col`` (rounded up) as 'test'."""
    order_stats = OrderStatistics(df, col(order_col))
    n_test = math.ceil(order_stats.sizes.get(None, 0) * _to_fraction(test_share))
    return df.withColumn(
        "side", side(_is_among_lowest(order_stats, col(order_col), n_test))
    )


def per_user_holdout(
    df: DataFrame,
    start: int,
    stop: int,
    key: str = "user_id",
    order_col: str = "line_no",
) -> DataFrame:
    """Add ``user_position`` and ``side``, marking each user's rows ``start`` to ``stop`` (inclusive) as 'test'."""
    numbered_df = with_row_number(df, [order_col], "user_position", within=[key])
    return numbered_df.withColumn(
        "side", side(col("user_position").between(start, stop))
    )


def capped_holdout(
    df: DataFrame,
    start: int,
    stop: int,
    max_test: int,
    key: str = "user_id",
    order_col: str = "line_no",
) -> DataFrame:
    """Add ``eligible`` and ``side`` for a per-user holdout capped at ``max_test`` rows in total.

    The first eligible rows by ``order_col`` are marked as 'test'. A cap of 0 or less disables the limit.
    """
    holdout_df = per_user_holdout(df, start, stop, key, order_col)
    flagged_df = materialize(
        holdout_df.select(*df.columns, (col("side") == "test").alias("eligible"))
    )
    is_test = col("eligible")
    if max_test > 0:
        is_test &= _is_among_lowest(
            OrderStatistics(flagged_df.filter("eligible"), col(order_col)),
            col(order_col),
            max_test,
        )
    return flagged_df.withColumn("side", side(is_test))


def stratified_split(
    df: DataFrame,
    label_col: str = "liked",
    row_key: str = "line_no",
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side``, marking a random ``test_share`` of rows (rounded up) as 'test', stratified by label."""
    sort_key = _random_sort_key(row_key, seed, "split")
    order_stats = OrderStatistics(df, sort_key, col(label_col))
    quotas = class_quotas(order_stats.sizes, test_share)
    split_sizes = {
        label: [quotas[label], size - quotas[label]]
        for label, size in order_stats.sizes.items()
    }
    return df.withColumn(
        "side",
        side(
            _assign_stratified_bucket(order_stats, sort_key, split_sizes, label_col)
            == 1
        ),
    )


def stratified_folds(
    df: DataFrame,
    label_col: str = "liked",
    row_key: str = "line_no",
    k: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold``, assigning rows to ``k`` random folds whose sizes and class counts differ by at most one."""
    sort_key = _random_sort_key(row_key, seed, "folds")
    order_stats = OrderStatistics(df, sort_key, col(label_col))
    fold_sizes, n_assigned = {}, 0
    for label, size in sorted(order_stats.sizes.items()):
        # Assign remainder rows round-robin, continuing from where the previous class stopped.
        fold_sizes[label] = [
            size // k + ((fold - n_assigned) % k < size % k) for fold in range(k)
        ]
        n_assigned += size
    return df.withColumn(
        "fold", _assign_stratified_bucket(order_stats, sort_key, fold_sizes, label_col)
    )


def class_quotas(
    class_sizes: Mapping[Hashable, int], test_share: Fraction = TEST_SHARE
) -> dict[Hashable, int]:
    """Allocate test rows to classes by the largest remainder method, breaking ties by lowest label."""
    n = sum(class_sizes.values())
    n_test = math.ceil(n * _to_fraction(test_share))
    quotas = {label: n_test * size // n for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: (-(n_test * class_sizes[label] % n), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_standard_splits(ratings: DataFrame) -> DataFrame:
    """Add ``fold`` and ``user_position``, which determine train/test membership in all standard splits.

    ``user_position`` is capped at one past the last holdout position. The result is range-partitioned
    in ascending order of user, movie and line number.
    """
    max_position = max(stop for _, stop in HOLDOUT_RANGES.values())
    return with_capped_row_number(
        contiguous_folds(ratings),
        "user_id",
        "line_no",
        max_position,
        "user_position",
        then=["item_id"],
    )


def standard_test_conditions() -> dict[str, Column]:
    """Return each standard split's test set predicate, for the output of :func:`with_standard_splits`."""
    folds = {f"fold{fold}": col("fold") == fold for fold in range(1, N_FOLDS + 1)}
    holdouts = {
        f"holdout_{name}": col("user_position").between(*bounds)
        for name, bounds in HOLDOUT_RANGES.items()
    }
    return folds | holdouts


def split_overlap(df: DataFrame, test_conditions: Mapping[str, Column]) -> DataFrame:
    """Count each split's test rows that have a cold-start user or movie, or a pair that also occurs in training."""
    user, movie = col("user_id"), col("item_id")
    flagged_df = materialize(
        df.select(
            user,
            movie,
            *(is_test.alias(name) for name, is_test in test_conditions.items()),
        )
    )
    group_counts = flagged_df.groupingSets(
        [[user], [movie], [user, movie]], user, movie
    ).agg(
        (grouping(movie) == 1).alias("per_user"),
        (grouping(user) == 1).alias("per_movie"),
        F.count("*").alias("n_rows"),
        *(count_if(name).alias(name) for name in test_conditions),
    )

    def build_overlap_metrics(split_name: str) -> Column:
        is_test_only = col(split_name) == col("n_rows")
        metric_conditions = {
            "n_test": col("per_user"),
            "cold_user_rows": col("per_user") & user.isNotNull() & is_test_only,
            "cold_movie_rows": col("per_movie") & movie.isNotNull() & is_test_only,
            "leaked_pair_rows": user.isNotNull() & movie.isNotNull() & ~is_test_only,
        }
        sums = (
            sum_or_zero(when(condition, col(split_name))).alias(metric)
            for metric, condition in metric_conditions.items()
        )
        return struct(lit(split_name).alias("split_name"), *sums)

    metrics_df = group_counts.agg(
        array(*map(build_overlap_metrics, test_conditions)).alias("splits")
    ).select(inline("splits"))
    with limit_task_size(df.sparkSession, flagged_df.count()):
        return supersede(flagged_df, metrics_df)


def _to_fraction(share: Fraction | float) -> Fraction:
    """Convert ``share`` to a fraction via its string form to avoid float error, so 0.2 of 15 rows is exactly 3."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share lies between 0 and 1, not {share}")
    return Fraction(str(share))


def _random_sort_key(row_key: str, seed: int, salt: str) -> Column:
    """Build a seeded random sort key. The hash is a bijection on 64-bit integers, so distinct keys never collide."""
    return xxhash64(xxhash64(lit(f"{salt}:{seed}")), col(row_key).cast("long"))


def _is_among_lowest(order_stats: OrderStatistics, value: Column, count: int) -> Column:
    """Return a predicate matching the ``count`` lowest values, or all values if there are fewer."""
    count = min(count, order_stats.sizes.get(None, 0))
    return (
        value <= order_stats.values_at([(None, count)])[None, count]
        if count
        else lit(False)
    )


def _assign_stratified_bucket(
    order_stats: OrderStatistics,
    value: Column,
    sizes: Mapping[Hashable, Sequence[int]],
    label_col: str | None = None,
) -> Column:
    """Return each row's 1-based bucket when every class is ordered by ``value`` and split into the given sizes."""
    boundaries = [
        (group, bucket, end_rank)
        for group, bucket_sizes in sizes.items()
        for bucket, (size, end_rank) in enumerate(
            zip(bucket_sizes, accumulate(bucket_sizes)), 1
        )
        if size
    ]
    upper_bounds = order_stats.values_at(
        (group, end_rank) for group, _, end_rank in boundaries
    )
    bucket_expr = when(lit(False), 0)
    for group, bucket, end_rank in boundaries:
        in_group = col(label_col).eqNullSafe(group) if label_col else lit(True)
        bucket_expr = bucket_expr.when(
            in_group & (value <= upper_bounds[group, end_rank]), bucket
        )
    return bucket_expr
