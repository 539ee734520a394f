"""Approximate aggregations using fixed-size sketches, for data where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    when,
    xxhash64,
)

from prefspark.functions.arithmetic import floor_div, sparsity
from prefspark.operators.distributions import QUARTILES, iqr_fences, is_outlier
from prefspark.operators.joins import with_genre_mask
from prefspark.operators.ordering import RangeBuckets
from prefspark.operators.profiles import explode_genres
from prefspark.schema import SECONDS_PER_DAY
from prefspark.sources.scratch import materialize

# Distinct counts use HyperLogLog (HLL) sketches with 2^14 registers, for a standard error of 0.8%.
REGISTER_BITS = 14

# Quantiles use KLL sketches of this size, for a rank error of about 0.03%.
QUANTILE_SKETCH_SIZE = 10_000

# Global sketches are first merged into this many groups, so that no single task merges all of them.
MERGE_GROUPS = 256

# Two 8 KB sketches are broadcast for every boundary between week range buckets.
MAX_WEEK_BOUNDARIES = 1000

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def approx_sparsity(ratings: DataFrame) -> DataFrame:
    """Return one row with the row count, approximate distinct user, movie and pair counts, and sparsity."""
    pair_hash = when(
        isnotnull("user_id") & isnotnull("item_id"), xxhash64("user_id", "item_id")
    )
    distinct_cols = {
        "n_users": col("user_id"),
        "n_movies": col("item_id"),
        "n_pairs": pair_hash,
    }
    partial_sketches = _group_for_partial_merge(ratings).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(value, REGISTER_BITS).alias(name)
            for name, value in distinct_cols.items()
        ),
    )
    estimates = partial_sketches.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in distinct_cols
        ),
    )
    return estimates.withColumn(
        "sparsity", sparsity(col("n_rows"), col("n_users"), col("n_movies"))
    )


def approx_fences(df: DataFrame, sketch_size: int = QUANTILE_SKETCH_SIZE) -> DataFrame:
    """Estimate the quartiles of ``value`` per ``subject``, with an exact count of outliers beyond their IQR fences."""
    partial_sketches = _group_for_partial_merge(df, "subject").agg(
        _quantile_sketch("value", sketch_size)
    )
    merged = partial_sketches.groupBy("subject").agg(
        _merge_sketch_quantiles("value", list(QUARTILES.values()), sketch_size)
    )
    quartiles = merged.select(
        "subject",
        *(col("value")[index].alias(name) for index, name in enumerate(QUARTILES)),
    )
    stat_cols = [*QUARTILES, *iqr_fences()]
    counts = (
        df.join(broadcast(quartiles.withColumns(iqr_fences())), "subject")
        .groupBy("subject", *stat_cols)
        .agg(
            count("*").alias("n_values"),
            count_if(is_outlier("value")).alias("n_outliers"),
        )
    )
    return counts.select("subject", "n_values", *stat_cols, "n_outliers")


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    sketch_size: int = QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Estimate percentiles of non-null numeric columns: one row per column and percentile, none for empty input."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = (_quantile_sketch(name, sketch_size) for name in columns)
    partial_sketches = _group_for_partial_merge(df).agg(
        count("*").alias("n_rows"), *sketches
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            _merge_sketch_quantiles(name, probabilities, sketch_size)
            for name in columns
        ),
    )
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        merged.unpivot("n_rows", list(columns), "feature", "estimates")
        .select(
            "feature",
            "n_rows",
            explode(estimates_by_percentile).alias("quantile_pct", "estimate"),
        )
        .select("feature", "quantile_pct", "n_rows", "estimate")
    )


def approx_genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct users for each genre and week."""
    events = ratings.filter(isnotnull("user_id") & isnotnull("rated_ts")).select(
        "line_no",
        "user_id",
        "item_id",
        floor_div(col("rated_ts"), SECONDS_PER_WEEK).alias("week_no"),
    )
    sketch = hll_sketch_agg("user_id", REGISTER_BITS).alias("users")
    weekly_sketches = materialize(
        explode_genres(with_genre_mask(events, movies))
        .groupBy("genre", "week_no")
        .agg(sketch)
    )

    # Invalid timestamps can give a genre any number of weeks, so compute the running union per range bucket.
    week_buckets = RangeBuckets(
        weekly_sketches, ["genre"], ["week_no"], MAX_WEEK_BOUNDARIES
    )
    bucket_running_union = hll_union_agg("users").over(
        Window.partitionBy("genre", "_slice").orderBy("week_no")
    )
    bucketed_sketches = week_buckets.assign(weekly_sketches).withColumn(
        "recent", bucket_running_union
    )
    running_sketches = week_buckets.with_earlier(
        bucketed_sketches, {"users": col("users")}, hll_union_agg
    )
    # Skip empty unions, which have fewer registers than our sketches.
    has_earlier = hll_sketch_estimate("_earlier_users") > 0
    cumulative_sketch = when(
        has_earlier, hll_union("recent", "_earlier_users")
    ).otherwise(col("recent"))
    return running_sketches.select(
        "genre",
        "week_no",
        hll_sketch_estimate("users").alias("weekly_users"),
        hll_sketch_estimate(cumulative_sketch).alias("users_so_far"),
    )


def approx_heavy_keys(
    df: DataFrame, keys: Mapping[str, str], min_share: float = 0.005
) -> DataFrame:
    """Find the heavy hitters (IDs in at least ``min_share`` of the rows) in each subject's ID column.

    The count error is below 10% of ``min_share`` and the reporting threshold is 80% of it, so there
    are no false negatives and no reported ID is far below ``min_share``.
    """
    reporting_threshold = 0.8 * min_share
    top_k = lit(int(2 / reporting_threshold))
    max_items_tracked = lit(int(40 / min_share))
    sketches = (
        call_function("approx_top_k_accumulate", col(key), max_items_tracked).alias(
            subject
        )
        for subject, key in keys.items()
    )
    partial_sketches = _group_for_partial_merge(df).agg(
        count("*").alias("n_rows"), *sketches
    )

    def estimate_top_k(subject: str) -> Column:
        sketch = call_function("approx_top_k_combine", col(subject), max_items_tracked)
        return call_function("approx_top_k_estimate", sketch, top_k).alias(subject)

    # Spark cannot combine zero sketches; grouping by a constant makes tasks with no rows a no-op.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("n_rows").alias("n_rows"), *map(estimate_top_k, keys)
    )
    estimates = merged.unpivot("n_rows", list(keys), "subject", "ids").select(
        "subject", "n_rows", inline("ids")
    )
    return estimates.filter(
        isnotnull("item") & (col("count") >= reporting_threshold * col("n_rows"))
    ).select(
        "subject", col("item").alias("subject_id"), col("count").alias("estimated_rows")
    )


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_merge_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_merge_group", *keys
    )


def _quantile_sketch(value_col: str, sketch_size: int) -> Column:
    return kll_sketch_agg_double(col(value_col).cast("double"), sketch_size).alias(
        value_col
    )


def _merge_sketch_quantiles(
    sketch_col: str, probabilities: list[float], sketch_size: int
) -> Column:
    return kll_sketch_get_quantile_double(
        kll_merge_agg_double(sketch_col, sketch_size), lit(probabilities)
    ).alias(sketch_col)
