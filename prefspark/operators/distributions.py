"""Exact descriptive statistics, computed from frequency tables.

A frequency table has the columns ``subject``, ``value`` and ``n``, with one row per distinct value.
It suits low-cardinality data such as ratings, ages and group sizes: N rows have fewer than sqrt(2N)
distinct group sizes. For continuous columns use :mod:`prefspark.operators.sketches`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from prefspark.functions.arithmetic import percent, sparsity, sum_or_zero
from prefspark.functions.labels import encode_category
from prefspark.functions.missing import is_missing
from prefspark.operators.joins import lookup
from prefspark.schema import GENRES
from prefspark.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# An outlier lies more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, column: str, output_col: str = "n_rows") -> DataFrame:
    """Count the rows for each non-missing value. On an id column this gives the group sizes."""
    return (
        df.filter(~is_missing(df.schema[column]))
        .groupBy(column)
        .agg(count("*").alias(output_col))
    )


def with_percent_of_total(
    counts: DataFrame, count_col: str, output_col: str
) -> DataFrame:
    """Add each row's percentage of the total count. Intended for small tables, as the window is unpartitioned."""
    return counts.withColumn(
        output_col, percent(col(count_col), F.sum(count_col).over(Window.partitionBy()))
    )


def union_by_subject(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same columns, adding each table's name as a leading ``subject`` column."""
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias("subject"), "*") for name, df in tables.items()),
    )


def frequency_table(df: DataFrame, column: str = "value") -> DataFrame:
    """Build the frequency table of ``column`` for each ``subject``, excluding missing values."""
    non_missing_df = df.filter(~is_missing(df.schema[column]))
    return non_missing_df.groupBy("subject", col(column).alias("value")).agg(
        count("*").alias("n")
    )


def iqr_fences(multiplier: float = IQR_MULTIPLIER) -> dict[str, Column]:
    """Return the lower and upper outlier fences, computed from the columns ``q1`` and ``q3``."""
    margin = multiplier * (col("q3") - col("q1"))
    return {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}


def is_outlier(column: str) -> Column:
    """Return true where ``column`` is strictly outside the IQR fences."""
    return (col(column) < col("lower_fence")) | (col(column) > col("upper_fence"))


def summarize_distribution(
    frequencies: DataFrame, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute count, mean, sample standard deviation, range, interpolated quartiles, fences and outliers per subject."""
    value = col("value").cast("double")
    n = col("n")
    n_values = col("n_values")
    subject_window = Window.partitionBy("subject")
    cumulative_df = frequencies.withColumns(
        {
            "n_values": F.sum(n).over(subject_window),
            "mean_value": F.sum(value * n).over(subject_window)
            / F.sum(n).over(subject_window),
            "n_up_to": F.sum(n).over(subject_window.orderBy("value")),
        }
    )

    def get_value_at(position: Column) -> Column:
        return F.min(when(col("n_up_to") > position, value)).over(subject_window)

    def compute_quantile(probability: float) -> Column:
        position = (n_values - 1) * probability
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    quartiles = {
        name: compute_quantile(probability) for name, probability in QUARTILES.items()
    }
    stats_df = cumulative_df.withColumns(quartiles).withColumns(iqr_fences(multiplier))
    n_outliers = sum_or_zero(when(is_outlier("value"), n))
    return stats_df.groupBy(
        "subject", "n_values", "mean_value", *QUARTILES, "lower_fence", "upper_fence"
    ).agg(
        sqrt(
            try_divide(F.sum(n * (value - col("mean_value")) ** 2), n_values - 1)
        ).alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        n_outliers.alias("n_outliers"),
        percent(n_outliers, n_values).alias("outlier_pct"),
    )


def iqr_outliers(
    df: DataFrame, column: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows whose ``column`` is outside the IQR fences of their ``subject``. Assumes few distinct subjects."""
    fences = summarize_distribution(frequency_table(df, column), multiplier).select(
        "subject", "lower_fence", "upper_fence"
    )
    outliers = df.join(broadcast(fences), "subject").filter(is_outlier(column))
    return outliers.withColumn(
        "direction", when(col(column) < col("lower_fence"), "low").otherwise("high")
    )


def histogram(frequencies: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute an equal-width histogram over the range of each subject in ``bins``, including empty bins.

    Each bin includes its lower edge, and only the last also includes its upper edge. A subject with a
    single distinct value gets a range of width 1 around it.
    """
    value = col("value").cast("double")
    n_bins = col("n_bins")
    low = col("low")
    high = col("high")
    subject_window = Window.partitionBy("subject")
    min_value = F.min(value).over(subject_window)
    max_value = F.max(value).over(subject_window)
    margin = when(min_value == max_value, 0.5).otherwise(0.0)
    bounds_df = frequencies.filter(col("subject").isin(*bins)).withColumns(
        {
            "n_bins": encode_category("subject", bins),
            "low": min_value - margin,
            "high": max_value + margin,
            "subject_mean": F.sum(value * col("n")).over(subject_window)
            / F.sum("n").over(subject_window),
        }
    )

    def get_edge(index: Column) -> Column:
        return when(index == n_bins, high).otherwise(
            low + index * ((high - low) / n_bins)
        )

    # Rounding can put a value that lies on an edge in the adjacent bin, so correct the estimate against the edges.
    estimated_bin = floor((value - low) / (high - low) * n_bins)
    corrected_bin = (
        estimated_bin
        - (value < get_edge(estimated_bin)).cast("int")
        + (value >= get_edge(estimated_bin + 1)).cast("int")
    )
    group_cols = ["subject", "n_bins", "low", "high", "subject_mean"]
    bin_counts = bounds_df.groupBy(
        *group_cols, least(corrected_bin, n_bins - 1).cast("int").alias("bin")
    ).agg(F.sum("n").alias("n"))
    per_subject = bin_counts.groupBy(*group_cols).agg(
        map_from_entries(collect_list(struct("bin", "n"))).alias("filled")
    )
    index = col("bin_index")
    return per_subject.withColumn(
        "bin_index", explode(sequence(lit(0), n_bins - 1))
    ).select(
        "subject",
        index,
        get_edge(index).alias("lower_edge"),
        get_edge(index + 1).alias("upper_edge"),
        coalesce(try_element_at("filled", index), lit(0)).alias("n_values"),
        "subject_mean",
    )


def rank_by_count(counts: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add each row's rank by descending ``count_col``, as in SQL ``RANK``, sorting only the distinct counts."""
    counts = materialize(counts)
    n_ties = col("_ties")
    ranks = value_counts(counts, count_col, "_ties").select(
        count_col,
        (F.sum(n_ties).over(Window.orderBy(desc(count_col))) - n_ties + 1).alias(
            output_col
        ),
    )
    return lookup(counts, ranks, count_col, counts.columns)


def matrix_sparsity(
    ratings: DataFrame, row_key: str = "user_id", column_key: str = "item_id"
) -> DataFrame:
    """Return one row with the rating count, distinct user and movie counts, and the rating matrix's sparsity."""
    counts = ratings.agg(
        count("*").alias("n_rows"),
        count_distinct(row_key).alias("n_users"),
        count_distinct(column_key).alias("n_movies"),
    )
    return counts.withColumn(
        "sparsity", sparsity(col("n_rows"), col("n_users"), col("n_movies"))
    )


def genre_totals(movies: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Count movies per genre by summing the genre flags. A movie counts towards each of its genres."""
    totals = movies.agg(*(sum_or_zero(f"is_{genre}").alias(genre) for genre in genres))
    return totals.unpivot([], list(genres), "genre", "n_movies")


def class_balance(labelled_df: DataFrame, label_col: str = "liked") -> DataFrame:
    """Return one row with the count and percentage of each class, and the ratio of liked to not-liked rows."""
    n_rows = count("*")
    n_liked = count_if(col(label_col) == 1)
    n_not_liked = count_if(col(label_col) == 0)
    return labelled_df.agg(
        n_rows.alias("n_rows"),
        n_liked.alias("n_liked"),
        n_not_liked.alias("n_not_liked"),
        percent(n_liked, n_rows).alias("liked_pct"),
        percent(n_not_liked, n_rows).alias("not_liked_pct"),
        try_divide(n_liked, n_not_liked).alias("imbalance_ratio"),
    )
