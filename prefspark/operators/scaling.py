"""Feature standardization using training statistics, and feature comparison between two groups of rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    first,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from prefspark.functions.vectors import feature_vector
from prefspark.schema import FEATURES
from prefspark.sources.tables import create_local_df


@dataclass(frozen=True)
class Scaler:
    """Per-feature training mean and scale (population standard deviation, or 1 for a constant feature)."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
        """Fit the scaler in a single scan. Empty input yields an identity scaler."""
        moments = col("moments")
        moments_df = _feature_moments(train_df, features, lit(True))
        rows = sorted(
            moments_df.select(
                "feature_position", moments["mean"], _scale(moments)
            ).collect()
        )
        statistics = [row[1:] for row in rows] or [(0.0, 1.0)] * len(features)
        return cls(tuple(features), *zip(*statistics))

    def rounded(self) -> Scaler:
        """Return a copy rounded to float32, dropping the trailing digits that depend on summation order."""
        return Scaler(
            self.features, *map(tuple, np.float32([self.means, self.scales]).tolist())
        )

    def z_scores(self) -> list[Column]:
        """Return a z-score expression for each feature, in order."""
        return [
            (col(name) - mean) / scale
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace every feature with its z-score."""
        return df.withColumns(dict(zip(self.features, self.z_scores())))


def scaler_statistics(
    split_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's training mean and scale, and its scaled test mean and standard deviation."""
    train, test = col("inside"), col("outside")
    return _compare_groups(split_df, features, col("side") == "train").select(
        "feature",
        "feature_position",
        train["mean"].alias("train_mean"),
        _scale(train).alias("train_scale"),
        ((test["mean"] - train["mean"]) / _scale(train)).alias("test_scaled_mean"),
        (sqrt(test["variance"]) / _scale(train)).alias("test_scaled_std"),
    )


def label_correlations(
    labelled_df: DataFrame, features: Sequence[str] = FEATURES, label_col: str = "liked"
) -> DataFrame:
    """Compute each feature's per-class means and its Pearson correlation with the 0/1 label."""
    positive = col("inside")
    negative = col("outside")
    positive_rate = positive["n"] / (positive["n"] + negative["n"])
    signed_between_std = (positive["mean"] - negative["mean"]) * sqrt(
        positive_rate * (1 - positive_rate)
    )
    within_variance = (
        positive_rate * positive["variance"]
        + (1 - positive_rate) * negative["variance"]
    )
    return _compare_groups(labelled_df, features, col(label_col) == 1).select(
        "feature",
        positive["mean"].alias("mean_liked"),
        negative["mean"].alias("mean_not_liked"),
        try_divide(
            signed_between_std,
            sqrt(within_variance + signed_between_std * signed_between_std),
        ).alias("correlation"),
    )


def _scale(moments: Column) -> Column:
    return when(moments["variance"] == 0, 1.0).otherwise(sqrt(moments["variance"]))


def _feature_moments(
    df: DataFrame, features: Sequence[str], condition: Column
) -> DataFrame:
    """Compute moments per feature and ``condition`` value. Constant features get an exact mean and zero variance."""
    metrics = ("mean", "variance", "min", "max")
    summary = Summarizer.metrics(*metrics).summary(feature_vector(features))
    wide_df = df.groupBy(condition.alias("is_inside")).agg(
        count("*").alias("n"), summary.alias("summary")
    )
    metric_arrays = (
        vector_to_array(col("summary")[name]).alias(name) for name in metrics
    )
    long_df = wide_df.select(
        "is_inside",
        "n",
        posexplode(arrays_zip(*metric_arrays)).alias("place", "measured"),
    )

    n, stats = col("n"), col("measured")
    is_constant = stats["min"] == stats["max"]
    moments = struct(
        n,
        when(is_constant, stats["min"]).otherwise(stats["mean"]).alias("mean"),
        when(is_constant, 0.0)
        .otherwise(stats["variance"] * (n - 1) / n)
        .alias("variance"),
    )
    return long_df.select(
        "is_inside",
        (col("place") + 1).alias("feature_position"),
        moments.alias("moments"),
    )


def _compare_groups(
    df: DataFrame, features: Sequence[str], condition: Column
) -> DataFrame:
    """Return per-feature moments where ``condition`` is true (``inside``) and false (``outside``), null if empty."""
    is_inside = col("is_inside")
    moments = col("moments")
    pivoted_df = (
        _feature_moments(df, features, condition)
        .groupBy("feature_position")
        .agg(
            first(when(is_inside, moments), ignorenulls=True).alias("inside"),
            first(when(~is_inside, moments), ignorenulls=True).alias("outside"),
        )
    )
    feature_names_df = create_local_df(
        df.sparkSession, enumerate(features, 1), "feature_position int, feature string"
    )
    return feature_names_df.join(broadcast(pivoted_df), "feature_position", "left")
