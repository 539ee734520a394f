"""Expressions for the like label, rating validation and categorical encoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, when

from prefspark.schema import LIKE_THRESHOLD, MAX_RATING, MIN_RATING


def liked(column: str = "rating", threshold: float = LIKE_THRESHOLD) -> Column:
    """Return 1 if the rating is at least ``threshold``, else 0. Null and NaN ratings are labelled 0."""
    return when((col(column) >= threshold) & ~isnan(column), 1).otherwise(0)


def is_out_of_range(
    column: str = "rating", low: float = MIN_RATING, high: float = MAX_RATING
) -> Column:
    """Return true for values outside ``[low, high]``. Null and NaN are not flagged as out of range."""
    return ((col(column) < low) | (col(column) > high)) & ~isnan(column)


def encode_category(column: str, codes: Mapping[str, int]) -> Column:
    """Map each value to its category code by exact match. Unmapped values become null."""
    return coalesce(
        *(when(col(column) == value, code) for value, code in codes.items())
    )


def side(is_test: Column) -> Column:
    """Return 'test' where ``is_test`` is true and 'train' otherwise."""
    return when(is_test, "test").otherwise("train")
