"""Checks for missing and non-finite values. Null and NaN both count as missing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, when
from pyspark.sql.types import DoubleType, FloatType, StructField


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_missing(field: StructField) -> Column:
    """Return true where the column is null or NaN."""
    value = col(field.name)
    return value.isNull() | isnan(value) if _is_floating(field) else value.isNull()


def is_infinite(field: StructField) -> Column:
    """Return true where the column is positive or negative infinity."""
    return F.abs(field.name) == math.inf if _is_floating(field) else lit(False)


def finite_or_zero(field: StructField) -> Column:
    """Replace null, NaN and infinite values in a numeric column with 0."""
    value = col(field.name)
    if _is_floating(field):
        return when(F.abs(value) < math.inf, value).otherwise(0)
    return coalesce(value, lit(0))
