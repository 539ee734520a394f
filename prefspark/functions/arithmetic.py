"""Division and sum expressions that safely handle empty groups and extreme values."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given expressions."""
    return reduce(operator.add, columns)


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(100.0 * part, total)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor. The result is exact for all 64-bit values."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def sparsity(n_rows: Column, n_users: Column, n_movies: Column) -> Column:
    """Return the fraction of empty cells in the user-movie matrix. Duplicate pairs can make it negative."""
    return 1.0 - try_divide(n_rows, n_users.cast("double") * n_movies)
