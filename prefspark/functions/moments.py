"""Rating profiles computed from three exact aggregates: count, sum and sum of squares.

Ratings are integers, so these aggregates can be added across batches and subtracted across folds
without rounding error, and a profile never depends on how its rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, try_divide, when

_WIDE_INTEGER = "decimal(38,0)"

MOMENTS = ("n_ratings", "rating_sum", "rating_square_sum")
MOMENTS_SCHEMA = f"n_ratings long, rating_sum long, rating_square_sum {_WIDE_INTEGER}"


def row_moment_terms(column: str = "rating") -> dict[str, Column]:
    """Return a row's contribution to the count, sum and sum of squares. Null ratings contribute 0."""
    value = coalesce(col(column).cast("long"), lit(0))
    return {
        "n_ratings": col(column).isNotNull().cast("long"),
        "rating_sum": value,
        "rating_square_sum": (value * value).cast(_WIDE_INTEGER),
    }


def sum_moments(column: str = "rating") -> list[Column]:
    """Return aggregate expressions for the count, sum and sum of squares."""
    return [F.sum(term).alias(name) for name, term in row_moment_terms(column).items()]


def mean_rating() -> Column:
    """Return the mean rating, or null if there are no ratings."""
    return try_divide(col("rating_sum"), col("n_ratings"))


def rating_std() -> Column:
    """Return the sample standard deviation, or null if there are fewer than two ratings."""
    n = col("n_ratings")
    total = col("rating_sum").cast(_WIDE_INTEGER)
    variance_numerator = (n * col("rating_square_sum") - total * total).cast("double")
    return when(n > 1, sqrt(variance_numerator / n / (n - 1)))


def profile_columns(entity: str) -> list[Column]:
    """Return the mean, standard deviation (0 if undefined) and count columns, prefixed with 'user' or 'movie'."""
    return [
        mean_rating().alias(f"{entity}_avg_rating"),
        coalesce(rating_std(), lit(0.0)).alias(f"{entity}_rating_std"),
        col("n_ratings").alias(f"{entity}_num_ratings"),
    ]


def rating_diff() -> Column:
    """Return the absolute difference between the user's and the movie's mean rating, or null if either is null."""
    return F.abs(col("user_avg_rating") - col("movie_avg_rating"))
