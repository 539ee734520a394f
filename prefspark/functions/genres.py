"""Expressions over a movie's ``is_<genre>`` flags and a user's ``pct_<genre>`` preferences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    getbit,
    inline,
    lit,
    size,
    split,
    struct,
    when,
)

from prefspark.functions.arithmetic import sum_columns, percent
from prefspark.schema import GENRES


def genre_mask(genres: Sequence[str] = GENRES, prefix: str = "is_") -> Column:
    """Build a bitmask of the genres whose flag equals 1, to shuffle one column instead of 18."""
    return sum_columns(
        when(col(prefix + genre) == 1, 1 << bit).otherwise(0)
        for bit, genre in enumerate(genres)
    )


def genre_bits(mask: Column, genres: Sequence[str] = GENRES) -> dict[str, Column]:
    """Extract each genre's bit from a bitmask, as 0 or 1."""
    return {genre: getbit(mask, lit(bit)) for bit, genre in enumerate(genres)}


def pack_genre_flags(genres: Sequence[str] = GENRES) -> list[Column]:
    """Pack the flags into ``genre_mask`` and a fallback struct ``odd_flags``, which is null if all are 0 or 1."""
    flags = [f"is_{genre}" for genre in genres]
    has_non_binary_flag = size(array_remove(array_remove(array(*flags), 0), 1)) > 0
    return [
        genre_mask(genres).alias("genre_mask"),
        when(has_non_binary_flag, struct(*flags)).alias("odd_flags"),
    ]


def unpack_genre_flags(genres: Sequence[str] = GENRES) -> Column:
    """Return a select expression that restores the flag columns from the output of :func:`pack_genre_flags`."""
    bits = (
        bit.cast("int").alias(f"is_{genre}")
        for genre, bit in genre_bits(col("genre_mask"), genres).items()
    )
    return inline(array(coalesce("odd_flags", struct(*bits))))


def genre_names(mask: Column, genres: Sequence[str] = GENRES) -> Column:
    """Decode a bitmask into an array of genre names."""
    names = concat_ws(
        ",", *(when(bit == 1, genre) for genre, bit in genre_bits(mask, genres).items())
    )
    return when(mask != 0, split(names, ",")).otherwise(array())


def genre_preference_percentages(
    n_known: Column, genres: Sequence[str] = GENRES
) -> dict[str, Column]:
    """Compute ``pct_<genre>`` from the ``n_<genre>`` counts, defaulting to 0 for users with no known movies."""
    return {
        f"pct_{genre}": coalesce(percent(col(f"n_{genre}"), n_known), lit(0.0))
        for genre in genres
    }


def genre_matches(
    genres: Sequence[str] = GENRES, weight_prefix: str = "pct_"
) -> dict[str, Column]:
    """Compute ``match_<genre>`` as the user's genre weight (normally a percentage) times the movie's flag."""
    return {
        f"match_{genre}": col(weight_prefix + genre).cast("double") * col(f"is_{genre}")
        for genre in genres
    }


def genre_match_score(
    genres: Sequence[str] = GENRES, weight_prefix: str = "pct_"
) -> Column:
    """Sum the genre matches, ignoring nulls. The score is not normalized and can exceed 100."""
    zero = lit(0.0)
    return sum_columns(
        coalesce(match, zero) for match in genre_matches(genres, weight_prefix).values()
    )
