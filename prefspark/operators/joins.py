"""Fact-to-dimension joins that handle data skew by salting hot keys."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from prefspark.functions.genres import genre_mask
from prefspark.functions.labels import liked
from prefspark.operators.sizing import (
    fits_broadcast_threshold,
    estimate_row_bytes,
    estimate_num_partitions,
)
from prefspark.schema import GENRES
from prefspark.session import parallel_map, shuffle_partitions

Key = str | Sequence[str]

# A hot key is split into salt buckets (pieces) of about a quarter of one task's rows. Capping the bucket
# count also bounds the number of hot keys and the replication of their lookup table rows.
PIECES_PER_TASK = 4
MAX_PIECES = 50_000
SAMPLED_ROWS_PER_PIECE = 50

FACTS_PER_TASK = 5_000_000
MIN_TASKS_PER_BAND = 4


class HotKeys:
    """Detects and salts values of the join ``keys``, including null, that are too frequent in ``df`` for one task.

    Hot keys are estimated lazily from a single sample. The estimate only affects partitioning, so a
    misclassified value still joins correctly. An instance can be reused for any join whose fact side
    has roughly the same key distribution as ``df``.
    """

    def __init__(self, df: DataFrame, *keys: Key):
        self._rows = df
        self._keys = [_key_columns(key) for key in keys]

    def join_columns(self, on: Key) -> list[str]:
        """Return the join key columns, plus the salt column if the key has hot values."""
        return (
            [*_key_columns(on), "_piece"]
            if self._pieces[_key_columns(on)]
            else [*_key_columns(on)]
        )

    def spread(self, facts: DataFrame, on: Key, row_key: Key) -> DataFrame:
        """Add the salt column ``_piece``, hashed from ``row_key`` so it is deterministic across task retries."""
        return self._with_piece(
            facts,
            on,
            pmod(xxhash64(*_key_columns(row_key)), self._n_pieces()).cast("int"),
        )

    def replicate(self, table: DataFrame, on: Key) -> DataFrame:
        """Replicate the rows of each hot key once per salt value in ``_piece``."""
        return self._with_piece(
            table, on, explode(sequence(lit(0), self._n_pieces() - 1))
        )

    @cached_property
    def _pieces(self) -> dict[tuple[str, ...], list[dict[str, int]]]:
        """The hash and salt bucket count of each hot value, by join key."""
        keys_df = self._rows.select(
            *dict.fromkeys(name for key in self._keys for name in key)
        )
        n_buckets = min(
            PIECES_PER_TASK * shuffle_partitions(keys_df.sparkSession), MAX_PIECES
        )
        sample = keys_df.sample(
            min(1.0, SAMPLED_ROWS_PER_PIECE * n_buckets / max(keys_df.count(), 1)),
            seed=0,
        )
        hashes = sample.select(posexplode(array(*map(self._hash, self._keys))))
        salt_counts = {key: [] for key in self._keys}
        hot_hashes = (
            hashes.groupBy("pos", "col")
            .count()
            .filter(col("count") > SAMPLED_ROWS_PER_PIECE)
        )
        for index, key_hash, count in hot_hashes.collect():
            salt_counts[self._keys[index]].append(
                {"_hot": key_hash, "_pieces": math.ceil(count / SAMPLED_ROWS_PER_PIECE)}
            )
        return salt_counts

    def _hash(self, key: Key) -> Column:
        # Equal values of different types hash differently, so cast both sides to the sample's types.
        return xxhash64(
            *(
                col(name).try_cast(self._rows.schema[name].dataType)
                for name in _key_columns(key)
            )
        )

    @staticmethod
    def _n_pieces() -> Column:
        return coalesce("_pieces", lit(1))

    def _with_piece(self, df: DataFrame, on: Key, salt: Column) -> DataFrame:
        salt_counts = self._pieces[_key_columns(on)]
        if not salt_counts:
            return df
        hot_keys_array = from_json(
            lit(json.dumps(salt_counts)), "array<struct<_hot: long, _pieces: int>>"
        )
        hot_keys_df = df.sparkSession.range(1, numPartitions=1).select(
            inline(hot_keys_array)
        )
        return df.join(
            broadcast(hot_keys_df), self._hash(on) == col("_hot"), "left"
        ).select(*df.columns, salt.alias("_piece"))


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: Key,
    row_key: Key,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` with few rows per key (inner, left, left_semi or left_anti).

    The table is broadcast if it fits the broadcast threshold. Otherwise both sides are shuffled, with
    hot keys salted by ``row_key``. A shuffle hash join avoids sorting the facts unless the table's
    partitions are too large to hash. If ``facts`` is expensive to compute, pass the :class:`HotKeys`
    of its source table.
    """
    if fits_broadcast_threshold(table):
        return facts.join(broadcast(table), [*_key_columns(on)], how)
    hot = hot or HotKeys(facts, on)
    replicated = hot.replicate(table, on)
    if fits_broadcast_threshold(table, shuffle_partitions(table.sparkSession)):
        replicated = replicated.hint("shuffle_hash")
    return (
        hot.spread(facts, on, row_key)
        .join(replicated, hot.join_columns(on), how)
        .drop("_piece")
    )


class RepeatedLookupJoin(AbstractContextManager):
    """Inner-joins the same facts to successive lookup tables, for use in iterative algorithms.

    The facts are salted, shuffled and sorted once and stay cached until the context exits, so later
    joins move only the lookup table. If the results are grouped by another key, pass it as
    ``summed_by``. The facts are then hashed on that key into bands of a few partitions each, so partial
    aggregation before the shuffle stays effective regardless of the total number of tasks.
    """

    def __init__(
        self,
        facts: DataFrame,
        on: Key,
        row_key: Key,
        hot: HotKeys | None = None,
        summed_by: Key | None = None,
    ):
        self._facts = facts
        self._on = on
        self._row_key = row_key
        self._hot = hot or HotKeys(facts, on)
        self._summed_by = summed_by
        self._n_parts = shuffle_partitions(facts.sparkSession)
        self._bands: list[DataFrame] = []

    def join(self, table: DataFrame) -> DataFrame:
        """Inner-join the facts to ``table``."""
        if fits_broadcast_threshold(table):
            bands, join_keys = self._laid_out() if self._summed_by else [self._facts], [
                *_key_columns(self._on)
            ]
            lookup_df = broadcast(table)
        else:
            bands, join_keys = self._laid_out(), self._hot.join_columns(self._on)
            lookup_df = self._hot.replicate(table, self._on)
            lookup_df = (
                lookup_df.repartition(self._n_parts, *join_keys)
                if self._summed_by
                else lookup_df
            ).hint("merge")
        return reduce(
            DataFrame.union, (band.join(lookup_df, join_keys) for band in bands)
        ).drop("_piece")

    def _laid_out(self) -> list[DataFrame]:
        if self._bands:
            return self._bands
        spark = self._facts.sparkSession
        join_keys = self._hot.join_columns(self._on)
        bands = [salted := self._hot.spread(self._facts, self._on, self._row_key)]
        if self._summed_by:
            parallelism = min(
                estimate_num_partitions(self._facts),
                spark.sparkContext.defaultParallelism,
            )
            n_tasks = max(parallelism, math.ceil(self._facts.count() / FACTS_PER_TASK))
            # Each band reads the whole lookup table, so scale band count and tasks per band with sqrt(fact rows).
            self._n_parts = min(
                max(MIN_TASKS_PER_BAND, math.isqrt(n_tasks) // 2), n_tasks
            )
            n_bands = math.ceil(n_tasks / self._n_parts)
            band_id = pmod(xxhash64(*_key_columns(self._summed_by)), lit(n_bands))
            bands = [salted.filter(band_id == index) for index in range(n_bands)]
        shuffled = (band.repartition(self._n_parts, *join_keys) for band in bands)
        self._bands = [
            band.sortWithinPartitions(*join_keys).persist() for band in shuffled
        ]
        parallel_map(spark, lambda band: band.count(), self._bands)
        return self._bands

    def __exit__(self, *_) -> None:
        for band in self._bands:
            band.unpersist()


def find_hot_keys(pairs: DataFrame) -> HotKeys:
    """Return the hot user and movie keys of ``pairs``."""
    return HotKeys(pairs, "user_id", "item_id")


def get_pair_row_key(pairs: DataFrame) -> Key:
    """Return the row key: ``line_no`` or ``event_id`` if present, otherwise the user and movie ids."""
    return next(
        (name for name in ("line_no", "event_id") if name in pairs.columns),
        ("user_id", "item_id"),
    )


def star_join(
    pairs: DataFrame,
    movie_dim: DataFrame,
    user_dim: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``pairs`` to ``movie_dim`` on ``item_id`` and to ``user_dim`` on ``user_id``.

    The narrower table is joined first, so the wider table's columns are never shuffled with the fact rows.
    """
    joined, hot = pairs, hot or find_hot_keys(pairs)
    for key, table in sorted(
        {"item_id": movie_dim, "user_id": user_dim}.items(),
        key=lambda item: estimate_row_bytes(item[1]),
    ):
        joined = lookup(joined, table, key, get_pair_row_key(pairs), how, hot)
    return joined


def denormalize_ratings(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Inner-join ratings to movies and users, keeping all columns and adding the ``liked`` label."""
    columns = dict.fromkeys([*ratings.columns, *movies.columns, *users.columns])
    return star_join(ratings, movies, users).select(*columns, liked().alias("liked"))


def label_known_ratings(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Filter ratings to known movies and users, and add the ``liked`` label."""
    return denormalize_ratings(
        ratings, movies.select("item_id"), users.select("user_id")
    )


def with_genre_mask(
    ratings: DataFrame,
    movies: DataFrame,
    how: str = "inner",
    genres: Sequence[str] = GENRES,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each rated movie's genres as ``genre_mask``; with a left join it is null for unknown movies."""
    masks = movies.select("item_id", genre_mask(genres).alias("genre_mask"))
    return lookup(ratings, masks, "item_id", get_pair_row_key(ratings), how, hot)


def _key_columns(key: Key) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else tuple(key)
