"""Incremental merges of new files and feed batches into stored tables. Every merge is idempotent."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnull, lit, struct, when

from prefspark import schema
from prefspark.functions.genres import genre_mask
from prefspark.functions.moments import MOMENTS_SCHEMA, profile_columns
from prefspark.jobs.load_files import latest_rows
from prefspark.operators.features import PAIR_KEYS
from prefspark.operators.joins import lookup
from prefspark.operators.profiles import rating_moments
from prefspark.operators.sizing import repartition_across_cores
from prefspark.sources.delimited import FORMATS, accepted, parse_lines
from prefspark.sources.scratch import materialize, release
from prefspark.sources.stored import EventLog, MaxRowTable, KeyedTable, AdditiveTable

DIMENSION_KEYS = {"users": "user_id", "movies": "item_id"}


def dimension_table(spark: SparkSession, base_dir: str, name: str) -> KeyedTable:
    """Return the 'users' or 'movies' dimension table stored under ``base_dir``."""
    return KeyedTable(
        spark, f"{base_dir}/{name}", [DIMENSION_KEYS[name]], FORMATS[name].schema
    )


def merge_dimension_file(
    table: KeyedTable, name: str, lines: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Upsert the lines of a 'users' or 'movies' file into its table, replacing whole rows.

    Only new or changed rows are written, so merging the same file again is a no-op. Returns the
    rows that differ from ``baseline`` (e.g. a snapshot taken before any merge), with ``change_kind``
    and the replaced row as ``previous``. Rerunning the merge reports the same changes.
    """
    key = DIMENSION_KEYS[name]
    row_struct = struct(*table.schema.names)
    incoming = materialize(
        latest_rows(
            accepted(parse_lines(repartition_across_cores(lines), FORMATS[name])), key
        )
    )

    def detect_changes(existing: DataFrame) -> DataFrame:
        joined = incoming.join(
            existing.select(key, row_struct.alias("previous")), key, "left"
        )
        return joined.filter(~row_struct.eqNullSafe(col("previous")))

    changes = materialize(detect_changes(table.read()))
    if not changes.isEmpty():
        table.upsert(changes)
    release(changes)
    change_kind = when(isnull("previous"), "inserted").otherwise("updated")
    return detect_changes(baseline).withColumn("change_kind", change_kind)


def catalogue_impact(changes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Report, per changed movie, whether its genres changed and how many users' genre preferences are now stale."""
    genres_changed = isnull("previous") | (
        genre_mask() != genre_mask(prefix="previous.is_")
    )
    movies = changes.select(
        "item_id", "change_kind", "title", genres_changed.alias("genres_changed")
    )
    genre_changed_ids = movies.filter("genres_changed").select("item_id")
    affected_ratings = lookup(
        ratings.select("line_no", *PAIR_KEYS),
        genre_changed_ids,
        "item_id",
        "line_no",
        "left_semi",
    )
    stale_user_counts = affected_ratings.groupBy("item_id").agg(
        count_distinct("user_id").alias("n_stale_users")
    )
    return movies.join(stale_user_counts, "item_id", "left").fillna(
        0, ["n_stale_users"]
    )


class FeedTable(ABC):
    """A stored table that applies each feed event exactly once, without reading its existing rows."""

    def __init__(self, table: KeyedTable, log_path: str):
        self.table = table
        self.log = EventLog(table.spark, log_path, schema.RATING_FEED)

    @abstractmethod
    def effect_of(self, events: DataFrame) -> DataFrame:
        """Return the rows to upsert for a batch of new events."""

    def merge(self, batch: DataFrame) -> None:
        """Log and apply any new events, first replaying batches that an interrupted run logged but did not apply."""
        if not self.log.unseen(batch).isEmpty():
            self.log.record(batch, self.log.version() + 1)
        for version in range(max(self.table.version(), 0) + 1, self.log.version() + 1):
            self.table.upsert(self.effect_of(self.log.read(version)), version)


class CurrentRatings(FeedTable):
    """The latest rating for each user-movie pair.

    Keeps the row with the latest ``rated_ts``, breaking ties by feed over history, then by the later event or
    line. This is a total order, so duplicates, late arrivals and batch boundaries do not affect the result.
    """

    def __init__(self, spark: SparkSession, path: str):
        table_schema = "user_id long, item_id long, rated_ts long, from_feed boolean, sequence_no long, rating int"
        super().__init__(
            MaxRowTable(spark, f"{path}/ratings", PAIR_KEYS, table_schema),
            f"{path}/events",
        )

    def initialize(self, history: DataFrame) -> None:
        """Seed the table with the latest ratings from ``history``, unless it already exists."""
        self.table.initialize(self._winners(history, False, "line_no"))

    def effect_of(self, events: DataFrame) -> DataFrame:
        return self._winners(events, True, "event_id")

    def read(self) -> DataFrame:
        """Return the current ratings with their ``origin``, 'history' or 'feed'."""
        origin = when(col("from_feed"), "feed").otherwise("history")
        return self.table.read().select(*schema.RATINGS.names, origin.alias("origin"))

    def _winners(
        self, ratings: DataFrame, from_feed: bool, sequence_col: str
    ) -> DataFrame:
        candidates = ratings.withColumns(
            {"from_feed": lit(from_feed), "sequence_no": col(sequence_col)}
        )
        return self.table.combine(
            candidates.dropna(subset=[*PAIR_KEYS, "rating"]).select(
                *self.table.schema.names
            )
        )


class MovieProfiles(FeedTable):
    """Movie profiles stored as exact sums, so they update incrementally without rescanning the history."""

    def __init__(self, spark: SparkSession, path: str):
        table_schema = f"item_id long, {MOMENTS_SCHEMA}, n_added long"
        super().__init__(
            AdditiveTable(spark, f"{path}/sums", ["item_id"], table_schema),
            f"{path}/events",
        )

    def initialize(self, history: DataFrame) -> None:
        """Seed the table with profiles computed from ``history``, unless it already exists."""
        self.table.initialize(
            rating_moments(history, "item_id").withColumn("n_added", lit(0))
        )

    def effect_of(self, events: DataFrame) -> DataFrame:
        return rating_moments(events, "item_id").withColumn("n_added", col("n_ratings"))

    def read(self) -> DataFrame:
        """Return the profiles, with the number of ratings added from the feed."""
        return self.table.read().select("item_id", *profile_columns("movie"), "n_added")
