"""Streaming jobs that maintain running totals per user or movie. Each batch writes only its partial sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, sequence

from prefspark.functions.arithmetic import floor_div, percent
from prefspark.functions.genres import genre_bits
from prefspark.functions.moments import MOMENTS_SCHEMA, mean_rating, profile_columns
from prefspark.operators.joins import with_genre_mask
from prefspark.operators.profiles import rating_moments, rating_totals
from prefspark.schema import GENRES, SECONDS_PER_DAY
from prefspark.sources.stored import AdditiveTable
from prefspark.streaming.feed import FeedJob


class UserProfiles(FeedJob):
    """Tracks each user's rating mean, standard deviation and count across historical and streamed ratings."""

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self.sums = AdditiveTable(
            spark, f"{folder}/profiles", ["user_id"], f"user_id long, {MOMENTS_SCHEMA}"
        )
        self.sums.initialize(rating_moments(history, "user_id"))

    def apply(self, events: DataFrame, deliveries: DataFrame, version: int) -> None:
        self.sums.upsert(rating_moments(events, "user_id"), version)

    def result(self) -> DataFrame:
        return self.sums.read().select("user_id", *profile_columns("user"))


class GenrePreferences(FeedJob):
    """Tracks the percentage of each user's events in each genre, counting only movies in the catalogue."""

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        super().__init__(spark, folder)
        self.movies = movies
        schema = ", ".join(
            f"{name} long" for name in ("user_id", "n_user_events", *GENRES)
        )
        self.counts = AdditiveTable(
            spark, f"{folder}/genre_counts", ["user_id"], schema
        )

    def apply(self, events: DataFrame, deliveries: DataFrame, version: int) -> None:
        counts_df = (
            with_genre_mask(events.filter(isnotnull("user_id")), self.movies)
            .groupBy("user_id")
            .agg(
                count("*").alias("n_user_events"),
                *(
                    F.sum(bit).alias(genre)
                    for genre, bit in genre_bits(col("genre_mask")).items()
                ),
            )
        )
        self.counts.upsert(counts_df, version)

    def result(self) -> DataFrame:
        genre_count = col("n_genre_events")
        total_count = col("n_user_events")
        counts_df = self.counts.read().unpivot(
            ["user_id", "n_user_events"], list(GENRES), "genre", "n_genre_events"
        )
        return counts_df.filter(genre_count > 0).select(
            "user_id",
            "genre",
            genre_count,
            total_count,
            percent(genre_count, total_count).alias("genre_pct"),
        )


class SlidingPopularity(FeedJob):
    """Tracks each movie's event count, like count and mean rating over event-time windows that slide by one day.

    Totals are stored per day, so an event updates one row no matter how late it arrives, and windows are
    aggregated on read. Days are stored as integers because invalid rating times would overflow a timestamp.
    """

    _TOTALS = ("n_rows", "n_liked", "n_ratings", "rating_sum")

    def __init__(self, spark: SparkSession, folder: str, window_days: int = 7):
        super().__init__(spark, folder)
        self.window_days = window_days
        schema = ", ".join(f"{name} long" for name in ("day", "item_id", *self._TOTALS))
        self.days = AdditiveTable(spark, f"{folder}/days", ["day", "item_id"], schema)

    def apply(self, events: DataFrame, deliveries: DataFrame, version: int) -> None:
        day = floor_div(col("rated_ts"), SECONDS_PER_DAY)
        dated_df = events.dropna(subset=["item_id", "rated_ts"]).withColumn("day", day)
        self.days.upsert(
            rating_totals(dated_df, "day", "item_id").select(*self.days.schema.names),
            version,
        )

    def result(self) -> DataFrame:
        window_starts = sequence(col("day") - (self.window_days - 1), col("day"))
        windows_df = (
            self.days.read()
            .withColumn("first_day", explode(window_starts))
            .groupBy("first_day", "item_id")
            .agg(*(F.sum(name).alias(name) for name in self._TOTALS))
        )
        return windows_df.select(
            "first_day",
            "item_id",
            col("n_rows").alias("n_events"),
            "n_liked",
            mean_rating().alias("mean_rating"),
        )
