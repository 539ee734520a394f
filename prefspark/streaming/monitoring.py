"""Streaming jobs that ingest feed events, monitor data quality and evaluate a prediction rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    isnotnull,
    isnull,
    lit,
    minute,
    second,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from prefspark.functions.arithmetic import sum_columns
from prefspark.functions.labels import is_out_of_range, liked
from prefspark.operators import evaluation
from prefspark.operators.baselines import predict_liked_movies
from prefspark.operators.joins import lookup, star_join
from prefspark.schema import RATING_FEED, RATINGS, SECONDS_PER_DAY
from prefspark.sources.scratch import materialize
from prefspark.sources.stored import AdditiveTable
from prefspark.streaming.feed import FeedJob


def _received_date() -> Column:
    return col("received_at").cast("date").alias("received_date")


def _received_ts() -> Column:
    """Convert ``received_at`` to UTC Unix seconds, regardless of the session time zone."""
    received_at = col("received_at")
    midnight_ts = unix_date(received_at.cast("date")).cast("long") * SECONDS_PER_DAY
    return (
        midnight_ts
        + 3600 * hour(received_at)
        + 60 * minute(received_at)
        + second(received_at)
    )


def _count_missing_cells() -> Column:
    return sum_columns(isnull(name).cast("int") for name in RATINGS.names)


class RatingsIngest(FeedJob):
    """Ingests each event once with status 'incomplete', 'out_of_range' or 'ok'. The event log is the output table."""

    logged_columns = StructType([*RATING_FEED]).add("row_status", "string")

    def annotate(self, feed: DataFrame) -> DataFrame:
        status = (
            when(_count_missing_cells() > 0, "incomplete")
            .when(is_out_of_range(), "out_of_range")
            .otherwise("ok")
        )
        return feed.withColumn("row_status", status)

    def apply(self, events: DataFrame, batch_df: DataFrame, version: int) -> None:
        """Do nothing, since the events are already persisted in the event log."""

    def result(self) -> DataFrame:
        return self.log.read()


class QualityMonitor(FeedJob):
    """Counts duplicates, missing values, invalid ratings, unknown ids and late events per received date."""

    _FINDINGS = (
        "missing_cells",
        "invalid_ratings",
        "unknown_user_events",
        "unknown_movie_events",
        "late_events",
    )

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        movies: DataFrame,
        users: DataFrame,
        late_after: int = SECONDS_PER_DAY,
    ):
        super().__init__(spark, job_dir)
        self.late_after = late_after
        self.movies = movies.select("item_id", lit(True).alias("movie_found"))
        self.users = users.select("user_id", lit(True).alias("user_found"))
        counters_ddl = ", ".join(
            f"{name} long" for name in ("n_events", "n_copies", *self._FINDINGS)
        )
        self.days = AdditiveTable(
            spark,
            f"{job_dir}/days",
            ["received_date"],
            f"received_date date, {counters_ddl}",
        )

    def apply(self, events: DataFrame, batch_df: DataFrame, version: int) -> None:
        quality_counts = (
            star_join(events, self.movies, self.users, "left")
            .groupBy(_received_date())
            .agg(
                count("*").alias("n_events"),
                F.sum(_count_missing_cells()).alias("missing_cells"),
                count_if(is_out_of_range()).alias("invalid_ratings"),
                count_if(isnotnull("user_id") & isnull("user_found")).alias(
                    "unknown_user_events"
                ),
                count_if(isnotnull("item_id") & isnull("movie_found")).alias(
                    "unknown_movie_events"
                ),
                count_if(col("rated_ts") < _received_ts() - self.late_after).alias(
                    "late_events"
                ),
            )
        )
        row_counts = batch_df.groupBy(_received_date()).agg(count("*").alias("n_rows"))
        daily_counts = row_counts.join(quality_counts, "received_date", "left").fillna(
            0
        )
        self.days.upsert(
            daily_counts.withColumn("n_copies", col("n_rows") - col("n_events")).drop(
                "n_rows"
            ),
            version,
        )

    def result(self) -> DataFrame:
        return self.days.read()


class RuleMetrics(FeedJob):
    """Evaluates the movie baseline rule, fitted on historical ratings, against each day's events."""

    def __init__(self, spark: SparkSession, job_dir: str, history: DataFrame):
        super().__init__(spark, job_dir)
        self.favoured = materialize(predict_liked_movies(history))
        schema = "received_date date, tp long, fp long, fn long, tn long"
        self.days = AdditiveTable(spark, f"{job_dir}/days", ["received_date"], schema)

    def apply(self, events: DataFrame, batch_df: DataFrame, version: int) -> None:
        predictions = lookup(
            events, self.favoured, "item_id", "event_id", "left"
        ).fillna(0, ["prediction"])
        self.days.upsert(
            evaluation.outcome_counts(
                predictions.withColumn("liked", liked()), [_received_date()]
            ),
            version,
        )

    def result(self) -> DataFrame:
        return evaluation.with_scores(self.days.read())
