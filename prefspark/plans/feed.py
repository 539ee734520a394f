"""Queries that run a streaming job until all available rating feed files are processed.

When rerun with the same ``output``, a query resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prefspark.sources.scratch import new_scratch_path
from prefspark.sources.tables import read_tables, table_path
from prefspark.streaming import monitoring, prediction, profiles
from prefspark.streaming.feed import FeedJob, read_feed


def stream_ratings_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each event exactly once with a status of ``incomplete``, ``out_of_range`` or ``ok``."""
    return _run_feed_job(spark, data_dir, output, monitoring.RatingsIngest)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count duplicates, missing values, invalid ratings, unknown IDs and late events per arrival date."""
    return _run_feed_job(
        spark, data_dir, output, monitoring.QualityMonitor, "movies", "users"
    )


def stream_rule_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily metrics on incoming ratings for the movie-mean baseline fitted on historical ratings."""
    return _run_feed_job(spark, data_dir, output, monitoring.RuleMetrics, "ratings")


def stream_user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each user's rating mean, standard deviation and count, starting from historical ratings."""
    return _run_feed_job(spark, data_dir, output, profiles.UserProfiles, "ratings")


def stream_genre_preferences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each user's recent genre preferences from feed events only."""
    return _run_feed_job(spark, data_dir, output, profiles.GenrePreferences, "movies")


def stream_weekly_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each movie's event count, like count and mean rating over sliding seven-day event-time windows."""
    return _run_feed_job(spark, data_dir, output, profiles.SlidingPopularity)


def stream_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each user's first 10 events to the test set and the rest to the training set."""
    return _run_feed_job(spark, data_dir, output, prediction.LiveHoldout)


def stream_like_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each event's like probability with a saved boosted-tree model trained on historical ratings."""
    return _run_feed_job(
        spark, data_dir, output, prediction.LikeScoring, "ratings", "movies", "users"
    )


def _run_feed_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    job: type[FeedJob],
    *static: str,
) -> DataFrame:
    feed_job = job(
        spark,
        output or new_scratch_path(spark, "feed"),
        *read_tables(spark, data_dir, *static),
    )
    return feed_job.drain(read_feed(spark, table_path(data_dir, "rating_feed")))
