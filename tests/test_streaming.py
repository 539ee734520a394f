"""Streaming feed jobs produce the same result regardless of micro-batch boundaries or restarts after a failure."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from prefspark.plans import feed_sql
from prefspark.plans.feed import stream_like_scoring
from prefspark.sources.tables import read_table, read_tables
from prefspark.streaming import monitoring, prediction, profiles
from prefspark.streaming.feed import read_feed
from tests.support import assert_same_rows, run_sql, sample_dir, to_pandas

JOBS = [
    (monitoring.RatingsIngest, [], feed_sql.STREAM_RATINGS_INGEST),
    (monitoring.QualityMonitor, ["movies", "users"], feed_sql.STREAM_QUALITY_MONITOR),
    (monitoring.RuleMetrics, ["ratings"], feed_sql.STREAM_RULE_METRICS),
    (profiles.UserProfiles, ["ratings"], feed_sql.STREAM_USER_PROFILES),
    (profiles.GenrePreferences, ["movies"], feed_sql.STREAM_GENRE_PREFERENCES),
    (profiles.SlidingPopularity, [], feed_sql.STREAM_WEEKLY_POPULARITY),
    (prediction.LiveHoldout, [], feed_sql.STREAM_HOLDOUT),
]


@pytest.fixture(scope="module")
def feed(spark, awkward_dir, tmp_path_factory):
    """Return the edge-case rating feed as a stream of three micro-batches."""
    feed_dir = tmp_path_factory.mktemp("feed")
    feed_table = pq.read_table(Path(awkward_dir) / "rating_feed.parquet")
    for part in range(3):
        pq.write_table(
            feed_table.take(list(range(part, len(feed_table), 3))),
            feed_dir / f"{part}.parquet",
        )
    return read_feed(spark, str(feed_dir), max_files_per_batch=1)


def run_until_simulated_crash(job, feed):
    """Run the job and fail it after the second micro-batch is written, but before Spark commits the checkpoint."""
    original_apply = job.apply

    def apply_then_fail(events, deliveries, version):
        original_apply(events, deliveries, version)
        if version == 2:
            raise InterruptedError("stopped by the test")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.drain(feed)


@pytest.mark.parametrize(
    ("job", "static", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_restarted_job_matches_full_recomputation(
    spark, awkward_dir, feed, tmp_path, job, static, sql
):
    static_dfs = read_tables(spark, awkward_dir, *static)
    run_until_simulated_crash(job(spark, str(tmp_path), *static_dfs), feed)
    assert_same_rows(
        job(spark, str(tmp_path), *static_dfs).drain(feed), run_sql(sql, awkward_dir)
    )


def test_ingests_file_with_old_modification_time(spark, awkward_dir, tmp_path):
    feed_table = pq.read_table(Path(awkward_dir) / "rating_feed.parquet")
    feed_dir = tmp_path / "inbox"
    job = monitoring.RatingsIngest(spark, str(tmp_path / "job"))
    feed_dir.mkdir()
    pq.write_table(feed_table[:100], feed_dir / "recent.parquet")
    job.drain(read_feed(spark, str(feed_dir)))
    pq.write_table(feed_table[100:], feed_dir / "restored.parquet")
    os.utime(feed_dir / "restored.parquet", (1e9, 1e9))
    assert_same_rows(
        job.drain(read_feed(spark, str(feed_dir))),
        run_sql(feed_sql.STREAM_RATINGS_INGEST, awkward_dir),
    )


def test_streaming_scores_include_event_labels_and_beat_majority_class_baseline(spark):
    scores_df = stream_like_scoring(spark, sample_dir())
    labels_sql = """SELECT DISTINCT event_id, user_id, item_id, coalesce(rating >= 4, false)::INT AS liked
                FROM rating_feed WHERE user_id IS NOT NULL AND item_id IS NOT NULL"""
    assert_same_rows(
        scores_df.drop("like_probability", "prediction"),
        run_sql(labels_sql, sample_dir()),
    )
    scores_pdf = to_pandas(scores_df)
    assert (
        scores_pdf.groupby(["user_id", "item_id"])["like_probability"].nunique() == 1
    ).all()
    assert (scores_pdf["prediction"] == scores_pdf["liked"]).mean() > scores_pdf[
        "liked"
    ].value_counts(normalize=True).max()
