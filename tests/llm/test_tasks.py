"""Tests for the Arrow batch size used to send texts to Python workers."""

from __future__ import annotations

from prefspark.llm.tasks import use_small_batches

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_batch_size_is_reduced_unless_configured_by_user(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(ARROW_BATCH_BYTES_KEY, "100m")
    for session in (default_session, tuned_session):
        use_small_batches(session.range(1))
    assert (
        default_session.conf.get(ARROW_BATCH_BYTES_KEY),
        tuned_session.conf.get(ARROW_BATCH_BYTES_KEY),
    ) == ("8m", "100m")
