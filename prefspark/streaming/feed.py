"""Streaming source for the rating feed, and a base job for exactly-once event processing."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from prefspark.schema import RATING_FEED
from prefspark.sources.stored import EventLog

MAX_FILES_PER_BATCH = 1000

# By default Spark ignores a new file whose timestamp is over a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession,
    path: str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream. ``path`` may also be a single file.

    Spark tracks every file name for ``max_file_age`` and ignores older files. Reduce it
    for feeds with a very large number of files that never arrive with old timestamps.
    """
    # The file source requires a directory or glob. Wrapping the name in braces makes a glob that matches it.
    pattern = re.sub(r"([^/]+)/?$", r"{\1}", path)
    options = {"maxFilesPerTrigger": max_files_per_batch, "maxFileAge": max_file_age}
    return spark.readStream.schema(RATING_FEED).options(**options).parquet(pattern)


class FeedJob(ABC):
    """Base class for streaming jobs that keep their checkpoint, event log and tables in one directory.

    The feed has at-least-once delivery, and events may arrive out of order or arbitrarily late. Each
    micro-batch is deduplicated against the event log, and :meth:`apply` then writes the resulting
    updates under the batch's version. After an interruption Spark replays the last batch with the
    same version, and the stored tables skip versions that are already committed.
    """

    logged_columns: StructType = RATING_FEED

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark, self.folder = spark, job_dir
        self.log = EventLog(spark, f"{job_dir}/events", self.logged_columns)

    def annotate(self, feed: DataFrame) -> DataFrame:
        """Add any extra columns that should be logged with the events."""
        return feed

    @abstractmethod
    def apply(self, events: DataFrame, batch_df: DataFrame, version: int) -> None:
        """Apply the new ``events`` to the job's tables; ``batch_df`` is the micro-batch including duplicates."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(self, feed: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime='5 minutes'``."""
        writer = self.annotate(feed).writeStream.foreachBatch(self._process)
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, feed: DataFrame) -> DataFrame:
        """Process all currently available data, stop, and return the result."""
        self.start(feed, availableNow=True).awaitTermination()
        return self.result()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Version 0 is reserved for a table's initial load.
        version = batch_id + 1
        self.apply(self.log.record(batch_df, version), batch_df, version)
