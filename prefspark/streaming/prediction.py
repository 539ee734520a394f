"""Streaming jobs for holdout splitting and model scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, isnotnull, lit, struct

from prefspark.functions.labels import liked, side
from prefspark.jobs.scoring import Scorer
from prefspark.models.boosting import BoostingSettings
from prefspark.models.like_model import Settings
from prefspark.operators.features import PAIR_KEYS
from prefspark.operators.ordering import top_k_per_group
from prefspark.schema import RATING_FEED
from prefspark.sources.scratch import materialize, release
from prefspark.sources.stored import AppendTable, KeyedTable
from prefspark.streaming.feed import FeedJob


class LiveHoldout(FeedJob):
    """Assigns each user's first ``n_test`` events, by arrival time, to the 'test' split.

    Both splits are stored in one table keyed by event, so they cannot overlap. An out-of-order event that
    ranks in the first ``n_test`` moves the user's last test event to 'train'. Each batch looks up the
    current test events in a separate table, so it never scans the full split table.
    """

    def __init__(self, spark: SparkSession, folder: str, n_test: int = 10):
        super().__init__(spark, folder)
        self.n_test = n_test
        self.sides = KeyedTable(
            spark,
            f"{folder}/sides",
            ["event_id"],
            f"{RATING_FEED.toDDL()}, side string",
        )
        # Wrap user_id in a struct to make the join key null-safe.
        schema = (
            f"user struct<user_id: long>, events array<struct<{RATING_FEED.toDDL()}>>"
        )
        self.test_events = KeyedTable(spark, f"{folder}/test_events", ["user"], schema)

    def apply(self, events: DataFrame, deliveries: DataFrame, version: int) -> None:
        user_key = struct("user_id").alias("user")
        existing_df = self.test_events.read().join(
            events.select(user_key).distinct(), "user", "left_semi"
        )
        candidates_df = materialize(
            existing_df.select(inline("events"), lit("test").alias("side")).unionByName(
                events, allowMissingColumns=True
            )
        )
        test_df = top_k_per_group(
            candidates_df,
            ["user_id"],
            ["received_at", "event_id"],
            self.n_test,
            "place",
        )
        ranked_df = candidates_df.join(
            test_df.select("event_id", "place"), "event_id", "left"
        )
        new_side = side(isnotnull("place"))
        # Upsert the splits first: a batch replayed after a failure must still see the previous test events.
        self.sides.upsert(
            ranked_df.filter(~new_side.eqNullSafe(col("side"))).withColumn(
                "side", new_side
            ),
            version,
        )
        per_user_df = test_df.groupBy(user_key).agg(
            collect_list(struct(*RATING_FEED.names)).alias("events")
        )
        self.test_events.upsert(per_user_df, version)
        release(candidates_df)

    def result(self) -> DataFrame:
        return self.sides.read().select("event_id", "user_id", "side")


class LikeScoring(FeedJob):
    """Scores each event's user-item pair with the model saved in the job's folder, training it on first use."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        movies: DataFrame,
        users: DataFrame,
        settings: Settings = BoostingSettings(),
    ):
        super().__init__(spark, folder)
        self.scorer = Scorer.load_or_train(
            history, movies, users, settings, f"{folder}/scorers"
        )
        schema = "event_id long, user_id long, item_id long, liked int, like_probability double, prediction int"
        self.scores = AppendTable(spark, f"{folder}/scores", schema)

    def apply(self, events: DataFrame, deliveries: DataFrame, version: int) -> None:
        pairs_df = events.dropna(subset=PAIR_KEYS).select(
            "event_id", *PAIR_KEYS, liked().alias("liked")
        )
        self.scores.append(self.scorer.score(pairs_df), version)

    def result(self) -> DataFrame:
        return self.scores.read()
