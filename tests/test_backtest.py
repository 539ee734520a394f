"""Tests that the backtest sizes its tasks from the ratings and restores the session config."""

from __future__ import annotations

from pyspark.sql.functions import col, lit

from prefspark.functions.labels import side
from prefspark.operators import sizing
from prefspark.operators.backtest import backtest
from prefspark.session import shuffle_partitions
from tests.support import collect_sorted_rows


def test_recommenders_run_in_tasks_of_bounded_size(spark, ratings, movies, monkeypatch):
    original_conf = spark.conf.getAll
    observed_confs = []

    def recommend_fixed_item(train, catalogue, k):
        observed_confs.append(
            (
                shuffle_partitions(spark),
                spark.conf.get("spark.sql.files.maxPartitionBytes"),
            )
        )
        return train.select(
            "user_id", lit(1).alias("list_position"), lit(30).alias("item_id")
        ).distinct()

    monkeypatch.setattr(sizing, "NARROW_ROWS_PER_TASK", 1)
    scores = backtest(
        ratings.withColumn("side", side(col("line_no") > 8)),
        movies,
        {"same": recommend_fixed_item},
    )
    assert (
        observed_confs == [(10, str(sizing.NARROW_BYTES_PER_TASK))]
        and spark.conf.getAll == original_conf
    )
    assert collect_sorted_rows(scores, "recommender", "n_users", "n_hits") == [
        ("same", 2, 1)
    ]
