"""Retrain on newly arrived ratings and publish the new model only if it outperforms the current one."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from prefspark.functions.arithmetic import sum_or_zero
from prefspark.functions.labels import side
from prefspark.jobs.scoring import Scorer, is_cold
from prefspark.models import validation
from prefspark.models.boosting import BoostingSettings
from prefspark.models.like_model import Settings
from prefspark.operators import evaluation
from prefspark.operators.features import PAIR_KEYS, labelled_pairs
from prefspark.operators.joins import label_known_ratings
from prefspark.operators.ordering import with_row_number
from prefspark.operators.splits import TEST_SHARE
from prefspark.session import parallel_map
from prefspark.sources.scratch import materialize, supersede
from prefspark.sources.tables import create_local_df, write_table

_TRIAL_SCHEMA = (
    "model string, n_train long, n_cold long, tp long, fp long, fn long, tn long"
)


def retrain(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    feed: DataFrame,
    output: str,
    settings: Settings = BoostingSettings(),
) -> DataFrame:
    """Compare a 'current' model trained on the ratings with a 'retrained' model that also uses the feed.

    The feed's latest events form the test set and are excluded from both fits and all profiles. The model
    with the higher F1 (the current one on a tie) is saved as a :class:`Scorer` in ``output/published``.
    Returns the table written to ``output/comparison``.
    """
    spark = ratings.sparkSession
    events = split_by_arrival(feed)
    train_events = validation.get_train_rows(events).drop("side")
    test_pairs = labelled_pairs(
        validation.get_held_out_rows(events).dropna(subset=PAIR_KEYS)
    )
    training_sets = {
        "current": ratings,
        "retrained": ratings.select(*train_events.columns).union(train_events),
    }

    def train_and_evaluate(name: str) -> tuple[Scorer, tuple]:
        scorer = Scorer.train(
            training_sets[name], movies, users, settings, n_fits=len(training_sets)
        )
        return scorer, (
            name,
            label_known_ratings(training_sets[name], movies, users).count(),
            *_count_outcomes(scorer, test_pairs),
        )

    scorers, results = zip(*parallel_map(spark, train_and_evaluate, training_sets))
    metrics = evaluation.compare_models(
        create_local_df(spark, results, _TRIAL_SCHEMA), list(training_sets)
    )
    dict(zip(training_sets, scorers))[metrics.filter("is_best").first().model].save(
        f"{output}/published"
    )
    comparison = metrics.select(
        "model",
        "n_train",
        evaluation.n_rows().alias("n_test"),
        (col("tp") + col("fn")).alias("n_test_liked"),
        "n_cold",
        *evaluation.OUTCOMES,
        "accuracy",
        "f1",
        col("is_best").alias("is_published"),
    )
    return write_table(comparison, f"{output}/comparison")


def split_by_arrival(
    feed: DataFrame, test_fraction: Fraction = TEST_SHARE
) -> DataFrame:
    """Deduplicate the events and materialize them as ratings with a train/test ``side``.

    The last ``test_fraction`` of events by arrival time, rounded up, are 'test'. An event's ``line_no``
    is a hash of its id, to avoid collisions with line numbers in the rating history.
    """
    events = materialize(
        feed.select("received_at", "event_id", *PAIR_KEYS, "rating").distinct()
    )
    n_train = math.floor(events.count() * (1 - test_fraction))
    numbered_events = with_row_number(events, ["received_at", "event_id"], "arrival")
    return supersede(
        events,
        numbered_events.select(
            xxhash64("event_id").alias("line_no"),
            *PAIR_KEYS,
            "rating",
            side(col("arrival") > n_train).alias("side"),
        ),
    )


def _count_outcomes(scorer: Scorer, test_pairs: DataFrame) -> tuple[int, ...]:
    """Return the number of cold-start rows, followed by the confusion matrix counts."""
    counts = evaluation.outcome_counts(
        scorer.score(test_pairs), [is_cold().alias("is_cold")]
    )
    count_columns = when(col("is_cold"), evaluation.n_rows()), *map(
        col, evaluation.OUTCOMES
    )
    return tuple(counts.agg(*map(sum_or_zero, count_columns)).first())
