"""Holdout and cross-validation experiments for evaluating models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from prefspark.functions.labels import side
from prefspark.models.boosting import BoostingSettings
from prefspark.models.like_model import MODELS, LikeModel, Settings, TrainingSet
from prefspark.operators import evaluation, features, splits
from prefspark.session import parallel_map
from prefspark.sources.scratch import materialize, release
from prefspark.sources.tables import create_local_df

# Small fits mostly wait for the scheduler, so they run concurrently. A large fit saturates the cluster.
ROWS_IN_TRAINING_AT_ONCE = 50_000_000

_OUTCOME_COLUMNS = "tp long, fp long, fn long, tn long"


def get_train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training rows of a train/test split."""
    return split_df.filter(col("side") == "train")


def get_held_out_rows(split_df: DataFrame) -> DataFrame:
    """Return the test rows of a train/test split."""
    return split_df.filter(col("side") == "test")


def split_feature_table(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Materialize the feature table and add the ``side`` column of the standard stratified split."""
    return splits.stratified_split(
        materialize(features.feature_table(ratings, movies, users))
    )


def model_predictions(
    models: Mapping[str, LikeModel], labelled_df: DataFrame
) -> DataFrame:
    """Return the probability and prediction of every ``model`` for each row of ``labelled_df``."""

    def predict(name: str) -> DataFrame:
        columns = (
            "line_no",
            *features.PAIR_KEYS,
            "liked",
            "like_probability",
            "prediction",
        )
        return (
            models[name].predict(labelled_df).select(lit(name).alias("model"), *columns)
        )

    return reduce(
        DataFrame.union, parallel_map(labelled_df.sparkSession, predict, models)
    )


def outcomes_by_model(predictions: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row of confusion matrix counts per model in ``names``, including models with no predictions."""
    counts_by_model = {
        name: counts
        for name, *counts in evaluation.outcome_counts(predictions, ["model"]).collect()
    }
    rows = [
        (name, *counts_by_model.get(name, [0] * len(evaluation.OUTCOMES)))
        for name in names
    ]
    return create_local_df(
        predictions.sparkSession, rows, f"model string, {_OUTCOME_COLUMNS}"
    )


def cross_validate(
    train_df: DataFrame,
    models: Mapping[str, Settings] = MODELS,
    k: int = splits.N_FOLDS,
) -> DataFrame:
    """Run stratified ``k``-fold cross-validation and return one row of scores per model and fold.

    Features are not rebuilt per fold. Use :func:`evaluate_folds` to rebuild them.
    """
    return _fit_folds(train_df, models, k, on_all_rows=False)[1]


def fit_and_cross_validate(
    train_df: DataFrame,
    models: Mapping[str, Settings] = MODELS,
    k: int = splits.N_FOLDS,
) -> tuple[dict[str, LikeModel], DataFrame]:
    """Return the models fitted on all of ``train_df`` and their :func:`cross_validate` scores, preparing the data once."""
    return _fit_folds(train_df, models, k, on_all_rows=True)


def compare_leakage(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    settings: Settings = BoostingSettings(),
) -> DataFrame:
    """Measure target leakage by comparing profiles built from all ratings and from training ratings only."""
    split_df = splits.head_split(ratings)
    histories = {"all_ratings": ratings, "train_only": get_train_rows(split_df)}

    def run_trial(source: str) -> tuple:
        features_df = features.feature_table(
            split_df, movies, users, histories[source], keep=["side"]
        )
        return source, *_run_holdout_trial(features_df, settings, len(histories))

    return _holdout_scores(
        ratings,
        parallel_map(ratings.sparkSession, run_trial, histories),
        "feature_source string",
    )


def evaluate_folds(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    settings: Settings = BoostingSettings(),
    k: int = splits.N_FOLDS,
) -> DataFrame:
    """Cross-validate on contiguous folds, rebuilding the features from each fold's training set."""
    folds_df = splits.contiguous_folds(ratings, k=k)
    parallelism = _max_concurrent_fits(k, ratings.count())

    def run_trial(fold: int) -> tuple:
        split_df = folds_df.withColumn("side", side(col("fold") == fold))
        return fold, *_run_holdout_trial(
            features.holdout_features(split_df, movies, users), settings, parallelism
        )

    results = parallel_map(
        ratings.sparkSession, run_trial, range(1, k + 1), parallelism
    )
    return evaluation.with_fold_spread(_holdout_scores(ratings, results, "fold int"))


def loss_curve(
    split_df: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return the train and test log loss after each boosting round. The loss of an empty set is null."""
    spark = split_df.sparkSession
    model = LikeModel.fit(get_train_rows(split_df), settings)

    def compute_losses(df: DataFrame) -> tuple[int, list[float | None]]:
        n_rows = df.count()
        if not (n_rows and model.ensemble):
            return n_rows, [None] * settings.n_trees
        return n_rows, model.ensemble.log_loss_curve(
            df, model.scaler.z_scores(), "liked"
        )

    subsets = [get_train_rows(split_df), get_held_out_rows(split_df)]
    (n_train, train_losses), (n_test, test_losses) = parallel_map(
        spark, compute_losses, subsets
    )
    curve = [
        (round_no, n_train, n_test, *losses)
        for round_no, losses in enumerate(zip(train_losses, test_losses), 1)
    ]
    schema = "round_no int, n_train long, n_test long, train_log_loss double, test_log_loss double"
    return create_local_df(spark, curve, schema)


def _fit_folds(
    train_df: DataFrame, models: Mapping[str, Settings], k: int, on_all_rows: bool
) -> tuple[dict[str, LikeModel], DataFrame]:
    spark = train_df.sparkSession
    folds_df = splits.stratified_folds(train_df, k=k)
    parallelism = _max_concurrent_fits(
        (k + on_all_rows) * len(models), train_df.count()
    )
    with TrainingSet(
        folds_df, models, min(parallelism, k + on_all_rows)
    ) as training_set:

        def run_trial(fold: int, name: str) -> tuple:
            return (
                name,
                fold,
                *_count_outcomes(
                    training_set.fit(name, fold), folds_df.filter(col("fold") == fold)
                ),
            )

        full_fits = [partial(training_set.fit, name) for name in models if on_all_rows]
        fold_trials = [
            partial(run_trial, *args) for args in product(range(1, k + 1), models)
        ]
        results = parallel_map(
            spark, lambda task: task(), full_fits + fold_trials, parallelism
        )
    counts = create_local_df(
        spark, results[len(full_fits) :], f"model string, fold int, {_OUTCOME_COLUMNS}"
    )
    scores = evaluation.with_scores(
        counts.withColumn("n_train", lit(training_set.n_rows).cast("long"))
    )
    return dict(zip(models, results[: len(full_fits)])), evaluation.with_fold_spread(
        scores, ["model"]
    )


def _max_concurrent_fits(n_fits: int, n_rows: int) -> int:
    return max(min(ROWS_IN_TRAINING_AT_ONCE // max(n_rows, 1), n_fits), 1)


def _count_outcomes(model: LikeModel, df: DataFrame) -> tuple[int, int, int, int]:
    return tuple(evaluation.outcome_counts(model.predict(df)).first())


def _run_holdout_trial(
    table: DataFrame, settings: Settings, n_fits: int
) -> tuple[int, ...]:
    materialized_df = materialize(table)
    train_df = get_train_rows(materialized_df)
    counts = train_df.count(), *_count_outcomes(
        LikeModel.fit(train_df, settings, n_fits), get_held_out_rows(materialized_df)
    )
    release(materialized_df)
    return counts


def _holdout_scores(
    ratings: DataFrame, results: list[tuple], key_column_ddl: str
) -> DataFrame:
    counts = create_local_df(
        ratings.sparkSession,
        results,
        f"{key_column_ddl}, n_train long, {_OUTCOME_COLUMNS}",
    )
    counts_with_totals = counts.select(
        *counts.columns[:2],
        evaluation.n_rows().alias("n_test"),
        (col("tp") + col("fn")).alias("n_test_liked"),
        *evaluation.OUTCOMES,
    )
    return evaluation.with_scores(counts_with_totals)
