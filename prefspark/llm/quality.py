"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A document's *strength* is linear in its text features. The probability that one document is preferred
to another is the sigmoid of their strength difference. The weights are fitted on a bounded number of
preference pairs. Strengths have no natural zero, so the threshold is a quantile of the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, exp, lit, xxhash64

from prefspark.llm.arrays import flatten_list_array, matrix_to_list_array, offsets_of
from prefspark.llm.labels import sample_ids
from prefspark.llm.tasks import prepare_for_python_udf, apply_text_udf
from prefspark.llm.text_features import text_features
from prefspark.sources.scratch import materialize
from prefspark.sources.tables import create_local_df

# Strengths are clipped and binned to bound the size of the histogram used to compute the quantile.
MAX_STRENGTH = 100.0
BINS_PER_UNIT = 200
NEWTON_STEPS = 30


@dataclass(frozen=True)
class QualitySettings:
    """Settings for fitting on at most ``max_pairs`` pairs, with ``pairs_per_document`` per labelled document.

    The bottom ``reject_share`` of the corpus is rejected, by default the fraction that misclassifies
    the fewest labelled documents. A document exactly at the threshold scores ``score_at_bar``.
    """

    max_pairs: int = 80_000
    pairs_per_document: int = 8
    penalty: float = 1e-5
    reject_share: float | None = None
    score_at_bar: float = 0.7
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Feature weights (None without training pairs) and the threshold ``bar`` at quantile ``reject_share``."""

    weights: np.ndarray | None
    bar: float
    reject_share: float
    score_at_bar: float

    def score(self, strength: Column) -> Column:
        """Return the win probability against a weaker baseline, calibrated to ``score_at_bar`` at the threshold."""
        return 1 / (1 + exp(self.bar - strength) * (1 / self.score_at_bar - 1))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to rows at or above the threshold, preserving all columns."""
        return prepare_for_python_udf(docs).filter(
            quality_strength(self.weights) >= self.bar
        )


def rank_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> tuple[QualityModel, DataFrame]:
    """Fit a quality model and return it with each row's ``doc_id``, ``strength`` and ``score``.

    ``labels`` has one 0/1 ``label`` per id for a subset of the corpus. Identical texts get the same
    score and fall on the same side of the threshold. Null text is scored as an empty string.
    If either class has no labelled document, all rows tie and are kept.
    """
    weights = fit_preferences(docs, preferences_from_labels(labels, settings), settings)
    texts = prepare_for_python_udf(docs.select("doc_id", "text"))
    strengths = materialize(
        texts.select("doc_id", quality_strength(weights).alias("strength"))
    )
    reject_share = 0.0 if weights is None else settings.reject_share
    model = QualityModel(
        weights,
        *quantile_threshold(strengths, labels, reject_share),
        settings.score_at_bar,
    )
    return model, strengths.withColumn("score", model.score(col("strength")))


def preferences_from_labels(
    labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Sample random pairs of a positive document (``winner_id``) and a negative document (``loser_id``)."""
    limit = max(settings.max_pairs // settings.pairs_per_document, 1)
    positives, negatives = (
        sample_ids(labels, label, limit, settings.seed) for label in (1, 0)
    )
    n_pairs = (
        settings.pairs_per_document * max(len(positives), len(negatives))
        if positives and negatives
        else 0
    )
    rng = np.random.default_rng(settings.seed)
    id_columns = (
        rng.permutation(np.resize(np.array(ids, dtype=np.int64), n_pairs))
        for ids in (positives, negatives)
    )
    return labels.sparkSession.createDataFrame(
        pa.table(dict(zip(("winner_id", "loser_id"), id_columns)))
    )


def fit_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> np.ndarray | None:
    """Fit feature weights on preference pairs with both ids in ``docs``. Return None if there are no such pairs."""
    shuffled = (
        preferences.select("winner_id", "loser_id")
        .dropna()
        .orderBy(xxhash64("winner_id", "loser_id"))
    )
    pairs = np.column_stack(
        [
            column.to_numpy()
            for column in shuffled.limit(settings.max_pairs).toArrow().columns
        ]
    )
    train_ids = broadcast(
        create_local_df(
            docs.sparkSession, zip(np.unique(pairs).tolist()), "doc_id long"
        )
    )
    texts = prepare_for_python_udf(docs.select("doc_id", "text")).join(
        train_ids, "doc_id", "left_semi"
    )
    featurized = texts.withColumn(
        "features",
        apply_text_udf(
            lambda batch: matrix_to_list_array(text_features(batch)), "array<double>"
        ),
    )
    feature_table = (
        featurized.groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )

    ids = feature_table["doc_id"].to_numpy()
    winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    if not len(winners):
        return None
    features = flatten_list_array(feature_table["features"]).reshape(len(ids), -1)
    return fit_bradley_terry(features[winners] - features[losers], settings.penalty)


def fit_bradley_terry(feature_diffs: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize the L2-regularized mean logistic loss on winner-minus-loser features using Newton's method."""
    ridge = penalty * len(feature_diffs) * np.eye(feature_diffs.shape[1])
    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(NEWTON_STEPS):
        error_prob = 0.5 - 0.5 * np.tanh(feature_diffs @ weights / 2)
        hessian = (
            feature_diffs.T * (error_prob * (1 - error_prob))
        ) @ feature_diffs + ridge
        step = np.linalg.solve(hessian, error_prob @ feature_diffs - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def quality_strength(weights: np.ndarray | None) -> Column:
    """Return a column with the Bradley-Terry strength of each row's full ``text``."""
    if weights is None:
        return lit(0.0)
    return apply_text_udf(
        lambda texts: pa.array(
            (text_features(texts) * weights)
            .sum(axis=1)
            .clip(-MAX_STRENGTH, MAX_STRENGTH)
        ),
        "double",
    )


def quantile_threshold(
    strengths: DataFrame, labels: DataFrame, reject_share: float | None
) -> tuple[float, float]:
    """Return a strength threshold that rejects at most ``reject_share`` of rows, and the exact fraction rejected.

    If ``reject_share`` is None, use the quantile that misclassifies the fewest labelled rows,
    breaking ties by the widest gap in strength.
    """
    labelled = strengths.join(labels, "doc_id", "left")
    histogram = labelled.groupBy(
        F.round(col("strength") * BINS_PER_UNIT).alias("bin")
    ).agg(count("*"), count_if(col("label") == 1), count_if(col("label") == 0))
    bins, *counts = (
        column.to_numpy() for column in histogram.toArrow().sort_by("bin").columns
    )
    if not len(bins):
        return -math.ulp(1.0), 0.0
    rows_below, positives_below, negatives_below = map(offsets_of, counts)
    cdf = rows_below / rows_below[-1]
    padded_bins = np.concatenate([[bins[0] - 1], bins, [bins[-1] + 1]])
    if reject_share is None:
        reject_share = cdf[
            np.lexsort([-np.diff(padded_bins), positives_below - negatives_below])[0]
        ]
    cutoff_idx = np.searchsorted(cdf, reject_share, side="right") - 1
    return float(
        padded_bins[cutoff_idx : cutoff_idx + 2].mean()
    ) / BINS_PER_UNIT, float(cdf[cutoff_idx])
