"""Score documents for toxicity using a convolutional classifier and per-language thresholds.

The network is trained on a bounded sample of labelled texts and then broadcast. A fifth of the
labels is held out, and the entire holdout set is used to calibrate the thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from prefspark.llm.arrays import iter_chunk_slices
from prefspark.llm.convnet import ConvNet, ConvSettings
from prefspark.llm.documents import valid_utf8_text
from prefspark.llm.labels import sample_ids
from prefspark.llm.lsh_forest import JoinSettings, ShingleSets
from prefspark.llm.tasks import prepare_for_python_udf, apply_text_udf
from prefspark.operators.joins import lookup
from prefspark.session import share
from prefspark.sources.scratch import materialize, release
from prefspark.sources.tables import create_local_df

CALIBRATION_EVERY = 5
THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Training uses at most ``max_training_rows`` full texts, up to ``max_training_bytes`` in total.

    A language with fewer than ``min_calibration_rows`` of either class falls back to ``default_threshold``.
    """

    network: ConvSettings = ConvSettings()
    max_training_rows: int = 12_000
    max_training_bytes: int = 24 << 20
    default_threshold: float = 0.3
    min_calibration_rows: int = 5


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``score``, language ``threshold`` and ``toxic`` (score >= threshold).

    ``labels`` holds one 0/1 ``label`` per ``doc_id``. The score depends only on the text. A null or
    empty text scores like a text of unknown words, and without labels every score is 0.5. A null
    ``lang`` is treated as its own language.
    """
    is_holdout = pmod(xxhash64("doc_id"), lit(CALIBRATION_EVERY)) == 0
    network = train_network(docs, labels.filter(~is_holdout), settings)
    scored = materialize(
        prepare_for_python_udf(docs.select("doc_id", "lang", "text")).select(
            "doc_id",
            struct("lang").alias("language"),
            toxicity_score(docs.sparkSession, network).alias("score"),
        )
    )
    thresholds = materialize(
        calibrate_thresholds(scored.join(labels.filter(is_holdout), "doc_id"), settings)
    )
    threshold = coalesce("threshold", lit(settings.default_threshold))
    return lookup(scored, thresholds, "language", "doc_id", "left").select(
        "doc_id",
        "language.lang",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("toxic"),
    )


def train_network(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ConvNet:
    """Train on distinct texts, sampled alternately from the two classes up to the row or byte limit."""
    sampled_ids = [
        (doc_id, label, 2 * rank + label)
        for label in (0, 1)
        for rank, doc_id in enumerate(
            sample_ids(
                labels, label, settings.max_training_rows // 2, settings.network.seed
            )
        )
    ]
    sampled_ids_df = broadcast(
        create_local_df(
            docs.sparkSession, sampled_ids, "doc_id long, label int, turn int"
        )
    )
    texts = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        sampled_ids_df, "doc_id"
    )
    distinct = texts.groupBy("text").agg(
        F.max("label").alias("label"), F.min("turn").alias("turn")
    )
    # Keep one text per sample position (``turn``), even if several texts share a doc_id.
    sample = materialize(
        distinct.groupBy("turn")
        .agg(F.max(struct("text", "label")).alias("one"))
        .select("turn", "one.*", octet_length("one.text").alias("n_bytes"))
        .filter(col("n_bytes") <= settings.max_training_bytes)
    )

    cumulative_bytes = sample.select(
        "turn", F.sum("n_bytes").over(Window.orderBy("turn")).alias("n_bytes")
    )
    cutoff = (
        cumulative_bytes.filter(col("n_bytes") <= settings.max_training_bytes)
        .agg(F.max("turn"))
        .first()[0]
    )
    rows = sample.filter(col("turn") <= lit(cutoff)).toArrow().sort_by("turn")
    release(sample)
    texts = rows["text"].combine_chunks()
    classes = rows["label"].to_numpy()
    deduped_indices = _drop_near_duplicates(texts, classes)
    return ConvNet(
        texts.take(deduped_indices), classes[deduped_indices], settings.network
    )


def toxicity_score(spark: SparkSession, network: ConvNet) -> Column:
    """Return the predicted probability that a row's full ``text`` is toxic."""
    broadcast_network = share(spark, network)
    return apply_text_udf(
        lambda texts: pa.array(broadcast_network.value.probabilities(texts)), "double"
    )


def calibrate_thresholds(
    scored: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Find the ``score`` threshold with the best F1 for ``label`` per ``language``; ties go nearest the default."""
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("step")
    is_toxic = col("label") == 1
    histogram = scored.groupBy("language", score_bin).agg(
        count_if(is_toxic).alias("n_toxic"), count_if(~is_toxic).alias("n_clean")
    )
    is_flagged = (col("step") >= col("cut")).cast("int")
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    counts = candidates.groupBy(
        "language", (col("cut") / THRESHOLD_STEPS).alias("threshold")
    ).agg(
        F.sum(is_flagged * col("n_toxic")).alias("n_caught"),
        F.sum(is_flagged * (col("n_toxic") + col("n_clean"))).alias("n_flagged"),
        F.sum("n_toxic").alias("n_toxic"),
        F.sum("n_clean").alias("n_clean"),
    )
    f1 = try_divide(2 * col("n_caught"), col("n_flagged") + col("n_toxic"))
    ranking_key = struct(
        f1, -F.abs(col("threshold") - settings.default_threshold), "threshold"
    )
    eligible = counts.filter(
        least("n_toxic", "n_clean") >= settings.min_calibration_rows
    )
    return eligible.groupBy("language").agg(
        max_by("threshold", ranking_key).alias("threshold")
    )


def _drop_near_duplicates(texts: pa.Array, classes: np.ndarray) -> np.ndarray:
    """Return the index of the first text per class and minimum shingle hash.

    Near-duplicates of a toxic text would bias the model against all of its words.
    """
    shingle_sets = (
        ShingleSets.of(texts[chunk], JoinSettings.shingle_words)
        for chunk in iter_chunk_slices(texts)
    )
    min_hashes = np.concatenate(
        [
            np.zeros(0, np.uint64),
            *(batch.hashes[batch.offsets[:-1]] for batch in shingle_sets),
        ]
    )
    return np.sort(
        np.unique(min_hashes + classes.astype(np.uint64), return_index=True)[1]
    )
