"""Predefined queries that run the corpus operators on a data directory's tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, col, lit, size

from prefspark.llm import (
    chat_trees,
    decontamination,
    exact_dedup,
    mixing,
    quality,
    sharding,
    token_records,
    toxicity,
)
from prefspark.llm.documents import is_held_out
from prefspark.llm.encoding import tokenizer_file
from prefspark.llm.jaccard_join import JaccardJoin
from prefspark.llm.labels import binary_labels
from prefspark.llm.language_model import LanguageModel
from prefspark.sources.scratch import new_scratch_path
from prefspark.sources.tables import read_table, read_tables

N_SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)

# One in every N documents is held out to evaluate the classifiers and the language model.
CLASSIFIER_HOLDOUT, LANGUAGE_MODEL_HOLDOUT = 4, 7


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by bytes, co-locating identical texts."""
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count at 0.8 Jaccard similarity on 5-word shingles."""
    return (
        JaccardJoin(read_table(spark, data_dir, "documents"))
        .classes()
        .select("doc_id", "class_id", "n_links")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with predictions at the default and per-language thresholds."""
    settings = toxicity.ToxicitySettings()
    labels = training_labels(spark, data_dir, "toxic")
    scored = toxicity.classify_toxicity(
        read_table(spark, data_dir, "documents"), labels, settings
    )
    language_columns = col("threshold").alias("language_threshold"), col("toxic").alias(
        "toxic_in_language"
    )
    return scored.select(
        *_prediction_columns(settings.default_threshold), *language_columns
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring ASCII case."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and highest similarity."""
    contamination = decontamination.find_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark")
    )
    return contamination.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").alias("n_items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a Pitman-Yor model fitted on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_HOLDOUT)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix of 150% of the corpus with source weights 3, 1, 2, ..."""
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage()


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as prefix trees of token ids, with position ids, loss mask and attention intervals."""
    return chat_trees.format_chats(
        read_table(spark, data_dir, "conversations"), tokenizer_file()
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations as prefix trees, restore them, and return each conversation's sizes and digests."""
    trees = chat_trees.format_chats(turns, tokenizer_file())
    return chat_trees.chat_digests(chat_trees.restore_chats(trees, tokenizer_file()))


def encoded_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token records, then read back each record's location, length and checksum."""
    return encode(read_table(spark, data_dir, "documents"), output)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a pairwise ranking model and whether it meets the threshold."""
    labels = training_labels(spark, data_dir, "quality")
    model, scored = quality.rank_quality(
        read_table(spark, data_dir, "documents"), labels
    )
    return scored.select(*_prediction_columns(model.score_at_bar))


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return the binary labels in ``label_col``, excluding held-out documents."""
    return binary_labels(
        read_table(spark, data_dir, "labels").filter(~is_held_out(CLASSIFIER_HOLDOUT)),
        label_col,
    )


def encode(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write byte-level BPE records to ``output`` (default: a new shared scratch path) and return the manifest."""
    path = output or new_scratch_path(docs.sparkSession, "tokens")
    token_records.write_token_records(docs, path, tokenizer_file())
    return token_records.token_manifest(docs.sparkSession, path)


def _prediction_columns(threshold: float) -> list:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [
        "doc_id",
        is_held_out(CLASSIFIER_HOLDOUT).alias("held_out"),
        "score",
        predicted,
    ]
