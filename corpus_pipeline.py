"""Corpus pipeline from raw documents to token files: quality filtering, deduplication, decontamination, mixing, encoding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``documents``, ``labels``
and ``benchmark``. All but the last return rows of ``docs`` with the schema unchanged. In every stage,
null text is treated as empty, ids may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prefspark.llm import queries
from prefspark.llm.decontamination import decontaminate
from prefspark.llm.jaccard_join import JaccardJoin
from prefspark.llm.mixing import plan_mix
from prefspark.llm.quality import rank_quality
from prefspark.sources.scratch import supersede
from prefspark.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows below the quality threshold.

    The model and threshold are fitted on the labelled corpus, so identical texts get the same result.
    """
    model, _ = rank_quality(
        read_table(spark, sf_dir, "documents"),
        queries.training_labels(spark, sf_dir, "quality"),
    )
    return model.keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per connected component of exact and near duplicates."""
    return JaccardJoin(docs).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times so that every source, including null, approximates its target weight."""
    return plan_mix(docs, queries.SOURCE_WEIGHTS).resample(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write one token record per row, including duplicates, and return the manifest read back from the files."""
    return queries.encode(docs, output)


STAGES = [
    ("quality_filter", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each to Parquet, and write the token files to ``output``."""
    *transform_stages, (_, write) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in transform_stages:
        docs = supersede(docs, transform(spark, docs, sf_dir))
    return supersede(docs, write(spark, docs, sf_dir, output))
