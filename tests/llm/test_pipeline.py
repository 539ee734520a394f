"""Tests for the pipeline stages from raw documents to token files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from prefspark.llm.token_records import read_token_records
from prefspark.sources.scratch import materialize
from prefspark.sources.tables import read_tables
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows
from tests.support import sample_dir


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    docs, labels, benchmark = read_tables(
        spark, sample_dir("sf0.01"), "documents", "labels", "benchmark"
    )
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir("sf0.01"))))
        assert (
            stage_dfs[-1].dtypes == docs.dtypes
            and stage_dfs[-1].subtract(stage_dfs[-2]).isEmpty()
        )
    _, filtered, deduped, decontaminated, mixed = stage_dfs

    filter_results = labels.join(
        filtered.select("doc_id", lit(1).alias("kept")), "doc_id", "left"
    ).fillna(0)
    assert filter_results.filter("kept != quality").count() <= 2
    assert (
        0.7 * filtered.count()
        < deduped.count()
        == deduped.select("text").distinct().count()
        < filtered.count()
    )
    benchmark_texts = [row.text for row in benchmark.collect()]
    clean_ids = [
        (row.doc_id,)
        for row in deduped.collect()
        if not any(text in row.text for text in benchmark_texts)
    ]
    assert (
        sort_rows(decontaminated.select("doc_id")) == sort_rows(clean_ids)
        and decontaminated.count() < deduped.count()
    )
    chars_before, chars_after = (
        df.agg(F.sum("n_chars")).first()[0] for df in (decontaminated, mixed)
    )
    assert chars_after / chars_before == pytest.approx(1.5, rel=0.03)

    manifest = corpus_pipeline.run(
        spark, sample_dir("sf0.01"), str(tmp_path / "tokens")
    )
    written = read_token_records(spark, str(tmp_path / "tokens"))
    for df in (manifest, written):
        assert sort_rows(df.select("doc_id")) == sort_rows(mixed.select("doc_id"))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, name, stage
):
    result = materialize(stage(spark, odd_docs, sample_dir()))
    if name == "token_records":
        assert result.count() == len(EDGE_CASE_ROWS)
    else:
        assert result.dtypes == odd_docs.dtypes
        assert {tuple(row[:4]) for row in result.collect()} <= set(EDGE_CASE_ROWS)
    assert stage(spark, no_docs, sample_dir()).isEmpty()
