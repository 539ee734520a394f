"""Tests for the corpus query CLI."""

from __future__ import annotations

from pyspark.sql.functions import explode

from prefspark.llm.__main__ import main
from prefspark.sources.tables import read_table
from tests.llm.corpus import sort_rows
from tests.support import sample_dir


def test_runs_query_and_writes_output(spark, tmp_path, capsys):
    main(["formatted_chats", sample_dir(), str(tmp_path / "trees")])
    assert "position_ids" in capsys.readouterr().out
    output_df = spark.read.parquet(str(tmp_path / "trees")).select(
        explode("conversations.conv_id")
    )
    assert sort_rows(output_df) == sort_rows(
        read_table(spark, sample_dir(), "conversations").select("conv_id").distinct()
    )
