"""Tests for materializing and cleaning up intermediate tables."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from prefspark.sources.scratch import materialize, release, supersede
from prefspark.sources.tables import write_table


def get_table_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_supersede_deletes_old_table_after_writing_replacement(spark):
    original_df = materialize(spark.range(10))
    original_dir = get_table_folder(original_df)
    assert supersede(original_df, original_df.filter("id < 4")).count() == 4
    assert not original_dir.exists()


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    published_df = write_table(spark.range(3), str(tmp_path / "table"))
    scratch_df = materialize(spark.range(5))
    release(published_df, scratch_df.filter("id > 0"))
    assert (published_df.count(), scratch_df.count()) == (3, 5)
