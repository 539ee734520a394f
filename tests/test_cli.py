"""Tests for running jobs and queries through the CLI."""

from __future__ import annotations

from prefspark.cli import main, named_queries
from tests.support import read_part_files, sample_dir


def test_list_command_describes_every_query(capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(named_queries())


def test_query_command_prints_and_writes_result(spark, tmp_path, capsys):
    main(["query", "genre_totals", sample_dir(), "--result", str(tmp_path / "result")])
    assert "film_noir" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "result")).count() == 18


def test_splits_command_creates_splits_from_text_file(spark, tmp_path):
    (tmp_path / "in.txt").write_bytes(b"10\t1\t5\t1\n9\t2\t4\t2\n9\t1\t\t3\n")
    main(["splits", str(tmp_path), str(tmp_path / "in.txt")])
    assert (
        read_part_files(tmp_path / "holdout_a" / "test")
        == b"9\t1\t\t3\n9\t2\t4\t2\n10\t1\t5\t1\n"
    )
    assert len(list(tmp_path.glob("*/*/_SUCCESS"))) == 14
